"""User callbacks on streams: batch cuts, a stop and a restart change nothing."""

import os

import pyarrow.parquet as pq
import pytest

from tempora.plans.expected import expected_sql
from tempora.schemas import SENSOR_READINGS
from tempora.streaming import callbacks, state
from tests.brute import rising_alerts
from tests.compare import assert_same
from tests.test_streaming import _write_part, staged


def rows_of(path):
    t = pq.read_table(path).to_pydict()
    return list(zip(t["seq"], t["id"], t["ts_ms"], t["temperature"]))


@pytest.mark.parametrize("full_every", [2, 16])
def test_keyed_callbacks_equal_one_pass(spark, data_root, tmp_path, monkeypatch, full_every):
    monkeypatch.setattr(state, "FULL_EVERY", full_every)
    src, live, add_rest = staged(data_root, "sensor_readings", tmp_path)
    want = rising_alerts(rows_of(os.path.join(src, "sensor_readings.parquet")))
    run = str(tmp_path / "run")
    half = callbacks.udf_keyed_process_stream(spark, os.path.dirname(live), run_dir=run, max_files=1)
    assert half.count() > 0  # asking for a result in between must not use up pending timers
    add_rest()
    got = callbacks.udf_keyed_process_stream(spark, os.path.dirname(live), run_dir=run, max_files=1)
    assert sorted(tuple(r) for r in got.collect()) == want
    whole = callbacks.udf_keyed_process_stream(spark, src, run_dir=str(tmp_path / "whole"))
    assert sorted(tuple(r) for r in whole.collect()) == want


def test_sustained_alerts_equal_one_pass(spark, data_root, tmp_path):
    src, live, add_rest = staged(data_root, "sensor_readings", tmp_path)
    add_rest()
    want = rising_alerts(rows_of(os.path.join(src, "sensor_readings.parquet")), sustained=True)
    got = callbacks.rising_alert_stream(spark, os.path.dirname(live), max_files=2)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_reading_without_temperature_moves_the_clock(spark, tmp_path):
    # Made-up readings: b's reading has no temperature, yet it fires a's timer
    # at 3100 before a's next rise sets another.
    rows = [(1, "a", 1000, 5.0), (2, "a", 1100, 6.0), (3, "b", 9000, None), (4, "a", 1200, 7.0)]
    _write_part(spark, rows, SENSOR_READINGS, str(tmp_path), "sensor_readings", 1_700_000_000)
    got = callbacks.udf_keyed_process_stream(spark, str(tmp_path))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 3100), ("a", 11000)] == rising_alerts(rows)


def test_two_streams_equal_the_batch_gate(spark, data_root, tmp_path):
    for name in ("sensor_readings", "switch_commands"):
        src, live, add_rest = staged(data_root, name, tmp_path)
        add_rest()
    folder = os.path.dirname(os.path.dirname(live)) + "/live"
    for run, files, at in (("parts", 1, folder), ("whole", None, src)):
        got = callbacks.udf_co_process_stream(spark, at, run_dir=str(tmp_path / run), max_files=files)
        assert_same(got, expected_sql()["switch_gate"], src)


def test_command_that_arrives_after_its_readings_counts(spark, tmp_path):
    from tempora.schemas import SWITCH_COMMANDS

    # Made-up readings and commands: the command for 0-5000 ms comes in a later batch.
    data, run = str(tmp_path / "feeds"), str(tmp_path / "run")
    _write_part(spark, [(1, "s", 1000, 1.0), (2, "s", 90000, 2.0)], SENSOR_READINGS, data, "sensor_readings", 1_700_000_000)
    _write_part(spark, [(1, "s", 80000, 100)], SWITCH_COMMANDS, data, "switch_commands", 1_700_000_000)
    first = callbacks.udf_co_process_stream(spark, data, run_dir=run, lateness_ms=85000)
    assert first.count() == 0
    _write_part(spark, [(2, "s", 0, 5000)], SWITCH_COMMANDS, data, "switch_commands", 1_700_000_100)
    second = callbacks.udf_co_process_stream(spark, data, run_dir=run, lateness_ms=85000)
    assert [r["seq"] for r in second.collect()] == [1]
