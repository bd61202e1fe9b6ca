"""Ingest streams keep every row once, whatever the batches and replays."""

import os

import pytest

from tempora.plans.expected import expected_sql
from tempora.schemas import EVENT_LINES, SMOKE_LEVELS
from tempora.streaming import ingest, state
from tests.compare import assert_same
from tests.test_streaming import _write_part, staged


@pytest.mark.parametrize("name, table", [("event_lines", "event_lines_ingest"), ("smoke_levels", "smoke_levels_ingest")])
def test_ingest_resumes(spark, data_root, tmp_path, monkeypatch, name, table):
    monkeypatch.setattr(state, "FULL_EVERY", 2)
    src, live, add_rest = staged(data_root, name, tmp_path)
    run, stream = str(tmp_path / "run"), getattr(ingest, f"{table}_stream")
    stream(spark, os.path.dirname(live), run_dir=run, max_files=1)
    add_rest()
    got = stream(spark, os.path.dirname(live), run_dir=run, max_files=1)
    assert_same(got, expected_sql()[table], src)
    if name == "smoke_levels":
        bad = spark.read.parquet(os.path.join(run, "quarantine")).select(SMOKE_LEVELS.fieldNames())
        whole = spark.read.parquet(os.path.join(src, "smoke_levels.parquet"))
        assert sorted(map(repr, got.union(bad).collect())) == sorted(map(repr, whole.collect()))


def test_copies_in_later_batches_are_dropped(spark, tmp_path):
    # Made-up lines at the edges of bitmaps, replayed twice.
    offsets = [-32769, -32768, -1, 0, 1, 7, 8, 32767, 32768, 65536, 10**15]
    data, run = str(tmp_path / "feeds"), str(tmp_path / "run")
    for i, part in enumerate((offsets[::2], offsets, offsets[1:] + [9])):
        rows = [(s, "A", f" k {s} ", s) for s in part]
        _write_part(spark, rows + rows[:2], EVENT_LINES, data, "event_lines", 1_700_000_000 + i)
        got = ingest.event_lines_ingest_stream(spark, data, run_dir=run)
    assert sorted(r["seq"] for r in got.collect()) == sorted([*offsets, 9])


def test_silences_are_corrected_by_late_readings(spark, data_root, tmp_path, monkeypatch):
    import pyarrow.parquet as pq

    from tempora.streaming import stateful

    monkeypatch.setattr(state, "FULL_EVERY", 2)
    src, live, add_rest = staged(data_root, "sensor_readings", tmp_path)
    run, gap = str(tmp_path / "run"), 120_000
    stateful.sensor_silences_stream(spark, os.path.dirname(live), run_dir=run, silence_ms=gap, max_files=1)
    add_rest()
    got = stateful.sensor_silences_stream(spark, os.path.dirname(live), run_dir=run, silence_ms=gap, max_files=1)
    rows = pq.read_table(os.path.join(src, "sensor_readings.parquet")).to_pydict()
    times, want = {}, set()
    for sensor, ts in zip(rows["id"], rows["ts_ms"]):
        times.setdefault(sensor, set()).add(ts)
    for sensor, seen in times.items():
        seen = sorted(seen)
        want |= {(sensor, a, b) for a, b in zip(seen, seen[1:]) if b - a >= gap}
        if max(rows["ts_ms"]) - seen[-1] >= gap:
            want.add((sensor, seen[-1], None))
    assert {tuple(r) for r in got.collect()} == want and want
