"""Streaming jobs: results over many micro-batches, across a stop and restart,
equal the batch results."""

import os

import pyarrow.parquet as pq
import pytest

from tempora.plans.expected import expected_sql
from tempora.streaming import jobs as streams
from tests.compare import assert_same


def split_feed(data_dir, name, dest, parts):
    """Writes the feed as ``parts`` Parquet files in arrival order."""
    table = pq.read_table(os.path.join(data_dir, f"{name}.parquet")).sort_by("seq")
    folder = os.path.join(dest, name)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def staged(data_root, name, tmp_path, parts=6):
    """Stages the first half of the parts; returns a function adding the rest."""
    src = os.path.join(data_root, "odd")
    full = tmp_path / "full"
    folder, paths = split_feed(src, name, str(full), parts)
    live = tmp_path / "live" / name
    live.mkdir(parents=True)
    for i, p in enumerate(paths):
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))

    def add(lo, hi):
        for i in range(lo, hi):
            target = live / os.path.basename(paths[i])
            target.write_bytes(open(paths[i], "rb").read())
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))

    add(0, parts // 2)
    return src, str(live), lambda: add(parts // 2, parts)


def run_dir(tmp_path):
    return streams.StreamRun(str(tmp_path / "run"))


def test_word_count_stream_resumes(spark, data_root, tmp_path):
    src, live, add_rest = staged(data_root, "word_lines", tmp_path)
    run = run_dir(tmp_path)
    streams.word_totals_stream(spark, live, run, max_files=1)
    add_rest()
    streams.word_totals_stream(spark, live, run, max_files=1)
    got = streams.read_latest(spark, run.table("word_count"), ["word"])
    assert_same(got, expected_sql()["word_count"], src)


def test_running_word_count_stream_resumes(spark, data_root, tmp_path):
    src, live, add_rest = staged(data_root, "word_lines", tmp_path)
    run = run_dir(tmp_path)
    streams.running_word_count_stream_run(spark, live, run, max_files=1)
    add_rest()
    streams.running_word_count_stream_run(spark, live, run, max_files=1)
    got = streams.read_table(spark, run.table("running_word_count")).drop("batch_id")
    assert_same(got, expected_sql()["running_word_count"], src)


def test_sensor_ingest_stream_resumes_without_repeats(spark, data_root, tmp_path):
    src, live, add_rest = staged(data_root, "sensor_readings", tmp_path)
    run = run_dir(tmp_path)
    streams.ingest_sensor_readings_stream(spark, live, run, max_files=1)
    add_rest()
    streams.ingest_sensor_readings_stream(spark, live, run, max_files=1)
    got = streams.read_table(spark, run.table("readings")).drop("batch_id")
    assert_same(got, expected_sql()["sensor_readings_ingest"], src)
    bad = streams.read_table(spark, run.table("quarantine"))
    total = pq.read_table(os.path.join(src, "sensor_readings.parquet")).num_rows
    assert got.count() + bad.count() == total


@pytest.mark.parametrize("files", [None, 1])
def test_smoke_stream_equals_batch_job(spark, data_root, tmp_path, files):
    from tempora.streaming import stateful

    for name in ("sensor_readings", "smoke_levels"):
        src, live, add_rest = staged(data_root, name, tmp_path)
        add_rest()
    folder = os.path.dirname(live) if files else src
    got = stateful.smoke_alert_stream(spark, folder, run_dir=str(tmp_path / "run"), max_files=files)
    assert_same(got, expected_sql()["smoke_alert"], src)


@pytest.mark.parametrize("files", [None, 1])
def test_no_event_lacks_its_timer(spark, data_root, tmp_path, files):
    from tempora.plans import ingest, jobs
    from tempora.streaming import stateful

    src, live, add_rest = staged(data_root, "event_lines", tmp_path)
    add_rest()
    folder = os.path.dirname(live) if files else src
    got = stateful.timer_event_time_stream(spark, folder, run_dir=str(tmp_path / "a"), max_files=files)
    want = {(r["key"], r["fire_ms"]) for r in jobs.timer_event_time(spark, src).filter("on_time").collect()}
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and want
    got = stateful.timer_processing_time_stream(spark, folder, run_dir=str(tmp_path / "b"), max_files=files)
    clock = max(pq.read_table(os.path.join(src, "event_lines.parquet"))["arrival_ms"].to_pylist())
    want = {tuple(r) for r in ingest.timer_processing_time(spark, src).collect() if r["fire_ms"] <= clock}
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and want


def _write_part(spark, rows, schema, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def test_smoke_level_survives_a_restart(spark, tmp_path):
    from tempora.schemas import SENSOR_READINGS, SMOKE_LEVELS
    from tempora.streaming import stateful

    # Made-up readings and levels for the test.
    data = str(tmp_path / "feeds")
    _write_part(spark, [(1, 0, "high")], SMOKE_LEVELS, data, "smoke_levels", 1_700_000_000)
    _write_part(spark, [(1, "s", 1000, 25.0)], SENSOR_READINGS, data, "sensor_readings", 1_700_000_000)
    run = str(tmp_path / "run")
    first = stateful.smoke_alert_stream(spark, data, run_dir=run)
    assert [r["seq"] for r in first.collect()] == [1]
    # After the restart no new level arrives; the level kept in state still alerts.
    _write_part(spark, [(2, "s", 5000, 30.0), (3, "s", 6000, 10.0)], SENSOR_READINGS, data, "sensor_readings", 1_700_000_100)
    second = stateful.smoke_alert_stream(spark, data, run_dir=run)
    assert sorted(r["seq"] for r in second.collect()) == [1, 2]


def test_gate_survives_a_restart(spark, tmp_path):
    from tempora.schemas import SENSOR_READINGS, SWITCH_COMMANDS
    from tempora.streaming import callbacks

    # Made-up commands and readings for the test.
    data = str(tmp_path / "feeds")
    _write_part(spark, [(1, "s", 0, 10000)], SWITCH_COMMANDS, data, "switch_commands", 1_700_000_000)
    _write_part(spark, [(1, "s", 1000, 1.0)], SENSOR_READINGS, data, "sensor_readings", 1_700_000_000)
    run = str(tmp_path / "run")
    assert [r["seq"] for r in callbacks.switch_gate_stream(spark, data, run_dir=run).collect()] == [1]
    # The open gate and its closing time come back from the checkpoint.
    _write_part(spark, [(2, "s", 9999, 2.0), (3, "s", 10000, 3.0)], SENSOR_READINGS, data, "sensor_readings", 1_700_000_100)
    got = sorted(r["seq"] for r in callbacks.switch_gate_stream(spark, data, run_dir=run).collect())
    assert got == [1, 2]


def test_processing_time_windows_cover_every_reading(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    run = run_dir(tmp_path)
    streams.window_high_low_stream_run(
        spark, os.path.join(src, "sensor_readings.parquet"), run, clock="processing"
    )
    stats = streams.read_table(spark, run.table("window_stats"))
    valid = pq.read_table(os.path.join(src, "sensor_readings.parquet")).to_pandas()
    ids = set(valid[valid["temperature"].notna()]["id"])
    assert {r["id"] for r in stats.select("id").distinct().collect()} == ids


@pytest.mark.parametrize(
    "stream, batch",
    [
        ("late_side_output_stream", "late_window_counts"),
        ("watermark_trace_stream", "watermark_trace"),
        ("window_count_event_time_stream", "window_count_event_time"),
    ],
)
def test_lateness_does_not_depend_on_batches(spark, data_root, tmp_path, stream, batch):
    from tempora.plans import jobs
    from tempora.streaming import stateful

    src, live, add_rest = staged(data_root, "event_lines", tmp_path)
    add_rest()
    plain = lambda df: sorted(map(repr, df.collect()))
    want = getattr(jobs, batch)(spark, src)
    for folder, run, files in ((src, "whole", None), (os.path.dirname(live), "parts", 2)):
        got = getattr(stateful, stream)(spark, folder, run_dir=str(tmp_path / run), max_files=files)
        assert plain(got.select(want.columns)) == plain(want)


def test_late_diversion_keeps_every_event_once(spark, data_root, tmp_path):
    from tempora.plans import jobs
    from tempora.streaming import stateful

    src, live, add_rest = staged(data_root, "event_lines", tmp_path)
    add_rest()
    run = run_dir(tmp_path)
    stateful.late_side_output_stream_run(spark, live, run, max_files=1)
    late = streams.read_table(spark, run.table("late_events"))
    on_time = streams.read_table(spark, run.table("on_time"))
    seqs = [r["seq"] for r in late.select("seq").union(on_time.select("seq")).collect()]
    want = [r["seq"] for r in jobs.parse_keyed_events(spark, src).select("seq").collect()]
    assert sorted(seqs) == sorted(want)
    assert late.count() > 0
