"""Approximate queries within their error bounds, roll-ups and table sinks."""

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tempora.plans import ingest, jobs, writers
from tempora.schemas import SENSOR_READINGS
from tempora.sinks import append_new, read_latest, write_batch
from tests import brute
from tests.compare import assert_same, duck_rows


def _java_split(line):
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _tokens(data_dir):
    t = pq.read_table(os.path.join(data_dir, "word_lines.parquet")).to_pylist()
    return [(r["arrival_ms"], w) for r in t for w in _java_split(r["line"])]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    exact = {}
    for ms, w in _tokens(data_dir):
        exact.setdefault(ms - ms % 60000, set()).add(w)
    got = {r["window_start"]: r["approx_distinct"] for r in jobs.approx_distinct_words_per_window(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for ws, words in exact.items():
        assert abs(got[ws] - len(words)) <= 0.05 * len(words) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_words_thresholds(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    counts = Counter(w for _, w in _tokens(data_dir))
    total = sum(counts.values())
    got = {r["word"]: r["approx_count"] for r in jobs.approx_top_words(spark, data_dir).collect()}
    for w, c in counts.items():
        if c >= 0.002 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, c in got.items():
        assert abs(c - counts[w]) <= 0.0001 * total


def test_quantile_ranks(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    rows = pq.read_table(os.path.join(data_dir, "sensor_readings.parquet")).to_pylist()
    groups = {}
    for r in rows:
        t = r["temperature"]
        if t is None or math.isnan(t):
            continue
        groups.setdefault((r["id"], r["ts_ms"] - r["ts_ms"] % 60000), []).append(t)
    got = jobs.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["id"], r["window_start"])])
        n = len(values)
        assert r["readings"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_rising_alert_hourly_counts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    t = pq.read_table(os.path.join(data_dir, "sensor_readings.parquet")).to_pylist()
    alerts = brute.rising_alerts([(r["seq"], r["id"], r["ts_ms"], r["temperature"]) for r in t], sustained=True)
    want = Counter((i, f - f % 3600000) for i, f in alerts)
    got = {(r["id"], r["window_start"]): r["alerts"] for r in jobs.rising_alert_hourly(spark, data_dir).collect()}
    assert got == dict(want)


def test_latest_reading_merge_is_batch_independent(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    readings = spark.read.schema(SENSOR_READINGS).parquet(os.path.join(data_dir, "sensor_readings.parquet"))
    path = str(tmp_path / "latest")
    # Merge in three batches, the newest rows first, so late rows arrive last.
    for i, part in enumerate(readings.filter("temperature IS NOT NULL").randomSplit([1.0, 1.0, 1.0], seed=7)):
        write_batch(part.select("id", "seq", "ts_ms", "temperature"), path, i)
    merged = read_latest(spark, path, ["id"], order=["ts_ms", "seq"])
    from tempora.plans.expected import expected_sql

    assert_same(merged.select("id", "seq", "ts_ms", "temperature"), expected_sql()["latest_reading_upsert"], data_dir)


def test_ingest_is_idempotent(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "ingest")
    ingest.sensor_readings_ingest(spark, data_dir, table_dir=out)
    got = ingest.sensor_readings_ingest(spark, data_dir, table_dir=out)
    cols, expected = duck_rows(
        "SELECT count(*) FROM sensor_readings WHERE id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL",
        data_dir,
    )
    assert got.count() == expected[0][0]
    assert got.select("seq").distinct().count() == got.count()
    total = pq.read_table(os.path.join(data_dir, "sensor_readings.parquet")).num_rows
    assert got.count() + spark.read.parquet(os.path.join(out, "quarantine")).count() == total


def test_malformed_lines_are_kept_aside(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "odd")
    for job, keys in ((ingest.parse_key_value, ["seq"]), (ingest.timer_processing_time, ["key", "fire_ms"])):
        out = str(tmp_path / job.__name__)
        job(spark, data_dir, table_dir=out)
        again = job(spark, data_dir, table_dir=out)
        assert again.count() == again.select(keys).distinct().count() > 0
        bad = spark.read.parquet(os.path.join(out, "quarantine"))
        parsed = ingest.parse_key_value(spark, data_dir)
        lines = ingest.event_lines_ingest(spark, data_dir)
        assert bad.count() == lines.join(parsed, "seq", "left_anti").count() > 0


def test_append_new_skips_held_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, v string")
    append_new(df, path)
    append_new(spark.createDataFrame([(2, "b"), (3, "c")], "seq long, v string"), path)
    assert sorted(r["seq"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_writers_produce_tables(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "w")
    assert spark.read.parquet(writers.write_window_high_low(spark, data_dir, out)).count() > 0
    split = writers.write_late_split(spark, data_dir, out)
    late = spark.read.parquet(split["late"]).count()
    on_time = spark.read.parquet(split["on_time"]).count()
    assert late + on_time == jobs.parse_keyed_events(spark, data_dir).count()
    routed = writers.write_routed_readings(spark, data_dir, out)
    assert spark.read.parquet(routed).select("tag").distinct().collect()[0]["tag"] == "side"
