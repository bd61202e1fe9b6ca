"""Laws of the operators' reports, and merged tables."""

import os
import random
import statistics

from pyspark.sql import functions as F

from tempora.functions.time import format_ms
from tempora.operators import histories, scan, thinning
from tempora.operators.forecast import forecast_temperature
from tempora.operators.thinning import thin
from tempora.plans import jobs, reports
from tempora.sinks.merge import merge_into, read_merged


def plain(df):
    return sorted(map(repr, df.collect()))


def test_corrected_table_equals_windows_of_all_readings(spark, data_root, tmp_path):
    data, table = os.path.join(data_root, "odd"), str(tmp_path / "windows")
    assert reports.window_high_low_corrections(spark, data, table_dir=table).count() > 0
    merged = read_merged(spark, table).withColumns(
        {"start_tm": format_ms("window_start"), "end_tm": format_ms("window_end")}
    )
    # Adding 0.0 makes negative zeros positive: which of the two is the larger isn't defined.
    columns = ["id", F.col("high") + 0.0, F.col("low") + 0.0, "start_tm", "end_tm"]
    assert plain(merged.select(columns)) == plain(jobs.window_high_low(spark, data).select(columns))


def test_latest_readings_in_any_batches(spark, data_root, tmp_path):
    whole = jobs.latest_reading_upsert(spark, os.path.join(data_root, "odd"))
    feed = spark.read.parquet(os.path.join(data_root, "odd", "sensor_readings.parquet"))
    table = str(tmp_path / "latest")
    for part in (2, 0, 1):
        folder = str(tmp_path / f"part{part}")
        feed.filter(F.pmod(F.xxhash64("seq"), F.lit(3)) == part).write.parquet(folder + "/sensor_readings.parquet")
        got = jobs.latest_reading_upsert(spark, folder, table_dir=table)
    assert plain(got) == plain(whole)


def test_unfinished_merge_is_not_read(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_merged(spark, table) is None
    merge_into(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), table, ["k"])
    merge_into(spark.createDataFrame([(2, None), (None, "d")], "k int, v string"), table, ["k"])
    assert {tuple(r) for r in read_merged(spark, table).collect()} == {(1, "a"), (2, None), (None, "d")}
    os.makedirs(os.path.join(table, "version=3"))  # a merge that died before its end
    assert read_merged(spark, table).count() == 3
    merge_into(spark.createDataFrame([(1, "z")], "k int, v string"), table, ["k"])
    assert {tuple(r) for r in read_merged(spark, table).collect()} == {(1, "z"), (2, None), (None, "d")}


def test_outliers_of_a_hot_sensor_cross_buckets(spark):
    # Made-up readings of one sensor, with ties in time, cut into buckets of half the span.
    rng = random.Random(4)
    rows = [(i, "hot", rng.randrange(0, 9000), rng.gauss(20, 1) + (9 if i % 50 == 0 else 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double")
    got = {r.seq: r for r in histories.temperature_outliers(df, 1000, 10, 3.0, bucket_ms=500).collect()}
    want = {}
    for seq, _, ts, t in rows:
        base = [r[3] for r in rows if ts - 1000 <= r[2] < ts]
        if len(base) >= 10:
            limit = 3.0 * max(0.1, statistics.pstdev(base))
            if abs(t - statistics.fmean(base)) > limit:
                want[seq] = (len(base), t - statistics.fmean(base), limit)
    assert got.keys() == want.keys() and len(want) > 5
    for seq, (n, deviation, limit) in want.items():
        assert got[seq].baseline_readings == n
        assert abs(got[seq].deviation - deviation) < 1e-8 and abs(got[seq].limit - limit) < 1e-8


def test_sessions_join_across_buckets(spark):
    times = [0, 59_999, 119_998, 180_000, 239_999, 240_000, 299_999, 359_999, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([("k", t) for t in times for _ in range(2)], "key string, ts_ms long")
    for bucket in (60_000, 100_000, 10**9):
        got = {tuple(r)[1:] for r in histories.sessions(df, 60_000, bucket).collect()}
        ends = {(-(2**63), -(2**63), 2), (2**63 - 1, 2**63 - 1, 2)}
        assert got == {(0, 119_998, 6), (180_000, 299_999, 8), (359_999, 359_999, 2)} | ends


def test_sums_of_reports(spark, data_root):
    data = os.path.join(data_root, "odd")
    parsed = jobs.parse_keyed_events(spark, data).count()
    assert reports.event_sessions(spark, data).agg(F.sum("events")).first()[0] == parsed
    feed = spark.read.parquet(os.path.join(data, "sensor_readings.parquet"))
    valid = feed.filter("temperature IS NOT NULL AND NOT isnan(temperature)").count()
    assert reports.sensor_minute_series(spark, data).agg(F.sum("readings")).first()[0] == valid
    assert reports.sensor_hourly_report(spark, data).agg(F.max("gate_open_ms")).first()[0] <= 3_600_000


def thinned(rows, step=0.25):
    """Sequence numbers kept by one plain pass over (seq, id, ts_ms, temperature)."""
    last, kept = {}, set()
    for seq, sensor, _, t in sorted(rows, key=lambda r: (r[2], r[0])):
        if sensor not in last or abs(t - last[sensor]) > step:
            last[sensor] = t
            kept.add(seq)
    return kept


def test_thinning_in_pieces_equals_one_pass(spark):
    # Made-up sensors: one drifts, one is quiet for long, one jumps between two values, one has no id.
    rng, rows, drift = random.Random(7), [], 20.0
    for i in range(600):
        drift += rng.gauss(0, 0.06)
        quiet = 5.0 + 0.1 * rng.random() + (i > 480)
        rows += [(4 * i, "drift", i // 2, drift), (4 * i + 1, "quiet", i, quiet)]
        rows += [(4 * i + 2, "jumps", i, [0.0, 0.2, 0.4][rng.randrange(3)]), (4 * i + 3, None, i, rng.gauss(0, 1))]
    rng.shuffle(rows)
    faulty = [(-1, "drift", 5, None), (-2, "drift", 6, float("nan")), (-3, "quiet", 7, 999.9), (-4, "quiet", 8, -999.9)]
    df = spark.createDataFrame(rows + faulty, "seq long, id string, ts_ms long, temperature double")
    for size in (300, 10**6):
        assert {r.seq for r in thin(df, rows_per_piece=size).collect()} == thinned(rows)
    assert thin(df.limit(0)).count() == 0


def test_thinning_sorts_the_readings_once(spark, monkeypatch):
    # Made-up sensors whose pieces must be scanned more than once.
    rng, arranged = random.Random(3), []
    rows = [(i, ["a", None][i % 2], i // 2, rng.gauss(0, 0.3)) for i in range(400)]
    sort = scan.arranged
    monkeypatch.setattr(scan, "arranged", lambda df, *a, **k: arranged.append(df.columns) or sort(df, *a, **k))
    monkeypatch.setattr(thinning, "arranged", scan.arranged, raising=False)
    got = thin(spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double"), rows_per_piece=40)
    assert {r.seq for r in got.collect()} == thinned(rows)
    # Readings have a time; later scans read packs, which are put in order by number.
    assert len([c for c in arranged if "seq" in c and "_pack" not in c]) == 1


def test_archive_of_the_feed(spark, data_root, tmp_path):
    for name in ("odd", "sf0.001"):
        data, table = os.path.join(data_root, name), str(tmp_path / name)
        got = reports.sensor_readings_archive(spark, data, table_dir=table)
        feed = spark.read.parquet(os.path.join(data, "sensor_readings.parquet")).filter(histories.sound_temperature())
        rows = [tuple(r) for r in feed.select("seq", "id", "ts_ms", "temperature").collect()]
        assert {r.seq for r in got.collect()} == thinned(rows)
        assert thin(got).count() == got.count()


def test_forecast_beats_the_last_value_where_it_swings(spark, data_root):
    for name in ("sf0.01", "sf0.1"):
        got = reports.temperature_forecast(spark, os.path.join(data_root, name)).toPandas()
        assert not got.isna().any().any() and not got.duplicated(["id", "minute_start"]).any()
        wrong = (got["forecast"] - got["actual"]).abs()
        plain_wrong = (got["last_value"] - got["actual"]).abs()
        assert wrong.mean() <= 1.02 * plain_wrong.mean()
        swings = got["id"] == "sensor_1"
        assert wrong[swings].mean() <= 0.8 * plain_wrong[swings].mean()


def test_forecast_ignores_what_comes_after_the_cutoff(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "sensor_readings.parquet"))
    last = feed.filter(histories.sound_temperature()).agg(F.max("ts_ms")).first()[0] // 60_000 * 60_000
    changed = F.when(F.col("ts_ms") >= last - 600_000, F.lit(77.0)).otherwise(F.col("temperature"))
    one, other = (
        {r.id: (r.last_value, r.forecast) for r in forecast_temperature(df).filter(F.col("minute_start") == last).collect()}
        for df in (feed, feed.withColumn("temperature", F.when(histories.sound_temperature(), changed)))
    )
    assert one == other and one
    assert forecast_temperature(feed.limit(0)).count() == 0
