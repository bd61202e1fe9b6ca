"""Parsing, watermarks, lateness and timers on small hand-checked inputs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tempora.functions.text import java_split, strict_seconds_to_ms
from tempora.operators import events, watermarks
from tempora.operators.prefix import Prefix, ordered_prefix
from tempora.plans import jobs
from tempora.schemas import EVENT_LINES

SMALL = {"rows_per_bucket": 2, "min_buckets": 1}

# Out-of-order events as arrival order -> 'key seconds'.
OUT_OF_ORDER = ["a 1", "a 4", "a 9", "a 2", "a 10", "a 3", "a 16", "a 16"]


def lines_df(spark, lines, source="A"):
    rows = [(i + 1, source, line, 1000 * (i + 1)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, EVENT_LINES)


def parsed(spark, lines):
    ev, _ = events.parse_keyed_events(lines_df(spark, lines))
    return ev


def by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_java_split_edges(spark):
    rows = [(" a  b  ",), ("",), ("  ",), ("a\tb c\r",), ("x",)]
    got = spark.createDataFrame(rows, "line string").select(java_split("line").alias("t")).collect()
    assert [r["t"] for r in got] == [["", "a", "", "b"], [""], [], ["a\tb", "c\r"], ["x"]]


def test_strict_seconds(spark):
    vals = ["1", "+5", "-3", "1.5", "a", "", " 1", "1\t", "9223372036854775", "9223372036854776", "007"]
    got = spark.createDataFrame([(v,) for v in vals], "s string").select(
        strict_seconds_to_ms("s").alias("ms")
    ).collect()
    assert [r["ms"] for r in got] == [
        1000, 5000, -3000, None, None, None, None, None, 9223372036854775000, None, 7000
    ]


def test_parse_quarantine(spark):
    lines = ["a 1 extra", "a", "a x", "a 1.5", "a  1", "", " k 2", "k\t3", "b +4"]
    ev, bad = events.parse_keyed_events(lines_df(spark, lines))
    assert sorted((r["key"], r["ts_ms"]) for r in ev.collect()) == [("a", 1000), ("b", 4000)]
    assert len(bad.collect()) == 7


def test_replayed_deliveries_collapse(spark):
    rows = [(1, "A", "k 1", 10), (1, "A", "k 1", 10), (2, "B", "k 2", 20)]
    df = spark.createDataFrame(rows, EVENT_LINES)
    assert events.distinct_deliveries(df).count() == 2


@pytest.mark.parametrize("delay,expected", [
    (5000, [None, -4001, -1001, 3999, 3999, 4999, 4999, 10999]),
    (0, [None, 999, 3999, 8999, 8999, 9999, 9999, 15999]),
])
def test_watermark_before(spark, delay, expected):
    marked = watermarks.with_watermark_before(parsed(spark, OUT_OF_ORDER), delay, **SMALL)
    wm = by_seq(marked, "wm_before")
    assert [wm[i] for i in range(1, 9)] == expected


def test_window_lateness_and_counts(spark):
    ev = parsed(spark, OUT_OF_ORDER)
    on_time, late = watermarks.split_late_by_window(ev, 5000, 5000, **SMALL)
    assert [r["seq"] for r in late.collect()] == [6]
    counts = {r["window_start"]: r["count"] for r in watermarks.count_per_window(on_time, 5000).collect()}
    assert counts == {0: 3, 5000: 1, 10000: 1, 15000: 2}
    on_time, late = watermarks.split_late_by_window(ev, 10000, 0, **SMALL)
    assert [r["seq"] for r in late.collect()] == [6]
    counts = {r["window_start"]: r["count"] for r in watermarks.count_per_window(on_time, 10000).collect()}
    assert counts == {0: 4, 10000: 3}


def test_late_by_row(spark):
    marked = watermarks.with_watermark_before(parsed(spark, OUT_OF_ORDER), 0, **SMALL)
    late = sorted(r["seq"] for r in marked.filter(watermarks.late_by_row()).collect())
    assert late == [4, 6]


def test_event_time_timers(spark):
    ev = parsed(spark, OUT_OF_ORDER)
    timers = watermarks.event_time_timers(ev, 10000, 5000).collect()
    assert sorted(r["fire_ms"] for r in timers) == [11000, 12000, 13000, 14000, 19000, 20000, 26000]
    assert not any(r["on_time"] for r in timers)
    timers0 = watermarks.event_time_timers(ev, 10000, 0).collect()
    assert sorted(r["fire_ms"] for r in timers0 if r["on_time"]) == [11000, 12000, 13000, 14000]


def test_union_watermark(spark):
    rows = [(1, "A", "k 1", 0), (2, "B", "k 2", 0), (3, "A", "k 5", 0), (4, "B", "k 3", 0), (5, "A", "k 9", 0)]
    ev, _ = events.parse_keyed_events(spark.createDataFrame(rows, EVENT_LINES))
    marked = watermarks.with_union_watermark(ev, ("A", "B"), **SMALL)
    wm = by_seq(marked, "wm_before")
    assert [wm[i] for i in range(1, 6)] == [None, None, 999, 1999, 2999]


def test_late_audit_never_grows_with_delay(spark):
    ev = parsed(spark, OUT_OF_ORDER)
    audit = watermarks.late_audit(ev, (0, 1000, 5000), **SMALL).collect()
    late = {r["delay_ms"]: r["late_rows"] for r in audit}
    assert late[0] >= late[1000] >= late[5000]
    assert late[0] == 2


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(-50, 50)), min_size=1, max_size=40),
    st.integers(1, 7),
)
def test_prefix_does_not_depend_on_bucketing(spark, pairs, per_bucket):
    rows = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    specs = [
        Prefix("mx", "max", F.col("v")),
        Prefix("sm", "sum", F.col("v")),
        Prefix("ls", "last", F.when(F.col("v") > 0, F.col("v"))),
    ]
    out = ordered_prefix(df, specs, ["seq"], ["k"], inclusive=False, rows_per_bucket=per_bucket, min_buckets=1)
    got = {r["seq"]: (r["mx"], r["sm"], r["ls"]) for r in out.collect()}
    for i, (seq, k, v) in enumerate(rows):
        before = [r[2] for r in rows[:i] if r[1] == k]
        pos = [x for x in before if x > 0]
        assert got[seq] == (max(before) if before else None, sum(before), pos[-1] if pos else None)


def test_prefix_with_bounds_narrower_than_the_data(spark):
    # Bounds from another frame: rows outside them land in the edge buckets.
    from tempora.operators.prefix import Bounds

    rows = [(i, v) for i, v in enumerate([5, -3, 9, 2, 40, 1, 7, 100, 0, 6], start=-20)]
    df = spark.createDataFrame([(s * 10, v) for s, v in rows], "seq long, v long")
    out = ordered_prefix(
        df, [Prefix("mx", "max", F.col("v"))], ["seq"], inclusive=True,
        bounds=Bounds(-50, 0, 10), rows_per_bucket=2, min_buckets=1,
    )
    got = [r["mx"] for r in out.orderBy("seq").collect()]
    vals = [v for _, v in rows]
    assert got == [max(vals[: i + 1]) for i in range(len(vals))]


def test_watermark_follows_the_given_timestamp(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plain = jobs.watermark_custom(spark, folder)
    moved = jobs.watermark_custom(spark, folder, timestamp=F.col("ts_ms") + 7000)
    shifted = plain.withColumn("wm_before", F.col("wm_before") + 7000).withColumn("fire_ms", F.col("fire_ms") + 7000)
    assert plain.filter("wm_before is not null").count() > 0
    assert moved.exceptAll(shifted).isEmpty() and shifted.exceptAll(moved).isEmpty()
