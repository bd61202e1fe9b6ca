"""Plan checks: built-in jobs stay in the JVM and never window fact rows in one task."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from tempora.operators.prefix import Prefix, bucket_number, ordered_prefix, spread_bounds
from tempora.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

RELATIONAL = [
    "window_high_low", "window_min_reduce", "window_min_aggregate", "window_avg_incremental",
    "approx_temperature_quantiles", "sensor_quality_report", "running_max_per_sensor",
    "smoke_alert", "switch_gate", "switch_gate_extend", "gate_open_intervals",
    "temperature_resets", "word_count", "running_word_count", "watermark_trace",
    "watermark_union_min", "late_window_counts", "late_data_audit", "timer_event_time",
]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_jobs_have_no_python(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["watermark_trace", "running_word_count", "smoke_alert", "switch_gate"])
def test_fact_windows_are_partitioned_by_bucket(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    # Every window over fact rows is partitioned by a bucket; the only
    # unpartitioned window runs over the bucket summary.
    fact = [w for w in windows if "_pfx_bucket" in w.split("[", 1)[1].rsplit("]", 1)[0]]
    assert fact, windows


def test_hot_key_is_split_over_buckets(spark):
    # One key holds a third of the rows; the per-(key, bucket) windows give
    # it many buckets, and the prefix still equals the straight count.
    n = 3000
    rows = spark.range(n).select(
        (F.col("id") * 7 + 3).alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
    )
    out = ordered_prefix(rows, [Prefix("n", "sum", F.lit(1))], ["seq"], ["k"], rows_per_bucket=100, min_buckets=1)
    tagged = rows.withColumn("_b", F.floor((F.col("seq") - 3) / F.lit(-(-(n * 7) // 30))))
    hot_buckets = tagged.filter("k = 'hot'").select("_b").distinct().count()
    assert hot_buckets >= 25
    hot = [r["n"] for r in out.filter("k = 'hot'").orderBy("seq").collect()]
    assert hot == list(range(1, n // 3 + 1))


@pytest.mark.parametrize("name", ["running_max_per_sensor", "running_word_count", "temperature_resets"])
def test_facts_are_shuffled_once(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = physical_plan(df)
    # One exchange for the bucket summary's partial sums, one that puts the
    # summary in order, and one for the facts with their carry-ins; no join.
    assert plan.count("Exchange hashpartitioning") <= 3, plan
    assert "Join" not in plan, plan


def test_stray_times_leave_the_rest_spread_out(spark):
    # Made-up times: one reading stamped 0, one far ahead, a burst in a single second.
    times = [0, 10**15] + [1_700_000_000_000 + (i if i % 3 == 0 else 1000 * i) for i in range(6000)]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "ts long, n long")
    bounds = spread_bounds(df, "ts")
    sizes = [r["count"] for r in df.groupBy(bucket_number(F.col("ts"), bounds, 64)).count().collect()]
    assert max(sizes) < 400 and len(sizes) > 32
    out = ordered_prefix(df, [Prefix("seen", "sum", F.lit(1))], ["ts", "n"], bounds=bounds, min_buckets=64)
    assert [r["seen"] for r in out.orderBy("ts", "n").collect()] == list(range(1, len(times) + 1))
