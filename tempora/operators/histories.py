"""What a sensor or key did over time: outliers, regular series, sessions, silences.

Rows are cut into buckets of time besides their key, so that a sensor with a large
share of all rows is spread over many tasks.  What crosses a bucket's edge is
either copied into the next bucket (the minutes before a reading) or found per
bucket and joined afterwards, when few rows are left (sessions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.functions.time import tumbling_start

ERROR_CODE = 999.9
# Temperatures are summed as whole billionths of a degree: such sums are exact,
# so the difference of two running sums has no rounding error of its own.
FINE = 1_000_000_000


def sound_temperature() -> Column:
    """Whether the temperature is a number and no error code."""
    t = F.col("temperature")
    return F.coalesce((t > -ERROR_CODE) & (t < ERROR_CODE), F.lit(False))


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def temperature_outliers(
    readings: DataFrame,
    span_ms: int = 600_000,
    least: int = 10,
    times: float = 4.0,
    smallest: float = 0.1,
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """Readings far from the mean of their sensor's last ``span_ms``.

    "Far" is more than ``times`` the standard deviation there, which counts as
    ``smallest`` at least; the span must hold ``least`` readings.  Every time
    bucket also gets the last ``span_ms`` of the one before.  Inside a bucket,
    counts and sums over the span are differences of two running ones, so
    the work doesn't grow with the number of readings in the span.
    """
    buckets = F.sequence(
        tumbling_start("ts_ms", bucket_ms),
        tumbling_start(F.col("ts_ms") + _long(span_ms), bucket_ms),
        _long(bucket_ms),
    )
    rows = readings.filter(sound_temperature()).select(
        "seq", "id", "ts_ms", "temperature", F.explode(buckets).alias("_bucket"),
        F.round(F.col("temperature") * FINE).cast("decimal(18,0)").alias("_x"),
    )
    by_time = Window.partitionBy("id", "_bucket").orderBy("ts_ms")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    too_old = by_time.rangeBetween(Window.unboundedPreceding, -span_ms - 1)

    def in_span(total: Column) -> Column:
        return F.coalesce(total.over(earlier), F.lit(0)) - F.coalesce(total.over(too_old), F.lit(0))

    x = F.col("_x")
    marked = rows.select(
        "*",
        in_span(F.count("_x")).alias("baseline_readings"),
        in_span(F.sum(x)).cast("double").alias("_sum"),
        in_span(F.sum(x * x)).cast("double").alias("_squares"),
    ).filter((F.col("_bucket") == tumbling_start("ts_ms", bucket_ms)) & (F.col("baseline_readings") >= least))
    n = F.col("baseline_readings")
    mean = F.col("_sum") / n / FINE
    variance = F.greatest(F.col("_squares") / n / FINE / FINE - mean * mean, F.lit(0.0))
    return marked.select(
        "seq", "id", "ts_ms", "temperature", "baseline_readings",
        (F.col("temperature") - mean).alias("deviation"),
        (F.greatest(F.sqrt(variance), F.lit(smallest)) * times).alias("limit"),
    ).filter(F.abs("deviation") > F.col("limit"))


def minute_series(readings: DataFrame, carry_ms: int = 600_000, size_ms: int = 60_000) -> DataFrame:
    """One row per sensor and minute, empty minutes carrying the last value.

    A value is carried into minutes that start at most ``carry_ms`` after its own
    and not beyond the last minute of any sensor.  Only the minutes with
    readings, at most one row each, are put in order per sensor.
    """
    t = F.col("temperature")
    minutes = (
        readings.filter(t.isNotNull() & ~F.isnan(t))
        .groupBy("id", tumbling_start("ts_ms", size_ms).alias("minute_start"))
        .agg(F.count("*").alias("readings"), F.max_by(t, F.struct("ts_ms", "seq")).alias("temperature"))
    )
    last = readings.filter(t.isNotNull() & ~F.isnan(t)).select(tumbling_start(F.max("ts_ms"), size_ms)).scalar()
    following = F.lead("minute_start").over(Window.partitionBy("id").orderBy("minute_start"))
    until = F.least(following - _long(size_ms), F.col("minute_start") + _long(carry_ms), last)
    filled = minutes.withColumn("_until", until).select(
        "*", F.explode(F.sequence("minute_start", "_until", _long(size_ms))).alias("_minute")
    )
    return filled.select(
        "id",
        F.col("_minute").alias("minute_start"),
        F.when(F.col("_minute") == F.col("minute_start"), F.col("readings")).otherwise(0).cast("bigint").alias("readings"),
        "temperature",
    )


def merge_spans(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Spans (``key``, ``start_ms``, ``end_ms``, ``events``) of each key, joined where less
    than ``gap_ms`` lies between them."""
    before = Window.partitionBy("key").orderBy("start_ms", "end_ms")
    reach = F.max("end_ms").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.try_subtract("start_ms", reach) >= gap_ms, F.lit(True))
    return (
        spans.withColumn("_new", apart.cast("bigint"))
        .withColumn("_span", F.sum("_new").over(before))
        .groupBy("key", "_span")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"))
        .drop("_span")
    )


def sessions(events: DataFrame, gap_ms: int = 60_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each key's events in sessions that ``gap_ms`` or more of silence separates.

    Equal times of a key are counted before the shuffle.  Sessions are found in
    buckets of time; those of neighbouring buckets that touch are then joined.
    """
    counted = events.groupBy("key", "ts_ms").agg(F.count("*").alias("n"))
    inside = Window.partitionBy("key", "_bucket").orderBy("ts_ms")
    silence = F.try_subtract("ts_ms", F.lag("ts_ms").over(inside))
    parts = (
        counted.withColumn("_bucket", tumbling_start("ts_ms", bucket_ms))
        .withColumn("_new", F.coalesce(silence >= gap_ms, F.lit(True)).cast("bigint"))
        .withColumn("_part", F.sum("_new").over(inside))
        .groupBy("key", "_bucket", "_part")
        .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.sum("n").alias("events"))
    )
    return merge_spans(parts.select("key", "start_ms", "end_ms", "events"), gap_ms)
