"""Tumbling-window statistics per sensor.

Windows are ``[start, start + size)`` of ``ts_ms`` aligned to epoch 0.  The
grouping key is ``(id, window_start)`` as two plain columns, so Spark plans
a partial aggregate before the shuffle and a final one after it; a hot
sensor is combined map-side and never gathered in one task.

NaN handling: Spark ranks NaN above every number, so ``max`` already
returns NaN when a window holds one.  ``min`` would skip it, so a
``bool_or(isnan)`` flag forces NaN where a NaN must propagate.  Means are
sums of doubles over counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import format_ms, tumbling_start



def nan_value() -> Column:
    return F.lit(float("nan"))


def _windowed(readings: DataFrame, size_ms: int, ts: str = "ts_ms") -> DataFrame:
    return readings.filter(F.col("temperature").isNotNull()).withColumn(
        "window_start", tumbling_start(ts, size_ms)
    )


def _bounds(size_ms: int) -> Column:
    return (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end")


def has_nan(t: Column) -> Column:
    return F.bool_or(F.isnan(t))


def plain_mean(t: Column) -> Column:
    """Sum over count of the non-null values, summed as doubles."""
    return F.sum(t) / F.count(t)


def nan_min(t: Column) -> Column:
    return F.when(has_nan(t), nan_value()).otherwise(F.min(t))


def window_high_low(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """High and low per sensor and window, bounds as ``yyyy-MM-dd HH:mm:ss``."""
    t = F.col("temperature")
    agg = _windowed(readings, size_ms).groupBy("id", "window_start").agg(
        F.max(t).alias("high"), nan_min(t).alias("low")
    )
    return agg.select(
        "id",
        "high",
        "low",
        format_ms("window_start").alias("start_tm"),
        format_ms(F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("end_tm"),
    )


def window_min(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Lowest temperature per sensor and window; a NaN makes it NaN."""
    t = F.col("temperature")
    return (
        _windowed(readings, size_ms)
        .groupBy("id", "window_start")
        .agg(nan_min(t).alias("min_temperature"))
        .select("id", "window_start", _bounds(size_ms), "min_temperature")
    )


def window_min_record(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """The coldest reading per sensor and window, whole, ties to smallest seq.

    NaN readings are skipped.  The minimum of a ``(temperature, seq, ts_ms)``
    struct is a partial aggregate that carries the whole record.
    """
    rows = _windowed(readings, size_ms).filter(~F.isnan("temperature"))
    agg = rows.groupBy("id", "window_start").agg(
        F.min(F.struct("temperature", "seq", "ts_ms")).alias("_r")
    )
    return agg.select(
        "id",
        "window_start",
        _bounds(size_ms),
        F.col("_r.seq").alias("seq"),
        F.col("_r.ts_ms").alias("ts_ms"),
        F.col("_r.temperature").alias("temperature"),
    )


def window_avg(readings: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Mean temperature per sensor and window."""
    t = F.col("temperature")
    return (
        _windowed(readings, size_ms)
        .groupBy("id", "window_start")
        .agg(plain_mean(t).alias("avg_temperature"))
        .select("id", "window_start", _bounds(size_ms), "avg_temperature")
    )


def window_avg_labeled(
    readings: DataFrame, size_ms: int = 5000, template: str = "mean temperature of %s"
) -> DataFrame:
    """The window mean with a text label naming the sensor."""
    return window_avg(readings, size_ms).select(
        F.format_string(template, F.col("id")).alias("label"),
        "id",
        "window_start",
        "window_end",
        "avg_temperature",
    )


def window_quantiles(
    readings: DataFrame,
    size_ms: int = 60000,
    quantiles: Sequence[float] = (0.5, 0.95),
    names: Sequence[str] = ("p50", "p95"),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per sensor and window, with the exact count.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    about ``n / accuracy``), merged across partitions.
    """
    rows = _windowed(readings, size_ms).filter(~F.isnan("temperature"))
    qs = F.percentile_approx("temperature", list(quantiles), accuracy)
    agg = rows.groupBy("id", "window_start").agg(
        F.count(F.lit(1)).alias("readings"), qs.alias("_q")
    )
    return agg.select(
        "id",
        "window_start",
        _bounds(size_ms),
        "readings",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
    )


def window_high_low_counts(
    rows: DataFrame, size_ms: int = 5000, dropped: str = "_dropped"
) -> DataFrame:
    """High, low, kept count and dropped count per sensor and window.

    ``rows`` carries a boolean ``dropped`` column; only windows with a kept
    non-null temperature give a row.
    """
    t = F.col("temperature")
    kept = ~F.col(dropped) & t.isNotNull()
    kt = F.when(kept, t)
    agg = (
        rows.withColumn("window_start", tumbling_start("ts_ms", size_ms))
        .groupBy("id", "window_start")
        .agg(
            F.max(kt).alias("high"),
            F.when(F.bool_or(kept & F.isnan(t)), nan_value()).otherwise(F.min(kt)).alias("low"),
            F.count(kt).alias("readings"),
            F.count(F.when(F.col(dropped), 1)).alias("dropped"),
        )
    )
    return agg.filter(F.col("readings") > 0).select(
        "id", "window_start", _bounds(size_ms), "high", "low", "readings", "dropped"
    )


def window_published_and_final(
    rows: DataFrame, size_ms: int = 5000, dropped: str = "_dropped"
) -> DataFrame:
    """High and low per sensor and window, from on-time readings and from all.

    ``published_high`` and ``published_low`` leave out the rows whose boolean
    ``dropped`` column holds and are NULL for a window without others;
    ``late_readings`` counts the temperatures left out.
    """
    t = F.col("temperature")
    on_time = F.when(~F.col(dropped), t)
    return (
        _windowed(rows, size_ms)
        .groupBy("id", "window_start")
        .agg(
            F.max(on_time).alias("published_high"),
            nan_min(on_time).alias("published_low"),
            F.max(t).alias("high"),
            nan_min(t).alias("low"),
            F.count_if(F.col(dropped)).alias("late_readings"),
        )
        .select(
            "id", "window_start", _bounds(size_ms),
            "published_high", "published_low", "high", "low", "late_readings",
        )
    )
