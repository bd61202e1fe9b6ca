"""Reports that plant operators read, one job each.

Like :mod:`tempora.plans.jobs`, every job takes a session and the folder of feeds.
Jobs that maintain a table take its folder as ``table_dir`` and otherwise make a
new one under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import tumbling_start
from tempora.operators import alerts, events, gates, histories, readings, watermarks, windows, words
from tempora.operators.forecast import forecast_temperature
from tempora.operators.prefix import bounds_of, spread_bounds
from tempora.operators.thinning import thin
from tempora.session import cut_lineage, new_run_dir, use_utc
from tempora.sinks.merge import merge_into, read_merged
from tempora.sinks.tables import write_table
from tempora.sources.feeds import read_feed


def window_high_low_corrections(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = 5000,
    delay_ms: int = 5000,
    table_dir: str | None = None,
) -> DataFrame:
    """Windows whose published high or low was wrong or missing once late readings came in.

    The table of published windows holds what was known when each window closed; it
    is made first if it isn't there.  The corrected values are merged into it.
    """
    use_utc(spark)
    r = read_feed(spark, data_dir, "sensor_readings")
    marked = watermarks.with_watermark_before(r, delay_ms, bounds=bounds_of(r.select("seq"), "seq"))
    marked = marked.withColumn("_dropped", watermarks.late_by_window(size_ms))
    both = cut_lineage(windows.window_published_and_final(marked, size_ms))

    table, key = table_dir or new_run_dir(spark, "published_windows"), ["id", "window_start"]
    if read_merged(spark, table) is None:
        published = both.filter(F.col("published_high").isNotNull()).select(
            *key, "window_end", F.col("published_high").alias("high"), F.col("published_low").alias("low")
        )
        merge_into(published, table, key)
    same = F.col("high").eqNullSafe(F.col("published_high")) & F.col("low").eqNullSafe(F.col("published_low"))
    corrections = both.filter(~same)
    merge_into(corrections.select(*key, "window_end", "high", "low"), table, key)
    return corrections


def temperature_outliers(spark: SparkSession, data_dir: str, span_ms: int = 600_000, least: int = 10, times: float = 4.0) -> DataFrame:
    """Readings far from what the same sensor reported in the ten minutes before."""
    return histories.temperature_outliers(read_feed(spark, data_dir, "sensor_readings"), span_ms, least, times)


def sensor_minute_series(spark: SparkSession, data_dir: str, carry_ms: int = 600_000) -> DataFrame:
    """One temperature per sensor and minute; short gaps carry the last value."""
    return histories.minute_series(read_feed(spark, data_dir, "sensor_readings"), carry_ms)


def event_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Each key's events in sessions separated by a minute or more of silence."""
    parsed, _ = events.parse_keyed_events(read_feed(spark, data_dir, "event_lines"))
    return histories.sessions(parsed, gap_ms)


def sensor_hourly_report(
    spark: SparkSession, data_dir: str, size_ms: int = 3_600_000, threshold: float = 20.0, table_dir: str | None = None
) -> DataFrame:
    """Per sensor and hour: temperatures, smoke alerts and how long the gate was open.

    Repeated payloads count once; faulty temperatures don't count.  The report is
    written to the table at ``table_dir``, which it replaces.
    """
    r = read_feed(spark, data_dir, "sensor_readings").filter(histories.sound_temperature())
    times = spread_bounds(r.select("ts_ms"), "ts_ms")
    once = r.select("id", "ts_ms", "temperature").distinct().withColumn("seq", F.lit(0).cast("bigint"))
    seen = alerts.with_smoke_level(once, read_feed(spark, data_dir, "smoke_levels"), bounds=times)
    t, size = F.col("temperature"), F.lit(size_ms).cast("bigint")
    hours = seen.groupBy("id", tumbling_start("ts_ms", size_ms).alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.min(t).alias("low"),
        F.max(t).alias("high"),
        windows.plain_mean(t).alias("avg_temperature"),
        F.count_if(alerts.raises_smoke_alert(threshold)).alias("smoke_alerts"),
    )

    # Merged open intervals, cut to the hours that have readings and then at each hour.
    first, last = (F.lit(x).cast("bigint") for x in (times.lo, times.hi))
    open_ = (
        gates.open_intervals(read_feed(spark, data_dir, "switch_commands"))
        .select(
            "id",
            F.greatest("open_ms", tumbling_start(first, size_ms)).alias("from_ms"),
            F.least("close_ms", tumbling_start(last, size_ms) + size).alias("to_ms"),
        )
        .filter("from_ms < to_ms")
    )
    touched = F.sequence(tumbling_start("from_ms", size_ms), tumbling_start(F.col("to_ms") - 1, size_ms), size)
    inside = F.least(F.col("to_ms"), F.col("hour_start") + size) - F.greatest("from_ms", "hour_start")
    open_hours = (
        open_.select("*", F.explode(touched).alias("hour_start"))
        .groupBy("id", "hour_start")
        .agg(F.sum(inside).alias("gate_open_ms"))
    )
    report = hours.join(open_hours, ["id", "hour_start"], "left").select(
        "id", "hour_start", (F.col("hour_start") + size).alias("hour_end"),
        "readings", "low", "high", "avg_temperature", "smoke_alerts",
        F.coalesce("gate_open_ms", F.lit(0)).cast("bigint").alias("gate_open_ms"),
    )
    table = table_dir or new_run_dir(spark, "sensor_hourly_report")
    write_table(report, table)
    return spark.read.parquet(table)


def trending_words(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The words that rose most clearly in each hour against the hour before."""
    return words.trending_words(read_feed(spark, data_dir, "word_lines"), top)


def sensor_id_repair(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every reading with the name of its sensor, whatever the spelling it was sent under.

    Misspelt ids, each with its sensor and number of readings, are written to the
    table at ``table_dir``.  It is small, so readings are not shuffled for it.
    """
    r = read_feed(spark, data_dir, "sensor_readings")
    table = table_dir or new_run_dir(spark, "misspelt_ids")
    write_table(readings.misspelt_ids(r), table)
    wrong = spark.read.parquet(table).select(F.col("misspelt").alias("id"), "sensor")
    return r.join(wrong, "id", "left").select(
        "seq", F.coalesce("sensor", "id").alias("sensor"), F.col("id").alias("sent_id"), "ts_ms", "temperature"
    )


def temperature_forecast(spark: SparkSession, data_dir: str, ahead_ms: int = 600_000) -> DataFrame:
    """Temperatures of the last hour, each forecast ten minutes before."""
    return forecast_temperature(read_feed(spark, data_dir, "sensor_readings"), ahead_ms)


def sensor_readings_archive(spark: SparkSession, data_dir: str, step: float = 0.25, table_dir: str | None = None) -> DataFrame:
    """Readings that moved more than a quarter degree from the sensor's last kept one.

    They are written to the archive table at ``table_dir``, which they replace.
    """
    table = table_dir or new_run_dir(spark, "readings_archive")
    write_table(thin(read_feed(spark, data_dir, "sensor_readings"), step), table)
    return spark.read.parquet(table)
