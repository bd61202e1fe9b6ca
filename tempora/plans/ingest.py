"""Loads of raw feeds into tables, with a quarantine beside each.

Every job takes a session, the folder of feeds and the folder its tables go to,
``table_dir``; without one it makes a new folder under ``spark.checkpoint.dir``.  It returns
the loaded table.  Rows that fail the check lie in ``quarantine`` beside it.
Loads are idempotent: running one again, or after a failure part-way, leaves
each row in its table exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.operators import events, readings, watermarks
from tempora.session import new_run_dir
from tempora.sinks import append_new
from tempora.sources.feeds import read_feed


def _load(good: DataFrame, bad: DataFrame | None, table_dir: str | None, name: str) -> DataFrame:
    """Append both sides to their tables; returns the table of good rows."""
    spark = good.sparkSession
    folder = table_dir or new_run_dir(spark, name)
    append_new(good, os.path.join(folder, name))
    if bad is not None:
        append_new(bad, os.path.join(folder, "quarantine"))
    return spark.read.schema(good.schema).parquet(os.path.join(folder, name))


def sensor_readings_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Readings with every field present, in the table ``readings``."""
    valid, bad = readings.split_valid(
        read_feed(spark, data_dir, "sensor_readings"), ("seq", "id", "ts_ms", "temperature")
    )
    return _load(valid, bad, table_dir, "readings")


def smoke_levels_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Smoke reports whose level is exactly ``high`` or ``low``, in the table ``levels``."""
    raw = read_feed(spark, data_dir, "smoke_levels")
    ok = F.coalesce(F.col("level").isin("high", "low"), F.lit(False))
    return _load(raw.filter(ok), raw.filter(~ok), table_dir, "levels")


def event_lines_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each delivery of the keyed-event feed once, unchanged, in the table ``lines``."""
    lines = events.distinct_deliveries(read_feed(spark, data_dir, "event_lines"))
    return _load(lines, None, table_dir, "lines")


def parse_key_value(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Deliveries parsed into ``key`` and ``value`` text, in the table ``pairs``."""
    lines = events.distinct_deliveries(read_feed(spark, data_dir, "event_lines"))
    parsed, bad = events.split_key_value(lines)
    return _load(parsed.select("seq", "key", "value"), bad, table_dir, "pairs")


def timer_processing_time(
    spark: SparkSession, data_dir: str, offset_ms: int = 10000, table_dir: str | None = None
) -> DataFrame:
    """Per key, an alarm ``offset_ms`` after each arrival, in the table ``alarms``."""
    # Alarms are a distinct set and a replayed copy repeats its arrival time,
    # so only the quarantined lines need a de-duplication.
    parsed, bad = events.split_key_value(read_feed(spark, data_dir, "event_lines"))
    alarms = watermarks.processing_time_timers(parsed, offset_ms)
    folder = table_dir or new_run_dir(spark, "alarms")
    append_new(events.distinct_deliveries(bad), os.path.join(folder, "quarantine"))
    append_new(alarms, os.path.join(folder, "alarms"), ["key", "fire_ms"])
    return spark.read.schema(alarms.schema).parquet(os.path.join(folder, "alarms"))
