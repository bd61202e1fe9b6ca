"""Jobs that persist their results.

Each takes the data folder and an output folder of its own; tables are
Parquet folders inside it.  Loads are idempotent: running one again, or
after a failure part-way, leaves each row in its table exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tempora.operators import readings
from tempora.plans import jobs
from tempora.sinks import write_table, write_tagged
from tempora.sources.feeds import read_feed


def write_window_high_low(spark: SparkSession, data_dir: str, out_dir: str, size_ms: int = 5000) -> str:
    """Window statistics to a table partitioned by sensor."""
    path = os.path.join(out_dir, "window_high_low")
    write_table(jobs.window_high_low(spark, data_dir, size_ms), path)
    return path


def write_word_count(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Word totals to a table keyed by word."""
    path = os.path.join(out_dir, "word_count")
    write_table(jobs.word_count(spark, data_dir), path)
    return path


def write_sensor_dedup(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """First arrivals of each payload to a table."""
    path = os.path.join(out_dir, "readings_dedup")
    write_table(jobs.sensor_dedup(spark, data_dir), path)
    return path


def write_smoke_alerts(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Smoke alerts to a table."""
    path = os.path.join(out_dir, "smoke_alerts")
    write_table(jobs.smoke_alert(spark, data_dir), path)
    return path


def write_routed_readings(spark: SparkSession, data_dir: str, out_dir: str, threshold: float = 80.0) -> str:
    """Readings below the threshold to the ``side`` output; ``main`` stays empty."""
    path = os.path.join(out_dir, "routed")
    tagged = readings.route_by_threshold(read_feed(spark, data_dir, "sensor_readings"), threshold)
    write_tagged(tagged.filter(F.col("tag") == "side"), path)
    return path


def write_late_split(spark: SparkSession, data_dir: str, out_dir: str, delay_ms: int = 0) -> dict[str, str]:
    """Keyed events split by lateness into ``late`` and ``on_time`` outputs."""
    rows = jobs.late_row_split(spark, data_dir, delay_ms)
    path = os.path.join(out_dir, "late_split")
    write_tagged(rows.withColumn("tag", F.when(F.col("late"), "late").otherwise("on_time")), path)
    return {"late": os.path.join(path, "tag=late"), "on_time": os.path.join(path, "tag=on_time")}


def write_late_window_counts(
    spark: SparkSession, data_dir: str, out_dir: str, size_ms: int = 10000, delay_ms: int = 0
) -> dict[str, str]:
    """Per-window counts of on-time events and the diverted late events, as two tables."""
    paths = {"counts": os.path.join(out_dir, "window_counts"), "late": os.path.join(out_dir, "late_events")}
    write_table(jobs.late_window_counts(spark, data_dir, size_ms, delay_ms), paths["counts"])
    write_table(jobs.late_side_output(spark, data_dir, size_ms, delay_ms), paths["late"])
    return paths
