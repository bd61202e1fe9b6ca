"""Feed readers.

Each feed is a Parquet table named after the feed inside a data folder.
Readers apply the declared schema from :mod:`tempora.schemas`, so Spark
reads only the declared columns and never samples files to guess types.
Filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.schemas import FEEDS


def feed_path(data_dir: str, name: str) -> str:
    """Location of feed ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _schema(name: str) -> T.StructType:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known: {sorted(FEEDS)}") from None


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one feed with its declared schema."""
    schema = _schema(name)
    df = spark.read.schema(schema).parquet(feed_path(data_dir, name))
    return df.select(*[f.name for f in schema.fields])


def read_feed_stream(
    spark: SparkSession,
    source: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a folder (or file) of Parquet parts of one feed.

    ``source`` may be the feed's table path or a folder that receives new
    Parquet parts over time; the declared schema is always applied.
    """
    schema = _schema(name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(*[f.name for f in schema.fields])


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType
) -> DataFrame:
    """A small table from literal values, with a declared schema.

    Meant for control tables a user types in (commands, thresholds).  The
    rows are literals inside the plan (no Python-side data source), so keep
    them few.
    """
    rows = [tuple(r) for r in rows]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def read_text_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Newline-delimited text files, one row per line.

    Returns ``line``, the ``file`` it came from and ``arrival_ms``, the
    file's modification time, which stands in for when the lines arrived.
    Text files carry no arrival offset; give the rows a ``seq`` from the
    producer before order-dependent jobs, never from row numbering.
    """
    reader = spark.readStream if streaming else spark.read
    lines = reader.format("text").load(path)
    return lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.unix_millis(F.col("_metadata.file_modification_time")).alias("arrival_ms"),
    )


def levels_from_signal(
    df: DataFrame,
    signal: str,
    threshold: float,
    high: str = "high",
    low: str = "low",
    out: str = "level",
) -> DataFrame:
    """A high/low control feed from a stored numeric signal.

    ``level`` is ``high`` above ``threshold`` and ``low`` otherwise; a
    missing or NaN signal gives no level.
    """
    value = F.col(signal)
    level = F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string")).when(
        value > threshold, high
    ).otherwise(low)
    return df.withColumn(out, level)
