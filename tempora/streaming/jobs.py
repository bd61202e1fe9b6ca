"""Structured Streaming forms of the jobs.

Every stream reads a feed folder (or table file) with its declared schema,
keeps its state in a checkpoint folder and writes each micro-batch with
:func:`tempora.sinks.write_batch`, so a stop and a restart from the same
checkpoint neither loses nor repeats output.

Each ``*_stream`` function starts the query, runs it over everything
available (``trigger(availableNow=True)``), waits for it with a timeout and
returns the resulting table as a batch DataFrame.  ``StreamRun`` exposes
the folders so a caller can restart the same query on more input.

Differences from the batch forms, inherent to micro-batches:

* Spark advances the watermark between micro-batches, not after every row,
  and its watermark is ``max time - delay`` starting at 0; which rows count
  as late therefore depends on batch boundaries.
* Aggregates without a watermark keep every group in state; give a
  ``lateness`` bound where the stream should forget old windows.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.text import java_split
from tempora.functions.time import format_ms, now_ms, tumbling_start
from tempora.operators import readings as readings_ops
from tempora.operators import words as words_ops
from tempora.operators.prefix import bounds_of
from tempora.session import new_run_dir, use_utc
from tempora.sinks import read_latest, read_table, table_exists, write_batch
from tempora.sources.feeds import read_feed_stream


@dataclass
class StreamRun:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def table(self, name: str) -> str:
        return os.path.join(self.root, name)


def source_of(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the stream of feed ``name`` is read from.

    A folder named ``name`` receiving Parquet parts when present, otherwise
    the feed's table.
    """
    folder = os.path.join(data_dir, name)
    if table_exists(spark, folder):
        return folder
    return os.path.join(data_dir, f"{name}.parquet")


def open_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A streaming frame over a folder of Parquet parts, or over one table file."""
    if source.endswith(".parquet"):
        reader = spark.readStream.schema(_schema(name)).format("parquet")
        reader = reader.option("basePath", os.path.dirname(source))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        return reader.load(source + "*").select(*_schema(name).fieldNames())
    return read_feed_stream(spark, source, name, max_files)


def _schema(name: str) -> T.StructType:
    from tempora.schemas import FEEDS

    return FEEDS[name]


def run_available(writer, timeout_s: float | None = None) -> None:
    """Run a stream over all available input, then stop it.

    Waits as long as the input takes unless ``timeout_s`` is given.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream did not finish within {timeout_s} s")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def _foreach(run: StreamRun, handle: Callable[[DataFrame, int], None], df: DataFrame, mode: str = "append"):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", run.checkpoint)
        .foreachBatch(lambda batch, batch_id: handle(batch, batch_id))
    )


def _new_run(spark: SparkSession, name: str, run_dir: str | None) -> StreamRun:
    use_utc(spark)
    return StreamRun(run_dir or new_run_dir(spark, name))


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- ingest -----------------------------------------------------------------


def ingest_sensor_readings_stream(
    spark: SparkSession, source: str, run: StreamRun, max_files: int | None = None
) -> None:
    """Validate each micro-batch: valid readings and quarantined rows, once each."""
    stream = open_stream(spark, source, "sensor_readings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, bad = readings_ops.split_valid(batch, ("seq", "id", "ts_ms", "temperature"))
        write_batch(valid, run.table("readings"), batch_id)
        write_batch(bad, run.table("quarantine"), batch_id)

    run_available(_foreach(run, handle, stream))


def sensor_readings_ingest_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The readings table built by the streaming ingest."""
    run = _new_run(spark, "sensor_ingest", run_dir)
    ingest_sensor_readings_stream(spark, source_of(spark, data_dir, "sensor_readings"), run, max_files=max_files)
    return read_table(spark, run.table("readings")).drop("batch_id")


# --- words ------------------------------------------------------------------


def _tokens(lines: DataFrame) -> DataFrame:
    return lines.select("seq", F.posexplode(java_split("line")).alias("pos", "word"))


def word_totals_stream(spark: SparkSession, source: str, run: StreamRun, max_files: int | None = None) -> None:
    """Running totals per word; each batch's changed totals are upserted."""
    totals = _tokens(open_stream(spark, source, "word_lines", max_files)).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.table("word_count"), batch_id)

    run_available(_foreach(run, handle, totals, mode="update"))


def word_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Word totals after the whole stream, from the upserted table."""
    run = _new_run(spark, "word_count", run_dir)
    word_totals_stream(spark, source_of(spark, data_dir, "word_lines"), run, max_files=max_files)
    return read_latest(spark, run.table("word_count"), ["word"])


TOTALS_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("total", T.LongType())]
)


def running_word_count_stream_run(
    spark: SparkSession, source: str, run: StreamRun, max_files: int | None = None
) -> None:
    """Per token, its word's running count, carried across micro-batches.

    Each micro-batch numbers its tokens with the batch form of the running
    count (an ordered prefix per word, spread over buckets so a common word
    is not one task) and adds the word's total after the previous batch.
    Totals are kept as one snapshot folder per batch beside the checkpoint:
    batch ``n`` reads snapshot ``n - 1`` and writes snapshot ``n`` and its
    output, so replaying a batch rewrites the same folders.  Batches follow
    arrival.
    """
    lines = open_stream(spark, source, "word_lines", max_files)
    totals_path = run.table("word_totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            number_tokens(batch, batch_id)
        finally:
            batch.unpersist()

    def number_tokens(batch: DataFrame, batch_id: int) -> None:
        batch_spark = batch.sparkSession
        if batch_id > 0:
            before = (
                batch_spark.read.parquet(totals_path)
                .filter(F.col("batch_id") == batch_id - 1)
                .select("word", "total")
            )
        else:
            before = _empty(batch_spark, TOTALS_SCHEMA)
        tokens = _tokens(batch)
        counted = words_ops.running_word_count_tokens(tokens, bounds=bounds_of(batch, "seq"))
        out = counted.join(before, "word", "left").select(
            "seq",
            "pos",
            "word",
            (F.col("count") + F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("count"),
        )
        write_batch(out, run.table("running_word_count"), batch_id)
        added = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("_n"))
        after = before.join(added, "word", "full_outer").select(
            "word", (F.coalesce("total", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("total")
        )
        write_batch(after, totals_path, batch_id)

    run_available(_foreach(run, handle, lines))


def running_word_count_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every token with its running count, as produced by the stream."""
    run = _new_run(spark, "running_word_count", run_dir)
    running_word_count_stream_run(spark, source_of(spark, data_dir, "word_lines"), run, max_files=max_files)
    return read_table(spark, run.table("running_word_count")).drop("batch_id")


# --- window statistics -------------------------------------------------------


def window_high_low_stream_run(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    size_ms: int = 5000,
    max_files: int | None = None,
    clock: str = "event",
) -> None:
    """High, low and a NaN flag per sensor and window, upserted as windows change.

    ``clock="event"`` windows the readings' own time; ``clock="processing"``
    windows the wall-clock time at which each micro-batch processes them.
    """
    t = F.col("temperature")
    if clock not in ("event", "processing"):
        raise ValueError("clock is 'event' or 'processing'")
    stamp = F.col("ts_ms") if clock == "event" else now_ms()
    stats = (
        open_stream(spark, source, "sensor_readings", max_files)
        .filter(t.isNotNull())
        .groupBy("id", tumbling_start(stamp, size_ms).alias("window_start"))
        .agg(F.max(t).alias("high"), F.min(t).alias("low"), F.bool_or(F.isnan(t)).alias("has_nan"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, run.table("window_stats"), batch_id)

    run_available(_foreach(run, handle, stats, mode="update"))


def window_high_low_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, size_ms: int = 5000,
    max_files: int | None = None,
) -> DataFrame:
    """The window high/low table after the whole stream."""
    run = _new_run(spark, "window_high_low", run_dir)
    window_high_low_stream_run(spark, source_of(spark, data_dir, "sensor_readings"), run, size_ms, max_files=max_files)
    latest = read_latest(spark, run.table("window_stats"), ["id", "window_start"])
    return latest.select(
        "id",
        "high",
        F.when(F.col("has_nan"), F.lit(float("nan"))).otherwise(F.col("low")).alias("low"),
        format_ms("window_start").alias("start_tm"),
        format_ms(F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("end_tm"),
    )


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path) if table_exists(spark, path) else _empty(spark, schema)
