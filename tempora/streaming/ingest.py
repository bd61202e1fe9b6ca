"""Ingest streams: raw feeds into tables, each row exactly once.

Deliveries of the keyed-event feed come again after a reader restart, in the same
micro-batch or days later.  Which offsets were seen is kept as bitmaps of 32,768
neighbouring offsets, one bit a delivery instead of a row of state; full bitmaps all look
alike and nearly vanish when they are compressed.  A micro-batch reads and writes
only the bitmaps that its offsets fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.schemas import EVENT_LINES, SMOKE_LEVELS
from tempora.sinks import write_batch
from tempora.streaming.jobs import StreamRun, _foreach, _new_run, open_stream, run_available, source_of, table_or_empty
from tempora.streaming.state import is_full, latest_values

OFFSETS = 1 << 15


def _block() -> Column:
    return F.shiftright("seq", 15).alias("block")


def _place() -> Column:
    return F.pmod("seq", F.lit(OFFSETS))


def _is_set(bitmap: str, place: Column) -> Column:
    """Whether the bit at ``place`` is set; false for a NULL bitmap."""
    byte = F.substring(bitmap, (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, place.bitwiseAND(F.lit(7)).cast("int")) == 1, F.lit(False))


def unseen_deliveries(batch: DataFrame, run: StreamRun, batch_id: int) -> DataFrame:
    """The deliveries of a micro-batch, each once, that no earlier one had.

    Notes the offsets of the micro-batch in the ``seen`` table.
    """
    lines = batch.dropDuplicates(["seq"]).withColumn("block", _block())
    seen = latest_values(batch.sparkSession, run.table("seen"), ["block"], "bitmap", batch_id)
    found = batch.groupBy(_block()).agg(F.bitmap_construct_agg(_place()).alias("bitmap"))
    if seen is not None:
        here = batch.select(_block()).distinct()
        touched = seen.join(here, "block", "left_semi")
        lines = lines.join(touched, "block", "left").filter(~_is_set("bitmap", _place()))
        found = found.unionByName(touched).groupBy("block").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        if is_full(batch_id):
            found = found.unionByName(seen.join(here, "block", "left_anti"))
    write_batch(found, run.table("seen"), batch_id)
    return lines.select(batch.columns)


def event_lines_ingest_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Every delivery of the keyed-event feed once, however often it is replayed."""
    run = _new_run(spark, "event_lines_ingest", run_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(unseen_deliveries(batch, run, batch_id), run.table("lines"), batch_id)
        finally:
            batch.unpersist()

    run_available(_foreach(run, handle, open_stream(spark, source_of(spark, data_dir, "event_lines"), "event_lines", max_files)))
    return table_or_empty(spark, run.table("lines"), EVENT_LINES).select(EVENT_LINES.fieldNames())


def smoke_levels_ingest_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Smoke reports with a valid level; the others go to the ``quarantine`` table."""
    run = _new_run(spark, "smoke_levels_ingest", run_dir)
    valid = F.coalesce(F.col("level").isin("high", "low"), F.lit(False))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(valid), run.table("levels"), batch_id)
        write_batch(batch.filter(~valid), run.table("quarantine"), batch_id)

    source = source_of(spark, data_dir, "smoke_levels")
    run_available(_foreach(run, handle, open_stream(spark, source, "smoke_levels", max_files)))
    return table_or_empty(spark, run.table("levels"), SMOKE_LEVELS).select(SMOKE_LEVELS.fieldNames())
