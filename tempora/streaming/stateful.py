"""Streaming jobs with watermarks, timers and levels in force.

The watermark an event sees, the timers it sets and the smoke level in force at a
reading depend on rows of earlier micro-batches.  Each job therefore carries what it
needs from one micro-batch to the next in small tables (:mod:`tempora.streaming.state`)
and otherwise runs the batch form on each micro-batch.  Results don't depend on
how the input is cut into micro-batches, and no key's rows are gathered in a task.

Replayed deliveries are recognised by bitmaps of their offsets, one bit each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.time import tumbling_start
from tempora.operators.alerts import smoke_alerts
from tempora.operators.events import split_key_value, split_keyed_events
from tempora.operators.histories import merge_spans, sessions
from tempora.operators.hooks import tag_union
from tempora.operators.watermarks import (
    count_per_window,
    late_by_window,
    processing_time_timers,
    with_watermark_before,
)
from tempora.schemas import SENSOR_READINGS
from tempora.sinks import write_batch
from tempora.streaming.ingest import unseen_deliveries
from tempora.streaming.jobs import (
    StreamRun,
    _foreach,
    _new_run,
    open_stream,
    run_available,
    source_of,
    table_or_empty,
)
from tempora.streaming.state import Aligned, is_full, last_batch, latest_values, read_batches, running_largest


def _each_batch(
    spark: SparkSession,
    source: str,
    name: str,
    run: StreamRun,
    max_files: int | None,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Run every micro-batch of feed ``name`` through ``write``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    run_available(_foreach(run, handle, open_stream(spark, source, name, max_files)))


def _with_watermark(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    delay_ms: int,
    max_files: int | None,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Run the keyed events of ``source`` through ``write``, each with the watermark it saw (``wm_before``)."""

    def mark(batch: DataFrame, batch_id: int) -> None:
        parsed, _ = split_keyed_events(unseen_deliveries(batch, run, batch_id))
        parsed = parsed.select("seq", "key", "ts_ms").persist()
        try:
            before, _ = running_largest(run, parsed, {"ts_ms": F.col("ts_ms")}, batch_id)
            marked = with_watermark_before(parsed, delay_ms)
            if before["ts_ms"] is not None:
                least = F.lit(before["ts_ms"]).cast("bigint") - F.lit(delay_ms + 1).cast("bigint")
                marked = marked.withColumn("wm_before", F.greatest("wm_before", least))
            write(marked, batch_id)
        finally:
            parsed.unpersist()

    _each_batch(spark, source, "event_lines", run, max_files, mark)


# --- event-time window counts -------------------------------------------------

WINDOW_COUNT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("count", T.LongType()),
    ]
)


def window_counts_stream_run(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    size_ms: int = 5000,
    delay_ms: int = 5000,
    max_files: int | None = None,
) -> None:
    """Events per key and window, without those whose window had closed.

    Each micro-batch adds its own counts; a window's count is their sum.
    """

    def write(marked: DataFrame, batch_id: int) -> None:
        on_time = marked.filter(~late_by_window(size_ms))
        write_batch(count_per_window(on_time, size_ms), run.table("window_counts"), batch_id)

    _with_watermark(spark, source, run, delay_ms, max_files, write)


def window_count_event_time_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Counts per key and 5 s window with a 5 s watermark, from the stream."""
    run = _new_run(spark, "window_counts", run_dir)
    window_counts_stream_run(spark, source_of(spark, data_dir, "event_lines"), run, max_files=max_files)
    counts = table_or_empty(spark, run.table("window_counts"), WINDOW_COUNT)
    return counts.groupBy("key", "window_start", "window_end").agg(F.sum("count").alias("count"))


# --- late-row diversion and watermark reports --------------------------------

TAGGED_EVENT = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("wm_before", T.LongType()),
    ]
)


def late_side_output_stream_run(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    size_ms: int = 10000,
    delay_ms: int = 0,
    max_files: int | None = None,
) -> None:
    """Late events to the ``late_events`` table, on-time events to ``on_time``."""

    def write(marked: DataFrame, batch_id: int) -> None:
        late = late_by_window(size_ms)
        write_batch(marked.filter(late), run.table("late_events"), batch_id)
        write_batch(marked.filter(~late), run.table("on_time"), batch_id)

    _with_watermark(spark, source, run, delay_ms, max_files, write)


def late_side_output_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, size_ms: int = 10000,
    max_files: int | None = None,
) -> DataFrame:
    """On-time events counted per key and window; late ones sit in a side table."""
    run = _new_run(spark, "late_side_output", run_dir)
    late_side_output_stream_run(spark, source_of(spark, data_dir, "event_lines"), run, size_ms, max_files=max_files)
    on_time = table_or_empty(spark, run.table("on_time"), TAGGED_EVENT)
    return (
        on_time.groupBy("key", tumbling_start("ts_ms", size_ms).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "key",
            "window_start",
            (F.col("window_start") + F.lit(size_ms).cast("bigint")).alias("window_end"),
            "count",
        )
    )


def watermark_trace_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, delay_ms: int = 0,
    max_files: int | None = None,
) -> DataFrame:
    """Each event with the watermark it saw on arrival."""
    run = _new_run(spark, "watermark_trace", run_dir)
    source = source_of(spark, data_dir, "event_lines")
    _with_watermark(spark, source, run, delay_ms, max_files, lambda marked, i: write_batch(marked, run.table("trace"), i))
    return table_or_empty(spark, run.table("trace"), TAGGED_EVENT).select("seq", "key", "ts_ms", "wm_before")


# --- timers --------------------------------------------------------------------

TIMER_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("fire_ms", T.LongType())]
)


def _timers(
    batch: DataFrame, run: StreamRun, batch_id: int, clock: str, offset_ms: int, delay_ms: int
) -> None:
    """Fire the timers that the clock has reached; the others wait in the ``pending`` table."""
    _, now = running_largest(run, batch, {"clock": F.col(clock)}, batch_id)
    timers = processing_time_timers(batch, offset_ms, clock=clock).filter("fire_ms IS NOT NULL")
    if batch_id > 0:
        held = read_batches(batch.sparkSession, run.table("pending"), batch_id - 1, batch_id - 1)
        timers = timers.union(held.select("key", "fire_ms")).distinct()
    due = F.lit(False) if now["clock"] is None else F.col("fire_ms") <= F.lit(now["clock"] - delay_ms).cast("bigint")
    write_batch(timers.filter(~due), run.table("pending"), batch_id)
    write_batch(timers.filter(due), run.table("fired"), batch_id)


def timer_event_time_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    offset_ms: int = 10000,
    delay_ms: int = 5000,
    max_files: int | None = None,
) -> DataFrame:
    """Per key, a timer ``offset_ms`` after each event, fired by the watermark.

    An event behind the watermark has its timer too; if that is due, it fires at
    once.  Timers that the watermark hasn't reached yet stay pending.
    """
    run = _new_run(spark, "timer_event_time", run_dir)

    def fire(batch: DataFrame, batch_id: int) -> None:
        parsed, _ = split_keyed_events(batch)
        _timers(parsed, run, batch_id, "ts_ms", offset_ms, delay_ms + 1)

    _each_batch(spark, source_of(spark, data_dir, "event_lines"), "event_lines", run, max_files, fire)
    return table_or_empty(spark, run.table("fired"), TIMER_SCHEMA).select("key", "fire_ms").distinct()


def timer_processing_time_stream(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, offset_ms: int = 10000,
    max_files: int | None = None,
) -> DataFrame:
    """An alarm per key ``offset_ms`` after each line arrives.

    The clock is the largest arrival time so far, so a replay of the same lines
    raises the same alarms.  Malformed lines go to the ``quarantine`` table.
    """
    run = _new_run(spark, "timer_processing_time", run_dir)

    def fire(batch: DataFrame, batch_id: int) -> None:
        parsed, bad = split_key_value(batch)
        write_batch(bad, run.table("quarantine"), batch_id)
        _timers(parsed, run, batch_id, "arrival_ms", offset_ms, 0)

    _each_batch(spark, source_of(spark, data_dir, "event_lines"), "event_lines", run, max_files, fire)
    return table_or_empty(spark, run.table("fired"), TIMER_SCHEMA).select("key", "fire_ms").distinct()


# --- smoke alerts ----------------------------------------------------------------


def smoke_alert_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    threshold: float = 20.0,
    lateness_ms: int = 3 * 3600 * 1000,
    max_files: int | None = None,
) -> DataFrame:
    """Smoke alerts from the reading stream and the stream of smoke levels.

    Both streams are lined up by time first, so a report that arrives late still
    counts for its readings and never replaces a newer one.  The last level is
    carried to the next micro-batch.  Rows that still wait for the other stream
    are judged by what is known when the result is asked for.
    """
    run = _new_run(spark, "smoke_alert", run_dir)
    aligned = Aligned(run, lateness_ms)
    reports_so_far = run.table("level")

    def split(rows: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Readings, and level reports with the last one of earlier micro-batches."""
        levels = rows.filter("_input = 2 AND level IS NOT NULL").select("seq", "ts_ms", "level")
        if batch_id > 0:
            last = read_batches(spark, reports_so_far, batch_id - 1, batch_id - 1)
            levels = levels.unionByName(last.select("seq", "ts_ms", "level"))
        return rows.filter("_input = 1").select(SENSOR_READINGS.fieldNames()), levels

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ready = aligned.release(batch, batch_id).persist()
        try:
            readings, levels = split(ready, batch_id)
            write_batch(levels.orderBy(F.desc("ts_ms"), F.desc("seq")).limit(1), reports_so_far, batch_id)
            write_batch(smoke_alerts(readings, levels, threshold), run.table("alerts"), batch_id)
        finally:
            ready.unpersist()
            batch.unpersist()

    readings, levels = (
        open_stream(spark, source_of(spark, data_dir, name), name, max_files)
        for name in ("sensor_readings", "smoke_levels")
    )
    both = tag_union(readings, levels, 1, 0)
    run_available(_foreach(run, handle, both))
    last = last_batch(spark, reports_so_far)
    rest = smoke_alerts(*split(aligned.waiting(both), 0 if last is None else last + 1), threshold)
    return table_or_empty(spark, run.table("alerts"), SENSOR_READINGS).select(rest.columns).union(rest)


# --- silent sensors ----------------------------------------------------------------


def sensor_silences_stream(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    silence_ms: int = 600_000,
    max_files: int | None = None,
) -> DataFrame:
    """Silences of each sensor with the time it came back; NULL while it is still silent.

    Kept are the spans in which a sensor reported without a silence.  A late reading
    joins or adds spans and so corrects silences that were reported before.
    """
    run = _new_run(spark, "sensor_silences", run_dir)
    table, fields = run.table("spans"), ["start_ms", "end_ms", "events"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        running_largest(run, batch, {"ts_ms": F.col("ts_ms")}, batch_id)
        spans = sessions(batch.select(F.col("id").alias("key"), "ts_ms"), silence_ms).select("key", *fields)
        known, idle = latest_values(spark, table, ["key"], "spans", batch_id), None
        if known is not None:
            here = batch.select(F.col("id").alias("key")).distinct()
            spans = spans.union(known.join(here, "key", "left_semi").select("key", F.inline("spans")))
            idle = known.join(here, "key", "left_anti")
        changed = merge_spans(spans, silence_ms).groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias("spans")
        )
        write_batch(changed.unionByName(idle) if idle is not None and is_full(batch_id) else changed, table, batch_id)

    _each_batch(spark, source_of(spark, data_dir, "sensor_readings"), "sensor_readings", run, max_files, handle)
    last = last_batch(spark, run.table("clock"))
    if last is None:
        return spark.createDataFrame([], "id string, last_ms bigint, back_ms bigint")
    now = read_batches(spark, run.table("clock"), last, last).first()["ts_ms"]
    spans = latest_values(spark, table, ["key"], "spans", last + 1)
    following = F.get("spans", F.col("place") + 1)["start_ms"]
    return (
        spans.select("key", "spans", F.posexplode("spans").alias("place", "span"))
        .select(F.col("key").alias("id"), F.col("span.end_ms").alias("last_ms"), following.alias("back_ms"))
        .filter(F.col("back_ms").isNotNull() | (F.col("last_ms") <= F.lit(now - silence_ms)))
    )
