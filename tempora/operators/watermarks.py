"""Watermarks, lateness and event-time timers over an arrival-ordered log.

The watermark model: after each row the watermark is the largest event time
seen so far minus a fixed delay minus one millisecond.  A row sees
``wm_before``, the watermark left by the rows that arrived before it (NULL
for the first row).  It is global, not per key.

A row can be late in two senses:

* by row: its time is strictly below ``wm_before``;
* by window: its tumbling window had already closed, i.e.
  ``window_end - 1 <= wm_before``.  Such rows are dropped from window
  counts (or diverted); a row behind the watermark whose window is still
  open still counts.

All prefixes run through :func:`tempora.operators.prefix.ordered_prefix`,
so none of them needs a single-task global window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import tumbling_end, tumbling_start
from tempora.operators.prefix import Bounds, Prefix, ordered_prefix


def with_watermark_before(
    events: DataFrame,
    delay_ms: int = 0,
    ts: str = "ts_ms",
    order: str = "seq",
    out: str = "wm_before",
    bounds: Bounds | None = None,
    **bucketing,
) -> DataFrame:
    """Adds ``out``: the watermark in force when each row arrives.

    ``ts`` may name any integral column or be computed beforehand by a
    user-supplied timestamp expression; ``delay_ms`` bounds the disorder the
    watermark tolerates.
    """
    seen = ordered_prefix(
        events,
        [Prefix("_max_before", "max", F.col(ts))],
        order=[order],
        inclusive=False,
        bounds=bounds,
        **bucketing,
    )
    return seen.withColumn(
        out, F.col("_max_before") - F.lit(delay_ms + 1).cast("bigint")
    ).drop("_max_before")


def with_union_watermark(
    events: DataFrame,
    feeds: Sequence[str] = ("A", "B"),
    feed: str = "source",
    ts: str = "ts_ms",
    order: str = "seq",
    out: str = "wm_before",
    delay_ms: int = 0,
    bounds: Bounds | None = None,
    **bucketing,
) -> DataFrame:
    """Watermark after a union: the least of the per-feed watermarks.

    A feed that has sent nothing yet holds the watermark at NULL, and a
    silent feed holds it back.
    """
    specs = [
        Prefix(f"_mark_{i}", "max", F.when(F.col(feed) == name, F.col(ts)))
        for i, name in enumerate(feeds)
    ]
    seen = ordered_prefix(events, specs, order=[order], inclusive=False, bounds=bounds, **bucketing)
    marks = [F.col(s.out) for s in specs]
    all_seen = F.lit(True)
    for m in marks:
        all_seen = all_seen & m.isNotNull()
    least = marks[0] if len(marks) == 1 else F.least(*marks)
    return seen.withColumn(
        out, F.when(all_seen, least - F.lit(delay_ms + 1).cast("bigint"))
    ).drop(*[s.out for s in specs])


def late_by_row(wm_before: str = "wm_before", ts: str = "ts_ms") -> Column:
    """True when the row's time is strictly behind the watermark it saw."""
    return F.coalesce(F.col(ts) < F.col(wm_before), F.lit(False))


def late_by_window(size_ms: int, wm_before: str = "wm_before", ts: str = "ts_ms") -> Column:
    """True when the row's tumbling window had closed before it arrived."""
    closed = tumbling_end(ts, size_ms) - F.lit(1) <= F.col(wm_before)
    return F.coalesce(closed, F.lit(False))


def split_late_by_window(
    events: DataFrame,
    size_ms: int,
    delay_ms: int,
    ts: str = "ts_ms",
    bounds: Bounds | None = None,
    **bucketing,
) -> tuple[DataFrame, DataFrame]:
    """``(on_time, late)`` rows for windows of ``size_ms`` at ``delay_ms``."""
    marked = with_watermark_before(events, delay_ms, ts=ts, bounds=bounds, **bucketing)
    marked = marked.withColumn("_late", late_by_window(size_ms, ts=ts))
    on_time = marked.filter(~F.col("_late")).drop("_late")
    late = marked.filter(F.col("_late")).drop("_late")
    return on_time, late


def count_per_window(
    events: DataFrame, size_ms: int, key: str = "key", ts: str = "ts_ms"
) -> DataFrame:
    """Rows per key per tumbling window, with the bounds in epoch ms."""
    return (
        events.groupBy(key, tumbling_start(ts, size_ms).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("window_end", F.try_add("window_start", F.lit(size_ms).cast("bigint")))
        .select(key, "window_start", "window_end", "count")
    )


def late_audit(
    events: DataFrame,
    delays_ms: Sequence[int] = (0, 5000, 60000, 300000),
    key: str = "key",
    ts: str = "ts_ms",
    bounds: Bounds | None = None,
    **bucketing,
) -> DataFrame:
    """Per delay and key: rows, and rows that would arrive behind the watermark.

    The watermark at delay ``d`` is the zero-delay one minus ``d``, so one
    prefix serves every delay; each key is then one aggregated row that is
    unfolded into one row per delay.
    """
    marked = with_watermark_before(events, 0, ts=ts, bounds=bounds, **bucketing)
    late_cols = [
        F.sum(
            F.when(F.col(ts) < F.col("wm_before") - F.lit(d).cast("bigint"), 1).otherwise(0)
        ).cast("bigint").alias(f"_late_{i}")
        for i, d in enumerate(delays_ms)
    ]
    per_key = marked.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *late_cols)
    unfolded = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).cast("bigint").alias("delay_ms"),
                    F.col(f"_late_{i}").alias("late_rows"),
                )
                for i, d in enumerate(delays_ms)
            ]
        )
    )
    return per_key.select(key, "rows", unfolded.alias("_d")).select(
        F.col("_d.delay_ms").alias("delay_ms"),
        key,
        "rows",
        F.col("_d.late_rows").alias("late_rows"),
    )


def event_time_timers(
    events: DataFrame,
    offset_ms: int = 10000,
    delay_ms: int = 5000,
    key: str = "key",
    ts: str = "ts_ms",
    watermark_from: DataFrame | None = None,
) -> DataFrame:
    """One timer per distinct ``(key, ts + offset)``.

    An event so late in the 64-bit range that its timer lies beyond it has none.

    ``on_time`` tells whether the final watermark (largest time minus the
    delay minus 1 ms) reached the timer, or only the end-of-input flush
    fires it.  The final watermark is a scalar subquery, evaluated once; a
    cheaper ``watermark_from`` frame with the same largest time (the rows
    before de-duplication, say) may stand in for ``events`` there.
    """
    final_wm = (events if watermark_from is None else watermark_from).select(
        (F.max(ts) - F.lit(delay_ms + 1).cast("bigint")).alias("wm")
    ).scalar()
    timers = events.select(
        F.col(key).alias("key"), F.try_add(F.col(ts), F.lit(offset_ms).cast("bigint")).alias("fire_ms")
    ).filter("fire_ms is not null").distinct()
    return timers.withColumn("on_time", F.coalesce(F.col("fire_ms") <= final_wm, F.lit(False)))


def watermark_timer_trace(
    events: DataFrame,
    delay_ms: int = 0,
    offset_ms: int = 10000,
    key: str = "key",
    ts: str = "ts_ms",
    bounds: Bounds | None = None,
    **bucketing,
) -> DataFrame:
    """One output mixing watermark reports and timer firings.

    Rows of kind ``element`` report the watermark each event saw; rows of
    kind ``timer`` report each distinct ``(key, ts + offset)`` timer, all of
    which fire by the end of input.
    """
    marked = with_watermark_before(events, delay_ms, ts=ts, bounds=bounds, **bucketing)
    elements = marked.select(
        F.lit("element").alias("kind"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col(key).alias("key"),
        F.col("wm_before").cast("bigint").alias("wm_before"),
        F.lit(None).cast("bigint").alias("fire_ms"),
    )
    # The timer set is distinct, so a duplicate-carrying summary frame serves.
    timer_source = bucketing.get("summary_from")
    if timer_source is None:
        timer_source = events
    timers = (
        timer_source.select(
            F.col(key).alias("key"),
            F.try_add(F.col(ts), F.lit(offset_ms).cast("bigint")).alias("fire_ms"),
        )
        .distinct()
        .select(
            F.lit("timer").alias("kind"),
            F.lit(None).cast("bigint").alias("seq"),
            "key",
            F.lit(None).cast("bigint").alias("wm_before"),
            "fire_ms",
        )
    )
    return elements.unionByName(timers)


def processing_time_timers(
    rows: DataFrame, offset_ms: int = 10000, key: str = "key", clock: str = "arrival_ms"
) -> DataFrame:
    """One alarm per distinct ``(key, clock + offset)``; all fire by the end."""
    return rows.select(
        F.col(key).alias("key"), F.try_add(F.col(clock), F.lit(offset_ms).cast("bigint")).alias("fire_ms")
    ).distinct()


def with_tumbling_window(df: DataFrame, size_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Adds ``window_start`` and ``window_end`` of ``ts``."""
    return df.withColumn("window_start", tumbling_start(ts, size_ms)).withColumn(
        "window_end", tumbling_end(ts, size_ms)
    )
