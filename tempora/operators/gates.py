"""Switch gates: per-sensor interval semi-joins driven by a command feed.

A command ``(id, ts_ms, duration_ms)`` with a positive duration opens its
sensor's gate at ``ts_ms``; readings of that sensor pass while it is open.

* ``switch_gate`` keeps the legacy rule: each command also closes the
  gate at ``ts_ms + duration_ms`` even if a later command re-opened it.  At
  equal times closings act first, then openings, then readings.  A reading
  passes when the last opening or closing at or before it is an opening.
* ``switch_gate_extend``: a reading passes while any command covers it,
  ``ts_ms <= t < ts_ms + duration_ms``; overlapping commands extend.

Both are computed as an ordered prefix over the union of gate events and
readings per sensor (the last event in force, or the furthest end so far).
Matching every reading against every command of its sensor would emit all
pairs within a hot sensor; the prefix emits none and, bucketed by time,
spreads a hot sensor over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.operators.prefix import Bounds, Prefix, ordered_prefix
from tempora.schemas import LITERAL_COMMAND
from tempora.sources.feeds import literal_table

READING_COLUMNS = ("seq", "id", "ts_ms", "temperature")


def valid_commands(commands: DataFrame) -> DataFrame:
    """Commands that open a gate: a known, positive duration."""
    return commands.filter(F.col("duration_ms").isNotNull() & (F.col("duration_ms") > 0))


def _commanded(readings: DataFrame, commands: DataFrame) -> DataFrame:
    """Readings of sensors that have a command; no other can pass a gate."""
    ids = commands.select(F.col("id").alias("_commanded")).distinct()
    return readings.join(ids, F.col("id").eqNullSafe(F.col("_commanded")), "left_semi")


def _readings_side(readings: DataFrame, rank: int) -> DataFrame:
    return readings.select(
        *READING_COLUMNS, F.lit(rank).alias("_rank"), F.lit(None).cast("bigint").alias("_v")
    )


def _event_side(events: DataFrame, ts: Column, rank: int, value: Column) -> DataFrame:
    return events.select(
        F.lit(None).cast("bigint").alias("seq"),
        "id",
        ts.alias("ts_ms"),
        F.lit(None).cast("double").alias("temperature"),
        F.lit(rank).alias("_rank"),
        value.cast("bigint").alias("_v"),
    )


def switch_gate(
    readings: DataFrame, commands: DataFrame, bounds: Bounds | None = None, **bucketing
) -> DataFrame:
    """Readings passed by gates that any command's expiry closes."""
    cmds = valid_commands(commands)
    closes = _event_side(cmds, F.col("ts_ms") + F.col("duration_ms"), 0, F.lit(0))
    opens = _event_side(cmds, F.col("ts_ms"), 1, F.lit(1))
    merged = closes.unionByName(opens).unionByName(_readings_side(_commanded(readings, cmds), 2))
    state = ordered_prefix(
        merged,
        [Prefix("_open", "last", F.col("_v"))],
        order=["ts_ms", "_rank", "seq"],
        partition_by=["id"],
        inclusive=True,
        bounds=bounds,
        **bucketing,
    )
    return state.filter((F.col("_rank") == 2) & (F.coalesce("_open", F.lit(0)) == 1)).select(
        *READING_COLUMNS
    )


def switch_gate_extend(
    readings: DataFrame, commands: DataFrame, bounds: Bounds | None = None, **bucketing
) -> DataFrame:
    """Readings covered by at least one command of their sensor."""
    cmds = valid_commands(commands)
    ends = _event_side(cmds, F.col("ts_ms"), 0, F.col("ts_ms") + F.col("duration_ms"))
    merged = ends.unionByName(_readings_side(_commanded(readings, cmds), 1))
    reach = ordered_prefix(
        merged,
        [Prefix("_open_until", "max", F.col("_v"))],
        order=["ts_ms", "_rank", "seq"],
        partition_by=["id"],
        inclusive=True,
        bounds=bounds,
        **bucketing,
    )
    passed = (F.col("_rank") == 1) & F.coalesce(F.col("_open_until") > F.col("ts_ms"), F.lit(False))
    return reach.filter(passed).select(*READING_COLUMNS)


def open_intervals(commands: DataFrame, bounds: Bounds | None = None, **bucketing) -> DataFrame:
    """Maximal intervals per sensor during which some command holds the gate.

    Covers ``[ts_ms, ts_ms + duration_ms)`` that overlap or touch are
    merged; ``commands`` counts the covers inside each interval.
    """
    cmds = valid_commands(commands).select(
        "id", "seq", "ts_ms", (F.col("ts_ms") + F.col("duration_ms")).alias("_end")
    )
    reach = ordered_prefix(
        cmds,
        [Prefix("_reach", "max", F.col("_end"))],
        order=["ts_ms", "seq"],
        partition_by=["id"],
        inclusive=False,
        bounds=bounds,
        **bucketing,
    )
    starts = reach.withColumn(
        "_new", (F.col("_reach").isNull() | (F.col("ts_ms") > F.col("_reach"))).cast("bigint")
    )
    grouped = ordered_prefix(
        starts,
        [Prefix("_group", "sum", F.col("_new"))],
        order=["ts_ms", "seq"],
        partition_by=["id"],
        inclusive=True,
        bounds=bounds,
        **bucketing,
    )
    return grouped.groupBy("id", "_group").agg(
        F.min("ts_ms").alias("open_ms"),
        F.max("_end").alias("close_ms"),
        F.count(F.lit(1)).alias("commands"),
    ).drop("_group")


def literal_commands(
    spark, readings: DataFrame, rows: Sequence[tuple[str, int]] = (("sensor_1", 10000),)
) -> DataFrame:
    """A command table from literal ``(id, duration_ms)`` rows.

    Every command is issued at the earliest reading time, fetched once as a
    single value so it enters the plan as a constant.
    """
    issued = readings.agg(F.min("ts_ms")).first()[0]
    table = literal_table(spark, rows, LITERAL_COMMAND)
    return table.select(
        F.lit(None).cast("bigint").alias("seq"),
        "id",
        F.lit(issued).cast("bigint").alias("ts_ms"),
        "duration_ms",
    )
