"""Ordered prefix aggregates that stay parallel at any scale.

Many results here depend on arrival order: the watermark a row sees is the
largest timestamp among rows that arrived before it, a running count is the
number of equal tokens so far, the smoke level in force is the last report
at or before a reading.  Written naively these are
``Window.orderBy(order)`` frames, which Spark evaluates in a single task,
or ``Window.partitionBy(key).orderBy(order)`` frames, which put a hot key's
rows in one task.

``ordered_prefix`` splits the order into contiguous buckets of the first
order column instead:

1. every row gets a bucket number from ranges of that column, of equal width or
   of about equal size (``spread_bounds``);
2. each (key, bucket) is reduced to one summary value - a partial
   aggregate, so the reduction is map-side combined;
3. a prefix over the small summary gives each (key, bucket) its carry-in
   from all earlier buckets;
4. the carry-in joins each bucket as one more row ahead of the others, and a
   window partitioned by (key, bucket) finishes the prefix inside the bucket.

The rows themselves are shuffled once.  The summary holds at most
``keys x buckets`` rows and the unkeyed form at most ``max_buckets`` rows.
A hot key is spread over all its buckets, so no task sorts more than one
bucket of one key.  The bucket count follows the row count
(``rows_per_bucket``), so the per-task sort stays the same size as data
grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About a million rows per bucket; at most 2**18 buckets, so one task can put
# the unkeyed summary in order.
ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 18
_BUCKET = "_pfx_bucket"
_IS_ROW = "_pfx_is_row"


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: ``out = kind(value)`` over earlier rows.

    ``kind`` is ``max``, ``min``, ``sum`` or ``last`` (the last non-null
    value in order).  ``sum`` of no rows is 0; the others are NULL.
    """

    out: str
    kind: str
    value: Column


@dataclass(frozen=True)
class Bounds:
    """Range and size of the bucketed order column.

    ``edges``, where given, cut the range into pieces of about equally many rows.
    """

    lo: int
    hi: int
    rows: int
    edges: tuple[int, ...] = ()


def bounds_of(df: DataFrame, column: str) -> Bounds:
    """Min, max and row count of ``column`` - one small aggregate job."""
    row = df.agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if row is None or row["lo"] is None:
        return Bounds(0, 0, 0)
    return Bounds(int(row["lo"]), int(row["hi"]), int(row["n"]))


def spread_bounds(df: DataFrame, column: str, pieces: int = 16) -> Bounds:
    """Like ``bounds_of``, with edges from a quantile sketch.

    For columns whose values may bunch up or stray, such as times stamped by a
    device: a few values far off then don't squeeze all others into one bucket.
    The outermost thousandth on either side is a piece of its own.
    """
    inner = [i / pieces for i in range(1, pieces)]
    row = df.agg(
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, [0.001, *inner, 0.999]).alias("edges"),
    ).first()
    if row is None or row["lo"] is None:
        return Bounds(0, 0, 0)
    edges = sorted({row["lo"], *row["edges"], row["hi"]})
    return Bounds(int(row["lo"]), int(row["hi"]), int(row["n"]), tuple(map(int, edges)))


def bucket_number(value: Column, bounds: Bounds, wanted: int) -> Column:
    """Bucket of ``value``: equal ranges within each piece between two edges.

    Values outside the bounds fall into the first or last bucket, which keeps
    buckets in order and their number limited.
    """
    edges = bounds.edges if len(bounds.edges) > 1 else (bounds.lo, bounds.hi + 1)
    each = max(1, -(-wanted // (len(edges) - 1)))
    number = F.lit(0).cast("bigint")
    for i, (start, end) in enumerate(zip(edges, edges[1:])):
        width = max(1, -(-(end - start) // each))
        inside = F.floor((value - F.lit(start)) / F.lit(width)).cast("bigint")
        inside = F.least(F.greatest(inside, F.lit(0).cast("bigint")), F.lit(each - 1).cast("bigint"))
        here = F.lit(i * each).cast("bigint") + inside
        number = here if i == 0 else F.when(value >= F.lit(start), here).otherwise(number)
    return number


def bucket_count(
    bounds: Bounds,
    min_buckets: int = 1,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> int:
    """About ``rows / rows_per_bucket`` buckets."""
    wanted = max(min_buckets, math.ceil(max(bounds.rows, 1) / max(rows_per_bucket, 1)))
    return max(1, min(wanted, max_buckets))


def _summary_agg(spec: Prefix, order: Sequence[Column]) -> Column:
    if spec.kind == "max":
        return F.max(spec.value)
    if spec.kind == "min":
        return F.min(spec.value)
    if spec.kind == "sum":
        return F.sum(spec.value)
    if spec.kind == "last":
        if len(order) == 1:
            # max_by keeps primitive buffers, so Spark can hash-aggregate.
            return F.max_by(spec.value, F.when(spec.value.isNotNull(), order[0]))
        # The largest (order, value) struct among non-null values is the
        # bucket's last non-null value.
        keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], spec.value.alias("v"))
        return F.max(F.when(spec.value.isNotNull(), keyed))["v"]
    raise ValueError(f"unknown prefix kind {spec.kind!r}")


def _window_agg(kind: str, value: Column, w: Window) -> Column:
    if kind == "max":
        return F.max(value).over(w)
    if kind == "min":
        return F.min(value).over(w)
    if kind == "sum":
        return F.sum(value).over(w)
    if kind == "last":
        return F.last(value, ignorenulls=True).over(w)
    raise ValueError(f"unknown prefix kind {kind!r}")


def ordered_prefix(
    df: DataFrame,
    specs: Sequence[Prefix],
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
    bounds: Bounds | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    min_buckets: int | None = None,
    summary_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per ``Prefix``: its aggregate over rows before each row.

    Rows are ordered by ``order`` (ascending; the first column must be an
    integral column such as an arrival offset or a time) within each group
    of ``partition_by``.  ``inclusive`` counts the row itself.  The order
    must be unique within a group for an exclusive prefix to be exact.

    ``summary_from`` optionally names a cheaper frame whose bucket summary
    equals that of ``df`` - for ``max``, ``min`` and ``last`` the same rows
    before de-duplication, say - so the expensive steps producing ``df`` run
    once instead of once per branch.
    """
    if not order:
        raise ValueError("an order is required")
    order_cols = [F.col(c) for c in order]
    first = order[0]
    if bounds is None:
        bounds = bounds_of(df, first)
    if min_buckets is None:
        min_buckets = max(1, df.sparkSession.sparkContext.defaultParallelism)
    wanted = bucket_count(bounds, min_buckets, rows_per_bucket, max_buckets)
    keys = list(partition_by)

    def bucketed(frame: DataFrame) -> DataFrame:
        return frame.withColumn(_BUCKET, bucket_number(F.col(first), bounds, wanted))

    tagged = bucketed(df)
    if summary_from is not None and any(s.kind == "sum" for s in specs):
        raise ValueError("summary_from only suits duplicate-insensitive prefixes")
    source = tagged if summary_from is None else bucketed(summary_from)

    # Per (key, bucket) summary, then the carry-in from earlier buckets.
    # A lone "last" over several order columns needs only the rows carrying a
    # value: filtering first keeps its sort-based aggregate off the others.
    aggs = [_summary_agg(s, order_cols).alias(f"_pfx_sum_{i}") for i, s in enumerate(specs)]
    if len(specs) == 1 and specs[0].kind == "last" and len(order) > 1:
        # Every bucket still needs a summary row to receive its carry-in.
        present = source.select(*keys, _BUCKET).distinct()
        values = source.filter(specs[0].value.isNotNull()).groupBy(*keys, _BUCKET).agg(*aggs)
        summary = present.join(values, [*keys, _BUCKET], "left")
    else:
        summary = source.groupBy(*keys, _BUCKET).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys,
        _BUCKET,
        F.lit(0).alias(_IS_ROW),
        *[_window_agg(s.kind, F.col(f"_pfx_sum_{i}"), before).alias(f"_pfx_{i}") for i, s in enumerate(specs)],
    )

    # The carry-in enters each bucket as a row ahead of its facts, so the
    # facts are shuffled once, for the window, and never joined.
    rows = tagged.select(
        "*", F.lit(1).alias(_IS_ROW), *[s.value.alias(f"_pfx_{i}") for i, s in enumerate(specs)]
    )
    inside = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(_IS_ROW, *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    finished = [_window_agg(s.kind, F.col(f"_pfx_{i}"), inside) for i, s in enumerate(specs)]
    out = rows.unionByName(carry, allowMissingColumns=True).select(
        *[F.col(c) for c in df.columns if c not in {s.out for s in specs}],
        _IS_ROW,
        *[
            (F.coalesce(value, F.lit(0)) if s.kind == "sum" else value).alias(s.out)
            for s, value in zip(specs, finished)
        ],
    )
    return out.filter(F.col(_IS_ROW) == 1).drop(_IS_ROW)
