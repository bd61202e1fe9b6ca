"""Hooks for user-written functions.

The built-in operators express their logic as Spark column expressions.
These hooks are the escape hatch for logic a user writes in Python.  They
all move data as Arrow batches (``pandas_udf``, ``mapInArrow``), never
row by row through the JVM boundary, and they
keep Spark in charge of partitioning and shuffles:

* ``map_rows``, ``filter_rows``, ``flat_map_rows`` - stateless functions of
  a batch of rows (or of one row, with ``per_row=True``);
* ``rich_map`` - a map with per-task setup and teardown;
* ``fold_groups`` - a binary function folded over each group in order;
* ``aggregate_groups`` - an accumulator with create/add/merge/result,
  pre-aggregated per partition and merged after the shuffle;
* ``process_groups`` - a function that sees a whole group (a window);
* ``finish_rows`` - a function applied to each aggregated row;
* ``process_tagged`` - a callback emitting tagged rows to several outputs;
* ``keyed_process`` - per-key state and timers over an ordered feed,
  with a replayed clock;
* ``co_process_keyed`` - two keyed feeds merged by time, sharing state and
  timers;
* ``co_flat_map_broadcast`` - a data feed and a broadcast control feed
  sharing state.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.prefix import ROWS_PER_BUCKET, Bounds, bucket_count, bucket_number, spread_bounds
from tempora.operators.scan import ordered_scan, packed_scan, python_values, to_batch
from pyspark.sql.pandas.types import to_arrow_schema
import pyarrow as pa


def _frame_to_batch(pdf: pd.DataFrame, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """pandas rows to Arrow keeping NaN as NaN (pandas' own conversion
    would turn it into NULL)."""
    arrays = []
    for field in arrow_schema:
        col = pdf[field.name]
        if pd.api.types.is_extension_array_dtype(col.dtype) or col.dtype == object:
            values = col.to_numpy(dtype=object, na_value=None)
        else:
            values = col.to_numpy()
        arrays.append(pa.array(values, type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

# --- stateless functions ----------------------------------------------------


def _as_batch_fn(fn: Callable, per_row: bool) -> Callable[[pd.DataFrame], Any]:
    if not per_row:
        return fn

    def apply_rows(batch: pd.DataFrame):
        return pd.Series([fn(row) for row in batch.itertuples(index=False)], index=batch.index)

    return apply_rows


def map_rows(
    df: DataFrame,
    fn: Callable,
    return_type: T.DataType,
    keep: Sequence[str] = ("seq",),
    result: str = "result",
    per_row: bool = False,
) -> DataFrame:
    """One output value per input row.

    ``fn`` takes a pandas DataFrame of rows and returns a Series, or with
    ``per_row=True`` a row (named tuple) and returns a value.
    """
    batch_fn = _as_batch_fn(fn, per_row)

    @F.pandas_udf(return_type)
    def apply(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(batch_fn(batch), index=batch.index)

    return df.select(*keep, apply(F.struct(*df.columns)).alias(result))


def filter_rows(df: DataFrame, predicate: Callable, per_row: bool = False) -> DataFrame:
    """Rows for which ``predicate`` is true; false and NULL drop the row."""
    batch_fn = _as_batch_fn(predicate, per_row)

    @F.pandas_udf(T.BooleanType())
    def keep(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(batch_fn(batch), index=batch.index).astype("boolean")

    return df.filter(keep(F.struct(*df.columns)))


def flat_map_rows(
    df: DataFrame,
    fn: Callable,
    element_type: T.DataType,
    keep: Sequence[str] = ("seq",),
    per_row: bool = False,
) -> DataFrame:
    """Zero or more values per row: ``keep`` columns, ``rep`` (1-based), ``value``.

    ``fn`` returns a Series of lists for a batch, or a list for one row.
    """
    batch_fn = _as_batch_fn(fn, per_row)

    @F.pandas_udf(T.ArrayType(element_type))
    def items(batch: pd.DataFrame) -> pd.Series:
        out = pd.Series(batch_fn(batch), index=batch.index)
        return out.map(lambda v: [] if v is None else list(v))

    exploded = df.select(*keep, F.posexplode(items(F.struct(*df.columns))).alias("_pos", "value"))
    return exploded.select(*keep, (F.col("_pos") + 1).alias("rep"), "value")


class RichFunction:
    """A map with a lifecycle: ``open`` before a task's first batch, ``map`` per
    batch, ``close`` after its last batch, also when the task fails."""

    def open(self) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def rich_map(df: DataFrame, make: Callable[[], RichFunction], schema: T.StructType) -> DataFrame:
    """Run a :class:`RichFunction` over every partition."""

    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        fn.open()
        try:
            for batch in batches:
                yield _frame_to_batch(fn.map(batch.to_pandas()), arrow_schema)
        finally:
            fn.close()

    return df.mapInArrow(run, schema=schema)


def process_tagged(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType
) -> DataFrame:
    """A callback per batch of rows emitting rows with a ``tag`` column.

    Each tag is one output: filter on it, or write with
    :func:`tempora.sinks.write_tagged`.
    """

    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch.to_pandas())
            if out is not None and len(out):
                yield _frame_to_batch(out, arrow_schema)

    return df.mapInArrow(run, schema=schema)


def finish_rows(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType
) -> DataFrame:
    """Apply ``fn`` to batches of already aggregated rows."""
    return process_tagged(df, fn, schema)


# --- grouped functions --------------------------------------------------------


class _Fold:
    def __init__(self, fn, value):
        self.fn = fn
        self.value = value
        self.acc = None
        self.started = False

    def open(self, key):
        self.acc, self.started = None, False
        return []

    def rows(self, key, cols):
        acc, started, fn = self.acc, self.started, self.fn
        for v in cols[self.value]:
            if not started:
                acc, started = v, True
            else:
                acc = fn(acc, v)
        self.acc, self.started = acc, started
        return []

    def close(self, key):
        return [tuple(key) + (self.acc,)] if self.started else []


def fold_groups(
    df: DataFrame,
    fn: Callable[[Any, Any], Any],
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    result_type: T.DataType,
    result: str = "result",
) -> DataFrame:
    """Fold binary ``fn`` over each group's ``value`` in ``order``.

    The group's rows stream through one task in order; nothing beyond the
    running value is held in memory.
    """
    schema = T.StructType(
        [df.schema[c] for c in by] + [T.StructField(result, result_type)]
    )
    return ordered_scan(
        df.select(*by, *order, value) if value not in order else df.select(*by, *order),
        by=by,
        order=order,
        make_processor=lambda: _Fold(fn, value),
        schema=schema,
    )


class Accumulator:
    """A user aggregate: ``create`` an accumulator, ``add`` a value, ``merge``
    two accumulators and turn one into the ``result``.

    Accumulators are tuples matching ``state_schema``.
    """

    state_schema: T.StructType
    result_type: T.DataType = T.DoubleType()

    def create(self) -> tuple:
        raise NotImplementedError

    def add(self, acc: tuple, value) -> tuple:
        raise NotImplementedError

    def merge(self, a: tuple, b: tuple) -> tuple:
        raise NotImplementedError

    def result(self, acc: tuple):
        raise NotImplementedError


# A task that holds more accumulators than this passes them on to be merged.
MOST_GROUPS = 1 << 16


def partial_accumulators(
    agg: Accumulator, by: Sequence[str], value: str, arrow_schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Folds a task's rows into accumulators, one or more for each group."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict[tuple, tuple] = {}
        for batch in batches:
            keys = zip(*[python_values(batch.column(c)) for c in by])
            for k, v in zip(keys, python_values(batch.column(value))):
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, v)
            if len(accs) > MOST_GROUPS:
                yield to_batch([k + tuple(a) for k, a in accs.items()], arrow_schema)
                accs = {}
        if accs:
            yield to_batch([k + tuple(a) for k, a in accs.items()], arrow_schema)

    return fold


def aggregate_groups(
    df: DataFrame,
    agg: Accumulator,
    by: Sequence[str],
    value: str,
    result: str = "result",
) -> DataFrame:
    """Aggregate ``value`` per group with a user :class:`Accumulator`.

    Each task first folds its own rows into accumulators per group
    (``mapInArrow``); the partial accumulators are shuffled by group and
    merged in a sorted scan.  A group is never gathered whole, and a task
    holds about ``MOST_GROUPS`` accumulators at most, however many groups it meets.
    """
    by = list(by)
    state_fields = list(agg.state_schema.fields)
    partial_schema = T.StructType([df.schema[c] for c in by] + state_fields)
    state_names = [f.name for f in state_fields]
    partials = partial_accumulators(agg, by, value, to_arrow_schema(partial_schema))

    out_schema = T.StructType(
        [df.schema[c] for c in by] + [T.StructField(result, agg.result_type)]
    )
    parts = df.select(*by, value).mapInArrow(partials, schema=partial_schema)
    return ordered_scan(
        parts,
        by=by,
        order=[],
        make_processor=lambda: _Merge(agg, state_names),
        schema=out_schema,
    )


class _Merge:
    def __init__(self, agg, state_names):
        self.agg = agg
        self.names = state_names

    def open(self, key):
        self.acc = None
        return []

    def rows(self, key, cols):
        for row in zip(*[cols[n] for n in self.names]):
            self.acc = tuple(row) if self.acc is None else self.agg.merge(self.acc, tuple(row))
        return []

    def close(self, key):
        return [tuple(key) + (self.agg.result(self.acc),)]


class _Buffer:
    def __init__(self, fn, names):
        self.fn = fn
        self.names = names

    def open(self, key):
        self.parts = []
        return []

    def rows(self, key, cols):
        self.parts.append(cols)
        return []

    def close(self, key):
        merged = {c: [v for p in self.parts for v in p[c]] for c in self.parts[0]}
        self.parts = []
        return list(self.fn(tuple(key), merged) or [])


def process_groups(
    df: DataFrame,
    fn: Callable[[tuple, dict[str, list]], Sequence[tuple]],
    by: Sequence[str],
    schema: T.StructType,
    order: Sequence[str] = (),
) -> DataFrame:
    """Give ``fn`` each group's key and all of its rows (in ``order``).

    ``fn(key, columns)`` receives the group's columns as lists of Python
    values (NULL as ``None``, NaN as NaN) and returns output rows as tuples
    in the order of ``schema``.

    Meant for bounded groups such as one sensor's time window; the group is
    held in memory by one task.  Groups are cut from sorted Arrow batches,
    so many small groups cost one Python call each, not one task round trip.
    """
    names = [f.name for f in schema.fields]
    return ordered_scan(
        df,
        by=by,
        order=order,
        make_processor=lambda: _Buffer(fn, names),
        schema=schema,
    )


# --- keyed state and timers ---------------------------------------------------


class KeyedContext:
    """What a keyed callback sees: its key, state, timers and the clock."""

    def __init__(self, key: tuple):
        self.key = key
        self.state: dict[str, Any] = {}
        self.now: int | None = None
        self._timers: list[int] = []
        self._live: set[int] = set()
        self.out: list[tuple] = []

    def register_timer(self, at: int) -> None:
        if at not in self._live:
            self._live.add(at)
            heapq.heappush(self._timers, at)

    def delete_timer(self, at: int) -> None:
        self._live.discard(at)

    def emit(self, *row) -> None:
        self.out.append(tuple(row))

    def _due(self, now: float) -> Iterator[int]:
        while self._timers and self._timers[0] <= now:
            at = heapq.heappop(self._timers)
            if at in self._live:
                self._live.discard(at)
                yield at


class KeyedFunction:
    """Callbacks of a keyed process: ``process_element`` per row and
    ``on_timer`` per firing.  Rows arrive as dicts of column values."""

    def process_element(self, row: dict, ctx: KeyedContext) -> None:
        raise NotImplementedError

    def on_timer(self, at: int, ctx: KeyedContext) -> None:
        pass


class KeyedRunner:
    def __init__(self, make_fn, clock, columns, fire_at_end):
        self.make_fn = make_fn
        self.clock = clock
        self.columns = columns
        self.fire_at_end = fire_at_end

    def open(self, key):
        self.fn = self.make_fn()
        self.ctx = KeyedContext(key)
        return []

    def _fire(self, now):
        for at in self.ctx._due(now):
            self.ctx.now = at if self.ctx.now is None else max(self.ctx.now, at)
            self.fn.on_timer(at, self.ctx)

    def rows(self, key, cols):
        names = self.columns
        values = [cols[c] for c in names]
        clocks = cols[self.clock]
        for now, row in zip(clocks, zip(*values)):
            self._fire(now)
            self.ctx.now = now
            self.fn.process_element(dict(zip(names, row)), self.ctx)
        out, self.ctx.out = self.ctx.out, []
        return out

    def close(self, key):
        if self.fire_at_end:
            self._fire(float("inf"))
        out, self.ctx.out = self.ctx.out, []
        return out


def keyed_process(
    df: DataFrame,
    make_fn: Callable[[], KeyedFunction],
    key: Sequence[str],
    order: Sequence[str],
    clock: str,
    schema: T.StructType,
    fire_at_end: bool = True,
    bounds: Bounds | None = None,
    rows_per_piece: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Run keyed callbacks over each key's rows in ``order``.

    Before each row, every timer at or before the row's ``clock`` fires; at
    the end of input the remaining timers fire when ``fire_at_end``.  Keys
    are hash-partitioned and each key's rows stream through one task.  That task
    doesn't sort them: pieces of about ``rows_per_piece`` rows are sorted before,
    cut by the first column of ``order``, whose ``bounds`` are measured if not given.
    """
    columns = [c for c in df.columns]
    scan = {
        "by": key,
        "order": order,
        "make_processor": lambda: KeyedRunner(make_fn, clock, columns, fire_at_end),
        "schema": schema,
    }
    if not isinstance(df.schema[order[0]].dataType, T.IntegralType):
        return ordered_scan(df, **scan)
    bounds = bounds or spread_bounds(df.select(order[0]), order[0])
    pieces = bucket_count(bounds, 1, rows_per_piece)
    if pieces == 1:
        return ordered_scan(df, **scan)
    return packed_scan(df, **scan, piece=bucket_number(F.col(order[0]), bounds, pieces), pieces=pieces)


class CoFunction:
    """Callbacks of a two-input process: ``process1`` for rows of the first
    input, ``process2`` for the second, ``on_timer`` for firings."""

    def process1(self, row: dict, ctx: KeyedContext) -> None:
        pass

    def process2(self, row: dict, ctx: KeyedContext) -> None:
        pass

    def on_timer(self, at: int, ctx: KeyedContext) -> None:
        pass


class CoAsKeyed(KeyedFunction):
    def __init__(self, co: CoFunction, side: str):
        self.co = co
        self.side = side

    def process_element(self, row, ctx):
        if row[self.side] == 2:
            self.co.process2(row, ctx)
        else:
            self.co.process1(row, ctx)

    def on_timer(self, at, ctx):
        self.co.on_timer(at, ctx)


def tag_union(first: DataFrame, second: DataFrame, rank_first: int, rank_second: int) -> DataFrame:
    a = first.withColumn("_input", F.lit(1)).withColumn("_rank", F.lit(rank_first))
    b = second.withColumn("_input", F.lit(2)).withColumn("_rank", F.lit(rank_second))
    return a.unionByName(b, allowMissingColumns=True)


def co_process_keyed(
    first: DataFrame,
    second: DataFrame,
    make_fn: Callable[[], CoFunction],
    key: str,
    ts: str,
    schema: T.StructType,
    order: str = "seq",
    second_first: bool = True,
    fire_at_end: bool = True,
) -> DataFrame:
    """Two keyed inputs merged by ``ts``, sharing per-key state and timers.

    At equal times timers act first, then the second input (control rows
    such as commands, when ``second_first``), then the first input.
    """
    merged = tag_union(first, second, 1 if second_first else 0, 0 if second_first else 1)
    return keyed_process(
        merged,
        lambda: CoAsKeyed(make_fn(), "_input"),
        key=[key],
        order=[ts, "_rank", order],
        clock=ts,
        schema=schema,
        fire_at_end=fire_at_end,
    )


def co_flat_map_broadcast(
    data: DataFrame,
    control: DataFrame,
    make_fn: Callable[[], CoFunction],
    ts: str,
    schema: T.StructType,
    order: str = "seq",
    shards: int | None = None,
) -> DataFrame:
    """A data feed and a broadcast control feed sharing one unkeyed state.

    Data rows are spread over ``shards`` by a hash of ``order``; every
    control row is copied to every shard, so each shard replays the whole
    control feed and reaches the same state.  This holds when data rows
    only read the shared state, as with broadcast state.  At equal times
    control rows act first.
    """
    if shards is None:
        shards = max(1, data.sparkSession.sparkContext.defaultParallelism)
    d = data.withColumn("_shard", F.pmod(F.xxhash64(F.col(order)), F.lit(shards)).cast("int"))
    c = control.withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    merged = tag_union(d, c, 1, 0)
    return keyed_process(
        merged,
        lambda: CoAsKeyed(make_fn(), "_input"),
        key=["_shard"],
        order=[ts, "_rank", order],
        clock=ts,
        schema=schema,
        fire_at_end=False,
    )
