"""Ordered per-group scans for logic that is sequential by nature.

Some operators fold a group's rows in order with state that cannot be
expressed as a window frame (a timer that re-arms only after it fired, a
user callback with state).  ``ordered_scan`` hash-partitions by the group
columns, sorts each partition by ``(group, order)`` and streams the sorted
rows through a processor in Arrow batches.  A group is never materialised
as a whole: the processor keeps its own state, and Python's memory stays at one
Arrow batch plus that state however large the group is.  ``packed_scan`` also
bounds what the task has to sort.

Batches are read with ``mapInArrow`` so NULL and NaN stay distinct (pandas
would fold both into NaN).

Callers choose group columns that split hot keys where the semantics allow
(for example ``(sensor, run)`` instead of ``sensor``).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tempora.session import parallelism

FLUSH_ROWS = 8192


class GroupProcessor(Protocol):
    """Folds the ordered rows of one group.

    ``open`` starts a group, ``rows`` receives consecutive chunks of it as
    a dict of column name to list of Python values, ``close`` ends it.
    Each returns output rows as tuples in the order of the output schema.
    """

    def open(self, key: tuple) -> list[tuple]: ...

    def rows(self, key: tuple, cols: dict[str, list[Any]]) -> list[tuple]: ...

    def close(self, key: tuple) -> list[tuple]: ...


def to_batch(rows: list[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Rows as tuples in the order of ``arrow_schema``."""
    columns = list(zip(*rows)) if rows else [[] for _ in arrow_schema]
    arrays = [pa.array(list(col), type=f.type) for col, f in zip(columns, arrow_schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def sorted_stream(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    fold: Callable[[Iterator[dict[str, list[Any]]]], Iterator[list[tuple]]],
    schema: T.StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Stream each partition's rows, sorted by ``(by, order)``, through ``fold``.

    ``fold`` receives the partition as consecutive chunks (dicts of column
    lists) and yields lists of output tuples; it sees group boundaries in
    the data itself.  Suited to many small groups, where a call per group
    would cost more than the group's work.
    """
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        for rows in fold(_columns(batches)):
            pending.extend(rows)
            if len(pending) >= FLUSH_ROWS:
                yield to_batch(pending, arrow_schema)
                pending = []
        if pending:
            yield to_batch(pending, arrow_schema)

    return arranged(df, by, order, num_partitions).mapInArrow(run, schema=schema)


def arranged(df: DataFrame, by: Sequence[str], order: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` with each group of ``by`` in one partition, sorted by ``(by, order)``."""
    parts = [df[c] for c in by]
    spread = df.repartition(num_partitions, *parts) if num_partitions else df.repartition(*parts)
    return spread.sortWithinPartitions(*by, *order)


def python_values(column: pa.Array) -> list[Any]:
    """Like ``column.to_pylist()``, several times faster for plain numbers and text."""
    kind = column.type
    if pa.types.is_string(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not (pa.types.is_integer(kind) or pa.types.is_floating(kind)):
        return column.to_pylist()
    if not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    values = column.fill_null(0).to_numpy(zero_copy_only=False).astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[Any]]]:
    for b in batches:
        if b.num_rows:
            yield {name: python_values(b.column(i)) for i, name in enumerate(b.schema.names)}


def _runs(chunk: dict[str, list[Any]], by: Sequence[str]) -> Iterator[tuple[tuple, int, int]]:
    """(key, start, end) of consecutive rows of one group."""
    keys = list(zip(*[chunk[c] for c in by]))
    start, n = 0, len(keys)
    while start < n:
        key, end = keys[start], start + 1
        if keys[-1] == key:  # rows are sorted, so all that are left belong to this group
            end = n
        while end < n and keys[end] == key:
            end += 1
        yield key, start, end
        start = end


def _process(
    chunks: Iterator[dict[str, list[Any]]], by: Sequence[str], proc: GroupProcessor, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    current: tuple | None = None
    for cols in chunks:
        for key, start, end in _runs(cols, by):
            if key != current:
                if current is not None:
                    out.extend(proc.close(current))
                current = key
                out.extend(proc.open(key))
            out.extend(proc.rows(key, {c: v[start:end] for c, v in cols.items()}))
        if len(out) >= FLUSH_ROWS:
            yield to_batch(out, arrow_schema)
            out = []
    if current is not None:
        out.extend(proc.close(current))
    if out:
        yield to_batch(out, arrow_schema)


def ordered_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    make_processor: Callable[[], GroupProcessor],
    schema: T.StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run one processor per partition over each group's rows in order."""
    by = list(by)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _process(_columns(batches), by, make_processor(), arrow_schema)

    return arranged(df, by, order, num_partitions).mapInArrow(run, schema=schema)


def packed_scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    make_processor: Callable[[], GroupProcessor],
    schema: T.StructType,
    piece: Column,
    pieces: int,
) -> DataFrame:
    """Like ``ordered_scan``, for groups with more rows than one task should sort.

    ``piece`` numbers about ``pieces`` stretches of the order, rising with its first
    column.  The pieces of a group are sorted side by side and their rows packed, a
    few bytes each.  The task that scans the group only puts its packs in order.
    """
    by = list(by)
    others = [c for c in df.columns if c not in by]
    arrow_schema = to_arrow_schema(schema)
    packs = T.StructType(
        [df.schema[c] for c in by]
        + [T.StructField(c, T.LongType()) for c in ("_piece", "_pack", "_rows", "_bytes")]
        + [T.StructField("_packed", T.BinaryType())]
    )
    arrow_packs = to_arrow_schema(packs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for cols in _columns(batches):
            out = []
            for key, start, end in _runs(cols, [*by, "_piece"]):
                data = pickle.dumps([cols[c][start:end] for c in others], protocol=5)
                out.append((*key, number, end - start, len(data), pa.compress(data, "zstd", asbytes=True)))
                number += 1
            yield to_batch(out, arrow_packs)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[Any]]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                values = pickle.loads(pa.decompress(row["_packed"], row["_bytes"], "zstd", asbytes=True))
                yield {c: [row[c]] * row["_rows"] for c in by} | dict(zip(others, values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _process(unpacked(batches), by, make_processor(), arrow_schema)

    # A number of partitions set here is kept, where Spark would join small ones.
    tasks = max(pieces, parallelism(df.sparkSession))
    cut = arranged(df.withColumn("_piece", piece.cast("long")), [*by, "_piece"], order, tasks)
    packed = cut.mapInArrow(pack, schema=packs)
    return arranged(packed, by, ["_piece", "_pack"]).mapInArrow(run, schema=schema)
