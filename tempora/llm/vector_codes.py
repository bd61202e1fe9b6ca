"""Compress vectors to one small code a part: product codes learned by ball k-means.

Components become integers, vectors are cut into equal parts, and every part
position gets a codebook of up to 256 entries, refined in rounds.  All
arithmetic is on integers, so results don't depend on how Spark splits the rows.

From the second round on every part starts from its entry of the round before.
An entry and the parts it holds form a ball.  By the triangle inequality an
entry can only be nearer to a part if it lies within twice the part's distance
from the ball's centre.  So the ball's radius limits the entries to look at
(its neighbours), parts in the stable core - nearer to the centre than half the
way to the closest neighbour - keep their entry without further work, and the
rings around the core compare just the neighbours within their reach.

Each round is one pass over the rows, written to the shared checkpoint folder.
Only codebooks and their sums (256 entries a part) reach Spark's driver.

Defined results for odd input:

* rows whose vector is NULL, empty, or holds a NULL or non-finite component are
  left out, as are rows whose vector has another length than most;
* components beyond +-2**24 after scaling count as that bound;
* a length that the number of parts doesn't divide makes the last part longer;
* repeated rows and equal vectors count each; equally near entries go to the
  lower index; rows without id come last in the choice of first entries;
* an empty table gives an empty result and empty codebooks;
* extra columns pass through.  ``code`` and ``error`` replace columns of that name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.text import free_name
from tempora.session import ScratchTable

LARGEST = 1 << 24
# Sums of products below this are exact in double precision.
EXACT = 1 << 53


@dataclass(frozen=True)
class Codebooks:
    """One matrix of integer entries (entry x component) for every part position."""

    entries: tuple[np.ndarray, ...]

    def sha256(self) -> str:
        """Digest of all components in order of part, entry and position."""
        flat = (str(x) for part in self.entries for x in part.ravel().tolist())
        return hashlib.sha256(",".join(flat).encode()).hexdigest()


def finite(vector: Column) -> Column:
    """Whether ``vector`` has components and all of them are finite numbers."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def to_integers(column: pa.Array, scale: int) -> np.ndarray:
    """Rows x components: each component times ``scale``, rounded down."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(column), -1)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; floating point only where it is exact."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if most < EXACT:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    return (points**2).sum(1)[:, None] - 2 * products(points, entries) + (entries**2).sum(1)[None, :]


def nearest(points: np.ndarray, entries: np.ndarray, held: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry (the lower one on a tie) and the squared distance.

    ``held`` names the entry each point belonged to before, whichever it was.
    """
    if held is None:
        every = distances(points, entries)
        found = every.argmin(1)
        return found, every[np.arange(len(points)), found]
    found, best = held.astype(np.int64), ((points - entries[held]) ** 2).sum(1)
    between = distances(entries, entries)
    members = np.argsort(held, kind="stable")
    ends = np.cumsum(np.bincount(held, minlength=len(entries)))
    for ball, (start, end) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
        if start == end:
            continue
        rows = members[start:end]
        others = np.argsort(between[ball], kind="stable")
        others = others[others != ball]
        # How many neighbours, nearest first, are within twice the distance from the centre.
        reach = np.searchsorted(between[ball][others], 4 * best[rows], side="right")
        ring = np.ceil(np.log2(np.maximum(reach, 1))).astype(int)
        for width in np.unique(ring[reach > 0]):
            inside = rows[(ring == width) & (reach > 0)]
            candidates = np.sort(np.r_[ball, others[: 1 << width]])
            every = distances(points[inside], entries[candidates])
            choice = every.argmin(1)
            found[inside], best[inside] = candidates[choice], every[np.arange(len(inside)), choice]
    return found, best


def _cuts(length: int, parts: int) -> list[slice]:
    edges = [i * (length // parts) for i in range(parts)] + [length]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _assign(df: DataFrame, vector: str, scale: int, books: Codebooks, names: dict[str, str], last: bool) -> DataFrame:
    """One pass: every part's nearest entry, the row's error, and on the first row
    of each batch the batch's sums: for every part and entry a count and component sums."""
    codes, error, sums = names["codes"], names["error"], names["sums"]
    kept = [f for f in df.schema.fields if f.name not in (codes, error, sums)]
    added = [T.StructField(codes, T.BinaryType()), T.StructField(error, T.LongType())]
    if not last:
        added.append(T.StructField(sums, T.ArrayType(T.LongType())))
    schema = T.StructType(kept + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = to_integers(batch.column(vector), scale)
            held = None
            if codes in batch.schema.names:
                packed = b"".join(batch.column(codes).to_pylist())
                held = np.frombuffer(packed, np.uint8).reshape(len(points), -1)
            found, total, gathered = [], np.zeros(len(points), np.int64), []
            for i, (cut, entries) in enumerate(zip(_cuts(points.shape[1], len(books.entries)), books.entries)):
                part = points[:, cut]
                index, far = nearest(part, entries, None if held is None else held[:, i])
                found.append(index.astype(np.uint8))
                total += far
                if not last:
                    table = np.zeros((len(entries), part.shape[1] + 1), np.int64)
                    np.add.at(table, index, np.c_[np.ones(len(part), np.int64), part])
                    gathered.append(table.ravel())
            columns = [batch.column(f.name) for f in kept]
            columns.append(pa.array([row.tobytes() for row in np.stack(found, 1)], pa.binary()))
            columns.append(pa.array(total))
            if not last:
                columns.append(pa.array([np.concatenate(gathered)] + [None] * (len(points) - 1), pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)


def _moved(books: Codebooks, table: DataFrame, sums: str) -> Codebooks:
    """Every entry replaced by the mean of its parts, rounded down; unused ones stay."""
    added = (
        table.select(F.posexplode(sums).alias("place", "amount"))
        .groupBy("place")
        .agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("amount"))
        .toPandas()
    )
    flat = dict(zip(added["place"], map(int, added["amount"])))
    entries, at = [], 0
    for old in books.entries:
        new = old.copy()
        for i in range(len(old)):
            count = flat[at]
            if count:
                new[i] = [flat[at + 1 + j] // count for j in range(old.shape[1])]
            at += old.shape[1] + 1
        entries.append(new)
    return Codebooks(tuple(entries))


def compress_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, Codebooks]:
    """``df`` with ``code`` (two hex digits a part) and ``error`` (squared distance
    to the coded vector, in integer components), and the codebooks.

    The first entries are the parts of the ``entries`` rows with the smallest ids.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError("a code has one byte a part: 1 to 256 entries, 1 part or more")
    df = df.drop("code", "error")
    names = {n: free_name(df.columns, f"{n}_") for n in ("codes", "sums")} | {"error": "error"}
    sound = df.filter(finite(F.col(vector_column)))
    size = F.size(vector_column)
    lengths = sound.groupBy(size.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    out = [*[F.col(c) for c in df.columns], F.lower(F.hex(names["codes"])).alias("code"), F.col("error")]
    if lengths is None:
        empty = df.limit(0).withColumns({names["codes"]: F.lit(b""), "error": F.lit(0).cast("long")})
        return empty.select(out), Codebooks(())
    sound = sound.filter(size == lengths["n"])

    # The largest of the smallest ids first: only that many vectors are then put in order.
    order = [F.col(id_column).asc_nulls_last(), F.col(vector_column)]
    smallest = ScratchTable(sound.select(id_column).orderBy(order[0]).limit(entries))
    bound = smallest.frame.agg(F.max(id_column), F.count_if(F.col(id_column).isNull())).first()
    near = sound if bound[1] else sound.filter(F.col(id_column) <= bound[0])
    first = ScratchTable(near.select(id_column, vector_column).orderBy(order).limit(entries))
    start = to_integers(first.frame.orderBy(order).select(vector_column).toArrow().column(0), scale)
    books = Codebooks(tuple(start[:, cut] for cut in _cuts(start.shape[1], parts)))
    smallest.remove()
    first.remove()

    before: ScratchTable | None = None
    for _ in range(rounds):
        table = ScratchTable(_assign(before.frame if before else sound, vector_column, scale, books, names, last=False))
        books = _moved(books, table.frame.select(names["sums"]).filter(F.col(names["sums"]).isNotNull()), names["sums"])
        if before:
            before.remove()
        before = table
    final = _assign(before.frame if before else sound, vector_column, scale, books, names, last=True)
    return final.select(out), books


def add_group_error(coded: DataFrame, group: str, name: str) -> DataFrame:
    """``coded`` with the summed ``error`` of all rows that share ``group``; NULLs form one group.

    The sums are written first, so Spark knows their size: it broadcasts a small
    table of sums and otherwise splits groups that hold many rows.
    """
    key = free_name(coded.columns, "key_")
    sums = ScratchTable(coded.groupBy(F.col(group).alias(key)).agg(F.sum("error").alias(name))).frame
    return coded.join(sums, F.col(group).eqNullSafe(F.col(key)), "left").drop(key)
