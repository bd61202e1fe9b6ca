"""Exact nearest vectors by inner product, found block by block.

Vectors become integer weights.  Candidates are dealt into shards that one task
can hold, and every shard meets every query, so no task sees all rows and
nothing is broadcast.  In a shard, candidates with similar weights lie side by
side and are cut into ranges of 64, the blocks.  A block keeps the largest and
the smallest weight of each component; their products with a query's weights,
summed, bound every score inside.  Each query visits its blocks in the order
of that bound, scores whole blocks at once, and stops when the next bound is
below the k-th best score so far.  The shards' best rows are merged at the end.

Small tables make few shards; queries are then dealt into groups as well, so that
all task slots have work.  Query rows are streamed and never held together.

Defined results for odd input:

* vectors that are NULL, empty or hold a NULL or non-finite component take no part,
  nor do rows without id; components beyond +-2**24 after scaling count as that bound;
* a query only meets vectors of its own length;
* equal scores go to the smaller id; a query with fewer than ``k`` candidates gets all;
* rows that share an id count each as candidates, never for a query of that id;
  as queries they share one list of answers;
* an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.vector_codes import finite, products, to_integers
from tempora.session import parallelism

BLOCK_ROWS = 64
# Components that a shard's candidates hold together: 128 MB as 64-bit integers.
SHARD_COMPONENTS = 1 << 24
NONE = np.iinfo(np.int64).min


def _side_by_side(weights: np.ndarray) -> np.ndarray:
    """An order of the rows that puts similar ones together: each joins the pivot
    (one of up to 256 evenly spaced rows) with which its product is largest
    relative to the pivot's length."""
    pivots = weights[np.linspace(0, len(weights) - 1, min(256, len(weights))).astype(int)].astype(np.float64)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)
    return np.argsort((weights.astype(np.float64) @ pivots.T).argmax(1), kind="stable")


class Shard:
    """Candidates of one shard in blocks, ready to be searched."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        order = _side_by_side(weights)
        self.ids, self.weights = ids[order], weights[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.largest = np.maximum.reduceat(self.weights, starts)
        self.smallest = np.minimum.reduceat(self.weights, starts)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k best candidates of every query: query number, id and score."""
        bounds = products(np.maximum(queries, 0), self.largest) + products(np.minimum(queries, 0), self.smallest)
        order = np.argsort(-bounds, axis=1, kind="stable")
        falling = np.take_along_axis(bounds, order, 1)
        kth = np.full(len(queries), NONE)
        best = (np.zeros(0, np.int64),) * 3
        begin, width, blocks = 0, 1, bounds.shape[1]
        while begin < blocks:
            # The next blocks of every query that can still hold one of its k best.
            open_ = falling[:, begin : begin + width] >= kth[:, None]
            if not open_.any():
                break
            query, step = np.nonzero(open_)
            block = order[query, begin + step]
            found = [best]
            by_block = np.argsort(block, kind="stable")
            for group in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                rows, at = query[group], block[group[0]] * BLOCK_ROWS
                here = self.ids[at : at + BLOCK_ROWS]
                scores = products(queries[rows], self.weights[at : at + BLOCK_ROWS])
                row, place = np.nonzero((scores >= kth[rows, None]) & (here[None, :] != ids[rows, None]))
                found.append((rows[row], here[place], scores[row, place]))
            number, hit, score = (np.concatenate(x) for x in zip(*found))
            sort = np.lexsort((hit, -score, number))
            number, hit, score = number[sort], hit[sort], score[sort]
            rank = np.arange(len(number)) - np.searchsorted(number, number)
            kth[number[rank == k - 1]] = score[rank == k - 1]
            best = tuple(x[rank < k] for x in (number, hit, score))
            begin, width = begin + width, width * 2
        return best


def _search(batches: Iterator[pa.RecordBatch], scale: int, k: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cell, candidates before queries: index the first, answer the second."""
    cell, shard, held = None, None, []
    for batch in batches:
        cells = list(zip(*(batch.column(c).to_pylist() for c in ("length", "shard", "team"))))
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        start = 0
        while start < len(cells):
            end = start + 1
            while end < len(cells) and cells[end] == cells[start] and asks[end] == asks[start]:
                end += 1
            if cells[start] != cell:
                cell, shard, held = cells[start], None, []
            part = batch.slice(start, end - start)
            ids, weights = part.column("id").to_numpy(), to_integers(part.column("vector"), scale)
            if not asks[start]:
                held.append((ids, weights))
            elif held or shard:
                if shard is None:
                    shard, held = Shard(*(np.concatenate(x) for x in zip(*held))), []
                number, hit, score = shard.search(ids, weights, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[number]), pa.array(hit), pa.array(score)], names=["query_id", "id", "score"]
                )
            start = end


def search_vectors(df: DataFrame, id_column: str, vector_column: str, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(``query_id``, ``rank``, ``id``, ``score``): the ``k`` best other rows for every row where ``queries`` holds."""
    sound = df.filter(finite(F.col(vector_column)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.size(vector_column).alias("length"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    )
    size = sound.agg(F.sum(F.col("length").cast("long")).alias("components")).first()["components"] or 0
    shards = max(1, -(-size // SHARD_COMPONENTS))
    teams = max(1, -(-2 * parallelism(df.sparkSession) // shards))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own_shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    own_team = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(teams)).cast("int").alias("team")
    candidates = sound.select("id", "vector", "length", F.lit(False).alias("asks"), own_shard, every(teams).alias("team"))
    asking = sound.filter("asks").select("id", "vector", "length", "asks", every(shards).alias("shard"), own_team)
    cell = ["length", "shard", "team"]
    found = (
        candidates.union(asking)
        .repartition(*cell)
        .sortWithinPartitions(*cell, "asks")
        .mapInArrow(lambda batches: _search(batches, scale, k), "query_id long, id long, score long")
    )
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
