"""Near-duplicate documents by MinHash with sequential Bayesian checks.

1. Every text becomes its set of word shingles and a MinHash signature.
   Texts with equal sets form one class and go on as one.
2. Signatures are cut into bands.  Classes that agree on a band share a
   bucket; each is compared with one member of the bucket, the hub, so a
   bucket costs as many pairs as it has members.
3. Candidate signatures are compared batch by batch.  After each batch the
   posterior chance that the pair is similar enough is known; below
   ``miss`` the pair is dropped.  Survivors are checked on their full sets.
4. Links form components.  Where a bucket still holds several components,
   members of different ones are compared on their full sets, in blocks of
   bounded size that report one link for any two components.  So no link is
   lost for want of a hub, and no group is written out pair by pair.

With 20 bands of 6 values a pair at the 0.85 threshold shares a bucket with
probability above 0.9999.

Odd input: NULL and blank texts have no shingles and are linked with
nothing; texts shorter than a shingle count as one shingle.  Rows without an
id are kept and belong to no component.  Rows that share an id are judged by
their own texts.  Only the id and text columns are read, so others cannot
clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.components import connected_components
from tempora.session import cut_lineage

BANDS = 20
BAND_VALUES = 6
HASHES = BANDS * BAND_VALUES
BATCH = 20
BLOCK_ROWS = 1000
SLICE = 2048
CACHED_WORDS = 500_000

_seeds = np.random.default_rng(20240501)
_FACTORS = (_seeds.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _seeds.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)[:, None]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, tokens), np.uint64, len(tokens))
    width = min(width, len(tokens))
    code = np.full(len(tokens) - width + 1, width, np.uint64)
    for k in range(width):
        code = _mix(code * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(code)])
    return np.unique(code)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over the set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (_FACTORS * low[i : i + 2048] + _SHIFTS).min(axis=1), out=least)
    return least


@lru_cache
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """Per batch, the fewest equal values with which a pair stays in.

    With a uniform prior the chance that similarity reaches t, given m equal
    values of n, is that of at most m successes in n + 1 draws at t.
    """
    t = percent / 100
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, 0
        while m <= n:
            total += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if total >= miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def may_be_similar(a: np.ndarray, b: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Which rows of two signature matrices survive every batch."""
    alive = np.arange(len(a))
    equal = np.zeros(len(a), np.int64)
    for i, least in enumerate(least_matches(percent, miss)):
        part = slice(i * BATCH, (i + 1) * BATCH)
        equal[alive] += (a[alive, part] == b[alive, part]).sum(axis=1)
        alive = alive[equal[alive] >= least]
    return alive


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, HASHES)


def _features(width: int) -> Callable:
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, width)
                if len(found):
                    rows.append((len(found), xxhash.xxh3_128_digest(found), signature(found).tobytes()))
                else:
                    rows.append((0, None, None))
            yield pd.concat(
                [batch[["id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_shingles", "key", "signature"])], axis=1
            )

    return compute


def _full_sets(width: int) -> Callable:
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t, width) for t in batch["text"]]
            yield pd.DataFrame({"key": [xxhash.xxh3_128_digest(f) for f in found], "found": [f.tobytes() for f in found]})

    return compute


def _bridges(percent: int) -> Callable:
    """Links between different components of one bucket block, one for each two.

    The common shingles of all pairs at once are a product of the block's
    set-by-shingle matrix with itself, built a slice of shingles at a time.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        component = group["component"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["found"]]
        size = np.array([len(x) for x in sets])
        row = np.repeat(np.arange(len(sets)), size)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = times > 1
        row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for low in range(0, int(shared.sum()), SLICE):
            part = slice(*np.searchsorted(column, [low, low + SLICE]))
            held = np.zeros((len(sets), SLICE), np.float32)
            held[row[part], column[part] - low] = 1
            common += held @ held.T
        similar = 100 * common >= percent * (size[:, None] + size - common)
        x, y = np.nonzero(similar & (component[:, None] < component))
        return pd.DataFrame({"a": component[x], "b": component[y]}).drop_duplicates()

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Batches are sorted by group; the last group of a batch may go on in the next.
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            marks = batch[["bucket", "i", "j"]].to_numpy()
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1)]
            for a, b in zip(cuts, cuts[1:]):
                yield compare(batch.iloc[a:b])
            rest = batch.iloc[cuts[-1] :]
        if rest is not None and len(rest):
            yield compare(rest)

    return compute


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The (x, y) pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def promising(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.zeros(len(a), bool)
        out[may_be_similar(_matrix(a), _matrix(b), percent, miss)] = True
        return pd.Series(out)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    def with_both(frame: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("x", "y"):
            frame = frame.join(table.select(F.col("key").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return frame

    kept = with_both(pairs, nodes, "signature").filter(promising("signature_x", "signature_y")).select("x", "y")
    checked = with_both(kept, sets, "found").filter(similar("found_x", "found_y"))
    return cut_lineage(checked.select("x", "y"))


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    miss: float = 1e-5,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if the shingle sets of ``width`` words have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is
    the smallest id reachable over links and ``kept`` marks its row.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = cut_lineage(
        texts.mapInPandas(_features(width), f"id {id_type}, n_shingles long, key binary, signature binary")
    )
    nodes = cut_lineage(
        features.filter("id is not null and key is not null")
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    )

    size = 4 * BAND_VALUES
    bands = F.explode(
        F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + b * size, size)) for b in range(BANDS)])
    )
    members = nodes.select("key", bands.alias("bucket"))
    hubs = cut_lineage(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("key", "bucket"), "key"))["key"].alias("hub"))
        .filter("size > 1")
    )
    members = cut_lineage(members.join(hubs, "bucket"))
    pairs = (
        members.filter("key <> hub")
        .select(F.least("key", "hub").alias("x"), F.greatest("key", "hub").alias("y"))
        .distinct()
    )
    wanted = members.select("key").distinct().join(nodes, "key").select("id")
    sets = cut_lineage(
        texts.join(wanted.distinct(), "id", "left_semi")
        .mapInPandas(_full_sets(width), "key binary, found binary")
        .dropDuplicates(["key"])
    )

    links = _links(pairs, nodes, sets, percent, miss)
    ids = nodes.select("key", "id")
    edges = links.join(ids.toDF("x", "a"), "x").join(ids.toDF("y", "b"), "y").select("a", "b")
    found = connected_components(edges)

    named = (
        members.join(nodes, "key")
        .join(found, F.col("id") == F.col("node"), "left")
        .select("bucket", "size", "key", F.coalesce("component", "id").alias("component"))
    )
    mixed = cut_lineage(
        named.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low <> high")
        .select("bucket")
    )
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    spread = (
        named.join(mixed, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .select("bucket", "i", "j", "key", "component")
        .join(sets, "key")
        .repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j")
    )
    bridges = cut_lineage(spread.mapInPandas(_bridges(percent), f"a {id_type}, b {id_type}").distinct())
    if not bridges.isEmpty():
        found = connected_components(edges.union(bridges))

    heads = nodes.join(found, F.col("id") == F.col("node"), "left").select(
        "key", F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "id")
    return features.join(heads, "key", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, judged: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that ``judged`` drops; an id with any kept row stays."""
    dropped = judged.groupBy(id_col).agg(F.max("kept").alias("kept")).filter("not kept").select(id_col)
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
