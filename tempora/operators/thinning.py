"""Thinning readings for long-term storage.

A reading is kept when it moves more than ``step`` from the sensor's last kept
reading.  Which readings are kept depends on the one kept before, so the scan is
sequential by nature; a sensor with a large share of all rows would be one long task.

Each sensor's time is therefore cut into pieces that are scanned side by side:

1. every piece is scanned as if nothing came before it, for the value it ends with;
2. the values are passed on from piece to piece.  A piece whose readings all lie within
   ``step`` of what it gets passes that on unchanged.  Others are scanned again if they
   get a value they weren't scanned with;
3. this is repeated until no piece needs another scan.  Two scans of a piece that start
   from different values soon keep the same reading and then agree, so this mostly
   takes two or three turns.  Where they never agree, it takes a turn for each piece at most.

The readings are sorted once.  The first scan packs them in order into arrays, in a table
that the later scans read, so these shuffle and sort a few packs in place of all readings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tempora.operators.histories import sound_temperature
from tempora.operators.prefix import ROWS_PER_BUCKET, bucket_count, bucket_number, spread_bounds
from tempora.operators.scan import arranged, ordered_scan, python_values, to_batch
from tempora.session import cut_lineage

_PACKS = (
    "id string, _piece long, _pack long, _to double, "
    "seq array<long>, ts_ms array<long>, temperature array<double>"
)
_ENDS = "id string, _piece long, _from double, _to double"
_PASSED = "id string, _piece long, _from double, _scan boolean"
_KEPT = "seq long, id string, ts_ms long, temperature double"


def _kept(temperatures: list[float], begin: int, end: int, last: float | None, step: float) -> tuple[list[int], float]:
    """Places of the readings to keep after the value ``last``, and the last one's value."""
    kept = []
    if last is None:
        last = temperatures[begin]
        kept.append(begin)
    for i in range(begin, end):
        if abs(temperatures[i] - last) > step:
            last = temperatures[i]
            kept.append(i)
    return kept, last


def _packed(step: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the sorted readings of each piece into arrays.

    ``_to`` is the value last kept by then if nothing came before the piece.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(_PACKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = last = None
        number = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            temperatures = python_values(batch.column("temperature"))
            edges = [*_first_rows(batch), batch.num_rows]
            firsts = batch.select(["id", "_piece"]).take(pa.array(edges[:-1], pa.int64()))
            to = []
            for found, begin, end in zip(zip(*map(python_values, firsts.columns)), edges, edges[1:]):
                _, last = _kept(temperatures, begin, end, last if found == key else None, step)
                key = found
                to.append(last)
            numbers = pa.array(range(number, number + len(to)), pa.int64())
            number += len(to)
            offsets = pa.array(edges, pa.int32())
            arrays = [
                pa.ListArray.from_arrays(offsets, batch.column(c), type=schema.field(c).type)
                for c in ("seq", "ts_ms", "temperature")
            ]
            yield pa.RecordBatch.from_arrays([*firsts.columns, numbers, pa.array(to, pa.float64()), *arrays], schema=schema)

    return run


def _first_rows(batch: pa.RecordBatch) -> list[int]:
    """Where the rows of each sensor and piece begin in a sorted batch."""
    new = np.ones(batch.num_rows, bool)
    ids = batch.column("id").dictionary_encode(null_encoding="encode").indices.to_numpy()
    pieces = batch.column("_piece").to_numpy()
    new[1:] = (ids[1:] != ids[:-1]) | (pieces[1:] != pieces[:-1])
    return np.flatnonzero(new).tolist()


def _thinned(step: float, only_end: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scans the packs of each piece in order, starting from its value ``_from``.

    Gives the kept readings, or with ``only_end`` the value each piece ends with.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(_ENDS if only_end else _KEPT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = start = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            packs = batch.column("temperature")
            edges = (packs.offsets.to_numpy() - packs.offsets[0].as_py()).tolist()
            temperatures = python_values(packs.flatten())
            starts = zip(*(python_values(batch.column(c)) for c in ("id", "_piece", "_from")))
            ends, rows, of_pack = [], [], []
            for i, (sensor, piece, value) in enumerate(starts):
                if (sensor, piece) != key:
                    if key is not None:
                        ends.append((*key, start, last))
                    key, start, last = (sensor, piece), value, value
                kept, last = _kept(temperatures, edges[i], edges[i + 1], last, step)
                rows += kept
                of_pack += [i] * len(kept)
            if only_end and ends:
                yield to_batch(ends, schema)
            elif rows and not only_end:
                at = pa.array(rows, pa.int64())
                found = {c: batch.column(c).flatten().take(at) for c in ("seq", "ts_ms", "temperature")}
                found["id"] = batch.column("id").take(pa.array(of_pack, pa.int64()))
                yield pa.RecordBatch.from_arrays([found[name] for name in schema.names], schema=schema)
        if only_end and key is not None:
            yield to_batch([(*key, start, last)], schema)

    return run


class _PassOn:
    """Passes values along the pieces of one sensor.

    A piece's row (``_low`` set) comes after the rows of its scans so far.
    """

    def __init__(self, step: float):
        self.step = step

    def open(self, key):
        self.value, self.ends = None, {}
        return []

    def rows(self, key, cols):
        out = []
        for piece, low, high, more, start, end in zip(*(cols[c] for c in ("_piece", "_low", "_high", "_more", "_from", "_to"))):
            if low is None:
                self.ends[start] = end
                continue
            value = self.value
            quiet = value is not None and high - value <= self.step and value - low <= self.step
            scan = more and not quiet and value not in self.ends
            out.append((key[0], piece, value, scan))
            if more and not quiet:
                # Without a scan from this value, the end of another scan is the best guess.
                self.value = self.ends[None] if scan else self.ends[value]
            self.ends = {}
        return out

    def close(self, key):
        return []


def thin(readings: DataFrame, step: float = 0.25, rows_per_piece: int = ROWS_PER_BUCKET) -> DataFrame:
    """The readings that differ by more than ``step`` from their sensor's last kept one.

    Readings are taken by ``(ts_ms, seq)``; a sensor's first is kept.  Faulty
    temperatures are left out.  Readings without an id count as one sensor.
    """
    sound = readings.filter(sound_temperature()).select("seq", "id", "ts_ms", "temperature")
    times = spread_bounds(sound.select("ts_ms"), "ts_ms")
    rows = sound.withColumn("_piece", bucket_number(F.col("ts_ms"), times, bucket_count(times, 1, rows_per_piece)))
    packs = cut_lineage(arranged(rows, ["id", "_piece"], ["ts_ms", "seq"]).mapInArrow(_packed(step), _PACKS))
    following = F.lead("_piece").over(Window.partitionBy("id").orderBy("_piece"))
    pieces = cut_lineage(
        packs.groupBy("id", "_piece")
        .agg(
            F.min(F.array_min("temperature")).alias("_low"),
            F.max(F.array_max("temperature")).alias("_high"),
            F.max_by("_to", "_pack").alias("_to"),
        )
        .withColumn("_more", following.isNotNull())
    )

    def scan(starts: DataFrame, only_end: bool) -> DataFrame:
        starts = starts.select(F.col("id").alias("_id"), F.col("_piece").alias("_at"), "_from")
        here = F.col("id").eqNullSafe(F.col("_id")) & (F.col("_piece") == F.col("_at"))
        needed = ["temperature"] if only_end else ["seq", "ts_ms", "temperature"]
        begun = packs.join(starts, here).select("id", "_piece", "_pack", "_from", *needed)
        return arranged(begun, ["id", "_piece"], ["_pack"]).mapInArrow(_thinned(step, only_end), _ENDS if only_end else _KEPT)

    # The last piece of a sensor passes nothing on, so only its final scan counts.
    ends = pieces.filter("_more").select("id", "_piece", F.lit(None).cast("double").alias("_from"), "_to")
    pieces = pieces.drop("_to")
    while True:
        known = pieces.unionByName(ends, allowMissingColumns=True).withColumn("_last", F.col("_low").isNotNull())
        passed = cut_lineage(ordered_scan(known, ["id"], ["_piece", "_last"], lambda: _PassOn(step), T.StructType.fromDDL(_PASSED)))
        missing = passed.filter("_scan")
        if missing.isEmpty():
            return scan(passed, False)
        ends = ends.unionByName(cut_lineage(scan(missing, True)))
