"""State that a stream keeps in tables beside its checkpoint.

Every micro-batch writes its own folder and reads those of earlier ones, so one that is
replayed reads and writes the same again.  Single values are carried from each
micro-batch to the next.  Keyed values are written when they change, and every
``FULL_EVERY`` micro-batches all of them: a bounded number of folders then holds
the state, and older ones can be archived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.sinks import read_table, table_exists, write_batch
from tempora.streaming.jobs import StreamRun

FULL_EVERY = 16


def read_batches(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """The folders of micro-batches ``first`` to ``last``, without listing the others."""
    root = path.rstrip("/")
    return spark.read.option("basePath", root).parquet(*[f"{root}/batch_id={i}" for i in range(first, last + 1)])


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The number of the latest micro-batch that wrote the table; None if none did."""
    if not table_exists(spark, path):
        return None
    return read_table(spark, path).agg(F.max("batch_id")).first()[0]


def latest_values(spark: SparkSession, path: str, key: Sequence[str], value: str, batch_id: int) -> DataFrame | None:
    """The latest ``value`` of every ``key`` before micro-batch ``batch_id``; rows without one are skipped."""
    if batch_id == 0:
        return None
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    rows = read_batches(spark, path, full, batch_id - 1).filter(F.col(value).isNotNull())
    return rows.groupBy(*key).agg(F.max_by(value, "batch_id").alias(value))


def is_full(batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` has to write the values it didn't change, too."""
    return batch_id > 0 and batch_id % FULL_EVERY == 0


def running_largest(
    run: StreamRun, batch: DataFrame, values: dict[str, Column], batch_id: int
) -> tuple[dict[str, int | None], dict[str, int | None]]:
    """Largest ``values`` of all earlier micro-batches, and with this one's, which are noted."""
    spark, table = batch.sparkSession, run.table("clock")
    before = dict.fromkeys(values)
    if batch_id > 0:
        before = read_batches(spark, table, batch_id - 1, batch_id - 1).select(*values).first().asDict()
    here = batch.agg(*[F.max(value).alias(name) for name, value in values.items()]).first().asDict()
    now = {n: max((x for x in (before[n], here[n]) if x is not None), default=None) for n in values}
    write_batch(spark.range(1).select(*[F.lit(now[n]).cast("bigint").alias(n) for n in values]), table, batch_id)
    return before, now


class Aligned:
    """Two streams in time order: rows wait until both streams are ``lateness_ms`` past them.

    Rows carry ``ts_ms`` and the number of their stream, 1 or 2, in ``_input``.  A
    row that arrives later still is too late for its place; it goes to the
    ``late`` table instead.
    """

    def __init__(self, run: StreamRun, lateness_ms: int):
        self.run = run
        self.lateness_ms = lateness_ms

    def _complete(self, largest: dict[str, int | None]) -> Column:
        """Whether a row's time is complete; never while one of the streams is silent."""
        seen = list(largest.values())
        if None in seen:
            return F.lit(False)
        return F.col("ts_ms") <= F.lit(min(seen) - self.lateness_ms).cast("bigint")

    def release(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of this and earlier micro-batches that are complete now."""
        times = {f"input_{i}": F.when(F.col("_input") == i, F.col("ts_ms")) for i in (1, 2)}
        before, now = running_largest(self.run, batch, times, batch_id)
        write_batch(batch.filter(self._complete(before)), self.run.table("late"), batch_id)
        rows = batch.filter(~self._complete(before))
        if batch_id > 0:
            rows = rows.unionByName(self._held(batch.sparkSession, batch_id - 1))
        write_batch(rows.filter(~self._complete(now)), self.run.table("held"), batch_id)
        return rows.filter(self._complete(now))

    def _held(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return read_batches(spark, self.run.table("held"), batch_id, batch_id).drop("batch_id")

    def waiting(self, like: DataFrame) -> DataFrame:
        """The rows still held back, with the columns of ``like``."""
        spark = like.sparkSession
        last = last_batch(spark, self.run.table("held"))
        return spark.createDataFrame([], like.schema) if last is None else self._held(spark, last)
