"""Parquet table writers with the guarantees the jobs need.

* ``write_table`` replaces a table.
* ``append_new`` appends only rows whose key the table does not hold yet,
  so re-running a load or resuming it after a failure never writes a key
  twice.  The check is an anti-join against the key column of the table
  (one pruned column), shuffled like any join.
* ``write_batch`` writes one micro-batch into its own ``batch_id=N``
  folder, replacing that folder only; a replayed micro-batch rewrites the
  same rows, so streaming output is exactly once.
* ``read_latest`` reads such a table as an upserted table: for each key
  the row of the latest batch (or the largest ``order``), which is how
  changed aggregates are merged without a transactional table format.
* ``write_tagged`` writes each tag of a tagged frame as its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new(df: DataFrame, path: str, key: Sequence[str] = ("seq",)) -> None:
    """Append the rows of ``df`` whose ``key`` is not in the table yet.

    A row with a NULL in its key is new unless the table holds a row equal in
    every column.
    """
    spark = df.sparkSession
    fresh = df
    if table_exists(spark, path):
        held = spark.read.parquet(path)
        whole = F.lit(True)
        for k in key:
            whole = whole & F.col(k).isNotNull()
        rest = df.filter(~whole)
        same = [rest[c].eqNullSafe(held[c]) for c in df.columns]
        fresh = df.filter(whole).join(held.select(*key), list(key), "left_anti").unionByName(
            rest.join(held, same, "left_anti")
        )
    fresh.write.mode("append").parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder, replacing only that folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_latest(
    spark: SparkSession,
    path: str,
    key: Sequence[str],
    order: Sequence[str] = (BATCH_COLUMN,),
) -> DataFrame:
    """The latest row per key of a table written by ``write_batch``.

    "Latest" is the largest ``order`` tuple (by default the batch number),
    chosen with a partial ``max`` of a struct, so a hot key is combined
    per task before the shuffle.
    """
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in key]
    latest = table.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values])).alias("_r")
    )
    return latest.select(*key, *[F.col(f"_r._v_{c}").alias(c) for c in values if c != BATCH_COLUMN])


def write_tagged(df: DataFrame, path: str, tag: str = "tag") -> None:
    """One output folder per tag value (``tag=side``, ``tag=main`` ...)."""
    df.write.mode("overwrite").partitionBy(tag).parquet(path)
