"""Tables that rows are merged into by key.

Each merge writes a whole new version of the table beside the old one, in the folder
``version=N``.  Spark puts ``_SUCCESS`` there last, and readers take the newest version
that has it: they switch over in one step and never see half a merge.  A merge that
died is simply repeated.  One merge runs at a time.  Keep tables that are too
large to be rewritten by each merge in parts, one path a day for instance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished versions."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files or [])


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table; None before the first merge."""
    finished = _versions(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/version={finished[-1]}") if finished else None


def merge_into(df: DataFrame, path: str, key: Sequence[str], order: Sequence[str] = ()) -> None:
    """Merge ``df`` into the table at ``path``: one row per ``key``.

    The row with the largest ``order`` stays, and of equal ones that of ``df``;
    without ``order`` rows of ``df`` always replace the table's.  Rows are
    combined before the shuffle, so a key with many rows isn't gathered.
    """
    spark = df.sparkSession
    rows = df.withColumn("_fresh", F.lit(1))
    held = read_merged(spark, path)
    if held is not None:
        rows = held.withColumn("_fresh", F.lit(0)).unionByName(rows)
    rest = F.struct(*[c for c in df.columns if c not in key])
    merged = rows.groupBy(*key).agg(F.max_by(rest, F.struct(*order, "_fresh")).alias("_row"))
    columns = [F.col(c) if c in key else F.col("_row")[c].alias(c) for c in df.columns]
    version = max(_versions(spark, path), default=0) + 1
    merged.select(*columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")
