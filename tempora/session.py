"""Session helpers shared by jobs.

Jobs are handed a session they do not own, so they only touch settings
that change results (the time zone used to render epoch milliseconds) and
read the shared state folder from the session instead of inventing one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, whatever the caller's default."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def state_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh scratch folder, which is then
    recorded in the session so every later call agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="tempora-state-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


class ScratchTable:
    """``df`` written as a Parquet table in the shared checkpoint folder; ``frame`` reads it.

    The plan above it is computed once; later steps - and a retry after a
    lost executor - read the written files instead of replaying it.  The
    folder is new for every table and lives under ``spark.checkpoint.dir``,
    never on a machine-local path.  Nothing reads this write's shuffle files
    again, so Spark is told to remove them when it ends.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._path = new_run_dir(self._spark, "stage")
        before = self._spark.conf.get(SHUFFLE_CLEANUP, None)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(self._path)
        finally:
            if before is None:
                self._spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self._spark.conf.set(SHUFFLE_CLEANUP, before)
        self.frame = self._spark.read.parquet(self._path)

    def remove(self) -> None:
        """Delete the table's own folder, once nothing needs ``frame`` any more."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return ScratchTable(df).frame


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the state root that no earlier run has used."""
    return os.path.join(state_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def parallelism(spark: SparkSession) -> int:
    """Task slots worth of partitions, used to size small summaries."""
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return 8
