"""Session helpers: the shared work folder and reliable checkpoints.

Jobs cut long lineages and keep numbered results stable by writing them to the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage on a
cluster; a local folder is only created when the setting is absent (local runs, tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent and no checkpoint folder was set on the context, a local
    folder is created and set; that only suits local runs and tests.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqkiln-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/seqkiln/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps depend on a fixed partitioning and row order (dense positions)
    or where an expensive step must run once even when executors are lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Rows of a shuffle that one task should get at most; few enough to be sorted and grouped in a task's memory.
PARTITION_ROWS = 250_000
_FEW_PARTITIONS = 8


def partitions_for(spark: SparkSession, rows: int) -> int | None:
    """How many partitions ``rows`` rows need, or None if so few that the session's setting will do.

    Adaptive execution merges partitions of the session's number by their compressed size, which can leave millions of
    rows to a task; it does not merge a number that is asked for.
    """
    needed = -(-rows // PARTITION_ROWS)
    return needed if needed > min(_FEW_PARTITIONS, shuffle_partitions(spark)) else None


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_released(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet, delete the shuffle files that this took, and return the table.

    Jobs of many written steps would otherwise hold the shuffle files of all of them until the JVM collects garbage.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
