"""Shard datasets: sequence tables stored as Parquet partitioned by ``split`` and ``shard``.

One directory per (split, shard) lets readers open a single shard, and filters on the
two columns prune whole directories before any file is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SHARD_KEYS = ["split", "shard"]


def write_shards(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a shard dataset.

    ``overwrite`` replaces the dataset.  ``append`` adds the shards not yet present and
    leaves present shards untouched, so rerunning an append after a stop writes each
    shard exactly once.
    """
    if mode == "overwrite":
        df.repartition(*SHARD_KEYS).write.mode("overwrite").partitionBy(*SHARD_KEYS).parquet(path)
        return
    if mode != "append":
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark = df.sparkSession
    try:
        present = spark.read.parquet(path).select(*SHARD_KEYS).distinct()
        df = df.join(F.broadcast(present), SHARD_KEYS, "left_anti").select(*df.columns)
    except AnalysisException:
        pass  # nothing written yet
    df.repartition(*SHARD_KEYS).write.mode("append").partitionBy(*SHARD_KEYS).parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The whole shard dataset, columns in their stored order."""
    return spark.read.parquet(path)


def shard_range_filter(limits: dict[str, int]) -> Column:
    """Shards 1..N of each split, with N given per split; splits absent or with N = 0 match nothing."""
    cond = F.lit(False)
    for split, n in limits.items():
        if n > 0:
            cond = cond | ((F.col("split") == F.lit(split)) & F.col("shard").between(1, n))
    return cond


def scan_shards(spark: SparkSession, path: str, limits: dict[str, int], with_gaps: bool = True) -> DataFrame:
    """Rows of shards 1..N per split; only those shards' directories are read."""
    df = read_shards(spark, path).where(shard_range_filter(limits))
    return df if with_gaps else df.drop("gaps")


def scan_splits(spark: SparkSession, path: str, splits: list[str], with_gaps: bool = False) -> DataFrame:
    """Rows of exactly the requested splits; only their directories are read."""
    df = read_shards(spark, path).where(F.col("split").isin(list(splits)))
    return df if with_gaps else df.drop("gaps")
