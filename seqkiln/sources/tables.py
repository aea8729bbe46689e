"""Reading the input tables of a job: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqkiln.session import work_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet.  Partitioned writes overwrite only the partitions they produce."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def store_counted(df: DataFrame, kept: Column, counts: dict[str, Column], out: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Store the rows of ``df`` that are ``kept``, and counts over all its rows from the same pass.

    The rows go to ``<out>/rows`` as Parquet and the counts to ``<out>/counts`` as one line of JSON;
    both are returned too.  Without ``out`` a fresh folder in the session's work folder is used.
    """
    spark = df.sparkSession
    out = out or work_path(spark, "counted")
    seen = Observation()
    df.observe(seen, *(c.alias(name) for name, c in counts.items())).where(kept).write.parquet(f"{out}/rows")
    found = {name: int(seen.get[name]) for name in counts}
    spark.range(1, numPartitions=1).select(*(F.lit(n).alias(name) for name, n in found.items())).write.json(f"{out}/counts")
    return spark.read.parquet(f"{out}/rows"), found
