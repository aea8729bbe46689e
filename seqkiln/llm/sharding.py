"""A uniform shuffle of whole rows into shards of exactly equal size.

The rows of each stored chunk are put in random order; a matrix drawn from the multivariate
hypergeometric distribution says how many rows of each chunk go to each shard, which is what a
uniform shuffle of all rows would have sent there; after the exchange, each shard is put in random order again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.operators.joins import join_lookup
from seqkiln.session import work_path

_GROUPS = 1024  # rows of the matrix that the driver draws itself
_BUCKET_ROWS = 100_000  # rows that are put in order together
_NUMPY_LIMIT = 10**9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Number of good items among ``drawn`` ones, for populations of any size.

    NumPy draws up to a thousand million; beyond, the distribution is summed around its mode.
    """
    if good + bad < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    low, high = max(0, drawn - bad), min(good, drawn)
    mode = min(max((drawn + 1) * (good + 1) // (good + bad + 2), low), high)
    share = good / (good + bad)
    reach = int(12 * (drawn * share * (1 - share)) ** 0.5) + 20
    x = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=float)
    with np.errstate(divide="ignore"):
        steps = np.log((good - x[:-1]) * (drawn - x[:-1]) / ((x[1:]) * (bad - drawn + x[1:])))
    weight = np.concatenate([[0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(x[min(np.searchsorted(weight, rng.random() * weight[-1], "right"), len(x) - 1)])


def communication_matrix(rng: np.random.Generator, rows: list[int], shards: list[int]) -> np.ndarray:
    """How many items of each source go to each shard; row and column sums are exact."""
    left, out = list(shards), np.zeros((len(rows), len(shards)), np.int64)
    for i, n in enumerate(rows):
        rest = sum(left)
        for s, room in enumerate(left):
            rest -= room
            out[i, s] = hypergeometric(rng, room, rest, n)
            n -= int(out[i, s])
        left = [room - int(x) for room, x in zip(left, out[i])]
    return out


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (its row's place there, gapless from 0).

    Shard sizes differ by one row at most, and every arrangement is equally likely.  Rows with
    nulls and repeated rows are dealt like any other; columns of these two names are replaced.
    """
    spark = df.sparkSession
    kept = [f"`{c}`" for c in df.columns if c.lower() not in ("shard", "slot")]
    path = work_path(spark, "shuffled-chunks")
    local = df.select(*kept, F.rand(seed).alias("_draw")).sortWithinPartitions("_draw")
    local.select(
        *kept,
        F.spark_partition_id().alias("_chunk"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_rank"),
    ).write.parquet(path)
    stored = spark.read.parquet(path)

    chunks = stored.groupBy("_chunk").agg(F.count(F.lit(1)).alias("n")).withColumn("_group", F.col("_chunk") % _GROUPS)
    groups = chunks.groupBy("_group").agg(F.sum("n").alias("n")).orderBy("_group").collect()
    total = sum(g.n for g in groups)
    sizes = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    drawn = communication_matrix(np.random.default_rng(seed), [g.n for g in groups], sizes)
    of_group = {g["_group"]: row for g, row in zip(groups, drawn)}

    def deal(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_chunk")
        matrix = communication_matrix(
            np.random.default_rng([seed, int(key[0])]), rows["n"].tolist(), of_group[key[0]].tolist()
        )
        return pd.DataFrame({"_chunk": rows["_chunk"], "_ends": list(np.cumsum(matrix, axis=1))})

    path = work_path(spark, "shuffle-matrix")
    chunks.groupBy("_group").applyInPandas(deal, "_chunk int, _ends array<bigint>").write.parquet(path)
    ends = spark.read.parquet(path)

    def dealt(rows: DataFrame) -> DataFrame:
        return join_lookup(rows, ends, "_chunk", max_broadcast_rows=100_000).withColumns(
            {
                "shard": F.size(F.filter("_ends", lambda e: e <= F.col("_rank"))),
                "_order": F.xxhash64(F.lit(seed), F.lit("order"), "_chunk", "_rank"),
            }
        ).withColumn("_bucket", F.pmod("_order", F.lit(total // n_shards // _BUCKET_ROWS + 1)))

    counts = dealt(stored.select("_chunk", "_rank")).groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("_order", "_chunk", "_rank")) - 1
    return (
        dealt(stored)
        .withColumn("_inside", inside)
        .join(starts, ["shard", "_bucket"])
        .select(*kept, "shard", (F.col("_start") + F.col("_inside")).cast("long").alias("slot"))
    )
