"""Dense 0-based positions in a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.  Instead the
rows are range-partitioned on the order, sorted within each range and checkpointed so
that the ranges and the order inside them are fixed even if a task is retried.  Each row
then gets its index inside its range, and the ranges' sizes (one small row per range)
give the offset of every range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.session import reliable_checkpoint, shuffle_partitions

_INDEX_BITS = 33


def with_dense_position(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (bigint), the row's 0-based place in ``order``.

    ``order`` must be a total order (no two rows tie) for the result to be unique.
    """
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    ranged = reliable_checkpoint(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_seqkiln_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_seqkiln_range", F.shiftright("_seqkiln_mid", _INDEX_BITS)).withColumn(
        "_seqkiln_idx", F.col("_seqkiln_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    )
    # One row per range: a bounded table (at most n rows), so the window and broadcast are safe.
    sizes = tagged.groupBy("_seqkiln_range").agg(F.count(F.lit(1)).alias("_seqkiln_n"))
    offsets = sizes.select(
        "_seqkiln_range",
        F.coalesce(
            F.sum("_seqkiln_n").over(
                Window.orderBy("_seqkiln_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_seqkiln_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_seqkiln_range").withColumn(
        name, (F.col("_seqkiln_off") + F.col("_seqkiln_idx")).cast("long")
    )
    return out.drop("_seqkiln_mid", "_seqkiln_range", "_seqkiln_idx", "_seqkiln_off")
