"""Extraction from a table the cluster already holds: key lists, per-batch results, row ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.functions.ranking import with_dense_position
from seqkiln.operators.joins import join_lookup


_TOP_ROWS = 10_000  # the end of a row range up to which it is read by a top-n selection


def key_list_filter(table: DataFrame, keys: DataFrame, key: str, keys_key: str | None = None) -> DataFrame:
    """Rows of ``table`` whose ``key`` equals some non-null key, each once however often requested."""
    kk = keys_key or key
    wanted = keys.select(F.col(kk).alias(key)).where(F.col(key).isNotNull()).distinct()
    return join_lookup(table, wanted, key, "left_semi").select(*[F.col(f"`{c}`") for c in table.columns])


def per_batch_results(table: DataFrame, requests: DataFrame, key: str, batch: str, requests_key: str | None = None) -> DataFrame:
    """One row per (batch, table row whose key the batch requested); a row requested by two
    batches appears twice.  ``batch`` comes first, then the table's columns."""
    rk = requests_key or key
    wanted = requests.select(batch, F.col(rk).alias(key)).where(F.col(key).isNotNull()).distinct()
    joined = wanted.join(table, key)
    return joined.select(batch, *[F.col(f"`{c}`") for c in table.columns])


def row_range(df: DataFrame, order: list[str], skiprows: int, nrows: int, name: str = "position") -> DataFrame:
    """Rows at 0-based places ``skiprows`` <= position < ``skiprows + nrows`` in ``order``.

    A block near the start comes from a top-n selection, in which no task holds more than the
    rows up to the block's end; further on the whole table gets positions.
    """
    if skiprows + nrows <= _TOP_ROWS:
        block = df.orderBy(*order).offset(skiprows).limit(nrows)
        place = F.row_number().over(Window.orderBy(*order)) - 1 + skiprows
        return block.withColumn(name, place.cast("long"))
    placed = with_dense_position(df, order, name=name)
    return placed.where((F.col(name) >= F.lit(skiprows)) & (F.col(name) < F.lit(skiprows + nrows)))
