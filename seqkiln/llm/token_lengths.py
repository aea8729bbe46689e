"""Exact histogram of encoded document lengths, with totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.llm.tokenizing import load_encoder
from seqkiln.session import work_path

_BLOCK = 4096


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of token ids of each text; a null text has none."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(tokenizer)
        for texts in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def length_histogram(df: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length, with what a context limit of that length would mean.

    ``documents`` have this length and ``tokens`` together; ``documents_over`` are longer;
    ``tokens_kept`` is the total when every document is cut to this length, ``tokens_cut`` the rest;
    ``share_within`` is the share of documents no longer than this (their quantile).  For a limit
    between two listed lengths a < L < b: kept(L) = kept(a) + (L - a) * documents_over(a).
    Null lengths are left out; an empty table gives no row.

    Documents are added up by length before anything moves, and this count is stored, so that no
    text is encoded twice.  Running sums go over blocks of lengths, then over the few block totals,
    so no task gets all lengths.
    """
    counts = (
        df.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("length"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("length") * F.col("documents"))
        .withColumn("_block", F.floor(F.col("length") / _BLOCK))
    )
    path = work_path(df.sparkSession, "length-counts")
    counts.write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    totals = counts.groupBy("_block").agg(F.sum("documents").alias("_d"), F.sum("tokens").alias("_t"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "_block",
        F.coalesce(F.sum("_d").over(later), F.lit(0)).alias("_later_d"),
        F.coalesce(F.sum("_t").over(later), F.lit(0)).alias("_later_t"),
        F.sum("_d").over(Window.partitionBy()).alias("_all_d"),
        F.sum("_t").over(Window.partitionBy()).alias("_all_t"),
    )
    longer = Window.partitionBy("_block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("_later_d")
    tokens_over = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("_later_t")
    return (
        counts.join(totals, "_block")
        .withColumn("documents_over", over)
        .withColumn("tokens_cut", tokens_over - F.col("length") * F.col("documents_over"))
        .select(
            "length",
            "documents",
            "tokens",
            "documents_over",
            (F.col("_all_t") - F.col("tokens_cut")).alias("tokens_kept"),
            "tokens_cut",
            (1 - F.col("documents_over") / F.col("_all_d")).alias("share_within"),
        )
    )
