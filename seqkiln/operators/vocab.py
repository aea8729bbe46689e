"""Token vocabularies: frequency counts, dense ids by frequency, extension, encoding.

A vocabulary is a table ``token string, token_id int`` with ids 0..V-1.  Ids are given
by descending count, ties broken by the token in code-point order, so the result never
depends on input order.  Extension only appends: existing ids never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqkiln.functions.ranking import with_dense_position
from seqkiln.operators.events import FEED, EventColumns
from seqkiln.operators.joins import join_lookup


def token_counts(events: DataFrame, token: str = FEED.token) -> DataFrame:
    """``token, count``: rows per token (partial aggregation absorbs hot tokens map-side)."""
    return events.groupBy(token).agg(F.count(F.lit(1)).alias("count"))


def rank_tokens(counts: DataFrame, token: str = FEED.token, name: str = "rank") -> DataFrame:
    """Add ``name`` (int): 0-based place by count descending, then token ascending."""
    ranked = with_dense_position(counts, [F.col("count").desc(), F.col(token).asc()], name=name)
    return ranked.withColumn(name, F.col(name).cast("int"))


def build_vocabulary(events: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """``token, token_id, count`` for every distinct token of de-duplicated clean events."""
    ranked = rank_tokens(token_counts(events, cols.token), cols.token, "token_id")
    return ranked.select(F.col(cols.token).alias("token"), "token_id", "count")


def extend_vocabulary(vocab: DataFrame, events: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """Append the events' unseen tokens to ``vocab`` with ids V, V+1, ... by count then token.

    Returns ``token, token_id, is_new``; existing rows are unchanged.  Applying it again
    with the same events adds nothing.
    """
    size = vocab.count()
    counts = token_counts(events, cols.token).withColumnRenamed(cols.token, "token")
    new = counts.join(vocab.select("token"), "token", "left_anti")
    ranked = rank_tokens(new, "token", "pos")
    added = ranked.select(
        "token", (F.lit(size) + F.col("pos")).cast("int").alias("token_id"), F.lit(True).alias("is_new")
    )
    old = vocab.select("token", F.col("token_id").cast("int"), F.lit(False).alias("is_new"))
    return old.unionByName(added)


def encode_tokens(
    events: DataFrame,
    vocab: DataFrame,
    token: str = FEED.token,
    how: str = "left",
    vocab_rows: int | None = None,
) -> DataFrame:
    """Attach ``token_id`` by exact token match (``how='left'`` keeps unknown tokens as null,
    ``how='inner'`` drops them).  The vocabulary is broadcast only below a checked size."""
    lookup = vocab.select(F.col("token").alias(token), F.col("token_id").cast("int"))
    return join_lookup(events, lookup, token, how, lookup_rows=vocab_rows)
