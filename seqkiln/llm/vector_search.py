"""Exact search for the largest inner products, with a ball tree in every shard.

Vectors are spread over shards.  First, each shard looks only into the ball that promises most for a
query; the best scores of all shards give every query a score that its results must reach.  Then each
shard goes through its tree, best bound first, and stops at balls that cannot reach it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.session import work_path

_LEAF = 128
_SHARD_ROWS = 16_384
_QUERY_ROWS = 4096
_EXACT = 2.0**53


class BallTree:
    """Distinct integer vectors in nested balls; each vector has the ascending ids of its rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, which = np.unique(vectors[order], axis=0, return_inverse=True)
        ids, which = ids[order], which.ravel()
        order = np.argsort(which, kind="stable")
        self.ids = np.split(ids[order], np.flatnonzero(np.diff(which[order])) + 1)
        self.nodes: list[tuple[np.ndarray, float, np.ndarray | None, int, int]] = []
        self._grow(np.arange(len(self.vectors)))

    def _grow(self, rows: np.ndarray) -> int:
        own = self.vectors[rows].astype(float)
        centre = own.mean(0)
        away = np.linalg.norm(own - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append((centre, away.max(), rows, 0, 0))
        if len(rows) > _LEAF:
            a = own[away.argmax()]
            b = own[np.linalg.norm(own - a, axis=1).argmax()]
            order = np.argsort(own @ (b - a), kind="stable")
            halves = np.array_split(rows[order], 2)
            self.nodes[number] = (centre, away.max(), None, self._grow(halves[0]), self._grow(halves[1]))
        return number

    def search(self, query: np.ndarray, own_id: int, k: int, reach: float, first_only: bool) -> list[tuple[int, int]]:
        """Up to k best (score, -id), none below ``reach``; only from the most promising ball if wanted."""
        query, found = query.astype(float), []
        size = float(np.linalg.norm(query))

        def bound(node: int) -> float:
            centre, radius, *_ = self.nodes[node]
            value = float(centre @ query) + size * radius
            return value + 1e-9 * (abs(value) + size * (radius + float(np.abs(centre).sum()))) + 1e-6

        queue = [(-bound(0), 0)]
        while queue:
            most, node = heapq.heappop(queue)
            if -most < reach:
                break
            _, _, rows, left, right = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    heapq.heappush(queue, (-bound(child), child))
                continue
            scores = self.scores(query, rows)
            for i in np.flatnonzero(scores >= reach):
                ids = self.ids[rows[i]][: k + 1]
                found += [(int(scores[i]), -int(x)) for x in ids[ids != own_id][:k]]
            found = heapq.nlargest(k, found)
            if len(found) == k:
                reach = max(reach, found[-1][0])
            if first_only and len(found) == k:
                break
        return found

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact products, by whole numbers where doubles could round."""
        own = self.vectors[rows]
        if float(np.abs(own).max(initial=0)) * float(np.abs(query).sum()) < _EXACT:
            return own.astype(float) @ query
        return np.array([sum(int(a) * int(b) for a, b in zip(v, query)) for v in own], object)


def whole_numbers(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Turn each component x into floor(scale * x); vectors with null or non-finite ones are left out."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return df.where(F.col(vector).isNotNull() & finite).withColumn(vector, numbers)


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k rows of largest inner product for each query row: query_id, rank, vec_id, score.

    Vectors hold whole numbers.  A query does not find rows of its own id; equal scores go to the
    smaller id; with fewer rows all are returned.  Vectors of another length than the query's, and
    null ids, take no part.  Shards and blocks of queries have a bounded size, so a
    task holds one shard and one block, however many there are.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).dropna()
    asked = queries.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).dropna()
    shards = rows.count() // _SHARD_ROWS + 1
    blocks = asked.count() // _QUERY_ROWS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int")
    data = rows.select("id", "v", shard.alias("shard"), every(blocks).alias("block"))
    data = data.groupBy("shard", "block")

    def searched(reached: DataFrame, first_only: bool) -> DataFrame:
        asking = reached.select("id", "v", "reach", block.alias("block"), every(shards).alias("shard")).groupBy("shard", "block")

        def search(stored: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
            out = []
            for size, part in stored.groupby(stored["v"].map(len)):
                tree = BallTree(part["id"].to_numpy(), np.stack(part["v"]))
                for own, v, reach in zip(wanted["id"], wanted["v"], wanted["reach"]):
                    if len(v) == size:
                        out += [(own, -i, s) for s, i in tree.search(v, own, k, reach, first_only)]
            return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

        return data.cogroup(asking).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    lowest = F.lit(float("-inf"))
    path = work_path(spark, "reached-scores")
    ranked(searched(asked.withColumn("reach", lowest), True)).where(F.col("rank") == k).select(
        F.col("query_id").alias("id"), F.col("score").cast("double").alias("reach")
    ).write.parquet(path)
    reached = asked.join(spark.read.parquet(path), "id", "left").withColumn("reach", F.coalesce("reach", lowest))
    return ranked(searched(reached, False)).select("query_id", "rank", "vec_id", "score")
