"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqkiln.session import work_path, write_released


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked ``node`` with the ``component`` it is in (one of its nodes).

    In each round every node joins its least neighbour and the graph shrinks to the nodes that
    were joined.  Node numbers must be spread like hashes; the rounds then grow with the logarithm of
    the largest component.  Every round is written to the shared work folder.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_released(df, work_path(spark, name))

    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    edges, found = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        joined = stored(joined.select("node", F.least("node", "b").alias("component")), "joined")
        if found is None:
            found = joined
        else:
            later = joined.select(F.col("node").alias("component"), F.col("component").alias("_later"))
            found = found.join(later, "component", "left").select("node", F.coalesce("_later", "component").alias("component"))
            found = stored(found, "components")
        ends = [joined.select(F.col("node").alias(x), F.col("component").alias(f"_{x}")) for x in "ab"]
        edges = edges.join(ends[0], "a").join(ends[1], "b")
        edges = edges.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).where("a < b").distinct()
        edges = stored(edges, "links")
        if edges.isEmpty():
            return found
