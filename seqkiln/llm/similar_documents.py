"""Groups of documents whose word shingles have a high Jaccard similarity, without losing a link.

1. Equal shingle sets count as one.  Every set lists the lowest hashes of its shingles, so many
   that two similar sets must share several of them.
2. Sets that share one of the rarer listed shingles fall into one block.  Unlike sets may do so too.
3. In each block a signature tree is joined with itself: its nodes hold the combined token bitmap
   and the size range of their sets, and pairs of nodes whose sets cannot overlap enough, or are
   linked already, are passed over.  Remaining pairs of sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqkiln.operators.components import connected_components
from seqkiln.llm.texts import words_of
from seqkiln.operators.joins import join_lookup
from seqkiln.session import work_path, write_released

_BITS = 4096
_LEAF = 8
_SPARE = 48  # shingles that a set lists beyond those it must, so that common phrases can be dropped
_BLOCK_SETS = 1024  # larger blocks are split into pairs of parts


def listed(n: int, percent: int) -> tuple[int, int]:
    """How many of n shingles a set lists, and how many of the most frequent of them it may then drop.

    Two similar sets have at least ``percent`` % of the larger one in common.  If each lists the
    first n - ceil(percent * n / 100) + 1 + s of its shingles in one order, s + 1 of these are common,
    so that each may drop s of them in another order.  s grows with n, and the smallest possible partner decides it.
    """

    def spare(n: int) -> int:
        return min(n * percent // 100, max(_SPARE, n * (100 - percent) // 150))

    return min(n, n * (100 - percent) // 100 + 1 + spare(n)), max(spare(-(-n * percent // 100)) - 1, 0)


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The ascending distinct shingle hashes of each text."""
    for _, words in words_of(texts):
        hashes, bounds = words.shingles(k)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(hashes[a:b])


def _identity(own: np.ndarray) -> int:
    """A signed 64-bit number of a whole set, whatever the order of its shingles."""
    total = int((own ^ own >> np.uint64(29)).sum(dtype=np.uint64)) * 0x9FB21C651E98DF25 ^ len(own)
    return (total + (1 << 63)) % (1 << 64) - (1 << 63)


def _described(text: Column, k: int, percent: int) -> Column:
    """Size, identity and listed shingles of each set; copies read by one task list theirs once."""

    @F.arrow_udf("struct<n_shingles:bigint,set_id:bigint,dropped:int,listed:array<bigint>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = set()
        for texts in batches:
            rows, lists, ends = [], [np.zeros(0, np.uint64)], [0]
            for own in shingle_sets(texts, k):
                identity = _identity(own)
                count, dropped = listed(len(own), percent)
                if len(own) and identity not in seen:
                    seen.add(identity)
                    lists.append(own[:count])
                    ends.append(ends[-1] + count)
                else:
                    ends.append(ends[-1])
                rows.append((len(own), identity, dropped))
            sizes, identities, drops = zip(*rows) if rows else ((), (), ())
            fields = [
                pa.array(sizes, pa.int64()),
                pa.array(identities, pa.int64()),
                pa.array(drops, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists).view(np.int64))),
            ]
            yield pa.StructArray.from_arrays(fields, ["n_shingles", "set_id", "dropped", "listed"])

    return describe(text)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    at = np.searchsorted(b, a)
    return int(np.count_nonzero(b[np.minimum(at, len(b) - 1)] == a))


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, just enough to join every group that similarity joins."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    sets, group, links = [sets[i] for i in order], np.arange(len(sets)), []
    sizes = np.array([len(s) for s in sets])

    def compare(rows: range, columns: range) -> None:
        for i in rows:
            for j in columns:
                a, b = sizes[i], sizes[j]
                if i < j and group[i] != group[j] and 100 * min(a, b) >= percent * max(a, b):
                    if _common(sets[i], sets[j]) * (100 + percent) >= percent * (a + b):
                        group[group == group[j]] = group[i]
                        links.append((order[i], order[j]))

    if len(sets) <= _LEAF:
        compare(range(len(sets)), range(len(sets)))
        return links
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    bits = np.zeros((len(sets), _BITS), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), numbers % _BITS] = True
    doubled = sizes - bits.sum(1)  # shingles that share a bit with another of their set
    levels = [[(a, min(a + _LEAF, len(sets))) for a in range(0, len(sets), _LEAF)]]
    while len(levels[-1]) > 1:
        levels.append([(x[0][0], x[-1][1]) for x in (levels[-1][i : i + 2] for i in range(0, len(levels[-1]), 2))])
    signature = {node: np.packbits(bits[slice(*node)].any(0)) for level in levels for node in level}
    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        p, q = levels[level][i], levels[level][j]
        least = int(sizes[p[0]] + sizes[q[0]])
        if 100 * sizes[p[1] - 1] < percent * sizes[q[0]] or (group[slice(*p)] == group[p[0]]).all() and (group[slice(*q)] == group[p[0]]).all():
            continue
        overlap = int(np.bitwise_count(signature[p] & signature[q]).sum()) + int(min(doubled[slice(*p)].max(), doubled[slice(*q)].max()))
        if overlap * (100 + percent) < percent * least:
            continue
        if level == 0:
            compare(range(*p), range(*q))
            continue
        below = len(levels[level - 1])
        stack += [(level - 1, a, b) for a in (2 * i, 2 * i + 1) for b in (2 * j, 2 * j + 1) if a <= b < below]
    return links


def _links(cells: DataFrame, percent: int) -> DataFrame:
    """Join each cell of sets with itself; cells are read one after the other from sorted partitions."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []

        def done() -> pa.RecordBatch:
            found = similar_links(sets, percent)
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[x[k]] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

        for batch in batches:
            for key, number, data in zip(*(batch[c].to_pylist() for c in ("cell", "set_id", "shingles"))):
                if key != cell:
                    if len(ids) > 1:
                        yield done()
                    cell, ids, sets = key, [], []
                ids.append(number)
                sets.append(np.frombuffer(data, np.uint64))
        if len(ids) > 1:
            yield done()

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(join, "a bigint, b bigint")


def group_similar(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``df``: its key, ``n_shingles``, ``component_id``, ``group_id`` and ``set_id``.

    Two texts are linked if 100 * |common shingles| >= ``percent`` * |all their shingles|.
    ``component_id`` is the least key that links lead to, ``group_id`` a number of the whole group
    and ``set_id`` one of the text's shingle set.  A text without words is linked with nothing: it keeps its own key and a null group_id.
    Repeated keys are allowed.  Sets are told apart by 64-bit hashes.
    """
    spark = df.sparkSession
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = docs.select("key", _described(F.col("text"), words, percent).alias("s")).select("key", "s.*")
    described = write_released(described, work_path(spark, "shingles"))

    postings = described.select("set_id", F.explode("listed").alias("shingle"))
    shared = postings.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first"), F.max("set_id").alias("last")
    ).where("first < last").drop("last")
    # Most shingles are in one set alone.  The others are stored, so that the counts' shuffle is gone before the next one.
    shared = write_released(shared, work_path(spark, "shared-shingles"))
    # Of each set's shared shingles the most frequent ones go; shingles of its own are the rarest.
    ranked = postings.join(shared, "shingle").groupBy("set_id").agg(
        F.collect_set(F.struct(-F.col("n"), "shingle", "first")).alias("s")
    )
    drops = described.where("n_shingles > 0").groupBy("set_id").agg(F.max("dropped").alias("dropped"))
    kept = ranked.join(drops, "set_id").select("set_id", F.explode(F.expr("slice(sort_array(s), dropped + 1, size(s))")).alias("s"))
    blocks = connected_components(kept.select("set_id", "s.first"), "set_id", "first")

    members = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("key"))
    members = members.join(blocks.withColumnRenamed("node", "set_id"), "set_id")
    parts = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_SETS).cast("int").alias("parts"))
    members = write_released(members.join(parts, "component").withColumn("key", F.xxhash64("key")), work_path(spark, "blocks"))

    @F.arrow_udf("struct<identity:bigint,shingles:binary>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(_identity(s), s.tobytes()) for s in shingle_sets(texts, words)]
            fields = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.binary()))]
            yield pa.StructArray.from_arrays(fields, ["identity", "shingles"])

    # One document stands for each set, and only documents in blocks are read into shingles again.
    # Other documents with the same key, or a null one like it, are told apart by their sets.
    sets = join_lookup(docs.withColumn("key", F.xxhash64("key")), members, "key").withColumn("s", shingles("text"))
    sets = sets.where("s.identity = set_id").withColumn("shingles", F.col("s.shingles"))
    own, part = F.pmod("set_id", F.col("parts")), F.explode(F.expr("sequence(0, parts - 1)"))
    cells = sets.select("component", "set_id", "shingles", own.alias("own"), part.alias("other")).select(
        F.concat_ws("-", "component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "set_id", "shingles"
    )
    groups = connected_components(_links(cells, percent)).withColumnRenamed("node", "set_id")

    narrow = described.select("key", "n_shingles", "set_id").join(groups, "set_id", "left")
    narrow = narrow.withColumn("group_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    first = narrow.where("group_id is not null").groupBy("group_id").agg(F.min("key").alias("component_id"))
    return join_lookup(narrow, write_released(first, work_path(spark, "group-keys")), "group_id", "left", max_broadcast_rows=100_000).select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"), "group_id", "set_id"
    )


def keep_one_of_each(df: DataFrame, words: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``df`` without all but one of each group of similar texts (see ``group_similar``).

    The text with the least key stays, once if its row is repeated; null keys come last.  Texts
    without words all stay.
    """
    spark = df.sparkSession
    path = work_path(spark, "groups")
    group_similar(df, words, percent, text, key).where("group_id is not null").groupBy("group_id", "set_id", key).agg(
        F.count(F.lit(1)).alias("rows")
    ).write.parquet(path)
    rows = spark.read.parquet(path).select("group_id", "set_id", "rows", F.xxhash64(key).alias("key"), F.struct(F.col(key).isNull(), key, "set_id").alias("place"))
    path = work_path(spark, "kept")
    rows.groupBy("group_id").agg(F.min("place").alias("kept")).write.parquet(path)
    kept = spark.read.parquet(path)
    path = work_path(spark, "copies")
    join_lookup(rows, kept, "group_id", max_broadcast_rows=100_000).select(
        F.col("key").alias("_key"), F.col("set_id").alias("_set"), (F.col("place") == F.col("kept")).alias("_stays"), "rows"
    ).where("not _stays or rows > 1").drop("rows").write.parquet(path)
    copies = spark.read.parquet(path)

    @F.arrow_udf("bigint")
    def identity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_identity(s) for s in shingle_sets(texts, words)], pa.int64())

    known = df.withColumns({"_key": F.xxhash64(key), "_set": identity(F.col(text))})
    known = join_lookup(known, copies, ["_key", "_set"], "left")
    single = known.where("_stays is null")
    if not copies.where("_stays").isEmpty():
        single = single.union(known.where("_stays").dropDuplicates(["_key", "_set"]))
    return single.select(*(f"`{c}`" for c in df.columns))
