"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are learned by k-means over whole numbers.  An entry and the parts assigned to it form a ball.
Only entries whose distance from a ball's centre is at most twice its radius can take parts from it: its
neighbours.  A part nearer to its entry than half the way to the first neighbour stays without a comparison, and
a part further out is compared only with the neighbours that its own ring reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqkiln.session import work_path

_LARGEST = 1 << 26  # squared distances of 256 such components fit 64 bits


def nearest_entries(points: np.ndarray, entries: np.ndarray, assigned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equally near ones) and its squared distance.

    ``assigned`` holds any entry for each point; the nearer it is, the less is compared.
    """
    away = ((points - entries[assigned]) ** 2).sum(1)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    found, least = assigned.copy(), away.copy()
    order = np.argsort(assigned, kind="stable")
    for ball in np.split(order, np.flatnonzero(np.diff(assigned[order])) + 1) if len(order) else ():
        own = assigned[ball[0]]
        near = np.flatnonzero(apart[own] <= 4 * away[ball].max())
        near = near[near != own]
        near = near[np.argsort(apart[own, near], kind="stable")]
        reached = np.searchsorted(apart[own, near], 4 * away[ball], "right")  # 0 in the stable core
        low = 0
        while low < len(near):
            high = min(2 * low + 4, len(near))
            ring = ball[(reached > low) & (reached <= high)]
            if len(ring):
                rivals = np.sort(np.append(near[:high], own))
                distance = ((points[ring, None] - entries[rivals]) ** 2).sum(2)
                best = distance.argmin(1)
                found[ring], least[ring] = rivals[best], distance[np.arange(len(ring)), best]
            low = high
    return found, least


def _numbers(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), width)


def _codes(column: pa.Array, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), parts).astype(np.int64)


def _assigned(df: DataFrame, books: np.ndarray) -> DataFrame:
    """The rows of ``df`` with the codes of the nearest entries and the sum of squared distances."""
    parts, _, size = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _numbers(batch["numbers"], parts * size).reshape(-1, parts, size)
            codes, error = _codes(batch["code"], parts), np.zeros(len(numbers), np.int64)
            for p in range(parts):
                codes[:, p], away = nearest_entries(numbers[:, p], books[p], codes[:, p])
                error += away
            data = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
            kept = {name: batch[name] for name in batch.schema.names}
            yield pa.RecordBatch.from_pydict(kept | {"code": data, "error": pa.array(error)})

    return df.mapInArrow(assign, df.schema)


def _moved(df: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean part, rounded down; entries without a part stay."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            numbers = _numbers(batch["numbers"], parts * size).reshape(-1, size)
            place = (_codes(batch["code"], parts) + np.arange(parts) * entries).ravel()
            order = np.argsort(place, kind="stable")
            starts = np.flatnonzero(np.diff(place[order], prepend=-1))
            sums[place[order][starts]] += np.add.reduceat(numbers[order], starts)
            counts += np.bincount(place, minlength=parts * entries)
        used = np.flatnonzero(counts)
        columns = [used, counts[used], *sums[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "n", *(f"s{i}" for i in range(size))])

    names = ["n", *(f"s{i}" for i in range(size))]
    added = df.select("numbers", "code").mapInArrow(add, ", ".join(f"{n} bigint" for n in ["place", *names]))
    out = books.reshape(-1, size).copy()
    for row in added.groupBy("place").agg(*(F.sum(n).alias(n) for n in names)).collect():  # one row per entry at most
        out[row["place"]] = [row[n] // row["n"] for n in names[1:]]
    return out.reshape(books.shape)


def code_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Add ``code`` (one byte per part) and ``error`` (squared distance from the coded vector); also return the codebooks.

    Vectors hold whole numbers.  The codebooks (part, entry, component) start as the parts of the vectors with the
    smallest keys, of which there are ``entries`` (256 at most) or as many as there are rows.  Each round moves every entry to
    the mean of its nearest parts, rounded down; ties go to the first entry.  Rows with a null vector, or one whose length
    is not that of the first vector that can be cut into equal parts, take no part.  Columns named ``code`` or ``error`` are replaced.  Components
    of 2^26 or more are refused, since their squares would not fit.
    """
    spark = vectors.sparkSession
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")

    def stored(df: DataFrame) -> DataFrame:
        path = work_path(spark, "vector-codes")
        df.write.parquet(path)
        return spark.read.parquet(path)

    kept = [c for c in vectors.columns if c.lower() not in ("code", "error", "numbers", vector.lower())]
    large = F.exists(vector, lambda x: F.abs(x) >= _LARGEST)
    checked = F.when(large, F.raise_error(F.lit("vector components must be below 2^26"))).otherwise(F.col(vector))
    rows = vectors.where((F.size(vector) > 0) & (F.size(vector) % parts == 0))
    rows = stored(rows.select(*kept, checked.cast("array<bigint>").alias("numbers")))
    first = [r["numbers"] for r in rows.select(key, "numbers").orderBy(F.col(key).asc_nulls_last(), "numbers").limit(entries).collect()]
    width = len(first[0]) if first else parts
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)
    rows = rows.where(F.size("numbers") == width).withColumns(
        {"code": F.lit(bytes(parts)), "error": F.lit(0).cast("long")}
    )
    for _ in range(rounds):
        rows = stored(_assigned(rows, books))
        books = _moved(rows, books)
    return stored(_assigned(rows, books)).withColumnRenamed("numbers", vector), books
