"""Word and shingle hashes of whole batches of texts, computed on their UTF-8 bytes.

A word is a run of bytes other than space and \\x09-\\x0D; A-Z count as a-z.  Words and shingles
are compared by 64-bit hashes throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_STEP = 0x9E3779B97F4A7C15
_BASE = np.uint64(0xD6E8FEB86659FD93 & ~7 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Bytes that separate words: white space only, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x + np.uint64(_STEP)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(str(base))
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 18), base, np.uint64)
        table[0] = 1
        table = _powers[str(base)] = np.multiply.accumulate(table)
    return table


class Words:
    """The words of several texts: hashes, byte ranges, and the range of words of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE):
        n = len(data)
        inside = ~separators[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < n]
        first[edges] = inside[edges]
        self.starts = np.flatnonzero(first)
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[1:][offsets[1:] > 0] - 1
        last[edges] = inside[edges]
        self.ends = np.flatnonzero(last) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n)[:n], out=sums[1:])
        self._sums, self._unshift = sums, _power_table(_BASE_INVERSE, n)[self.starts]
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * self._unshift)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.offsets = offsets

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word; a shorter word has its own hash."""
        ends = np.minimum(self.starts + size, self.ends)
        return mixed((self._sums[ends] - self._sums[self.starts]) * self._unshift)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of k words, and the range of them for each text.

        A text of one to k-1 words has its whole sequence as its only shingle.
        """
        h, n = self.hashes, len(self.hashes)
        weight = [np.uint64(pow(int(_BASE), 3 * j + 1, 1 << 64)) for j in range(k)]
        counts = np.diff(self.bounds)
        runs = np.zeros(n, np.uint64)
        for j in range(k):
            runs[: n - j] += h[j:] * weight[j]
        whole = np.repeat(self.bounds[1:], counts) - np.arange(n) >= k
        for i in np.flatnonzero((counts > 0) & (counts < k)):
            a, b = self.bounds[i], self.bounds[i + 1]
            runs[a] = (h[a:b] * np.array(weight[: b - a])).sum(dtype=np.uint64) + np.uint64(b - a)
            whole[a] = True
        places = np.flatnonzero(whole)
        return mixed(runs[places]), np.searchsorted(places, self.bounds)


def words_of(texts: pa.Array, separators: np.ndarray = SPACE, most_bytes: int = 1 << 17) -> Iterator[tuple[int, Words]]:
    """The words of a batch in runs of texts of about ``most_bytes``, with each run's first row.

    Null texts count as empty; one long text is never cut.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts, "")
    _, places, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    places = np.frombuffer(places, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(places, places[a] + most_bytes, "right")) - 1)
        yield a, Words(data[places[a] : places[b]], places[a : b + 1] - places[a], separators)
        a = b


def use_small_batches(spark: SparkSession, rows: int = 250) -> None:
    """Send this session's rows to Python a few hundred at a time.

    Spark's default of 10,000 suits numbers; that many documents take hundreds of megabytes on
    both sides of the exchange.  A smaller setting of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def with_fields(df: DataFrame, result: object, names: list[str]) -> DataFrame:
    """Add the fields of a struct column; they replace input columns of the same names."""
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    return df.select(*(F.col(f"`{c}`") for c in kept), result.alias("_result")).select(
        *(F.col(f"`{c}`") for c in kept), *(F.col(f"_result.{n}").alias(n) for n in names)
    )
