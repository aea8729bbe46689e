"""Benchmark passages in training documents, copied as they are or edited.

Short, rare word runs of the test items are looked up in every document, and where one is found, Smith-Waterman alignment compares the whole item with the words around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from seqkiln.llm.texts import Words, words_of

_RUN = 3  # words of a seed
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_BLOCK_ITEMS = 50_000  # test items that are looked up in one reading of the documents


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in the second."""
    row, place, best = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1), (0, 0)
    for word in item:
        up = row + _GAP
        up[1:] = np.maximum(up[1:], row[:-1] + np.where(words == word, _MATCH, _MISMATCH))
        up = np.maximum(up, 0)
        row = np.maximum.accumulate(up - _GAP * place) + _GAP * place
        if row.max() > best[0]:
            best = int(row.max()), int(row.argmax())
    return best


def seed_runs(item: np.ndarray, place: np.ndarray, seen: np.ndarray, least: float) -> np.ndarray:
    """Which word runs of the items to look for: rare ones, and enough that every edited copy keeps one.

    A changed or missing word costs a match and a penalty, and breaks one of the runs that do not overlap.  So
    the rarest of these are chosen, one more than a copy can have edits; runs no more common than the middle one of them
    join in, which find copies with many added words.  ``seen`` is the number of documents that have a run.
    """
    runs = pd.DataFrame({"item": item, "place": place, "seen": seen})
    words = runs.groupby("item")["place"].transform("max") + _RUN
    edits = np.floor(_MATCH * (1 - least) * words / (_MATCH - _MISMATCH) + 1e-9)
    apart = runs["place"] % _RUN == 0
    rank = runs["seen"].where(apart).groupby(runs["item"]).rank(method="first")
    sure = apart & (rank <= edits + 1)
    middle = runs["seen"].where(sure & (runs["seen"] > 0)).groupby(runs["item"]).transform("median")
    return ((runs["seen"] > 0) & (sure | (runs["seen"] <= middle))).to_numpy()


class Items:
    """Word hashes of the test items of one block, and their word runs."""

    def __init__(self, texts: pd.Series):
        self.words: list[np.ndarray] = []
        runs, item, place = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
        for _, words in words_of(pa.array(texts, pa.string())):
            hashes, bounds = words.shingles(_RUN)
            for i in range(len(bounds) - 1):
                own = hashes[bounds[i] : bounds[i + 1]]
                runs.append(own)
                item.append(np.full(len(own), len(self.words)))
                place.append(np.arange(len(own)))
                self.words.append(words.hashes[words.bounds[i] : words.bounds[i + 1]])
        self.hashes, self.item, self.place = map(np.concatenate, (runs, item, place))
        self.keep(np.argsort(self.hashes, kind="stable"))

    def keep(self, kept: np.ndarray) -> None:
        self.hashes, self.item, self.place = self.hashes[kept], self.item[kept], self.place[kept]

    def seeds(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs of a batch that are in an item: their hashes, places, and range for each text."""
        hashes, bounds = words.shingles(_RUN)
        at = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] == hashes) if len(self.hashes) else np.zeros(0, int)
        return hashes[hits], hits - bounds[np.searchsorted(bounds, hits, "right") - 1], np.searchsorted(hits, bounds)

    def passages(self, own: np.ndarray, hashes: np.ndarray, places: np.ndarray, least: float) -> Iterator[tuple[int, int, int, float]]:
        """Item, first word, word after the last and similarity of each passage of one text."""
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        runs = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
        starts = np.repeat(places, high - low) - self.place[runs]
        order = np.lexsort([starts, self.item[runs]])
        done, tried = (-1, 0), None
        for item, start in zip(self.item[runs][order].tolist(), starts[order].tolist()):
            words = self.words[item]
            if tried == (item, start) or done[0] == item and start + len(words) // 2 < done[1]:
                continue
            tried = item, start
            # Each added word costs a penalty, so a copy has no more of them than this.
            slack = int(_MATCH * (1 - least) * len(words) / -_GAP) + 1
            a, b = max(start - slack, 0), min(start + len(words) + slack, len(own))
            if start >= 0 and np.array_equal(own[start : start + len(words)], words):
                done = (item, start + len(words))
                yield item, start, done[1], 1.0
                continue
            if (words[:, None] == own[a:b]).any(1).sum() < least * len(words):
                continue  # too few common words for any alignment
            score, end = align(words, own[a:b])
            if score >= least * _MATCH * len(words):
                _, size = align(words[::-1], own[a : a + end][::-1])
                done = (item, a + end)
                yield item, a + end - size, a + end, score / (_MATCH * len(words))


def _searched(docs: DataFrame, items: pd.DataFrame, kind: object, text: str, least: float) -> object:
    """A column with the passages of one block of items in each document."""
    index, ids = Items(items["text"]), pa.array(items["item"], to_arrow_type(kind))

    @F.arrow_udf("array<bigint>")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for _, words in words_of(texts):
                hashes, _, ranges = index.seeds(words)
                found += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(ranges, ranges[1:])]
            yield pa.array(found, pa.list_(pa.int64()))

    # One row for each run of the items that any document has.
    counts = docs.select(F.explode(runs(F.col(text))).alias("run")).groupBy("run").count().toPandas()
    numbers = dict(zip(counts["run"].to_numpy(np.int64).view(np.uint64).tolist(), counts["count"]))
    seen = np.array([numbers.get(h, 0) for h in index.hashes.tolist()])
    index.keep(seed_runs(index.item, index.place, seen, least))
    passage = pa.struct([("item_id", ids.type), ("start", pa.int64()), ("end", pa.int64()), ("similarity", pa.float64())])

    @F.arrow_udf(f"array<struct<item_id:{kind.simpleString()},start:bigint,end:bigint,similarity:double>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for _, words in words_of(texts):
                hashes, places, ranges = index.seeds(words)
                for i in range(len(ranges) - 1):
                    a, b, found = ranges[i], ranges[i + 1], []
                    if a < b:
                        first, zero = words.bounds[i], words.offsets[i]
                        own = words.hashes[first : words.bounds[i + 1]]
                        found = [
                            {"item_id": ids[k].as_py(), "start": words.starts[first + x] - zero, "end": words.ends[first + y - 1] - zero, "similarity": s}
                            for k, x, y, s in index.passages(own, hashes[a:b], places[a:b], least)
                        ]
                    out.append(found)
            yield pa.array(out, pa.list_(passage))

    return search(F.col(text))


def find_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = 0.6
) -> DataFrame:
    """Add ``passages``: the test items that each document holds.

    A passage has the item's id, its byte range in the UTF-8 text and its similarity: the alignment
    score as a share of the item's own, at least ``least``.  A copy with changed or missing words always keeps one
    of the word runs that are looked for; one with words put in is found if it keeps one (see ``seed_runs``).  Null and empty texts hold nothing; items
    without words, or below three words inside a longer text, are not found.
    Documents stay where they are; items are read in blocks of bounded size, so that any number can be searched.
    """
    items = items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    blocks = items.count() // _BLOCK_ITEMS + 1
    numbered = items.withColumn("_block", F.pmod(F.xxhash64("text", "item"), F.lit(blocks)))
    kind, columns = items.schema["item"].dataType, []
    for block in range(blocks):
        columns.append(_searched(docs, numbered.where(F.col("_block") == block).toPandas(), kind, text, least))
    return docs.withColumn("passages", F.concat(*columns))
