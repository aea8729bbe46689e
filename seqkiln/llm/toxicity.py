"""Toxic passages as maximum-scoring segments of a text.

Words and word beginnings have a log-odds weight: how much more often they occur in toxic than in
other texts, with a Dirichlet prior that holds rare ones back.  All other words count slightly negative.  A
linear-time scan finds every maximal segment, Karlin-Altschul statistics say how likely a clean
text of that length has a segment as high, and a logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqkiln.llm.texts import PUNCTUATION, Words, with_fields, words_of
from seqkiln.session import work_path

_BEGINNINGS = (4, 5, 6, 7)
Segment = tuple[float, int, int]  # score, first word, word after the last


def maximal_segments(places: list[int], weights: list[float], other: float) -> list[Segment]:
    """All maximal-scoring segments in linear time (Ruzzo and Tompa's algorithm).

    ``places`` are the words with positive ``weights``; each word between them scores ``other`` (negative).
    """
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first place, end
    lower: list[int] = []  # for each of them, the last one before it that starts from a lower sum
    total, last = 0.0, -1
    for place, weight in zip(places, weights):
        total += other * (place - last - 1)
        segment = (total, total + weight, place, place + 1)
        total, last = total + weight, place
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= segment[0]:
                j = lower[j]
            if j < 0 or found[j][1] >= segment[1]:
                found.append(segment)
                lower.append(j)
                break
            segment = (found[j][0], segment[1], found[j][2], segment[3])
            following = lower[j]
            del found[j:], lower[j:]
            j = following
    return [(after - before, a, b) for before, after, a, b in found]


@dataclass
class ToxicityModel:
    words: np.ndarray  # hashes of the words with positive weight, ascending
    weights: np.ndarray
    other: float = -0.01  # weight of all other words
    decay: float = 1.0  # lambda of the extreme-value distribution
    scale: float = 1.0  # its K
    slope: float = 0.0
    intercept: float = -4.0

    def surprise(self, score: float, length: int) -> float:
        """Minus the log of the chance that a clean text of this length has such a segment."""
        expected = self.scale * max(length, 1) * math.exp(-self.decay * score)
        return -math.log(max(-math.expm1(-expected), 1e-300)) if expected > 1e-12 else self.decay * score - math.log(self.scale * max(length, 1))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(min(self.slope * surprise + self.intercept, 50), -50)))


def _tokens(words: Words) -> list[np.ndarray]:
    """For each word its hash and those of its beginnings, which stand for inflected forms."""
    return [words.hashes, *(words.beginnings(size) for size in _BEGINNINGS)]


def _hits(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[Words, int, np.ndarray, np.ndarray]]:
    """Each text as (words of its run, place there, its words with a positive weight, their weights)."""
    known = np.append(model.words, np.uint64(0))
    for _, words in words_of(texts, PUNCTUATION):
        weights = np.zeros(len(words.hashes))
        for tokens in _tokens(words):
            at = np.searchsorted(model.words, tokens)
            found = np.flatnonzero((known[at] == tokens) & (at < len(model.words)))
            weights[found] = np.maximum(weights[found], model.weights[at[found]])
        hits = np.flatnonzero(weights)
        ranges = np.searchsorted(hits, words.bounds)
        for i in range(len(words.bounds) - 1):
            own = hits[ranges[i] : ranges[i + 1]]
            yield words, i, own - words.bounds[i], weights[own]


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    fit_rows: int = 20_000,
    prior: float = 0.03,
    deviations: float = 3.0,
    most_words: int = 50_000,
    seed: int = 0,
) -> ToxicityModel:
    """Learn word weights and calibration from texts labelled 1 (toxic) or 0.

    About ``fit_rows`` labelled rows are drawn; rows with a null text or label are left out.  Words
    count once a text.  ``prior`` is the weight of the Dirichlet prior, spread as the words are over
    all texts; a weight is its log-odds less ``deviations`` standard deviations, and the
    ``most_words`` words of highest weight are kept.  With only one label the model finds nothing.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic")).dropna()
    share = min(1.0, fit_rows / max(labelled.count(), 1))
    path = work_path(labelled.sparkSession, "labelled-sample")
    (labelled.sample(share, seed) if share < 1 else labelled).write.parquet(path)
    drawn = labelled.sparkSession.read.parquet(path)

    @F.arrow_udf("array<bigint>")
    def words_once(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [
                np.unique(np.concatenate([t[a:b] for t in tokens]))
                for words in words_of(texts, PUNCTUATION)
                for tokens in [_tokens(words[1])]
                for a, b in zip(words[1].bounds, words[1].bounds[1:])
            ]
            hashes = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(hashes))

    exploded = drawn.select("toxic", F.explode(words_once("text")).alias("word"))
    counts = exploded.groupBy("word").agg(F.sum("toxic").alias("y1"), F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.sum("y1"), F.sum("n")).first()
    n1, n = totals[0] or 0, totals[1] or 0
    if not 0 < n1 < n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    y1, y0, a = F.col("y1"), F.col("n") - F.col("y1"), F.col("n") * prior
    odds = F.log((y1 + a) / (n1 * 1.0 + n * prior - y1 - a)) - F.log((y0 + a) / ((n - n1) * 1.0 + n * prior - y0 - a))
    weight = odds - deviations * F.sqrt(1 / (y1 + a) + 1 / (y0 + a))
    best = counts.where(y1 > 1).select("word", weight.alias("w")).where("w > 0").orderBy(F.desc("w"), "word").limit(most_words).toPandas()
    words = best["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return _calibrated(ToxicityModel(words[order], best["w"].to_numpy(float)[order]), drawn)


def _calibrated(model: ToxicityModel, drawn: DataFrame) -> ToxicityModel:
    """Fit the weight of all other words, the extreme-value distribution and the logistic curve."""

    @F.arrow_udf("struct<words:bigint,places:array<bigint>,weights:array<double>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(int(np.diff(w.bounds[i : i + 2])[0]), p, s) for w, i, p, s in _hits(texts, model)]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
            fields = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(fields, ["words", "places", "weights"])

    seen = drawn.select("toxic", measure("text").alias("m")).select("toxic", "m.*").toPandas()
    toxic, sizes = seen["toxic"].to_numpy(float), seen["words"].to_numpy(float)
    rate = [seen["weights"][toxic == y].map(len).sum() / max(sizes[toxic == y].sum(), 1) for y in (0, 1)]
    model.other = min(math.log1p(-min(rate[1], 0.5)) - math.log1p(-min(rate[0], 0.5)), -1e-4)
    best = np.array([
        max((s for s, *_ in maximal_segments(list(p), list(w), model.other)), default=0.0)
        for p, w in zip(seen["places"], seen["weights"])
    ])
    total = max(sizes[toxic == 0].sum(), 1)
    clean = np.concatenate([[model.weights.max(initial=1.0)], *seen["weights"][toxic == 0]])
    low, high = 1e-6, 50.0
    for _ in range(60):  # the root above 0 of the expected exp(lambda * score) less 1
        middle = (low + high) / 2
        others = max(total - len(clean), 0) * math.exp(middle * model.other)
        value = np.exp((middle * clean).clip(max=300)).sum() + others - total
        low, high = (middle, high) if value < 0 else (low, middle)
    model.decay = low
    floor = np.median(model.weights) if len(model.weights) else 1.0
    model.scale = (np.count_nonzero(best[toxic == 0] >= floor) + 0.5) / total * math.exp(min(low * floor, 500))
    x = np.column_stack([[model.surprise(s, int(n)) for s, n in zip(best, sizes)], np.ones(len(best))])
    spread = max(x[:, 0].std(), 1e-9)
    x[:, 0] /= spread
    fit = np.zeros(2)
    for _ in range(50):  # Newton's method with a slight ridge, so that separated labels converge
        p = 1 / (1 + np.exp(-(x @ fit).clip(-50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (toxic - p) - 1e-2 * fit)
        fit += step.clip(-5, 5)
        if np.abs(step).max() < 1e-8:
            break
    model.slope, model.intercept = max(fit[0] / spread, 0.0), fit[1]
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", significance: float = 0.01) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``passages``.

    ``passages`` lists every segment that a clean text of that length would hold with a chance
    below ``significance``: its byte range in the UTF-8 text and its score.  A null or empty text
    has none and the lowest score.  Other columns and all rows stay; same names are replaced.
    """
    names = ["score", "predicted", "passages"]
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("struct<score:double,predicted:int,passages:array<struct<start:bigint,end:bigint,score:double>>>")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        least = -math.log(significance)
        for texts in batches:
            scores, passages = [], []
            for words, i, places, weights in _hits(texts, model):
                first, start = words.bounds[i], words.offsets[i]
                known = [
                    (model.surprise(s, int(words.bounds[i + 1] - first)), s, words.starts[first + a] - start, words.ends[first + b - 1] - start)
                    for s, a, b in maximal_segments(places.tolist(), weights.tolist(), model.other)
                ]
                scores.append(model.probability(max((k[0] for k in known), default=0.0)))
                passages.append([{"start": a, "end": b, "score": s} for k, s, a, b in known if k >= least])
            fields = [
                pa.array(scores, pa.float64()),
                pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                pa.array(passages, pa.list_(passage)),
            ]
            yield pa.StructArray.from_arrays(fields, names)

    return with_fields(df, rate(F.col(text)), names)
