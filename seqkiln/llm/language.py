"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of its letter n-grams (one to three letters, hashed).  The
texts of each language are clustered, since one language holds several kinds of text, and a new
text takes the language of the most similar cluster centre.  Texts that are further from every
centre than nearly all texts of about their length, measured on texts kept out of the fit, are not
accepted.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqkiln.llm.texts import with_fields

UNDETERMINED = "und"
DIMENSIONS = 4096
_PARTS = 5  # each is kept out of one fit in turn
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@functools.cache
def _letters() -> np.ndarray:
    """Letters and the marks that combine with them."""
    return np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(sys.maxunicode + 1)])


@functools.cache
def _alphabetic() -> np.ndarray:
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(sys.maxunicode + 1)])


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed letter n-grams of a text; all zero if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    if not _alphabetic()[codes].any():
        return np.zeros(DIMENSIONS, np.int64)
    kept = letters.copy()
    kept[1:] |= letters[:-1]
    kept[0] = True
    codes, letters = np.where(letters, codes, 32)[kept].astype(np.uint32), letters[kept]
    out, value = np.zeros(DIMENSIONS, np.int64), np.zeros(len(codes), np.uint32)
    for k, multiplier in enumerate(_MULTIPLIERS):
        value = value[: len(codes) - k] + codes[k:] * multiplier
        grams = value[letters[: len(value)] | letters[k:]]
        out += np.bincount((grams ^ grams >> np.uint32(15)) % np.uint32(DIMENSIONS), minlength=DIMENSIONS)
    return out


def _normalised(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _clustered(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of k clusters of unit vectors by cosine."""
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(10):
        nearest = (x @ centres.T).argmax(1)
        centres = _normalised(np.stack([x[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def _size_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(counts.sum(-1) + 1).astype(int)


def _limits(similar: np.ndarray, sizes: np.ndarray, rejected: float) -> np.ndarray:
    """For each size class, the similarity that a share ``rejected`` of the texts of about that size misses.

    A class with few texts takes in the classes next to it, so that no single odd text sets a limit.
    """
    limits, enough = np.zeros(64), min(len(sizes), 2 / rejected)
    for size in range(64 if len(sizes) else 0):
        apart = np.abs(sizes - size)
        near = apart <= np.partition(apart, int(enough) - 1)[int(enough) - 1]
        limits[size] = np.quantile(similar[near], rejected, method="lower")
    return limits


@dataclass
class LanguageCentres:
    languages: list[str]  # of each centre
    centres: np.ndarray
    weights: np.ndarray  # inverse document frequencies
    reach: np.ndarray  # least similarity that is accepted, by size class of the text

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _normalised(np.log1p(counts, dtype=np.float32) * self.weights)


def fit_centres(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    clusters: int = 4,
    fit_rows: int = 4000,
    rejected: float = 0.01,
    seed: int = 0,
) -> LanguageCentres:
    """Learn the centres from texts of known language.

    About ``fit_rows`` rows are drawn, shared out evenly over the languages; rows with a null
    text or language, or without a letter, teach nothing.  The least similarity that is accepted
    would turn away about a share ``rejected`` of new texts in the known languages; it is measured on
    each fifth of the rows with centres of the others.  Without any usable row every text is undetermined.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    share = {k: min(1.0, fit_rows / len(sizes) / n) for k, n in sizes.items()}

    @F.arrow_udf("binary")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(gram_counts(t.as_py()), 65535).astype("<u2").tobytes() for t in texts], pa.binary())

    drawn = labelled.sampleBy("lang", share, seed).select("lang", counted("text").alias("counts")).toPandas() if share else None
    counts = np.stack([np.frombuffer(c, "<u2") for c in drawn["counts"]]) if drawn is not None and len(drawn) else np.zeros((0, DIMENSIONS))
    known = counts.any(1)
    counts, langs = counts[known], np.array(drawn["lang"] if len(counts) else [], object)[known]
    del drawn  # the counts were copied
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    model = LanguageCentres([], np.zeros((0, DIMENSIONS), np.float32), weights.astype(np.float32), np.zeros(64))
    if not len(counts):
        return model
    vectors, rng = model.vectors(counts), np.random.default_rng(seed)
    similar = np.full(len(langs), -1.0)
    for name in sorted(set(langs)):
        own = np.flatnonzero(langs == name)
        part = rng.permutation(len(own)) % _PARTS
        found = _clustered(vectors[own], clusters, rng)
        model.languages += [name] * len(found)
        model.centres = np.concatenate([model.centres, found]).astype(np.float32)
        for k in range(_PARTS if len(own) > 1 else 0):
            out = own[part == k]
            if len(out):
                others = _clustered(vectors[own[part != k]], clusters, rng)
                similar[out] = (vectors[out] @ others.T).max(1)
    tried = similar >= 0  # a language's only text says nothing about others
    model.reach = _limits(similar[tried], _size_class(counts)[tried], rejected)
    return model


def identify_languages(df: DataFrame, model: LanguageCentres, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centre, 0 to 1) and ``accepted``.

    A null text, or one without letters, is ``und`` with score 0 and not accepted.  All other
    columns and rows stay; columns of these three names are replaced.
    """
    names = ["lang_pred", "score", "accepted"]

    @F.arrow_udf("struct<lang_pred:string,score:double,accepted:boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            best, score, accepted = (np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), bool))
            for a in range(0, len(texts) if model.languages else 0, 256):
                counts = np.stack([gram_counts(t.as_py() or "") for t in texts[a : a + 256]])
                similar = model.vectors(counts) @ model.centres.T
                known = counts.any(1)
                best[a : a + 256] = np.where(known, similar.argmax(1), -1)
                score[a : a + 256] = np.where(known, similar.max(1).clip(0, 1), 0)
                accepted[a : a + 256] = known & (similar.max(1) >= model.reach[_size_class(counts)])
            fields = [pa.array(languages[best], pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.StructArray.from_arrays(fields, names)

    return with_fields(df, identify(F.col(text)), names)
