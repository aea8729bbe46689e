"""Secrets in texts: credential-like strings, with false alarms removed by a random forest.

Candidates are long strings of the characters that keys and tokens are made of, and all values that
are assigned to the name of a credential, however short.  The forest judges each by its length, character classes and transitions, the share of it that dictionary words
cover, the path it came from and the words next to it.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqkiln.llm.texts import words_of
from seqkiln.session import work_path

# Words that name a credential, and words that name harmless strings of the same look.
_CREDENTIALS = re.compile(
    r"(?:[\w-]*[_-])?(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|private)[_-]?key|auth(?!ors?$)\w*|bearer|credentials?)"
    r"|\w*(?:password|passwd|passphrase|secret|token|(?:api|access|secret|private)key)",
    re.I,
)
# A value after = or :, in quotes or up to a space; the name before the sign.
_VALUES = re.compile(
    rb"""[=:]>?[ \t]*(?:(?:bearer|basic)[ \t]+)?(?="((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|([^\s"'`,;<>()\[\]{}=:][^\s"'`,;<>()\[\]{}]*)(?![(\[]))""", re.I
)
_NAME = re.compile(rb"""([\w-]+)["']?[ \t]*[:=]?$""")
_HARMLESS = re.compile(r"sha\d*|md5|commit|checksum|digest|uuid|guid|revision|hash|etag|example|sample|dummy|placeholder", re.I)
_PATHS = re.compile(r"test|example|sample|fixture|mock|doc", re.I)
_LEAST_BYTES = 16
_NEIGHBOURS = 8  # hashed places for the words on either side
_SEPARATORS = np.array([not (b < 128 and (chr(b).isalnum() or chr(b) in "+/_-.")) for b in range(256)])
_MASK = "[secret]"


@dataclass
class SecretModel:
    words: frozenset[str] = frozenset()  # dictionary
    transitions: dict[str, float] = field(default_factory=dict)  # log share of each pair of letters
    trees: list[list[tuple[int, float, int, int, float]]] = field(default_factory=list)
    share: float = 0.0  # of secrets among the labelled findings, for a forest without trees

    def probability(self, features: list[float]) -> float:
        if not self.trees:
            return self.share
        total = 0.0
        for tree in self.trees:
            at = 0
            while tree[at][0] >= 0:
                feature, threshold, left, right, _ = tree[at]
                at = left if features[feature] <= threshold else right
            total += tree[at][4]
        return total / len(self.trees)


def _covered(value: str, words: frozenset[str]) -> float:
    """Share of a string that dictionary words of four letters or more cover, longest first."""
    at = covered = 0
    while at < len(value):
        size = next((n for n in range(min(12, len(value) - at), 3, -1) if value[at : at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def describe(value: str, before: str, after: str, path: str, model: SecretModel) -> list[float]:
    """The features of one candidate; ``before`` and ``after`` are the text around it."""
    lower, size = value.lower(), len(value)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in value]
    pairs = [model.transitions.get(lower[i : i + 2], -12.0) for i in range(size - 1)]
    left, right = re.findall(r"\w+(?:-\w+)*", before)[-2:], re.findall(r"\w+", after)[:1]
    hashed = [0.0] * 2 * _NEIGHBOURS
    for side, words in enumerate((left, right)):
        for word in words:
            hashed[side * _NEIGHBOURS + zlib.crc32(word.lower().encode()) % _NEIGHBOURS] = 1.0
    return [
        math.log(size),
        kinds.count("d") / size,
        kinds.count("u") / size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        sum(pairs) / max(len(pairs), 1),
        _covered(lower, model.words),
        sum(value.count(c) for c in "/.-_") / size,
        float(bool(re.search(r"[=:]>?\s*(?:(?:bearer|basic)\s+)?[\"']?$", before, re.I))),
        float(any(_CREDENTIALS.fullmatch(w) for w in left)),
        float(any(_HARMLESS.fullmatch(w) for w in left)),
        float(bool(_PATHS.search(path))),
        float(path.count("/")),
        *hashed,
    ]


def evidence(features: list[float]) -> int | None:
    """Label of a training example that is clear without a model: 1 secret, 0 false alarm, None unclear.

    A string with letters and digits assigned to the name of a credential is one.  Numbers, strings made
    of dictionary words, and named checksums or placeholders are not, and neither are strings without
    a digit, unless they are assigned to such a name.
    """
    _, digits, _, changes, _, covered, _, assigned, credential, harmless, *_ = features
    named = assigned and credential
    if harmless or digits == 1.0 or covered > 0.6 or digits == 0.0 and not named:
        return 0
    return 1 if named and digits and changes > 0.1 else None


def _assigned(data: bytes) -> Iterator[tuple[int, int]]:
    """Byte ranges of the values that are assigned to the name of a credential."""
    for found in _VALUES.finditer(data):
        name = _NAME.search(data[max(found.start() - 60, 0) : found.start()])
        if name and _CREDENTIALS.fullmatch(name[1].decode()):
            a, b = found.span(found.lastindex)
            yield a, b - (found.lastindex == 3 and b - a > 1 and data[b - 1 : b] == b".")


def _candidates(texts: pa.Array, paths: pa.Array, model: SecretModel) -> Iterator[list[tuple[int, int, str, list[float]]]]:
    """For each text the byte range, value and features of every candidate, outer ones first."""
    for row, words in words_of(texts, _SEPARATORS):
        long = np.flatnonzero(words.ends - words.starts >= _LEAST_BYTES)
        ranges = np.searchsorted(long, words.bounds)
        for i in range(len(words.bounds) - 1):
            data, path = (texts[row + i].as_py() or "").encode(), paths[row + i].as_py() or ""
            places = set(_assigned(data))
            for k in long[ranges[i] : ranges[i + 1]]:
                a, b = int(words.starts[k] - words.offsets[i]), int(words.ends[k] - words.offsets[i])
                value = data[a:b].strip(b".-")
                if len(value) >= _LEAST_BYTES:
                    a += data[a:b].index(value)
                    places.add((a, a + len(value)))
            found = []
            for a, b in sorted(places, key=lambda p: (p[0], -p[1])):
                value, before, after = (data[x:y].decode(errors="ignore") for x, y in ((a, b), (max(a - 40, 0), a), (b, b + 40)))
                found.append((a, b, value, describe(value, before, after, path, model)))
            yield found


def _by_looks(features: list[float]) -> list[float]:
    """The features of a candidate as if nothing stood around it."""
    return [*features[:7], 0.0, 0.0, 0.0, features[10], features[11], *[0.0] * 2 * _NEIGHBOURS]


def labelled_findings(docs: DataFrame, model: SecretModel, text: str = "text", path: str = "source") -> DataFrame:
    """Features and label of every candidate whose label is clear by ``evidence``.

    Each is given twice, as it stands and without the words around it, so that the forest also learns to judge strings
    by their looks where no neighbouring word helps.
    """

    @F.arrow_udf("array<struct<label:double,features:array<double>>>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("label", pa.float64()), ("features", pa.list_(pa.float64()))]))
        for texts, paths in batches:
            rows = [[(evidence(f), f) for *_, f in found] for found in _candidates(texts, paths, model)]
            yield pa.array([[{"label": y, "features": f} for y, own in r if y is not None for f in (own, _by_looks(own))] for r in rows], kind)

    return docs.select(F.inline(find(F.col(text), F.col(path).cast("string"))))


def fit_dictionary(docs: DataFrame, text: str = "text", least_share: float = 0.0005) -> SecretModel:
    """Learn dictionary and letter transitions from the words of all texts.

    Words count once for each text.  Those in a share ``least_share`` of the texts, and in two at least, are kept; if a text has d
    different words on average, these are d / ``least_share`` at most.
    """
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))).alias("word"))
    least = max(2.0, least_share * docs.count())
    words = words.where("length(word) between 2 and 12").groupBy("word").count().where(F.col("count") >= least)
    counts = {r["word"]: r["count"] for r in words.collect()}
    pairs: dict[str, int] = {}
    for word, n in counts.items():
        for i in range(len(word) - 1):
            pairs[word[i : i + 2]] = pairs.get(word[i : i + 2], 0) + n
    total = max(sum(pairs.values()), 1)
    return SecretModel(frozenset(w for w in counts if len(w) > 3), {p: math.log(n / total) for p, n in pairs.items()})


def fit_forest(model: SecretModel, findings: DataFrame, fit_findings: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 0) -> SecretModel:
    """Train the forest from labelled findings (``label`` 0 or 1 and ``features``).

    About ``fit_findings`` of them are drawn.  With findings of one label only, or none, every
    candidate gets that label's probability (0 without findings).
    """
    counts = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}  # two rows
    total = sum(counts.values())
    if len(counts) < 2:
        return SecretModel(model.words, model.transitions, [], float(max(counts, default=0.0)))
    share = {y: min(1.0, fit_findings / 2 / n) for y, n in counts.items()}
    drawn = findings.sampleBy("label", share, seed).select("label", array_to_vector("features").alias("features"))
    fitted = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(drawn)

    def nodes(node: object, out: list) -> int:
        number = len(out)
        out.append((-1, 0.0, 0, 0, float(node.prediction())))
        if node.subtreeDepth():
            split = node.split()
            out[number] = (split.featureIndex(), split.threshold(), nodes(node.leftChild(), out), nodes(node.rightChild(), out), 0.0)
        return number

    forest = []
    for tree in fitted.trees:
        nodes(tree._java_obj.rootNode(), own := [])
        forest.append(own)
    return SecretModel(model.words, model.transitions, forest, counts.get(1.0, 0) / total)


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text", path: str = "source", least: float = 0.5) -> DataFrame:
    """Add ``secrets``: every candidate whose probability reaches ``least``.

    Of nested ones the outer one counts.  A secret has its byte range in the UTF-8 text, its probability and a
    fingerprint, which tells equal secrets without showing them.  Null and empty texts have none; a null path says nothing.
    """
    secret = {"start": "bigint", "end": "bigint", "probability": "double", "fingerprint": "string"}

    @F.arrow_udf(f"array<struct<{','.join(f'{k}:{v}' for k, v in secret.items())}>>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kinds = pa.list_(pa.struct(list(zip(secret, (pa.int64(), pa.int64(), pa.float64(), pa.string())))))
        for texts, paths in batches:
            rows = []
            for found in _candidates(texts, paths, model):
                secrets, last = [], 0
                for a, b, value, features in found:
                    probability = model.probability(features)
                    if a >= last and probability >= least:
                        secrets.append(dict(zip(secret, (a, b, probability, hashlib.sha256(value.encode()).hexdigest()[:16]))))
                        last = b
                rows.append(secrets)
            yield pa.array(rows, kinds)

    return docs.withColumn("secrets", find(F.col(text), F.col(path).cast("string")))


def masked(text: Column, secrets: Column) -> Column:
    """The text with each secret replaced by a mark."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for value, secrets in zip(texts, found):
            value = value.as_py()
            if secrets.as_py():
                data, at, parts = value.encode(), 0, []
                for s in secrets.as_py():
                    parts += [data[at : s["start"]], _MASK.encode()]
                    at = s["end"]
                value = b"".join([*parts, data[at:]]).decode()
            out.append(value)
        return pa.array(out, pa.string())

    return mask(text, secrets)


def fit_secrets(docs: DataFrame, text: str = "text", path: str = "source") -> SecretModel:
    """Dictionary and forest learned from ``docs``; their clear findings are stored, so the texts are searched once."""
    model = fit_dictionary(docs, text)
    stored = work_path(docs.sparkSession, "labelled-findings")
    labelled_findings(docs, model, text, path).write.parquet(stored)
    return fit_forest(model, docs.sparkSession.read.parquet(stored))
