"""What each text filter removes, keeps and duplicates, in every order in which filters can run.

Documents are counted by the set of filters that they fail.  For each part of the collection these
counts form a tensor with one axis of length two, pass and fail, per filter.  Every figure of every order
is then a contraction of that tensor, so the texts are read once, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqkiln.session import work_path

_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> list[Column]:
    """The text filters, true where a text fails: too few words, too many repeated words, too many capitals, table or code marks.

    A null text counts as empty.  Words are runs of characters other than ASCII white space; case matters.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _WHITE_SPACE), "")
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Documents of each ``part`` by the filters they fail: part, cell, counts (all, good, toxic).

    The filters are those of ``text_failures`` and, last, being a copy of the text of any smaller key.  ``cell``
    has one bit per filter, the first filter's being the highest.  A null part counts as an empty string, and a
    document without a key is no copy.  ``labels`` has key, quality and toxic; a document counts as good
    or toxic if any of its labels is 1.
    """
    text = F.col(text)
    bits = text_failures(text)
    path = work_path(docs.sparkSession, "checked-texts")
    docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum((b.cast("int") * (1 << len(bits) - i) for i, b in enumerate(bits)), F.lit(0)).alias("cell"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)).alias("identity"),
    ).write.parquet(path)
    checked = docs.sparkSession.read.parquet(path)
    # Only the first document of each text finds a partner here, so large groups of copies spread by key.
    first = checked.groupBy("identity").agg(F.min("key").alias("key")).withColumn("first", F.lit(1))
    marked = labels.groupBy(F.col(key).alias("key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copied = (F.col("key").isNotNull() & F.col("first").isNull()).cast("int")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    cells = checked.join(first, ["identity", "key"], "left").join(marked, "key", "left")
    return cells.groupBy("part", (F.col("cell") + copied).alias("cell")).agg(
        F.array(F.count(F.lit(1)), total("good"), total("toxic")).alias("counts")
    )


def _selectors(n: int) -> tuple[list[tuple[int, ...]], dict[str, np.ndarray]]:
    """All orders of n filters and, for each step of each order, what every figure selects along each axis."""
    orders = list(permutations(range(n)))
    picked = {name: np.empty((len(orders), n, n, 2), np.int64) for name in ("kept", "removed", "fails", "unique_fails")}
    for o, order in enumerate(orders):
        for step, own in enumerate(order):
            earlier = set(order[:step])
            for axis in range(n):
                before = _PASS if axis in earlier else _ALL
                picked["kept"][o, step, axis] = _PASS if axis == own else before
                picked["removed"][o, step, axis] = _FAIL if axis == own else before
                picked["fails"][o, step, axis] = _FAIL if axis == own else _ALL
                picked["unique_fails"][o, step, axis] = _FAIL if axis == own else _PASS
    return orders, picked


def contracted(tensor: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """Sums of the chosen cells: (parts, figures, 2, 2, ...) by (orders, steps, axes, 2) to (parts, orders, steps, figures)."""
    n = picked.shape[2]
    axes = list(range(4, 4 + n))
    chosen = [x for i in range(n) for x in (picked[:, :, i], [2, 3, axes[i]])]
    return np.einsum(tensor, [0, 1, *axes], *chosen, [0, 2, 3, 1], optimize=True)


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from counts as ``count_failures`` returns them.

    ``filters`` names each filter by one letter.  ``kept`` documents are left after the step and ``removed`` ones go in
    it; ``redundant`` ones fail its filter but had gone before, ``unique_fails`` fail no other filter; ``good_lost``
    and ``toxic_lost`` are the removed ones with those labels.  ``shapley`` adds up what the filter removes in all orders.
    """
    orders, picked = _selectors(len(filters))
    names = ["".join(filters[i] for i in order) for order in orders]
    own = np.array(orders)

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 50):
                parts = batch.iloc[a : a + 50]
                tensor = np.zeros((len(parts), 3, 1 << len(filters)), np.int64)
                for i, found in enumerate(parts["cells"]):
                    for cell in found:
                        tensor[i, :, cell["cell"]] = cell["counts"]
                tensor = tensor.reshape(len(parts), 3, *[2] * len(filters))
                kept, removed, fails, unique = (contracted(tensor, p) for p in picked.values())
                shares = np.stack([removed[:, own == f, 0].sum(1) for f in range(len(filters))], 1)
                yield pd.DataFrame(
                    {
                        "part": np.repeat(parts["part"].to_numpy(), own.size),
                        "filter_order": np.tile(np.repeat(np.array(names, object), len(filters)), len(parts)),
                        "step": np.tile(np.arange(1, len(filters) + 1), len(parts) * len(orders)),
                        "kept": kept[..., 0].ravel(),
                        "removed": removed[..., 0].ravel(),
                        "redundant": (fails - removed)[..., 0].ravel(),
                        "unique_fails": unique[..., 0].ravel(),
                        "good_lost": removed[..., 1].ravel(),
                        "toxic_lost": removed[..., 2].ravel(),
                        "shapley": shares[:, own].ravel(),
                    }
                )

    figures = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = "part string, filter_order string, step int, " + ", ".join(f"{f} bigint" for f in figures)
    return cells.groupBy("part").agg(F.collect_list(F.struct("cell", "counts")).alias("cells")).mapInPandas(audit, schema)
