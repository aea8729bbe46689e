"""Simple forecasts over stored sequences, as the baselines that a sequence model has to beat."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.session import work_path
from seqkiln.sources.tables import read_table


def _transitions(seqs: DataFrame) -> DataFrame:
    """``patient_key, step_no, earlier, later``: each step's distinct codes with those of the step after it."""
    codes = F.transform("tokens", lambda s: F.array_distinct(F.filter(F.coalesce(s, F.array().cast("array<int>")), lambda x: x.isNotNull())))
    steps = seqs.select("patient_key", codes.alias("steps")).where(F.size("steps") > 1)
    steps = steps.select("patient_key", "steps", F.explode(F.sequence(F.lit(0), F.size("steps") - 2)).alias("step_no"))
    return steps.select("patient_key", "step_no", F.get("steps", F.col("step_no")).alias("earlier"), F.get("steps", F.col("step_no") + 1).alias("later"))


_FOLLOWS, _STEP = 0, 1


def _best_of(codes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller code."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        equal = equal[np.argsort(codes[equal], kind="stable")][: k - len(above)]
        places = np.concatenate([above, equal])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((codes[places], -scores[places]))]


def best_followers(asked: DataFrame, follows: DataFrame, k: int, block_pairs: int = 4_000_000, part_steps: int = 200_000) -> DataFrame:
    """``id, predicted``: for each id, the k codes ``b`` with the highest sum of ``n`` over its ``codes`` as ``a``.

    ``asked`` has id and codes (repeats count), ``follows`` has a, b and n, once for each pair; both are stored tables.  The sums of all
    followers would be many times the input, so they are never rows: a task holds about ``block_pairs`` pairs, all those
    of some followers, reads about ``part_steps`` ids and returns the k best of each.
    """
    blocks, parts = (n // size + 1 for n, size in ((follows.count(), block_pairs), (asked.count(), part_steps)))
    block = F.pmod(F.xxhash64("b"), F.lit(blocks)).cast("int")
    lists = follows.groupBy("a", block.alias("block")).agg(F.collect_list(F.struct("b", "n")).alias("f"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = lists.select("block", every(parts).alias("part"), F.lit(_FOLLOWS).alias("kind"), F.col("a").cast("long").alias("id"), F.col("f.b").alias("codes"), F.col("f.n").alias("n"))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    rows = rows.union(asked.select(every(blocks), part, F.lit(_STEP), "id", "codes", F.lit(None).cast("array<bigint>")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, table = None, [], None
        for batch in batches:
            cells = np.column_stack([batch[c].to_numpy() for c in ("block", "part", "kind")])
            edges = np.flatnonzero((np.diff(cells, axis=0) != 0).any(1)) + 1
            for lo, hi in zip([0, *edges], [*edges, len(batch)]):
                if lo == hi:
                    continue
                rows, own = batch.slice(lo, hi - lo), tuple(cells[lo][:2])
                if own != cell:
                    cell, held, table = own, [], None
                if cells[lo][2] == _FOLLOWS:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if table is None:
                    flat = lambda c: np.concatenate([h[c].flatten().to_numpy(zero_copy_only=False) for h in held])
                    firsts = np.concatenate([h["id"].to_numpy() for h in held])
                    ends = np.cumsum(np.concatenate([pc.list_value_length(h["codes"]).to_numpy() for h in held]))
                    codes, places = np.unique(flat("codes"), return_inverse=True)
                    order = np.argsort(firsts)
                    table = firsts[order], np.r_[0, ends][order], ends[order], codes, places, flat("n")
                    held = held[:1]
                yield from _scored(rows, *table, k)

    n = blocks * parts
    cells = rows.repartition(n, "block", "part").sortWithinPartitions("block", "part", "kind")
    found = cells.mapInArrow(score, "id long, codes array<int>, scores array<bigint>")
    ranked = F.flatten(F.collect_list(F.transform(F.arrays_zip("scores", "codes"), lambda x: F.struct((-x["scores"]).alias("s"), x["codes"].alias("b")))))
    return found.groupBy("id").agg(F.slice(F.sort_array(ranked), 1, k)["b"].alias("predicted"))


def _scored(
    steps: pa.RecordBatch, firsts: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray, places: np.ndarray, counts: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """The k best followers of each step among ``codes``; those of ``firsts[i]`` lie at ``starts[i]`` to ``ends[i]``."""
    ids, best, scores = [], [], []
    for number, asked in zip(steps["id"].to_pylist(), steps["codes"].to_pylist()):
        at = np.searchsorted(firsts, asked)
        at = [i for i, a in zip(at, asked) if i < len(firsts) and firsts[i] == a]
        if not at:
            continue
        total = np.zeros(len(codes), np.int64)
        for i in at:
            total[places[starts[i] : ends[i]]] += counts[starts[i] : ends[i]]  # a follower is listed once
        some = np.flatnonzero(total)
        chosen = some[_best_of(codes[some], total[some], k)]
        ids.append(number)
        best.append(codes[chosen])
        scores.append(total[chosen])
    if ids:
        offsets = pa.array(np.cumsum([0, *map(len, best)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), kind)) for x, kind in ((best, pa.int32()), (scores, pa.int64()))]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *lists], ["id", "codes", "scores"])


def next_visit_baseline(spark: SparkSession, tables: str, k: int = 30) -> DataFrame:
    """For each step of a test patient, the k codes that most often followed its codes in training histories."""
    seqs = read_table(spark, tables, "visit_sequences").select("patient_key", "split", "tokens")
    pairs = _transitions(seqs.where("split = 'train'")).select(F.explode("earlier").alias("a"), "later").select("a", F.explode("later").alias("b"))
    path = work_path(spark, "follows")
    pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    test = _transitions(seqs.where("split = 'test'"))
    place = ["patient_key", "step_no"]
    steps = work_path(spark, "steps")
    asked = test.groupBy(*place).agg(F.flatten(F.collect_list("earlier")).alias("codes"))
    asked.withColumn("id", F.monotonically_increasing_id()).write.parquet(steps)
    asked = spark.read.parquet(steps)
    predicted = asked.join(best_followers(asked.select("id", "codes"), spark.read.parquet(path), k), "id").select(*place, "predicted")
    predicted = test.select(*place, "later").join(predicted, place, "left").withColumn("predicted", F.coalesce("predicted", F.array().cast("array<int>")))
    return predicted.select(
        *place, "predicted", F.size("later").alias("n_actual"), F.size(F.array_intersect("later", "predicted")).alias("n_hits")
    )


NEXT_VISIT_BASELINE_SQL = """
WITH steps AS (
  SELECT patient_key, split, unnest(range(len(tokens))) AS i, tokens FROM visit_sequences
), codes AS (
  SELECT patient_key, split, i, list_distinct(coalesce(tokens[i + 1], [])) AS c FROM steps
), moves AS (
  SELECT x.patient_key, x.split, x.i::INTEGER AS step_no, x.c AS earlier, y.c AS later
  FROM codes x JOIN codes y ON x.patient_key = y.patient_key AND y.i = x.i + 1
), pairs AS (
  SELECT a, unnest(later) AS b FROM (SELECT unnest(earlier) AS a, later FROM moves WHERE split = 'train')
), follows AS (
  SELECT a, b, count(*) AS n FROM pairs GROUP BY 1, 2
), scores AS (
  SELECT patient_key, step_no, b, sum(n) AS score
  FROM (SELECT patient_key, step_no, unnest(earlier) AS a FROM moves WHERE split = 'test') JOIN follows USING (a) GROUP BY 1, 2, 3
), best AS (
  SELECT patient_key, step_no, list(b ORDER BY score DESC, b) AS predicted FROM (
    SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY patient_key, step_no ORDER BY score DESC, b) <= 30
  ) GROUP BY 1, 2
)
SELECT patient_key, step_no, coalesce(predicted, []) AS predicted, len(later)::INTEGER AS n_actual,
       len(list_intersect(later, coalesce(predicted, [])))::INTEGER AS n_hits
FROM moves LEFT JOIN best USING (patient_key, step_no) WHERE split = 'test'
"""


def outcome_baseline(spark: SparkSession, tables: str, penalty: float = 0.005, out: str | None = None) -> DataFrame:
    """Outcome probability of every valid and test patient, from the codes that occur in the history.

    A logistic regression of the labelled train sequences on one feature per vocabulary code, 1 if it occurs in any
    step.  It maximises the mean log-likelihood less ``penalty`` times the sum of squared weights.  The intercept (a null
    token) and the weight of each code are saved under ``out``.
    """
    keys = ["patient_key", "split", "shard"]
    labels = read_table(spark, tables, "sequence_labels").select(*keys, "outcome").dropDuplicates(keys)
    vocab = read_table(spark, tables, "seed_vocabulary").orderBy("token_id").collect()  # the saved vocabulary has a fixed size
    size, place = len(vocab), {r["token_id"]: i for i, r in enumerate(vocab)}
    present = lambda ids: sorted({place[i] for i in ids or () if i in place})
    features = F.udf(lambda ids: SparseVector(size, [(i, 1.0) for i in present(ids)]), VectorUDT())
    ids = F.array_distinct(F.array_compact(F.flatten(F.array_compact("tokens"))))
    seqs = read_table(spark, tables, "visit_sequences").select(*keys, ids.alias("codes")).join(labels, keys, "left")
    train = seqs.where("split = 'train' and outcome is not null").select(features("codes").alias("features"), F.col("outcome").cast("double").alias("label"))
    if train.select("label").distinct().count() < 2:
        raise ValueError("the training sequences need outcomes of both kinds")
    # The library's penalty is half of regParam times the squares.
    fit = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=1000)
    model = fit.fit(train)
    intercept, learned = float(model.intercept), [float(w) for w in model.coefficients.toArray()]
    weights = [(None, intercept)] + [(r["token"], w) for r, w in zip(vocab, learned)]
    spark.createDataFrame(weights, "token string, weight double").write.parquet(out or work_path(spark, "outcome-weights"))
    # The result holds the learned numbers alone, so that it can be computed wherever and whenever it is asked for.
    probability = F.udf(lambda ids: float(1 / (1 + np.exp(-intercept - sum(learned[i] for i in present(ids))))), "double")
    scored = seqs.where("split in ('valid', 'test')")
    return scored.select("patient_key", "split", "outcome", probability("codes").alias("probability"))
