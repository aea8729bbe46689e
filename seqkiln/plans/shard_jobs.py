"""Jobs over stored sequence shards (``visit_sequences``), their labels and the saved vocabulary.

Reading jobs first store the sequences as a shard dataset partitioned by split and
shard, the layout sequence-building jobs write, and then read it back so that
partition pruning selects the requested shards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqkiln.functions.draws import uniform_draw
from seqkiln.operators import features as ft
from seqkiln.session import work_path
from seqkiln.sources import pickles as pk
from seqkiln.sources import shards as sh
from seqkiln.sources.tables import read_table, table_path

_log = logging.getLogger(__name__)

SEQUENCES = "visit_sequences"
LABELS = "sequence_labels"
VOCABULARY = "seed_vocabulary"
STORED_COLUMNS = ["patient_key", "split", "shard", "n_steps", "times", "tokens", "gaps"]


def _sequences(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, SEQUENCES)


def _labels(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, LABELS)


def _width(spark: SparkSession, tables: str) -> int:
    return read_table(spark, tables, VOCABULARY).count()


def shard_write(spark: SparkSession, tables: str, mode: str = "overwrite", out: str | None = None) -> DataFrame:
    """Store the sequences as a shard dataset and read it back whole."""
    path = out or work_path(spark, "shards")
    sh.write_shards(_sequences(spark, tables), path, mode=mode)
    return sh.read_shards(spark, path).select(*STORED_COLUMNS)


SHARD_WRITE_SQL = "SELECT patient_key, split, shard, n_steps, times, tokens, gaps FROM visit_sequences"


def shard_scan(
    spark: SparkSession, tables: str, n_train: int = 2, n_valid: int = 1, n_test: int = 1, with_gaps: bool = True
) -> DataFrame:
    """Shards 1..N of each split, N given per split; the filter reaches the scan of the stored sequences."""
    df = sh.scan_shards(spark, table_path(tables, SEQUENCES), {"train": n_train, "valid": n_valid, "test": n_test}, with_gaps=with_gaps)
    return df.select(*[c for c in STORED_COLUMNS if c in df.columns])


SHARD_SCAN_SQL = """
SELECT patient_key, split, shard, n_steps, times, tokens, gaps FROM visit_sequences
WHERE (split = 'train' AND shard BETWEEN 1 AND 2) OR (split = 'valid' AND shard BETWEEN 1 AND 1)
   OR (split = 'test' AND shard BETWEEN 1 AND 1)
"""


def split_scan(spark: SparkSession, tables: str, splits=("test", "valid")) -> DataFrame:
    """Exactly the requested splits, without gap lists."""
    return sh.scan_splits(spark, table_path(tables, SEQUENCES), list(splits)).select(*[c for c in STORED_COLUMNS if c != "gaps"])


SPLIT_SCAN_SQL = """
SELECT patient_key, split, shard, n_steps, times, tokens FROM visit_sequences WHERE split IN ('test', 'valid')
"""


def align_inputs(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Each sequence with its outcome label and gaps; with ``strict`` unmatched rows fail the job."""
    aligned = ft.align(_sequences(spark, tables), _labels(spark, tables), strict=strict)
    return aligned.select(*ft.SEQUENCE_KEY, "tokens", "gaps", "outcome")


ALIGN_INPUTS_SQL = """
SELECT s.patient_key, s.split, s.shard, s.tokens, s.gaps, l.outcome
FROM visit_sequences s JOIN (SELECT DISTINCT patient_key, split, shard, outcome FROM sequence_labels) l
USING (patient_key, split, shard)
"""


def shard_order(shards: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Add ``position``: each shard's 0-based place in a seeded random order of its split's shards.

    One row per shard, so ordering within a split is a small sort.
    """
    draw = uniform_draw("shard_shuffle", seed, F.lit(epoch), "split", "shard")
    w = Window.partitionBy("split").orderBy(draw, "shard")
    return shards.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def shard_shuffle(spark: SparkSession, tables: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """A seeded order of each split's shards, with the shard sizes."""
    shards = _sequences(spark, tables).groupBy("split", "shard").agg(F.count(F.lit(1)).alias("n_sequences"))
    return shard_order(shards, seed, epoch).select("split", "shard", "position", "n_sequences")


def shard_gap_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per split: shard count, pooled mean positive gap and the unweighted mean of shard means."""
    pos = F.filter("gaps", lambda g: g > 0)
    per_shard = _sequences(spark, tables).groupBy("split", "shard").agg(
        F.sum(F.size(pos)).alias("n"), F.sum(F.aggregate(pos, F.lit(0).cast("long"), lambda a, g: a + g)).alias("s")
    )
    return per_shard.groupBy("split").agg(
        F.count(F.lit(1)).cast("int").alias("n_shards"),
        (F.sum("s") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_gap"),
        F.avg(F.when(F.col("n") > 0, F.col("s") / F.col("n"))).alias("mean_of_shard_means"),
    )


SHARD_GAP_SUMMARY_SQL = """
WITH g AS (SELECT split, shard, unnest(gaps) AS gap FROM visit_sequences),
sh AS (SELECT split, shard, avg(gap) FILTER (WHERE gap > 0) AS m FROM g GROUP BY 1, 2)
SELECT s.split, s.n_shards, p.mean_gap, s.mean_of_shard_means FROM
  (SELECT split, count(*)::INTEGER AS n_shards, avg(m) AS mean_of_shard_means FROM sh GROUP BY 1) s
  JOIN (SELECT split, avg(gap) FILTER (WHERE gap > 0) AS mean_gap FROM g GROUP BY 1) p USING (split)
"""


def shard_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Per split and shard: patients, steps, recorded codes and the longest history.

    Shards keep patients whole, so one very long history can make its shard much larger
    than the target; this report shows how even the stored shards are.
    """
    return _sequences(spark, tables).groupBy("split", "shard").agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.sum("n_steps").cast("long").alias("n_steps"),
        F.sum(F.size(F.flatten("tokens"))).cast("long").alias("n_codes"),
        F.max("n_steps").cast("int").alias("max_steps"),
    )


SHARD_BALANCE_SQL = """
SELECT split, shard, count(*) AS n_patients, sum(n_steps)::BIGINT AS n_steps,
       sum(len(flatten(tokens)))::BIGINT AS n_codes, max(n_steps)::INTEGER AS max_steps
FROM visit_sequences GROUP BY split, shard
"""


def multi_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored step as a sparse multi-hot vector over the saved vocabulary."""
    return ft.multi_hot_steps(_sequences(spark, tables), _width(spark, tables))


MULTI_HOT_SQL = """
SELECT patient_key, (s.i - 1)::INTEGER AS step_no, (SELECT count(*) FROM seed_vocabulary)::INTEGER AS width,
       list_sort(list_distinct(tokens[s.i])) AS indices
FROM visit_sequences, LATERAL (SELECT unnest(range(1, len(tokens) + 1)) AS i) s
"""


def next_step_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Next-visit targets of the stored sequences."""
    return ft.next_step_targets(_sequences(spark, tables))


NEXT_STEP_TARGETS_SQL = """
SELECT patient_key, split, shard, tokens[1:len(tokens) - 1] AS x, tokens[2:] AS y, gaps[2:] AS d
FROM visit_sequences WHERE len(tokens) >= 2
"""


def trainer_inputs(spark: SparkSession, tables: str, splits=("train",), out: str | None = None) -> DataFrame:
    """Recurrent-model rows of the chosen splits' labelled sequences.

    The numbers of unlabelled sequences and of labels without a sequence are stored as JSON in
    ``<out>/counts`` (by default in a fresh work folder) and logged.
    """
    seqs = _sequences(spark, tables).where(F.col("split").isin(list(splits)))
    labels = _labels(spark, tables).where(F.col("split").isin(list(splits)))
    aligned, counts = ft.align_counted(seqs, labels, out)
    _log.info("trainer inputs: %s", counts)
    return ft.trainer_rows(aligned, _width(spark, tables))


TRAINER_INPUTS_SQL = """
SELECT s.patient_key, s.split, s.shard, (SELECT count(*) FROM seed_vocabulary)::INTEGER AS width,
       list_transform(s.tokens[1:len(s.tokens) - 1], lambda b: list_sort(list_distinct(b))) AS x_hot,
       list_transform(s.tokens[2:], lambda b: list_sort(list_distinct(b))) AS y_hot,
       s.gaps[2:] AS d, l.outcome
FROM visit_sequences s JOIN (SELECT DISTINCT patient_key, split, shard, outcome FROM sequence_labels) l
USING (patient_key, split, shard) WHERE s.split = 'train'
"""


def sequence_batches(spark: SparkSession, tables: str, splits=("train",), seed: int = 42, epoch: int = 0) -> DataFrame:
    """Labelled sequences of the chosen splits with the 1-based place of their shard in a seeded order."""
    seqs = _sequences(spark, tables).where(F.col("split").isin(list(splits)))
    labels = _labels(spark, tables).where(F.col("split").isin(list(splits)))
    aligned = ft.align(seqs, labels, strict=False)
    shards = aligned.select("split", "shard").distinct()
    draw = uniform_draw("sequence_batches", seed, F.lit(epoch), "split", "shard")
    order = shards.withColumn("batch_no", F.row_number().over(Window.orderBy(draw, "split", "shard")).cast("int"))
    # One row per shard: a bounded table, broadcast to the sequences.
    return aligned.join(F.broadcast(order), ["split", "shard"]).select(
        "patient_key", "split", "shard", "batch_no", "tokens", "gaps", "outcome"
    )


def pickle_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Each shard written as a sequence pickle and a gap pickle; returns the manifest."""
    path = work_path(spark, "manifest")
    pk.export_pickles(_sequences(spark, tables), out or work_path(spark, "pickles")).write.parquet(path)
    return spark.read.parquet(path)


PICKLE_EXPORT_COUNTS_SQL = "SELECT split, shard, count(*) AS n_sequences FROM visit_sequences GROUP BY 1, 2"


def pickle_import(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Pickle shard files loaded as a table; by default the files just exported from the sequences."""
    if folder is None:
        folder = work_path(spark, "pickles")
        pk.export_pickles(_sequences(spark, tables), folder).collect()
    return pk.import_pickles(spark, folder)


PICKLE_IMPORT_SQL = """
SELECT split, shard, (row_number() OVER (PARTITION BY split, shard ORDER BY patient_key) - 1)::INTEGER AS position,
       tokens, gaps
FROM visit_sequences
"""


def import_labelled_shards(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The sequence, gap and label files of a single-machine trainer as one dataset by split and shard."""
    out = out or work_path(spark, "labelled-shards")
    sh.write_shards(pk.import_labelled_pickles(spark, folder), out)
    return sh.read_shards(spark, out).select("split", "shard", "position", "tokens", "gaps", "outcome")
