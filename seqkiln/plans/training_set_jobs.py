"""Jobs that build training sets from several tables: kept splits, codes and notes in one sequence.

Each job takes the folder holding the input tables and returns a DataFrame.  Tables that a job saves go to
``out`` or to a fresh folder of the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.functions.ranking import with_dense_position
from seqkiln.operators import sequences as sq
from seqkiln.operators import vocab as vc
from seqkiln.operators.joins import join_lookup
from seqkiln.plans.sequence_jobs import CLEAN_EVENTS_CTE, SEQUENCE_COLUMNS, distinct_feed, feed_partitions
from seqkiln.session import work_path
from seqkiln.sources.shards import write_shards
from seqkiln.sources.tables import read_table, write_table


def number_shards(seqs: DataFrame, patients_per_shard: int) -> DataFrame:
    """Add ``shard``, numbered from 1 in each split, with ``patients_per_shard`` patients in key order.

    The shards of one split depend on that split alone.
    """
    placed = with_dense_position(seqs.select("split", "patient_key"), ["split", "patient_key"], name="_pos")
    first = placed.groupBy("split").agg(F.min("_pos").alias("_first"))  # one row per split
    shard = (F.floor((F.col("_pos") - F.col("_first")) / patients_per_shard) + 1).cast("int")
    numbered = placed.join(F.broadcast(first), "split").select("patient_key", shard.alias("shard"))
    return seqs.join(numbered, "patient_key")


def refresh_training_set(
    spark: SparkSession, tables: str, min_steps: int = 4, patients_per_shard: int = 50_000, out: str | None = None
) -> DataFrame:
    """Train, valid and test sequences of the current feed, for patients who keep the split they had before.

    The splits come from the sequences stored earlier; patients new since then go to train.  The
    vocabulary is ranked on train events alone, and events of other patients with an unknown code
    are dropped, so that valid and test data change nothing that a model is trained on.  Writes
    ``vocabulary`` and ``sequences``, the latter by split and shard.
    """
    base = out or work_path(spark, "training-set")
    earlier = read_table(spark, tables, "visit_sequences").select("patient_key", F.col("split").alias("_split"))
    events = distinct_feed(spark, tables).persist()
    try:
        placed = join_lookup(events, earlier, "patient_key", "left").withColumn("split", F.coalesce("_split", F.lit("train")))
        write_table(vc.build_vocabulary(placed.where("split = 'train'")), f"{base}/vocabulary")
        encoded = vc.encode_tokens(events, spark.read.parquet(f"{base}/vocabulary"), how="inner")
        seqs = sq.nest_sequences(sq.step_baskets(encoded), min_steps=min_steps, partitions=feed_partitions(spark, tables))
        seqs = join_lookup(seqs, earlier, "patient_key", "left").withColumn("split", F.coalesce("_split", F.lit("train"))).drop("_split")
        path = work_path(spark, "sequences")
        seqs.write.parquet(path)
    finally:
        events.unpersist()
    write_shards(number_shards(spark.read.parquet(path), patients_per_shard), f"{base}/sequences")
    return spark.read.parquet(f"{base}/sequences").select("patient_key", "split", *SEQUENCE_COLUMNS[1:])


REFRESH_TRAINING_SET_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, placed AS (
  SELECT ev.*, coalesce(s.split, 'train') AS split FROM ev LEFT JOIN visit_sequences s USING (patient_key)
), train_vocab AS (
  SELECT code, (row_number() OVER (ORDER BY count(*) DESC, code) - 1)::INTEGER AS token_id
  FROM placed WHERE split = 'train' GROUP BY code
), baskets AS (
  SELECT patient_key, split, round_even(day, 0)::BIGINT AS t, list(token_id ORDER BY token_id) AS basket
  FROM placed JOIN train_vocab USING (code) GROUP BY 1, 2, 3
), gapped AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY patient_key ORDER BY t), 0) AS gap FROM baskets
)
SELECT patient_key, split, count(*)::INTEGER AS n_steps, list(t ORDER BY t) AS times,
       list(basket ORDER BY t) AS tokens, list(gap ORDER BY t) AS gaps
FROM gapped GROUP BY patient_key, split HAVING count(*) >= 4
"""


def code_note_sequences(spark: SparkSession, tables: str, min_steps: int = 4, out: str | None = None) -> DataFrame:
    """One sequence per patient from coded events and written notes together, with one vocabulary.

    An event stands on its service day with its code, a note on the day it was written with its type.
    Writes ``vocabulary`` and ``sequences``.
    """
    base = out or work_path(spark, "code-note-sequences")
    events = distinct_feed(spark, tables)
    notes = read_table(spark, tables, "clinical_notes").select("note_id", "patient_key", "note_type", "written_at")
    notes = notes.where("patient_key is not null and note_type <> ''").dropDuplicates(["note_id"])
    written = F.unix_date(F.to_date("written_at")).cast("long")
    items = events.select("patient_key", "t", "code").unionByName(
        notes.select("patient_key", written.alias("t"), F.col("note_type").alias("code"))
    ).persist()
    try:
        write_table(vc.build_vocabulary(items), f"{base}/vocabulary")
        encoded = vc.encode_tokens(items, spark.read.parquet(f"{base}/vocabulary"), how="inner")
        seqs = sq.nest_sequences(sq.step_baskets(encoded), min_steps=min_steps, partitions=feed_partitions(spark, tables))
        write_table(seqs.select(*SEQUENCE_COLUMNS), f"{base}/sequences")
    finally:
        items.unpersist()
    return spark.read.parquet(f"{base}/sequences")


CODE_NOTE_SEQUENCES_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, notes AS (
  SELECT DISTINCT note_id, patient_key, note_type, written_at FROM clinical_notes
  WHERE patient_key IS NOT NULL AND note_type <> ''
), items AS (
  SELECT patient_key, round_even(day, 0)::BIGINT AS t, code AS token FROM ev
  UNION ALL
  SELECT patient_key, datediff('day', DATE '1970-01-01', written_at::DATE) AS t, note_type FROM notes
), tokens AS (
  SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) - 1)::INTEGER AS token_id FROM items GROUP BY token
), baskets AS (
  SELECT patient_key, t, list(token_id ORDER BY token_id) AS basket FROM items JOIN tokens USING (token) GROUP BY 1, 2
), gapped AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY patient_key ORDER BY t), 0) AS gap FROM baskets
)
SELECT patient_key, count(*)::INTEGER AS n_steps, list(t ORDER BY t) AS times,
       list(basket ORDER BY t) AS tokens, list(gap ORDER BY t) AS gaps
FROM gapped GROUP BY patient_key HAVING count(*) >= 4
"""
