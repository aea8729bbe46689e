"""Jobs over clinical notes (``clinical_notes``) and logged training scores (``run_scores``).

Notes are documents: one per distinct ``note_id``, words split on runs of Unicode white
space with case and punctuation kept, tagged with the note id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.functions.ranking import with_dense_position
from seqkiln.functions.text import split_words
from seqkiln.operators import evaluation as evl
from seqkiln.operators import sampling as sm
from seqkiln.operators import text as tx
from seqkiln.session import work_path
from seqkiln.sources.tables import read_table, write_table

NOTES = "clinical_notes"
SCORES = "run_scores"

# Words in DuckDB's regular-expression syntax: runs of anything but Unicode white space
# and the separator controls 0x1C-0x1F, spelled out because \s there is ASCII only.
WORD_RE_SQL = (
    r"'[^\t\n\x{0B}\x{0C}\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
)


def _notes(spark: SparkSession, tables: str) -> DataFrame:
    return tx.distinct_documents(read_table(spark, tables, NOTES))


def tagged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct note's words and its one-element tag list."""
    return tx.tagged_documents(_notes(spark, tables))


TAGGED_DOCUMENTS_SQL = f"""
SELECT note_id, coalesce(regexp_extract_all(note_text, {WORD_RE_SQL}), []::VARCHAR[]) AS words,
       [note_id::VARCHAR] AS tags
FROM (SELECT DISTINCT ON (note_id) * FROM clinical_notes)
"""


def corpus_vocabulary(spark: SparkSession, tables: str, min_count: int = 5) -> DataFrame:
    """Words seen at least ``min_count`` times, numbered by frequency, with the document count."""
    docs = tx.tagged_documents(_notes(spark, tables))
    vocab = tx.word_vocabulary(docs, min_count=min_count)
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    return vocab.crossJoin(F.broadcast(n_docs)).select("word", "word_id", "count", "n_docs")


CORPUS_VOCABULARY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (note_id) * FROM clinical_notes),
w AS (SELECT unnest(regexp_extract_all(note_text, {WORD_RE_SQL})) AS word FROM d),
c AS (SELECT word, count(*) AS count FROM w GROUP BY 1 HAVING count(*) >= 5)
SELECT word, (row_number() OVER (ORDER BY count DESC, word) - 1)::INTEGER AS word_id, count,
       (SELECT count(*) FROM d) AS n_docs
FROM c
"""


def row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct notes numbered 0..n-1 in note id order."""
    ids = read_table(spark, tables, NOTES).select("note_id").distinct()
    return with_dense_position(ids, ["note_id"]).select("note_id", "position")


ROW_INDEX_SQL = """
SELECT note_id, row_number() OVER (ORDER BY note_id) - 1 AS position FROM (SELECT DISTINCT note_id FROM clinical_notes)
"""


def row_shuffle(spark: SparkSession, tables: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    """Distinct notes in a seeded random order, fresh for each epoch."""
    ids = read_table(spark, tables, NOTES).select("note_id").distinct()
    return sm.permutation_position(ids, "note_id", seed, epoch, salt="row_shuffle").select("note_id", "position")


def _labelled(spark: SparkSession, tables: str) -> DataFrame:
    return evl.labelled(read_table(spark, tables, NOTES)).select("note_id", "flag")


def exact_sample(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly floor(fraction * n) labelled notes, without replacement."""
    return sm.exact_sample(_labelled(spark, tables), "note_id", fraction, seed)


def train_test_split(spark: SparkSession, tables: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Each labelled note sent to train with probability ``train_share``, else to test."""
    return sm.two_way_split(_labelled(spark, tables), "note_id", train_share, seed)


def prepared_corpus(notes: DataFrame, seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """``note_id, position, words, label, split`` of distinct notes: a seeded shuffle position,
    whitespace words, the flag as label and an independent train/test draw."""
    docs = tx.distinct_documents(notes).select(
        "note_id", split_words(F.col("note_text")).alias("words"), F.col("flag").cast("int").alias("label")
    )
    placed = sm.permutation_position(docs, "note_id", seed, salt="corpus_shuffle")
    return sm.two_way_split(placed, "note_id", train_share, seed).select("note_id", "position", "words", "label", "split")


def prepare_tagged_corpus(spark: SparkSession, tables: str, seed: int = 42, out: str | None = None) -> DataFrame:
    """Whole corpus preparation, written as a table."""
    path = out or work_path(spark, "corpus")
    write_table(prepared_corpus(read_table(spark, tables, NOTES), seed), path)
    return spark.read.parquet(path)


def best_error_tracking(spark: SparkSession, tables: str) -> DataFrame:
    """Running best error of each logged training run, flagging new bests."""
    scores = read_table(spark, tables, SCORES).select("run_id", "pass_no", "inferred", "error_rate").distinct()
    return evl.best_error_history(scores)


BEST_ERROR_TRACKING_SQL = """
WITH s AS (SELECT DISTINCT run_id, pass_no, inferred, error_rate FROM run_scores),
w AS (
  SELECT *,
    min(error_rate) OVER (PARTITION BY run_id ORDER BY pass_no, inferred ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    min(error_rate) OVER (PARTITION BY run_id ORDER BY pass_no, inferred ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM s
)
SELECT run_id, pass_no, inferred, error_rate, best,
  CASE WHEN error_rate IS NULL OR prev IS NULL THEN false WHEN inferred THEN error_rate < prev ELSE error_rate <= prev END AS is_best
FROM w
"""
