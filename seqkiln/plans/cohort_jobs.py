"""Jobs over clinical notes and the patients who wrote history with them: extracts, leak-free splits, histories.

Each job takes the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.functions.draws import uniform_draw
from seqkiln.functions.text import split_words
from seqkiln.operators import events as ev
from seqkiln.operators import sequences as sq
from seqkiln.operators import vocab as vc
from seqkiln.operators.components import connected_components
from seqkiln.operators.joins import join_lookup
from seqkiln.plans.sequence_jobs import FEED_TABLE, SEED_VOCABULARY
from seqkiln.session import work_path
from seqkiln.sources.csv import write_records
from seqkiln.sources.tables import read_table

NOTE_FIELDS = ["note_id", "patient_key", "note_type", "written_at", "note_text", "flag"]


def _notes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "clinical_notes").dropDuplicates(["note_id"])


def tab_separated(*fields: Column) -> Column:
    """One record: fields between tabs, in double quotes only if they hold a tab, quote or line break; null as empty."""
    def field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.rlike('[\t"\r\n]'), quoted).otherwise(text)

    return F.concat_ws("\t", *(field(f) for f in fields))


def extract_cohort_notes(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every note of the patients whose record number was requested, appended to tab-separated files without a header."""
    asked = read_table(spark, tables, "extract_requests").select("mrn").where("mrn is not null")
    cohort = read_table(spark, tables, "patient_registry").join(asked, "mrn", "left_semi").select("patient_key")
    notes = _notes(spark, tables).join(cohort, "patient_key", "left_semi")
    # The cast leaves out a fraction of zero and trailing zeros of others; these always have six digits.
    second = F.date_format("written_at", "yyyy-MM-dd HH:mm:ss")
    fraction = F.date_format("written_at", "SSSSSS")
    written = F.when(fraction == "000000", second).otherwise(F.concat_ws(".", second, fraction))
    fields = [written if f == "written_at" else F.col(f) for f in NOTE_FIELDS]
    lines = notes.select("note_id", tab_separated(*fields).alias("line"))
    path = work_path(spark, "cohort-lines")
    lines.write.parquet(path)
    lines = spark.read.parquet(path)
    write_records(lines, out or work_path(spark, "cohort-notes"), header=None)
    return lines


EXTRACT_COHORT_NOTES_SQL = r"""
WITH cohort AS (
  SELECT patient_key FROM patient_registry WHERE mrn IN (SELECT mrn FROM extract_requests WHERE mrn IS NOT NULL)
), n AS (
  SELECT DISTINCT * FROM clinical_notes WHERE patient_key IN (SELECT patient_key FROM cohort)
), f AS (
  SELECT note_id, patient_key::VARCHAR AS p, coalesce(note_type, '') AS k, coalesce(note_text, '') AS x, coalesce(flag::VARCHAR, '') AS g,
         CASE WHEN microsecond(written_at) % 1000000 = 0 THEN strftime(written_at, '%Y-%m-%d %H:%M:%S')
              ELSE strftime(written_at, '%Y-%m-%d %H:%M:%S.%f') END AS w
  FROM n
)
SELECT note_id, note_id::VARCHAR || chr(9) || p || chr(9)
  || CASE WHEN regexp_matches(k, '[\t"\r\n]') THEN '"' || replace(k, '"', '""') || '"' ELSE k END || chr(9) || w || chr(9)
  || CASE WHEN regexp_matches(x, '[\t"\r\n]') THEN '"' || replace(x, '"', '""') || '"' ELSE x END || chr(9) || g AS line
FROM f
"""


def leak_free_note_split(spark: SparkSession, tables: str, train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Labelled notes in train and test so that no patient and no copied text stands on both sides.

    Each note links its patient with its word list; all notes that such links join form a group, which is drawn as a whole.
    """
    notes = _notes(spark, tables).where("flag is not null")
    words = split_words(F.col("note_text"))
    path = work_path(spark, "linked-notes")
    notes.select(
        "note_id",
        "flag",
        F.xxhash64(F.lit("patient"), "patient_key").alias("patient"),
        F.when(F.size(words) > 0, F.xxhash64(F.lit("text"), words)).alias("words"),
    ).write.parquet(path)
    notes = spark.read.parquet(path)
    links = connected_components(notes.where("words is not null"), "patient", "words")
    groups = join_lookup(notes, links.withColumnRenamed("node", "patient"), "patient", "left")
    groups = groups.select("note_id", "flag", F.coalesce("component", "patient").alias("component"))
    least = groups.groupBy("component").agg(F.min("note_id").alias("group_id"))
    train = uniform_draw("leak_free_split", seed, "group_id") < train_share
    return groups.join(least, "component").select(
        "note_id", "flag", "group_id", F.when(train, "train").otherwise("test").alias("split")
    )


def note_history_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Each labelled note with the patient's coded history as it was known when the note was written.

    An event counts from the moment its first copy arrived, whatever its own day, so nothing is known too early.
    """
    clean = ev.clean_events(read_table(spark, tables, FEED_TABLE))
    known = clean.groupBy("patient_key", "service_day", "code", "code_system").agg(F.min("loaded_at").alias("known_at"))
    encoded = vc.encode_tokens(ev.with_step(known), read_table(spark, tables, SEED_VOCABULARY), how="inner")
    notes = _notes(spark, tables).where("flag is not null").select("note_id", "patient_key", "written_at", "flag")
    before = encoded.select("patient_key", "t", "token_id", "known_at").join(
        notes.select("note_id", "patient_key", "written_at"), "patient_key"
    ).where("known_at <= written_at")
    columns = ev.EventColumns(entity="note_id")
    histories = sq.nest_sequences(sq.step_baskets(before, columns), columns)
    empty = lambda c, kind: F.coalesce(c, F.array().cast(kind)).alias(c)
    return notes.select("note_id", "flag").join(histories, "note_id", "left").select(
        "note_id", "flag", F.coalesce("n_steps", F.lit(0)).alias("n_steps"),
        empty("times", "array<bigint>"), empty("tokens", "array<array<int>>"), empty("gaps", "array<bigint>"),
    )


NOTE_HISTORY_SEQUENCES_SQL = """
WITH ev AS (
  SELECT patient_key, TRY_CAST(trim(service_day) AS DOUBLE) AS day, code, code_system, min(loaded_at) AS known_at
  FROM encounter_codes
  WHERE patient_key IS NOT NULL AND code <> '' AND isfinite(TRY_CAST(trim(service_day) AS DOUBLE))
  GROUP BY 1, 2, 3, 4
), notes AS (
  SELECT DISTINCT note_id, patient_key, written_at, flag FROM clinical_notes WHERE flag IS NOT NULL
), baskets AS (
  SELECT note_id, round_even(day, 0)::BIGINT AS t, list(token_id ORDER BY token_id) AS basket
  FROM notes JOIN ev USING (patient_key) JOIN seed_vocabulary v ON v.token = ev.code
  WHERE known_at <= written_at GROUP BY 1, 2
), gapped AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY note_id ORDER BY t), 0) AS gap FROM baskets
), nested AS (
  SELECT note_id, count(*)::INTEGER AS n_steps, list(t ORDER BY t) AS times, list(basket ORDER BY t) AS tokens, list(gap ORDER BY t) AS gaps
  FROM gapped GROUP BY 1
)
SELECT note_id, flag, coalesce(n_steps, 0)::INTEGER AS n_steps, coalesce(times, []) AS times, coalesce(tokens, []) AS tokens, coalesce(gaps, []) AS gaps
FROM notes LEFT JOIN nested USING (note_id)
"""
