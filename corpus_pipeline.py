"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of input tables) and works on what the stage before it
kept.  All but the last return documents with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.llm import contamination, language, packing, secret_scan, similar_documents
from seqkiln.llm.jobs import SEQUENCE_TOKENS
from seqkiln.llm.texts import use_small_batches
from seqkiln.llm.tokenizing import tokenizer_path
from seqkiln.session import work_path
from seqkiln.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns a stage works on, and all others in one, where no name can clash with the stage's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others or [F.lit(0)]).alias("others"))


def _as_before(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` in their order, after ``_set_aside`` and a stage."""
    return result.select(*(F.col(c) if c in used else F.col(f"others.`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are like no known language; fill in missing languages."""
    use_small_batches(spark)
    used = ("text", "lang")
    own = _set_aside(docs, *used)
    found = language.identify_languages(own, language.fit_centres(docs)).where("accepted")
    return _as_before(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs, *used)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    use_small_batches(spark)
    used = ("doc_id", "text")
    return _as_before(similar_documents.keep_one_of_each(_set_aside(docs, *used)), docs, *used)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, copied or edited."""
    use_small_batches(spark)
    found = contamination.find_passages(_set_aside(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return _as_before(found.where(F.size("passages") == 0), docs, "text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    use_small_batches(spark)
    used = ("text", "source", "n_chars")
    found = secret_scan.find_secrets(_set_aside(docs, *used), secret_scan.fit_secrets(docs))
    found = found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets")))
    return _as_before(found.withColumn("n_chars", F.char_length("text").cast("long")), docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the token pieces of all documents their places in full training sequences."""
    use_small_batches(spark)
    pieces = packing.token_pieces(docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", leave_out_benchmarks),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each result is written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
