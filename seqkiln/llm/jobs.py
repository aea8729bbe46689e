"""Jobs of this package: each takes (spark, folder of input tables) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.llm import (
    contamination,
    filter_audit,
    language,
    packing,
    page_text,
    secret_scan,
    sharding,
    similar_documents,
    token_lengths,
    toxicity,
    vector_codes,
    vector_search,
    web_archives,
)
from seqkiln.llm.texts import use_small_batches
from seqkiln.llm.tokenizing import tokenizer_path
from seqkiln.operators.joins import join_lookup
from seqkiln.session import work_path
from seqkiln.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SHARDS = 16
LABELLED_TEXTS = 20_000  # about as many labelled texts teach the toxicity model


def _held_out() -> Column:
    """A fifth of the documents, by checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def predict_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    model = language.fit_centres(docs.where("not held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every secret in the documents, with its place and probability."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    found = secret_scan.find_secrets(docs, secret_scan.fit_secrets(docs))
    return found.select("doc_id", F.inline("secrets"))


def extract_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    use_small_batches(spark)
    return page_text.extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def rate_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity and toxic passages of every document, learned from the labels that are not held out."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", _held_out().alias("held_out"))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic").where(~_held_out()).dropna()
    # A bounded sample of the labels goes to the documents, so that no text has to move.
    share = min(1.0, LABELLED_TEXTS / max(labels.count(), 1))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels.sample(share, 0)), "doc_id")
    model = toxicity.fit_toxicity(labelled, fit_rows=LABELLED_TEXTS)
    return toxicity.score_toxicity(docs, model).drop("text")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents' token pieces in as few training sequences as possible."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one, by exact inner product."""
    vectors = vector_search.whole_numbers(read_table(spark, sf_dir, "embeddings"), "embedding", 256)
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def link_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents")
    return similar_documents.group_similar(docs, words=4, percent=85).drop("group_id", "set_id")


def shuffle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and checksum of each document where a uniform shuffle into equal shards has put it."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def count_token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Histogram of the documents' token counts, with totals for every context limit."""
    use_small_batches(spark)
    docs = read_table(spark, sf_dir, "documents")
    counted = docs.select(token_lengths.token_count(F.col("text"), tokenizer_path("byte_bpe_50k.tiktoken")).alias("n_tokens"))
    return token_lengths.length_histogram(counted)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all web pages as archives, read them back, and list every capture by address and time."""
    pages = read_table(spark, sf_dir, "pages")
    folder = work_path(spark, "web-archives")
    web_archives.write_archives(pages, folder)
    kind = pages.schema["page_id"].dataType
    captures = web_archives.read_archives(spark, folder).select(
        F.col("key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url_key",
        "captured_at",
    )
    return web_archives.merge_captures(captures, ["url_key", "captured_at", "page_id"])


def audit_text_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from each source, at every step of every order in which they can run."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return filter_audit.audit_orders(filter_audit.count_failures(docs, read_table(spark, sf_dir, "labels")), "ABCDE")


def code_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, with the squared error of each vector and of each label."""
    vectors = vector_search.whole_numbers(read_table(spark, sf_dir, "embeddings"), "embedding", 256)
    coded, books = vector_codes.code_vectors(vectors.select("vec_id", "embedding", "label"))
    coded = coded.withColumns({"labelled": F.col("label").isNotNull(), "label": F.coalesce("label", F.lit(0))})
    path = work_path(spark, "label-errors")
    coded.groupBy("labelled", "label").agg(F.sum("error").alias("label_error")).write.parquet(path)
    return join_lookup(coded, spark.read.parquet(path), ["labelled", "label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
