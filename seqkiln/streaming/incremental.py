"""Streaming encoding of an arriving event feed with a growing vocabulary.

Arrival batches are calendar days of the arrival time.  An event (entity, numeric day,
token, extra) belongs to the earliest day that holds any of its copies.  The vocabulary
starts from a saved one; tokens first seen on a day get the next ids, by descending
count of that day's events, then token.  Ids never change.

A run of the stream reads whatever has arrived, in any number of files, and stores the clean
arrivals of each micro-batch.  When nothing is left to read, the stored arrivals of the run are
encoded together: events that earlier runs encoded are recognised by their key, so a day may come in
several files, and late, without losing an event, and new tokens are counted over all of their day
that has arrived.  The run writes the vocabulary rows added per day (one version per day: the saved
vocabulary plus all rows added up to that day), the encoded events and, optionally, the current
sequences of the touched entities, each in a folder named for the run.  Last, it adds a record of itself to
``finished_runs``.  Only runs with a record are ever read, so a run that stops half-way leaves nothing behind
that counts, and the next run takes up all it had read.  Replaying a micro-batch replaces its own arrivals.

Encoded events lie in buckets of entities; a run compares its arrivals with the buckets that they touch.
An event that was encoded keeps its day and ids, even if a copy with an earlier day arrives in a later run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from seqkiln.functions.days import day_number, round_step
from seqkiln.functions.ranking import with_dense_position
from seqkiln.operators import sequences as sq
from seqkiln.operators.events import FEED, EventColumns
from seqkiln.operators.joins import join_lookup

# Files that a micro-batch reads, in as many tasks: each micro-batch has a fixed cost, so a backlog must not take one per file.
FILES_PER_BATCH = 256

EVENT_COLUMNS = ["patient_key", "service_day", "code", "code_system"]


@dataclass(frozen=True)
class StreamPaths:
    """Output folders of one streaming job."""

    root: str

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    @property
    def additions(self) -> str:
        return f"{self.root}/vocabulary_additions"

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def sequence_updates(self) -> str:
        return f"{self.root}/sequence_updates"

    @property
    def finished_runs(self) -> str:
        return f"{self.root}/finished_runs"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def clean_arrivals(feed: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """Valid rows as events with their arrival day (works on a stream or a table)."""
    day = day_number(feed, cols.time)
    token = F.col(cols.token)
    return feed.where(
        F.col(cols.entity).isNotNull() & token.isNotNull() & (token != F.lit("")) & day.isNotNull()
    ).select(
        F.col(cols.entity).alias("patient_key"),
        day.alias("service_day"),
        token.alias("code"),
        F.col(cols.extra).alias("code_system"),
        F.to_date(cols.arrival).alias("batch_day"),
    )


def earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Each event with the earliest arrival day of its copies."""
    return arrivals.groupBy(*EVENT_COLUMNS).agg(F.min("batch_day").alias("batch_day"))


def vocabulary_additions(new_events: DataFrame, vocab: DataFrame, vocab_size: int) -> DataFrame:
    """``token, token_id, added_day``: tokens unseen in ``vocab`` numbered from ``vocab_size``,
    day by day; within a day by descending count of that day's events, then token."""
    unseen = new_events.join(vocab.select(F.col("token").alias("code")), "code", "left_anti")
    per_day = unseen.groupBy("code", "batch_day").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("code").orderBy("batch_day")
    firsts = per_day.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")
    # Numbered by a distributed order, so a backfill over the whole feed never gathers
    # all new tokens into one task.
    placed = with_dense_position(firsts, ["batch_day", F.col("n").desc(), "code"], name="_pos")
    return placed.select(
        F.col("code").alias("token"),
        (F.lit(vocab_size) + F.col("_pos")).cast("int").alias("token_id"),
        F.col("batch_day").alias("added_day"),
    )


def encode_events(new_events: DataFrame, vocab: DataFrame, vocab_rows: int) -> DataFrame:
    """Events with their token id and step."""
    lookup = vocab.select(F.col("token").alias("code"), F.col("token_id").cast("int"))
    enc = join_lookup(new_events, lookup, "code", "inner", lookup_rows=vocab_rows)
    return enc.select(
        "patient_key", "service_day", round_step(F.col("service_day")).alias("t"), "code", "code_system", "token_id", "batch_day"
    )


def encode_all_at_once(feed: DataFrame, seed_vocab: DataFrame) -> DataFrame:
    """The streaming result computed over the whole feed in one batch job (for checks and backfills)."""
    events = earliest_arrivals(clean_arrivals(feed))
    size = seed_vocab.count()
    added = vocabulary_additions(events, seed_vocab, size)
    vocab = seed_vocab.select("token", "token_id").unionByName(added.select("token", "token_id"))
    return encode_events(events, vocab, size + added.count())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


ARRIVALS_SCHEMA = "patient_key long, service_day double, code string, code_system string, batch_day date, batch_id long"
ADDITIONS_SCHEMA = "token string, token_id int, added_day date, run string"
EVENTS_SCHEMA = (
    "patient_key long, service_day double, t long, code string, code_system string, token_id int, batch_day date, run string, bucket int"
)
UPDATES_SCHEMA = (
    "patient_key long, n_steps int, times array<bigint>, tokens array<array<int>>, gaps array<bigint>, last_batch long, run string"
)
RUNS_SCHEMA = "run string, last_batch long, buckets int"


def finished_runs(spark: SparkSession, paths: StreamPaths) -> list[Row]:
    """The records of finished runs, oldest first: one small row per run."""
    if not _exists(spark, paths.finished_runs):
        return []
    return spark.read.schema(RUNS_SCHEMA).json(paths.finished_runs).orderBy("last_batch").collect()


def _of_runs(spark: SparkSession, path: str, schema: str, runs: list[Row]) -> DataFrame:
    """What finished runs wrote to ``path``; folders of other runs are not opened."""
    if not runs or not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("run").isin([r["run"] for r in runs]))


def store_arrivals(paths: StreamPaths):
    """The ``foreachBatch`` function: stores a micro-batch's events under its id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        earliest_arrivals(batch).write.mode("overwrite").parquet(f"{paths.arrivals}/batch_id={batch_id}")

    return handle


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("patient_key"), F.lit(buckets)).cast("int")


def encode_arrivals(
    spark: SparkSession, seed_vocab: DataFrame, paths: StreamPaths, keep_sequences: bool = False, buckets: int = 64
) -> None:
    """Encode the stored arrivals that no finished run has encoded; without any, nothing is written.

    ``buckets`` is the number of entity buckets in which events are stored; the first run's number stays.
    """
    runs = finished_runs(spark, paths)
    done, buckets = (runs[-1]["last_batch"], runs[0]["buckets"]) if runs else (-1, buckets)
    if not _exists(spark, paths.arrivals):
        return
    arrivals = spark.read.schema(ARRIVALS_SCHEMA).parquet(paths.arrivals).where(F.col("batch_id") > done)
    first_batch, last_batch = arrivals.agg(F.min("batch_id"), F.max("batch_id")).first()
    if last_batch is None:
        return
    run = uuid.uuid4().hex
    touched = [r[0] for r in arrivals.select(_bucket(buckets)).distinct().collect()]  # at most one row per bucket
    earlier_events = _of_runs(spark, paths.events, EVENTS_SCHEMA, runs).where(F.col("bucket").isin(touched))
    # Within one micro-batch every event is stored once already.
    once = first_batch == last_batch
    arrived = arrivals.select(*EVENT_COLUMNS, "batch_day") if once else earliest_arrivals(arrivals)
    new, old = arrived.alias("new"), earlier_events.alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in EVENT_COLUMNS]
    new_events = new.join(old, same, "left_anti").persist()
    try:
        added_before = _of_runs(spark, paths.additions, ADDITIONS_SCHEMA, runs)
        vocab_prev = seed_vocab.select("token", "token_id").unionByName(added_before.select("token", "token_id"))
        size = vocab_prev.count()
        vocabulary_additions(new_events, vocab_prev, size).write.parquet(f"{paths.additions}/run={run}")
        added = spark.read.parquet(f"{paths.additions}/run={run}")
        vocab = vocab_prev.unionByName(added.select("token", "token_id"))
        encoded = encode_events(new_events, vocab, size + added.count()).withColumn("bucket", _bucket(buckets))
        # Adaptive execution gives a bucket with one very long history several files.
        encoded.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(f"{paths.events}/run={run}")
        if keep_sequences:
            written = spark.read.schema(EVENTS_SCHEMA).parquet(f"{paths.events}/run={run}")
            mine = earlier_events.join(written.select("patient_key").distinct(), "patient_key", "left_semi")
            seqs = sq.nest_sequences(sq.step_baskets(mine.unionByName(written)))
            seqs.withColumn("last_batch", F.lit(last_batch)).write.parquet(f"{paths.sequence_updates}/run={run}")
    finally:
        new_events.unpersist()
    record = spark.createDataFrame([(run, last_batch, buckets)], RUNS_SCHEMA)
    record.coalesce(1).write.mode("append").json(paths.finished_runs)


def run_stream(
    spark: SparkSession,
    landing: str,
    feed_schema: str,
    seed_vocab: DataFrame,
    root: str,
    keep_sequences: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamPaths:
    """Run the encoding stream over everything in ``landing`` (``availableNow``) and stop.

    Rerunning with the same ``root`` resumes from its checkpoint.
    """
    paths = StreamPaths(root)
    stream = (
        spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    )
    query = (
        clean_arrivals(stream).writeStream.outputMode("append")
        .foreachBatch(store_arrivals(paths))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    encode_arrivals(spark, seed_vocab, paths, keep_sequences)
    return paths


def encoded_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All encoded events of finished runs."""
    return _of_runs(spark, paths.events, EVENTS_SCHEMA, finished_runs(spark, paths)).drop("run", "bucket")


def vocabulary_version(spark: SparkSession, seed_vocab: DataFrame, paths: StreamPaths, day) -> DataFrame:
    """The vocabulary as it stood after arrival day ``day``."""
    adds = _of_runs(spark, paths.additions, ADDITIONS_SCHEMA, finished_runs(spark, paths)).where(F.col("added_day") <= F.lit(day))
    return seed_vocab.select("token", "token_id").unionByName(adds.select("token", "token_id"))


def current_sequences(spark: SparkSession, paths: StreamPaths, min_steps: int = 4) -> DataFrame:
    """Each entity's latest sequence (the update from the last finished run that touched it)."""
    runs = finished_runs(spark, paths)
    updates = _of_runs(spark, paths.sequence_updates, UPDATES_SCHEMA, runs)
    if len(runs) == 1:  # a run has one row per entity
        return updates.select("patient_key", "n_steps", "times", "tokens", "gaps").where(F.col("n_steps") >= min_steps)
    latest = updates.groupBy("patient_key").agg(F.max_by(F.struct("n_steps", "times", "tokens", "gaps"), "last_batch").alias("s"))
    out = latest.select("patient_key", "s.n_steps", "s.times", "s.tokens", "s.gaps")
    return out.where(F.col("n_steps") >= min_steps)
