"""How fast the code vocabulary grows: new codes per arrival day of an event feed, kept current by a stream.

Each micro-batch stores the days it brought and the first day of every code in it, a few rows whatever
its size.  The report takes the earliest day of each code over all micro-batches, so it does not depend on how a day was
cut into files, on their order, or on repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqkiln.functions.days import day_number
from seqkiln.operators.events import FEED, EventColumns
from seqkiln.streaming.incremental import FILES_PER_BATCH


def first_days(feed: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """``batch_day, code`` per row: the arrival day, and the code if the row can enter sequence building (works on a stream)."""
    clean = F.col(cols.entity).isNotNull() & (F.col(cols.token) != "") & day_number(feed, cols.time).isNotNull()
    return feed.select(F.to_date(cols.arrival).alias("batch_day"), F.when(clean, F.col(cols.token)).alias("code"))


def store_first_days(root: str):
    """The ``foreachBatch`` function: replaces what the micro-batch stored before, so replaying it changes nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = batch.distinct().persist()
        try:
            firsts = seen.where("code is not null").groupBy("code").agg(F.min("batch_day").alias("batch_day"))
            days = seen.select("batch_day", F.lit(None).cast("string").alias("code")).distinct()
            days.unionByName(firsts).write.mode("overwrite").parquet(f"{root}/first_days/batch_id={batch_id}")
        finally:
            seen.unpersist()

    return handle


def run_growth_stream(spark: SparkSession, landing: str, feed_schema: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Read everything that has arrived in ``landing`` and stop; a rerun with the same ``root`` resumes."""
    stream = spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        first_days(stream).writeStream.outputMode("append")
        .foreachBatch(store_first_days(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def vocabulary_growth(spark: SparkSession, seed_vocab: DataFrame, root: str) -> DataFrame:
    """``batch_day, new_codes, vocab_size`` for every day with an arrival, also if it brought no new code."""
    stored = spark.read.schema("batch_day date, code string").parquet(f"{root}/first_days")
    firsts = stored.where("code is not null").groupBy("code").agg(F.min("batch_day").alias("batch_day"))
    new = firsts.join(seed_vocab.select(F.col("token").alias("code")), "code", "left_anti")
    new = new.groupBy("batch_day").agg(F.count(F.lit(1)).alias("new_codes"))
    days = stored.where("batch_day is not null").select("batch_day").distinct().join(new, "batch_day", "left")
    so_far = F.sum(F.coalesce("new_codes", F.lit(0))).over(Window.orderBy("batch_day"))  # one row per day
    return days.select("batch_day", F.coalesce("new_codes", F.lit(0)).alias("new_codes"), (F.lit(seed_vocab.count()) + so_far).alias("vocab_size"))
