"""Work shared out by row count, and shuffle files that go once a step is written."""

from __future__ import annotations

from pyspark.sql import functions as F

from seqkiln import session
from seqkiln.plans import sequence_jobs as sj
from tests.conftest import tables_dir


def test_partitions_grow_with_the_feed(spark, monkeypatch):
    assert session.partitions_for(spark, 8 * session.PARTITION_ROWS) is None
    assert session.partitions_for(spark, 20 * session.PARTITION_ROWS + 1) == 21
    few = sj.entity_sequences(spark, tables_dir()).agg(F.sum(F.hash("patient_key", "times", "tokens"))).first()
    monkeypatch.setattr(session, "PARTITION_ROWS", 2_000)
    rows = spark.read.parquet(f"{tables_dir()}/encounter_codes.parquet").count()
    assert sj.distinct_feed(spark, tables_dir()).rdd.getNumPartitions() == -(-rows // 2_000)
    assert sj.entity_sequences(spark, tables_dir()).agg(F.sum(F.hash("patient_key", "times", "tokens"))).first() == few


def test_a_task_gets_few_events_whatever_the_session_setting(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert session.partitions_for(spark, 8 * session.PARTITION_ROWS) is None
        assert session.partitions_for(spark, 100 * session.PARTITION_ROWS) == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_written_steps_leave_no_shuffle_files(spark, tmp_path):
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    ) if f.getName().startswith("shuffle_")}
    before = files()
    df = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert session.write_released(df, f"{tmp_path}/t").count() == 7
    shuffles = lambda names: {n.split("_")[1] for n in names}
    assert spark.conf.get(session.SHUFFLE_CLEANUP) == "false"
    assert len(shuffles(files()) - shuffles(before)) <= 1  # that of the count alone


def test_heldout_sequences_do_not_depend_on_partitions(spark, monkeypatch):
    total = lambda: sj.build_heldout_sequences(spark, tables_dir()).agg(F.sum(F.hash("patient_key", "times", "tokens", "gaps"))).first()
    few = total()
    monkeypatch.setattr(session, "PARTITION_ROWS", 2_000)
    nested = sj.build_heldout_sequences(spark, tables_dir())
    assert nested.rdd.getNumPartitions() > 8 and total() == few


def test_histories_are_nested_in_tasks_of_few_events(spark, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 2_000)
    rows = spark.read.parquet(f"{tables_dir()}/encounter_codes.parquet").count()
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert sj.entity_sequences(spark, tables_dir()).rdd.getNumPartitions() == -(-rows // 2_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
