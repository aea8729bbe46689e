"""Event-feed jobs compared with their DuckDB statements on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seqkiln.operators import events as ev
from seqkiln.operators import sequences as sq
from seqkiln.operators import vocab as vc
from seqkiln.plans import sequence_jobs as sj
from tests.conftest import DATA_ROOT, assert_matches_sql, tables_dir

CASES = [
    (sj.select_rename, sj.SELECT_RENAME_SQL),
    (sj.cast_columns, sj.CAST_COLUMNS_SQL),
    (sj.round_time, sj.ROUND_TIME_SQL),
    (sj.reject_bad_events, sj.REJECT_BAD_EVENTS_SQL),
    (sj.dedup_rows, sj.DEDUP_ROWS_SQL),
    (sj.token_frequency, sj.TOKEN_FREQUENCY_SQL),
    (sj.vocab_build, sj.VOCAB_BUILD_SQL),
    (sj.vocab_extend, sj.VOCAB_EXTEND_SQL),
    (sj.token_encode, sj.TOKEN_ENCODE_SQL),
    (sj.drop_unknown_tokens, sj.DROP_UNKNOWN_TOKENS_SQL),
    (sj.distinct_token_count, sj.DISTINCT_TOKEN_COUNT_SQL),
    (sj.steps_per_entity, sj.STEPS_PER_ENTITY_SQL),
    (sj.step_count_histogram, sj.STEP_COUNT_HISTOGRAM_SQL),
    (sj.step_gaps, sj.STEP_GAPS_SQL),
    (sj.time_since_first, sj.TIME_SINCE_FIRST_SQL),
    (sj.step_baskets, sj.STEP_BASKETS_SQL),
    (sj.entity_sequences, sj.ENTITY_SEQUENCES_SQL),
    (sj.gap_sequences, sj.GAP_SEQUENCES_SQL),
    (sj.min_steps_filter, sj.MIN_STEPS_FILTER_SQL),
    (sj.entity_time_sort, sj.ENTITY_TIME_SORT_SQL),
    (sj.chunk_assign, sj.CHUNK_ASSIGN_SQL),
    (sj.mean_gap, sj.MEAN_GAP_SQL),
    (sj.build_sequences, sj.BUILD_SEQUENCES_SQL),
    (sj.step_table, sj.STEP_TABLE_SQL),
    (sj.build_heldout_sequences, sj.BUILD_HELDOUT_SEQUENCES_SQL),
    (sj.sequence_report, sj.SEQUENCE_REPORT_SQL),
    (sj.build_sharded_sequences, sj.BUILD_SHARDED_SEQUENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_readers_find_the_last_finished_build(spark, tmp_path, monkeypatch):
    folder, out = tables_dir("sf0.001"), str(tmp_path / "out")
    first = sj.build_sharded_sequences(spark, folder, rows_per_shard=500, out=out)
    want = sorted((r.patient_key, r.shard) for r in first.collect())

    def stop(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:  # the sequences are written, the build is not finished
        m.setattr(sj, "shard_report", stop)
        with pytest.raises(KeyboardInterrupt):
            sj.build_sharded_sequences(spark, folder, rows_per_shard=900, out=out)
    read = lambda: sorted((r.patient_key, r.shard) for r in sj.read_sharded_sequences(spark, out).collect())
    assert read() == want
    sj.build_sharded_sequences(spark, folder, rows_per_shard=10**9, out=out)
    assert read() == [(patient, 1) for patient, _ in want]


def test_small_shards_keep_patients_whole(spark):
    folder = tables_dir("sf0.01")
    out = sj.build_sharded_sequences(spark, folder, rows_per_shard=5000)
    rows = out.select("patient_key", "shard").collect()
    shards = sorted({r.shard for r in rows})
    assert shards == list(range(1, len(shards) + 1)) and len(shards) > 5
    # Shards are contiguous ranges of patient_key.
    ordered = sorted(rows, key=lambda r: r.patient_key)
    assert [r.shard for r in ordered] == sorted(r.shard for r in ordered)
    whole = sj.build_sequences(spark, folder)
    assert sorted(r.patient_key for r in whole.collect()) == [r.patient_key for r in ordered]


def test_entity_split_is_reproducible_and_balanced(spark):
    folder = tables_dir("sf0.01")
    a = {r.patient_key: r.split for r in sj.entity_split(spark, folder, seed=7).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.patient_key: r.split for r in sj.entity_split(spark, folder, seed=7).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    n = len(a)
    for name, p in [("train", 0.7), ("valid", 0.1), ("test", 0.2)]:
        k = sum(1 for s in a.values() if s == name)
        assert abs(k - n * p) <= 4 * (n * p * (1 - p)) ** 0.5


def test_sequence_of_a_small_feed(spark):
    """Half days, repeats, two coding systems and tied counts, worked out by hand; dates give the same."""
    feed = [
        (1, "10", "B", "x"), (1, "10.0", "B", "x"), (1, " 10.5", "A", "x"), (1, "11.5", "A", "x"),
        (1, "11.5", "A", "y"), (1, "13", "C", "x"), (1, "n/a", "C", "x"), (2, "3", None, "x"), (None, "3", "C", "x"),
    ]
    events = spark.createDataFrame(feed, "patient_key long, service_day string, code string, code_system string")
    stepped = ev.distinct_step_events(ev.clean_events(events))
    assert sorted((r.t, r.code, r.code_system) for r in stepped.collect()) == [
        (10, "A", "x"), (10, "B", "x"), (12, "A", "x"), (12, "A", "y"), (13, "C", "x"),
    ]
    vocabulary = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "token string, token_id int")
    baskets = sq.step_baskets(vc.encode_tokens(stepped, vocabulary, how="inner"))
    row = sq.nest_sequences(baskets, min_steps=3).first()
    assert (row.times, row.tokens, row.gaps) == ([10, 12, 13], [[1, 2], [1, 1], [3]], [0, 2, 1])


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_dates_count_as_whole_days(spark, kind):
    events = spark.createDataFrame([(1, "A", "x", 20), (1, "B", "x", -1)], "patient_key long, code string, code_system string, n int")
    dated = events.withColumn("service_day", F.expr(f"cast(date_add(date'1970-01-01', n) as {kind})"))
    if kind != "date":
        dated = dated.withColumn("service_day", F.expr("service_day + interval 18 hours"))
    got = ev.with_step(ev.clean_events(dated)).collect()
    assert sorted((r.code, r.t) for r in got) == [("A", 20), ("B", -1)]
    assert ev.rejected_rows(dated).count() == 0


def test_small_chunks_match_sql(spark):
    folder = tables_dir("sf0.01")
    assert "200000" in sj.CHUNK_ASSIGN_SQL
    assert_matches_sql(sj.chunk_assign(spark, folder, nrows=5000), sj.CHUNK_ASSIGN_SQL.replace("200000", "5000"), folder)


def test_data_root_is_set():
    assert os.path.isdir(DATA_ROOT)


def test_step_table_is_stored_so_that_the_feed_is_cleaned_once(spark):
    stored = sj.step_table(spark, tables_dir())
    assert stored.inputFiles() and not any("encounter_codes" in f for f in stored.inputFiles())
