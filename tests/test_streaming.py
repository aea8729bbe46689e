"""Streaming encoding: day-by-day vocabulary growth, re-sent copies, resume and replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seqkiln.streaming import growth
from seqkiln.streaming import incremental as inc

FEED_SCHEMA = "patient_key long, service_day string, code string, code_system string, loaded_at timestamp_ntz"


def _day(d, h=9):
    return dt.datetime(2020, 1, d, h, 0, 0)


# Made-up arrivals over four days, with a re-sent copy, a late row, dirty values and nulls.
ARRIVALS = [
    [(1, "100", "A", "dxa", _day(1)), (1, "100", "NEW1", "dxa", _day(1)), (2, "101", "NEW1", "dxa", _day(1)),
     (2, "101", "NEW2", "dxa", _day(1, 20)), (None, "101", "NEW9", "dxa", _day(1)), (3, "NaN", "NEW8", "dxa", _day(1))],
    [(1, "100", "NEW1", "dxa", _day(2)), (1, " 102 ", "NEW3", "prc", _day(2)), (2, "102.5", "NEW3", "dxa", _day(2)),
     (2, "90", "B", "dxb", _day(2)), (4, "100", "", "dxa", _day(2))],
    [(1, "100.0", "NEW1", "dxa", _day(3)), (1, "103", "new1", "dxa", _day(3)), (5, "50", "NEW2", "dxa", _day(3))],
    [(6, "60", "NEW4", "dxa", _day(4)), (6, "61", "NEW4", "dxb", _day(4)), (6, "62", "A", "dxa", _day(4)),
     (6, "63", "NEW5", "dxa", _day(4)), (6, "64", "NEW5", "dxa", _day(4))],
]
SEED = [("A", 0), ("B", 1)]


def _write_day(spark, landing, i):
    path = os.path.join(landing, f"day-{i}.parquet")
    spark.createDataFrame(ARRIVALS[i], FEED_SCHEMA).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.link(os.path.join(path + ".tmp", part), path)
    os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_matches_whole_feed_and_resumes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    seed = spark.createDataFrame(SEED, "token string, token_id int")
    root = os.path.join(scratch, "out")
    for i in range(2):
        _write_day(spark, landing, i)
    inc.run_stream(spark, landing, FEED_SCHEMA, seed, root, keep_sequences=True)
    for i in range(2, 4):  # later arrivals: the restarted stream resumes after the finished batches
        _write_day(spark, landing, i)
    paths = inc.run_stream(spark, landing, FEED_SCHEMA, seed, root, keep_sequences=True)
    got = inc.encoded_events(spark, paths)
    feed = spark.createDataFrame([r for day in ARRIVALS for r in day], FEED_SCHEMA)
    want = inc.encode_all_at_once(feed, seed)
    assert _rows(got) == _rows(want)
    ids = {r.code: r.token_id for r in got.select("code", "token_id").distinct().collect()}
    # Day 1: NEW1 (2 events) before NEW2 (1); day 2: NEW3; day 3: new1; day 4: NEW4 and NEW5 tie on count.
    assert ids == {"A": 0, "B": 1, "NEW1": 2, "NEW2": 3, "NEW3": 4, "new1": 5, "NEW4": 6, "NEW5": 7}
    # The re-sent copy of (1, 100, NEW1) stays in day 1; '100.0' is the same event.
    firsts = {(r.patient_key, r.code): str(r.batch_day) for r in got.where("service_day = 100").collect()}
    assert firsts[(1, "NEW1")] == "2020-01-01"
    assert got.count() == 14
    seqs = {r.patient_key: r for r in inc.current_sequences(spark, paths).collect()}
    assert list(seqs) == [6] and list(seqs[6].times) == [60, 61, 62, 63, 64]
    assert [list(b) for b in seqs[6].tokens] == [[6], [6], [0], [7], [7]]
    # Versions: the vocabulary after day 2 holds the seed and the first three additions.
    v2 = {r.token for r in inc.vocabulary_version(spark, seed, paths, dt.date(2020, 1, 2)).collect()}
    assert v2 == {"A", "B", "NEW1", "NEW2", "NEW3"}


def test_replaying_a_batch_changes_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    seed = spark.createDataFrame(SEED, "token string, token_id int")
    for i in range(4):
        _write_day(spark, landing, i)
    root = os.path.join(scratch, "out")
    paths = inc.run_stream(spark, landing, FEED_SCHEMA, seed, root, files_per_batch=2)
    before = _rows(inc.encoded_events(spark, paths))
    # Replay micro-batch 0 as the stream would after a failure before its commit.
    feed = spark.read.schema(FEED_SCHEMA).parquet(*[os.path.join(landing, f"day-{i}.parquet") for i in range(2)])
    inc.store_arrivals(paths)(inc.clean_arrivals(feed), 0)
    inc.encode_arrivals(spark, seed, paths)
    assert _rows(inc.encoded_events(spark, paths)) == before


def test_a_day_in_two_files_and_a_late_file_lose_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    seed = spark.createDataFrame(SEED, "token string, token_id int")
    # Made-up arrivals: day 2 comes in two files, and a file of day 1 comes last.  Over all of day 2, Y is the most frequent new code.
    files = [
        [(1, "1", "X", "dxa", _day(2)), (2, "1", "X", "dxa", _day(2)), (1, "2", "Y", "dxa", _day(2))],
        [(3, "1", "Y", None, _day(2)), (4, "1", "Y", "dxa", _day(2)), (3, "1", "Y", None, _day(2))],
        [(5, "1", "A", "dxa", _day(1))],
    ]
    for i, rows in enumerate(files):
        ARRIVALS.append(rows)
        _write_day(spark, landing, len(ARRIVALS) - 1)
    del ARRIVALS[-len(files):]
    paths = inc.run_stream(spark, landing, FEED_SCHEMA, seed, os.path.join(scratch, "out"))
    feed = spark.createDataFrame([r for rows in files for r in rows], FEED_SCHEMA)
    got = inc.encoded_events(spark, paths)
    assert sorted(map(str, got.collect())) == sorted(map(str, inc.encode_all_at_once(feed, seed).collect()))
    assert got.count() == 6
    assert {r.code: r.token_id for r in got.collect()} == {"A": 0, "Y": 2, "X": 3}


@pytest.mark.parametrize("stop_at", ["encode_events", "finished_runs"])
def test_a_run_that_stops_half_way_leaves_no_trace(spark, scratch, monkeypatch, stop_at):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    seed = spark.createDataFrame(SEED, "token string, token_id int")
    root = os.path.join(scratch, "out")
    _write_day(spark, landing, 0)
    inc.run_stream(spark, landing, FEED_SCHEMA, seed, root, keep_sequences=True)
    _write_day(spark, landing, 1)

    def stop(*_args, **_kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        if stop_at == "encode_events":  # the vocabulary is written, the events are not
            m.setattr(inc, "encode_events", stop)
        else:  # all is written but the run's record
            m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            inc.run_stream(spark, landing, FEED_SCHEMA, seed, root, keep_sequences=True)
    for i in (2, 3):
        _write_day(spark, landing, i)
        paths = inc.run_stream(spark, landing, FEED_SCHEMA, seed, root, keep_sequences=True)
    got = inc.encoded_events(spark, paths)
    feed = spark.createDataFrame([r for day in ARRIVALS for r in day], FEED_SCHEMA)
    assert _rows(got) == _rows(inc.encode_all_at_once(feed, seed))
    assert {r.token_id for r in got.collect()} == set(range(8))
    assert [r.patient_key for r in inc.current_sequences(spark, paths).collect()] == [6]


def test_vocabulary_growth_has_a_row_for_every_day(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    seed = spark.createDataFrame(SEED, "token string, token_id int")
    root = os.path.join(scratch, "growth")
    # Made-up arrivals: day 9 brings one row that is not clean; a late file has NEW3 on day 1 already.
    ARRIVALS.append([(None, "1", "NEVER", "dxa", _day(9))])
    ARRIVALS.append([(7, "1", "NEW3", "dxa", _day(1)), (7, "1", "NEW3", "dxa", _day(1))])
    for i in range(5):
        _write_day(spark, landing, i)
    growth.run_growth_stream(spark, landing, FEED_SCHEMA, root, files_per_batch=2)
    before = [tuple(r)[1:] for r in growth.vocabulary_growth(spark, seed, root).orderBy("batch_day").collect()]
    _write_day(spark, landing, 5)
    growth.run_growth_stream(spark, landing, FEED_SCHEMA, root)
    after = [(r.batch_day.day, r.new_codes, r.vocab_size) for r in growth.vocabulary_growth(spark, seed, root).orderBy("batch_day").collect()]
    del ARRIVALS[-2:]
    assert before == [(2, 4), (1, 5), (1, 6), (2, 8), (0, 8)]
    assert after == [(1, 3, 5), (2, 0, 5), (3, 1, 6), (4, 2, 8), (9, 0, 8)]


def test_a_backlog_is_read_in_one_micro_batch(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "growth")
    os.makedirs(landing)
    for i in range(4):
        _write_day(spark, landing, i)
    growth.run_growth_stream(spark, landing, FEED_SCHEMA, root)
    assert [d for d in os.listdir(f"{root}/first_days") if d.startswith("batch_id=")] == ["batch_id=0"]


def test_a_backlog_of_events_is_read_in_one_micro_batch(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "stream")
    os.makedirs(landing)
    for i in range(4):
        _write_day(spark, landing, i)
    paths = inc.run_stream(spark, landing, FEED_SCHEMA, spark.createDataFrame(SEED, "token string, token_id int"), root)
    assert [d for d in os.listdir(paths.arrivals) if d.startswith("batch_id=")] == ["batch_id=0"]


def test_sequences_of_a_single_run_are_read_as_they_are(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    _write_day(spark, landing, 3)
    paths = inc.run_stream(spark, landing, FEED_SCHEMA, spark.createDataFrame(SEED, "token string, token_id int"), root, keep_sequences=True)
    seqs = inc.current_sequences(spark, paths)
    assert [(r.patient_key, r.n_steps) for r in seqs.collect()] == [(6, 5)]
    assert "Exchange" not in seqs._jdf.queryExecution().executedPlan().toString()
