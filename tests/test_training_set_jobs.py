"""Training sets from several tables: against their statements, and worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from seqkiln.plans import training_set_jobs as tj
from tests.conftest import assert_matches_sql, tables_dir

FEED = "patient_key long, service_day string, code string, code_system string, loaded_at timestamp_ntz"
NOW = dt.datetime(2020, 1, 1)


@pytest.mark.parametrize("name", ["refresh_training_set", "code_note_sequences"])
def test_jobs_equal_their_statements(spark, name):
    assert_matches_sql(getattr(tj, name)(spark, tables_dir()), getattr(tj, f"{name.upper()}_SQL"), tables_dir())


def _feed(spark, folder, rows):
    spark.createDataFrame([(*r, "dxa", NOW) for r in rows], FEED).write.parquet(f"{folder}/encounter_codes.parquet")


def test_other_splits_change_nothing_for_training(spark, tmp_path):
    # Made-up events: patient 1 was in test before, 2 and 3 (new) train.  Z occurs in test alone.
    train = [(2, str(d), c) for d, c in ((1, "A"), (2, "A"), (3, "B"), (4, "B"), (4, "A"))] + [(3, "1", "B"), (3, "1", "C")]
    test = [(1, str(d), c) for d, c in ((10, "C"), (11, "C"), (12, "Z"), (13, "B"), (15, "A"))]
    got = {}
    for name, rows in (("a", train + test), ("b", train + [(1, str(d), "C") for d in range(50)])):
        spark.createDataFrame([(1, "test"), (2, "train"), (9, "valid")], "patient_key long, split string").write.parquet(
            f"{tmp_path}/{name}/visit_sequences.parquet"
        )
        _feed(spark, f"{tmp_path}/{name}", rows)
        out = f"{tmp_path}/{name}/out"
        got[name] = {r.patient_key: r for r in tj.refresh_training_set(spark, f"{tmp_path}/{name}", out=out).collect()}
        vocab = {r.token: r.token_id for r in spark.read.parquet(f"{out}/vocabulary").collect()}
        assert vocab == {"A": 0, "B": 1, "C": 2}
    assert set(got["a"]) == {1, 2} and got["a"][2] == got["b"][2]
    assert got["a"][2].tokens == [[0], [0], [1], [0, 1]] and got["a"][2].gaps == [0, 1, 1, 1]
    # The test patient's day 12 held only an unknown code, so no step is left of it.
    assert (got["a"][1].split, got["a"][1].times, got["a"][1].gaps) == ("test", [10, 11, 13, 15], [0, 1, 2, 2])
    assert len(got["b"][1].times) == 50


def test_shards_are_numbered_within_each_split(spark):
    rows = [("train", i) for i in range(10)] + [("test", 100 + i) for i in range(3)]
    got = tj.number_shards(spark.createDataFrame(rows, "split string, patient_key long"), 4).collect()
    assert sorted((r.split, r.patient_key, r.shard) for r in got) == sorted((s, p, p % 100 // 4 + 1) for s, p in rows)


def test_a_note_written_before_midnight_stays_on_its_day(spark, tmp_path):
    # Made-up rows: day 18262 is 2020-01-01.  The event of 18262.5 rounds to the even day 18262.
    _feed(spark, tmp_path, [(1, "18262.5", "A"), (1, "18263", "A"), (1, "18264", "B"), (2, "18262", "A")])
    notes = [
        (10, 1, "visit", dt.datetime(2020, 1, 1, 23, 59, 59, 999999)),
        (10, 1, "visit", dt.datetime(2020, 1, 1, 23, 59, 59, 999999)),
        (11, 1, "visit", dt.datetime(2020, 1, 4)),
        (12, 1, "", dt.datetime(2020, 1, 9)),
        (13, 1, None, dt.datetime(2020, 1, 9)),
    ]
    spark.createDataFrame(notes, "note_id long, patient_key long, note_type string, written_at timestamp_ntz").write.parquet(
        f"{tmp_path}/clinical_notes.parquet"
    )
    rows = tj.code_note_sequences(spark, str(tmp_path)).collect()
    # A has three items, visit two, B one.
    assert [tuple(r) for r in rows] == [(1, 4, [18262, 18263, 18264, 18265], [[0, 1], [0], [2], [1]], [0, 1, 1, 1])]
