"""Shard datasets, label alignment, features and pickle files."""

from __future__ import annotations

import os
import pickle
from collections import OrderedDict

import pytest
from pyspark.sql import functions as F

from seqkiln.operators import features as ft
from seqkiln.plans import shard_jobs as shj
from seqkiln.sources import pickles as pk
from seqkiln.sources import shards as sh
from tests.conftest import assert_matches_sql, duck_rows, tables_dir

CASES = [
    (shj.shard_write, shj.SHARD_WRITE_SQL),
    (shj.shard_scan, shj.SHARD_SCAN_SQL),
    (shj.split_scan, shj.SPLIT_SCAN_SQL),
    (shj.align_inputs, shj.ALIGN_INPUTS_SQL),
    (shj.shard_gap_summary, shj.SHARD_GAP_SUMMARY_SQL),
    (shj.shard_balance, shj.SHARD_BALANCE_SQL),
    (shj.multi_hot, shj.MULTI_HOT_SQL),
    (shj.next_step_targets, shj.NEXT_STEP_TARGETS_SQL),
    (shj.trainer_inputs, shj.TRAINER_INPUTS_SQL),
    (shj.pickle_import, shj.PICKLE_IMPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_scans_prune_partitions(spark, scratch):
    path = os.path.join(scratch, "shards")
    sh.write_shards(shj._sequences(spark, tables_dir("sf0.01")), path)
    plan = sh.scan_splits(spark, path, ["valid"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "valid" in plan
    got = sh.scan_splits(spark, path, ["valid"]).select("split").distinct().collect()
    assert [r.split for r in got] == ["valid"]


def test_append_adds_only_new_shards(spark, scratch):
    seqs = shj._sequences(spark, tables_dir("sf0.01"))
    path = os.path.join(scratch, "ds")
    sh.write_shards(seqs.where("split = 'train'"), path)
    sh.write_shards(seqs, path, mode="append")
    sh.write_shards(seqs, path, mode="append")
    assert sh.read_shards(spark, path).count() == seqs.count()


def test_strict_alignment_names_counts(spark):
    folder = tables_dir("sf0.01")
    with pytest.raises(ft.AlignmentError, match="without a label"):
        shj.align_inputs(spark, folder, strict=True)


def test_conflicting_labels_fail(spark):
    seqs = spark.createDataFrame([(1, "train", 1, [[1]], [0])], "patient_key long, split string, shard int, tokens array<array<int>>, gaps array<bigint>")
    labels = spark.createDataFrame([(1, "train", 1, 0), (1, "train", 1, 1)], "patient_key long, split string, shard int, outcome int")
    with pytest.raises(ft.AlignmentError, match="conflicting"):
        ft.align(seqs, labels, strict=False)


def test_alignment_counts_are_stored_with_the_pairs(spark, scratch):
    keys = "patient_key long, split string, shard int"
    seqs = spark.createDataFrame([(1, "train", 1, [0]), (2, "train", 1, [0]), (3, "train", 1, [0])], f"{keys}, gaps array<bigint>")
    labels = spark.createDataFrame(
        [(1, "train", 1, 0), (1, "train", 1, 0), (2, "train", 2, 1), (9, "train", 1, 0), (9, "train", 1, 1)], f"{keys}, outcome int"
    )
    out = os.path.join(scratch, "aligned")
    pairs, counts = ft.align_counted(seqs, labels, out)
    assert [(r.patient_key, r.outcome) for r in pairs.collect()] == [(1, 0)]
    assert counts == {"unlabelled_sequences": 2, "labels_without_sequence": 2, "conflicting_labels": 0}
    assert spark.read.json(f"{out}/counts").first().asDict() == counts
    none, counts = ft.align_counted(seqs.limit(0), labels.limit(0))
    assert none.count() == 0 and set(counts.values()) == {0}
    with pytest.raises(ft.AlignmentError, match="conflicting"):
        ft.align_counted(seqs, labels.where("patient_key = 9").withColumn("patient_key", F.lit(1).cast("long")))


def test_shard_shuffle_is_a_seeded_permutation(spark):
    folder = tables_dir("sf0.1")
    a = shj.shard_shuffle(spark, folder, seed=1, epoch=0).collect()
    b = shj.shard_shuffle(spark, folder, seed=1, epoch=0).collect()
    c = shj.shard_shuffle(spark, folder, seed=1, epoch=1).collect()
    key = lambda r: (r.split, r.shard)
    assert sorted(a, key=key) == sorted(b, key=key)
    assert sorted(a, key=key) != sorted(c, key=key)
    for split in {r.split for r in a}:
        positions = sorted(r.position for r in a if r.split == split)
        assert positions == list(range(len(positions)))
    _, want = duck_rows(shj.PICKLE_EXPORT_COUNTS_SQL, folder)
    assert sorted((r.split, r.shard, r.n_sequences) for r in a) == sorted(want)


def test_sequence_batches(spark):
    folder = tables_dir("sf0.1")
    rows = shj.sequence_batches(spark, folder, splits=["train", "valid"], seed=5).collect()
    per_shard = {}
    for r in rows:
        per_shard.setdefault((r.split, r.shard), set()).add(r.batch_no)
    assert all(len(v) == 1 for v in per_shard.values())
    assert sorted(v.pop() for v in per_shard.values()) == list(range(1, len(per_shard) + 1))
    aligned = shj.align_inputs(spark, folder).where(F.col("split").isin("train", "valid")).count()
    assert len(rows) == aligned


def test_pickle_round_trip_and_manifest(spark, scratch):
    folder = tables_dir("sf0.01")
    out = os.path.join(scratch, "pk")
    manifest = shj.pickle_export(spark, folder, out=out).collect()
    for m in manifest:
        assert os.path.exists(m.seq_path) and os.path.exists(m.gap_path)
        with open(m.seq_path, "rb") as fh:
            assert len(pickle.load(fh)) == m.n_sequences
    back = pk.import_pickles(spark, out)
    assert_matches_sql(back, shj.PICKLE_IMPORT_SQL, folder)


def test_pickle_with_global_is_refused(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(os.path.join(folder, "sequences"))
    os.makedirs(os.path.join(folder, "gaps"))
    # Made-up files for the test: the sequence file smuggles in a global (a class reference).
    with open(os.path.join(folder, "sequences", "train-00001.pkl"), "wb") as fh:
        pickle.dump([OrderedDict(a=1)], fh, protocol=2)
    with open(os.path.join(folder, "gaps", "train-00001.pkl"), "wb") as fh:
        pickle.dump([[0]], fh, protocol=2)
    with pytest.raises(Exception, match="refused"):
        pk.import_pickles(spark, folder).collect()


def test_unequal_pickle_lengths_fail(spark, scratch):
    folder = os.path.join(scratch, "uneven")
    os.makedirs(os.path.join(folder, "sequences"))
    os.makedirs(os.path.join(folder, "gaps"))
    with open(os.path.join(folder, "sequences", "test-00002.pkl"), "wb") as fh:
        pickle.dump([[[1]], [[2]]], fh, protocol=2)
    with open(os.path.join(folder, "gaps", "test-00002.pkl"), "wb") as fh:
        pickle.dump([[0]], fh, protocol=2)
    with pytest.raises(Exception, match="gap lists"):
        pk.import_pickles(spark, folder).collect()


def _trainer_files(spark, folder):
    # Made-up sequences: two shards of train, one of test.
    rows = [(i, "train" if i < 5 else "test", 1 + i % 2 * (i < 5), [[i], [1, 1]], [0, i], i % 2) for i in range(7)]
    seqs = spark.createDataFrame(rows, "patient_key long, split string, shard int, tokens array<array<int>>, gaps array<long>, outcome int")
    pk.export_pickles(seqs, folder, label="outcome").collect()
    return rows


def test_sequences_labels_and_gaps_meet_by_their_place(spark, scratch):
    rows = _trainer_files(spark, f"{scratch}/files")
    got = shj.import_labelled_shards(spark, f"{scratch}/files", f"{scratch}/out").collect()
    want, places = [], {}
    for _, split, shard, tokens, gaps, outcome in rows:
        place = places[split, shard] = places.get((split, shard), -1) + 1
        want.append((split, shard, place, tokens, gaps, outcome))
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert os.path.isdir(f"{scratch}/out/split=train/shard=2")


@pytest.mark.parametrize("fault", ["short", "missing", "unsafe"])
def test_faulty_trainer_files_are_refused(spark, scratch, fault):
    _trainer_files(spark, f"{scratch}/files")
    path = f"{scratch}/files/labels/test-00001.pkl"
    if fault == "missing":
        os.remove(path)
    else:
        with open(path, "wb") as f:
            pickle.dump([0] if fault == "short" else [os.getcwd, 1], f, protocol=2)
    with pytest.raises(Exception, match={"short": "different lengths", "missing": "no file of labels", "unsafe": "refers to global"}[fault]):
        shj.import_labelled_shards(spark, f"{scratch}/files", f"{scratch}/out")
