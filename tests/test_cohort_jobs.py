"""Note extracts, leak-free splits, note histories and baselines: against their statements and plain versions."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io

import numpy as np
import pytest

from seqkiln.plans import baseline_jobs as bj
from seqkiln.plans import cohort_jobs as cj
from tests.conftest import assert_matches_sql, tables_dir

NOTES = "note_id long, patient_key long, note_type string, written_at timestamp_ntz, note_text string, flag int"


@pytest.mark.parametrize(
    "job, sql",
    [
        (cj.extract_cohort_notes, cj.EXTRACT_COHORT_NOTES_SQL),
        (cj.note_history_sequences, cj.NOTE_HISTORY_SEQUENCES_SQL),
        (bj.next_visit_baseline, bj.NEXT_VISIT_BASELINE_SQL),
    ],
)
def test_jobs_equal_their_statements(spark, job, sql):
    assert_matches_sql(job(spark, tables_dir()), sql, tables_dir())


def test_extracted_notes_read_back_as_they_were(spark, tmp_path):
    # Made-up notes with separators, quotes and line breaks; patient 3 was not asked for.
    at = dt.datetime(2020, 2, 3, 4, 5, 6)
    notes = [
        (1, 1, "visit", at, 'a\tb "c"\r\nd ', 1),
        (2, 1, 'q"', at.replace(microsecond=1200), "plain, text ", None),
        (3, 2, None, at, None, 0),
        (3, 2, None, at, None, 0),
        (4, 3, "visit", at, "x", 0),
    ]
    spark.createDataFrame(notes, NOTES).write.parquet(f"{tmp_path}/clinical_notes.parquet")
    spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "patient_key long, mrn string").write.parquet(f"{tmp_path}/patient_registry.parquet")
    spark.createDataFrame([("A",), ("A",), ("B",), ("c",), (" C",), (None,)], "mrn string").write.parquet(f"{tmp_path}/extract_requests.parquet")
    lines = {r.note_id: r.line for r in cj.extract_cohort_notes(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert lines[3] == "3\t2\t\t2020-02-03 04:05:06\t\t0" and lines[2].startswith('2\t1\t"q"""\t2020-02-03 04:05:06.001200\tplain, text \t')
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in glob.glob(f"{tmp_path}/out/part-*"))
    assert text.endswith("\r\n")
    rows = sorted(csv.reader(io.StringIO(text, newline=""), delimiter="\t"))
    assert [(int(r[0]), r[2], r[4]) for r in rows] == [(1, "visit", notes[0][4]), (2, 'q"', "plain, text "), (3, "", "")]


def test_no_patient_and_no_text_is_in_train_and_test(spark, tmp_path):
    rng = np.random.default_rng(3)
    at = dt.datetime(2020, 1, 1)
    # Made-up notes: a long chain of shared texts, blank texts that link nothing, and many small groups.
    notes = [(i, i // 2, "n", at, f"chain text {(i + 1) // 2} ", i % 2) for i in range(60)]
    notes += [(100 + i, 1000 + i, "n", at, rng.choice(["", " \x1c\n", None]), 0) for i in range(50)]
    notes += [(200 + i, 2000 + int(rng.integers(150)), "n", at, f"word {rng.integers(400)}", 1) for i in range(300)]
    notes += [(900, 0, "n", at, "word 1", None)]
    spark.createDataFrame(notes + notes[:9], NOTES).write.parquet(f"{tmp_path}/clinical_notes.parquet")
    got = {r.note_id: r for r in cj.leak_free_note_split(spark, str(tmp_path)).collect()}
    group = {n[0]: n[0] for n in notes if n[5] is not None}
    find = lambda x: x if group[x] == x else find(group[x])
    seen = {}
    for i, patient, _, _, text, flag in notes:
        for key in [("p", patient), ("t", tuple((text or "").split()))] if flag is not None else []:
            if key != ("t", ()):
                a, b = sorted((find(i), find(seen.setdefault(key, i))))
                group[b] = a
    assert {i: r.group_id for i, r in got.items()} == {i: find(i) for i in group}
    by_group = {}
    for r in got.values():
        by_group.setdefault(r.group_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_group.values())
    share = np.mean([s == {"train"} for s in by_group.values()])
    assert abs(share - 0.8) < 4 * (0.16 / len(by_group)) ** 0.5


def test_outcome_baseline_reaches_the_optimum(spark, tmp_path):
    rng, n, size = np.random.default_rng(5), 400, 12
    has = rng.random((n, size)) < 0.4
    y = (rng.random(n) < 1 / (1 + np.exp(-(2.0 * has[:, 0] - 1.5 * has[:, 1])))).astype(int)
    split = np.where(np.arange(n) < 300, "train", np.where(np.arange(n) % 2, "valid", "test"))
    steps = lambda row: [[int(i) for i in np.flatnonzero(row)] * 2, None, [99, None]]
    seqs = [(i, str(split[i]), 1, steps(has[i])) for i in range(n)]
    spark.createDataFrame(seqs, "patient_key long, split string, shard int, tokens array<array<int>>").write.parquet(f"{tmp_path}/visit_sequences.parquet")
    labels = [(i, str(split[i]), 1, int(y[i])) for i in range(n) if i != 350]
    spark.createDataFrame(labels + labels[:40], "patient_key long, split string, shard int, outcome int").write.parquet(f"{tmp_path}/sequence_labels.parquet")
    spark.createDataFrame([(f"c{i}", i) for i in range(size)], "token string, token_id int").write.parquet(f"{tmp_path}/seed_vocabulary.parquet")
    got = {r.patient_key: r for r in bj.outcome_baseline(spark, str(tmp_path)).collect()}
    x, w = np.column_stack([np.ones(300), has[:300]]).astype(float), np.zeros(size + 1)
    penalty = np.diag([0.0] + [0.01] * size)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.lstsq((x * (p * (1 - p))[:, None]).T @ x / 300 + penalty, x.T @ (y[:300] - p) / 300 - penalty @ w, rcond=None)[0]
    assert set(got) == set(range(300, n)) and got[350].outcome is None
    for i, r in got.items():
        assert r.probability == pytest.approx(1 / (1 + np.exp(-(w[0] + has[i] @ w[1:]))), rel=1e-4)


def test_followers_are_ranked_over_all_blocks(spark):
    rng = np.random.default_rng(8)
    pairs = {(int(a), int(b)): int(n) for a, b, n in zip(rng.integers(0, 30, 500), rng.integers(0, 40, 500), rng.integers(1, 4, 500))}
    asked = {i: [int(a) for a in rng.integers(0, 33, rng.integers(0, 5))] for i in range(200)}
    follows = spark.createDataFrame([(a, b, n) for (a, b), n in pairs.items()], "a int, b int, n long")
    got = bj.best_followers(spark.createDataFrame(list(asked.items()), "id long, codes array<int>"), follows, k=6, block_pairs=60, part_steps=50)
    expected = {}
    for i, codes in asked.items():
        score = {}
        for (a, b), n in pairs.items():
            score[b] = score.get(b, 0) + n * codes.count(a)
        best = sorted((b for b in score if score[b]), key=lambda b: (-score[b], b))[:6]
        expected |= {i: best} if best else {}
    assert {r.id: r.predicted for r in got.collect()} == expected


def test_a_patient_without_history_has_the_base_probability(spark, tmp_path):
    seqs = [(i, "train", 1, [[i % 2]]) for i in range(20)] + [(20, "test", 1, None), (21, "test", 1, [])]
    spark.createDataFrame(seqs, "patient_key long, split string, shard int, tokens array<array<int>>").write.parquet(f"{tmp_path}/visit_sequences.parquet")
    labels = [(i, "train", 1, int(i % 2 or i < 4)) for i in range(20)]
    spark.createDataFrame(labels, "patient_key long, split string, shard int, outcome int").write.parquet(f"{tmp_path}/sequence_labels.parquet")
    spark.createDataFrame([("a", 0), ("b", 1)], "token string, token_id int").write.parquet(f"{tmp_path}/seed_vocabulary.parquet")
    got = {r.patient_key: r.probability for r in bj.outcome_baseline(spark, str(tmp_path), out=f"{tmp_path}/weights").collect()}
    base = spark.read.parquet(f"{tmp_path}/weights").where("token is null").first()["weight"]
    assert got == {20: pytest.approx(1 / (1 + np.exp(-base))), 21: pytest.approx(1 / (1 + np.exp(-base)))}
