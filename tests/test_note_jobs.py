"""Note tokenising, corpus vocabulary, ordering and sampling of notes, best-error tracking, logit fit."""

from __future__ import annotations

import math

import numpy as np
import pytest
from seqkiln.plans import note_jobs as nj
from tests.conftest import assert_matches_sql, tables_dir

CASES = [
    (nj.tagged_documents, nj.TAGGED_DOCUMENTS_SQL),
    (nj.corpus_vocabulary, nj.CORPUS_VOCABULARY_SQL),
    (nj.row_index, nj.ROW_INDEX_SQL),
    (nj.best_error_tracking, nj.BEST_ERROR_TRACKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_tagged_words_match_python_split(spark):
    folder = tables_dir("sf0.01")
    notes = {r.note_id: r.note_text for r in nj._notes(spark, folder).collect()}
    for r in nj.tagged_documents(spark, folder).collect():
        assert list(r.words) == (notes[r.note_id] or "").split()
        assert list(r.tags) == [str(r.note_id)]


def _is_permutation(rows):
    return sorted(r.position for r in rows) == list(range(len(rows)))


def test_row_shuffle(spark):
    folder = tables_dir("sf0.01")
    a = {r.note_id: r.position for r in nj.row_shuffle(spark, folder, seed=3, epoch=1).collect()}
    b = {r.note_id: r.position for r in nj.row_shuffle(spark, folder, seed=3, epoch=1).repartition(5).collect()}
    c = {r.note_id: r.position for r in nj.row_shuffle(spark, folder, seed=3, epoch=2).collect()}
    assert a == b and a != c
    assert sorted(a.values()) == list(range(len(a)))


def test_exact_sample_and_split(spark):
    folder = tables_dir("sf0.1")
    labelled = nj._labelled(spark, folder).count()
    sample = nj.exact_sample(spark, folder, fraction=0.1, seed=9).collect()
    assert len(sample) == int(0.1 * labelled)
    assert len({r.note_id for r in sample}) == len(sample)
    again = nj.exact_sample(spark, folder, fraction=0.1, seed=9).collect()
    assert sorted(r.note_id for r in sample) == sorted(r.note_id for r in again)
    split = nj.train_test_split(spark, folder, seed=9).collect()
    assert len(split) == labelled
    k = sum(r.split == "train" for r in split)
    assert abs(k - 0.8 * labelled) <= 4 * math.sqrt(labelled * 0.16)


def test_prepared_corpus(spark, scratch):
    folder = tables_dir("odd")
    corpus = nj.prepare_tagged_corpus(spark, folder, seed=4, out=scratch + "/corpus").collect()
    assert _is_permutation(corpus)
    assert len({r.note_id for r in corpus}) == len(corpus)
    n = len(corpus)
    k = sum(r.split == "train" for r in corpus)
    assert abs(k - 0.8 * n) <= 4 * math.sqrt(n * 0.16)
