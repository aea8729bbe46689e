"""Articles in awkward pages, edited benchmark copies, forest decisions, large groups of copies, and the pipeline's columns."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seqkiln.llm import contamination, language, page_text, secret_scan, similar_documents
from seqkiln.llm.texts import words_of
from tests.llm.test_exact_operators import _groups, _text
from tests.conftest import tables_dir


def _own_text(html: str) -> str:
    blocks, *_ = page_text.parse(html)
    main = any(m and not aside for _, aside, m in blocks)
    return " ".join(text for text, aside, m in blocks if not aside and (m or not main))


@pytest.mark.parametrize(
    "html",
    [
        '<body class="no-sidebar"><div class="comments-open"><article class="category-search"><h1>A</h1><p>long text</article></div>',
        '<form action="/"><div id="menu-page"><article><h1>A</h1><p>long text</p></article><input></div></form>',
        '<main class="has-sidebar"><h1>A</h1><article>long text</article><div class="related"><article>teaser</article></div></main>',
        '<article>teaser</article><article><h1>A</h1><p>long text</p><article class="comment">nice</article></article><article>other</article>',
        '<body><div class="widget-page"><h1>A</h1><p>long text</p></div>',
        '<article><div class="share-wide"><h1>A</h1><p>long text</p></div></article>',
        '<aside><article>a much longer teaser in a sidebar</article></aside><article><h1>A</h1><p>long text<div class="share">x</div></article>',
    ],
)
def test_the_article_stays_whatever_stands_around_it(html):
    assert _own_text(html) == "A long text"


def test_boxes_inside_most_articles_of_a_host_go(spark):
    rng = random.Random(2)
    page = lambda host, i, text, box: (f"{host}{i}", f"http://{host}.example/{i}", f"<article><h1>{i}</h1><p>{text}</p>{box}</article>")
    stories = [_text(rng, 40) for _ in range(12)]
    rows = [page("boxes", i, t, "<div><p>Read our letter</p></div>") for i, t in enumerate(stories)]
    rows += [page("few", i, t, "<div><p>A quoted poem</p></div>" * (i < 5)) for i, t in enumerate(stories)]
    # Copies of one article with a changed word each: what they share is their text, not a box.
    rows += [(f"near{i}", "http://near.example/", f"<article><div>{stories[0]}</div><div>{stories[1]} {i}</div></article>") for i in range(9)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    for i, t in enumerate(stories):
        assert got[f"boxes{i}"] == f"{i} {t}"
        assert got[f"few{i}"] == f"{i} {t}" + " A quoted poem" * (i < 5)
    assert all(got[f"near{i}"] == f"{stories[0]} {stories[1]} {i}" for i in range(9))


def test_copies_with_added_words_are_found_like_by_aligning_all_pairs(spark):
    rng = random.Random(11)
    items = [(i, _text(rng, 40)) for i in range(12)]
    rows = []
    for i, t in items:  # deliberately edited copies, made up for this test
        words = t.split()
        for added in (5, 15, 26, 40):
            copy = list(words)
            for k in range(added):
                copy.insert(rng.randrange(len(copy) // 2, len(copy)), f"new{k}")
            rows.append((len(rows), f"{_text(rng, 60)} {' '.join(copy)} {_text(rng, 60)}"))
    found = contamination.find_passages(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    ).collect()
    hashes = lambda text: next(words_of(pa.array([text])))[1].hashes
    wanted = [hashes(t) for _, t in items]
    n = 0
    for r in found:
        own = hashes(r.text)
        want = {i for i, item in enumerate(wanted) if contamination.align(item, own)[0] >= 0.6 * 2 * len(item)}
        assert {p.item_id for p in r.passages} == want
        n += len(want)
    assert n >= 36


def test_the_forest_judges_strings_that_no_rule_settles(spark):
    rng, rows = random.Random(6), []
    # Invented credentials and checksums, made up for this test.
    token = lambda: "".join(rng.choice("0123456789ABCDEFGHKLMNPQRSTUVWXYZabcdefghkmnpqrstuvwxyz") for _ in range(32))
    digest = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    for _ in range(150):
        rows += [(f'{_text(rng, 9)} api_key = "{token()}" {_text(rng, 9)}', "a"), (f"{_text(rng, 9)} commit {digest()} {_text(rng, 9)}", "a")]
    model = secret_scan.fit_secrets(spark.createDataFrame(rows, "text string, source string"))
    new = [f"we saw {token()} there" for _ in range(20)] + [f"we saw {digest()} there" for _ in range(20)]
    texts = pa.array(new)
    clear = [secret_scan.evidence(f) for found in secret_scan._candidates(texts, pa.array(["a"] * 40), model) for *_, f in found]
    assert clear == [None] * 40
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(new)], "i int, text string, source string")
    got = {r.i: len(r.secrets) for r in secret_scan.find_secrets(df, model).collect()}
    assert sum(got[i] for i in range(20)) >= 18 and sum(got[i] for i in range(20, 40)) <= 2


def test_combining_marks_alone_are_no_letters():
    assert not language.gram_counts("́ 12 ̈").any() and language.gram_counts("é").any()


def test_large_blocks_of_similar_documents_keep_every_link(spark, monkeypatch):
    rng = random.Random(12)
    phrase = _text(rng, 60)
    rows = []
    for i in range(120):  # all share a phrase; some are copies of each other with a changed word
        words = f"{phrase} {_text(random.Random(i // 3), 40)}".split()
        words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(similar_documents, "_BLOCK_SETS", 16)
    got = similar_documents.group_similar(spark.createDataFrame(rows, "doc_id int, text string"), 4, 85)
    assert sorted(tuple(r) for r in got.select("doc_id", "n_shingles", "component_id").collect()) == sorted(_groups(rows, 4, 85))
    sets = [np.unique(np.concatenate([np.arange(60), rng.randrange(1, 50) * 1000 + np.arange(40), [10**6 + i]])).astype(np.uint64) for i in range(1100)]
    links = similar_documents.similar_links(sets, 85)
    group = list(range(len(sets)))
    find = lambda x: x if group[x] == x else find(group[x])
    for a, b in links:
        group[find(a)] = find(b)
    kinds = {}
    for i, own in enumerate(sets):
        kinds.setdefault(int(own[60]), set()).add(find(i))
    assert all(len(g) == 1 for g in kinds.values()) and len({min(g) for g in kinds.values()}) == len(kinds)


def test_every_stage_returns_all_columns_as_they_came(spark):
    import corpus_pipeline

    folder = tables_dir("sf0.001")
    names = ["score", "accepted", "lang_pred", "passages", "secrets", "_key", "_set", "_stays", "others"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        assert left.where(" or ".join(f"{c} is null or {c} <> concat('{c}', doc_id)" for c in names)).count() == 0, name
