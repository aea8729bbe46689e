"""Packing, sharding, token lengths, vector search, similarity groups and benchmark search against plain versions."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seqkiln.llm import contamination, packing, sharding, similar_documents, token_lengths, vector_search
from seqkiln.llm.tokenizing import load_encoder, tokenizer_path
from tests.conftest import tables_dir

WORDS = "the of and river stone light over under seven green house they went said with from blue cold wind".split()


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(n))


def test_word_encoder_equals_the_tokenizers_library():
    path = tokenizer_path("word_bpe_49k.json")
    plain, fast = Tokenizer.from_file(path), load_encoder(path)
    texts = ["", " ", "It's we'll ''s 'start don't!!'s", "Ärger ÉTÉ ñandú 12½ a_b c\n\r d", "漢字 İ ß", "a\x01b <|endoftext|>", "x" * 500, "é"]
    rng = random.Random(1)
    texts += ["".join(rng.choice("abcDEF '.,!1é\n\t_$restvlmd") for _ in range(80)) for _ in range(300)]
    for text in texts:
        assert fast(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, rng.randint(1, 150))) for i in range(300)] + [(900, None), (901, ""), (7, _text(rng, 900))]
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.token_pieces(spark.createDataFrame(rows, "doc_id int, text string"), path, 256, with_ids=True)
    out = packing.pack(pieces, 256).toPandas()
    encode = load_encoder(path)
    whole = sorted([*encode(t or "").tolist(), 0] for _, t in rows)
    docs = defaultdict(list)
    for r in out.sort_values(["doc_id", "start"]).itertuples():
        assert zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) == r.ids_crc32 and len(r.token_ids) == r.length
        if r.doc_id != 7:
            docs[r.doc_id] += list(r.token_ids)
    assert sorted(docs.values()) == sorted(x for x in whole if x not in [[*encode(t or "").tolist(), 0] for i, t in rows if i == 7])
    for _, own in out.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all() and own.length.sum() <= 256
    assert out.sequence_id.nunique() <= -(-out.length.sum() // 256) + 1
    empty = packing.token_pieces(spark.createDataFrame([], "doc_id int, text string"), path, 256)
    assert packing.pack(empty, 256).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        chosen = packing.fullest({x: items.count(x) for x in items}, room)
        sums = {0}
        for x in items:
            sums |= {s + x for s in sums}
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(x) <= items.count(x) for x in chosen)


def test_shards_are_equal_and_keep_every_row(spark):
    rows = [(i % 40, None if i % 7 == 0 else f"t{i % 3}") for i in range(1003)]
    df = spark.createDataFrame(rows, "a int, shard string").repartition(5)
    out = sharding.shuffle_into_shards(df.withColumnRenamed("shard", "b"), 4, seed=1).toPandas()
    assert sorted(out.groupby("shard").size()) == [250, 251, 251, 251]
    for _, own in out.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert sorted(map(str, zip(out.a, out.b))) == sorted(str((a, b)) for a, b in rows)
    assert sharding.shuffle_into_shards(df.limit(0), 4).count() == 0


@pytest.mark.parametrize("scale", [1, 10**9])
def test_hypergeometric_draws_have_the_right_mean_and_spread(scale):
    good, bad, drawn = 30 * scale, 70 * scale, 20 * scale
    rng = np.random.default_rng(1)
    x = np.array([sharding.hypergeometric(rng, good, bad, drawn) for _ in range(300)], float)
    spread = (drawn * 0.3 * 0.7 * (good + bad - drawn) / (good + bad - 1)) ** 0.5
    assert abs(x.mean() - drawn * 0.3) < 5 * spread / 300**0.5 and 0.8 < x.std() / spread < 1.2


def test_length_totals_equal_sums_over_documents(spark):
    sizes = [0, 3, 3, 5, 9000, 4096, 4095, 7]
    rows = token_lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes] + [(None,)], "n_tokens int")).collect()
    assert sorted(r.length for r in rows) == sorted(set(sizes))
    for r in rows:
        assert r.tokens_kept == sum(min(s, r.length) for s in sizes) and r.tokens_cut == sum(sizes) - r.tokens_kept
        assert r.documents_over == sum(s > r.length for s in sizes)


def test_largest_products_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (700, 6))
    vectors[100:400] = vectors[100]  # one very common vector, so that ties go by id
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(vectors)]
    odd = [(800, None), (801, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (802, [float("nan")] * 6), (None, [1.0] * 6)]
    df = vector_search.whole_numbers(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "embedding", 1)
    got = vector_search.top_products(df, df.where("vec_id % 50 = 0"), 5).collect()
    want = []
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort([np.arange(700), -scores]) if i != q][:5]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def _groups(rows, words, percent):
    sets = []
    for _, text in rows:
        own = (text or "").lower().split()
        sets.append({tuple(own[i : i + words]) for i in range(max(len(own) - words + 1, 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return [(k, len(s), min(rows[j][0] for j, g in enumerate(group) if g == group[i])) for i, ((k, _), s) in enumerate(zip(rows, sets))]


def test_similar_groups_equal_all_pairs(spark):
    rng, rows = random.Random(6), []
    phrase = _text(rng, 12)
    for _ in range(40):
        base = f"{phrase} {_text(rng, rng.randint(1, 120))}".split()
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "one Two"), (903, "ONE  two"), (904, rows[0][1])]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    got = similar_documents.group_similar(df, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted(_groups(rows, 4, 85))
    kept = similar_documents.keep_one_of_each(df.union(df.limit(3)), 4, 85)
    leaders = {c for _, n, c in _groups(rows, 4, 85) if n} | {900, 901}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(leaders)
    assert similar_documents.group_similar(df.limit(0)).count() == 0


def test_benchmark_items_are_found_copied_and_edited(spark):
    rng = random.Random(7)
    items = [(f"q{i}", _text(rng, 30)) for i in range(8)] + [("null", None)]
    edited = items[1][1].split()
    del edited[10]
    edited[20] = "changed"
    rows = [(0, _text(rng, 50) + " " + items[0][1] + " é " + _text(rng, 50)), (1, _text(rng, 40) + " " + " ".join(edited))]
    rows += [(2, _text(rng, 300)), (3, None), (4, ""), (5, items[0][1].upper())]
    found = contamination.find_passages(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string")
    ).collect()
    assert {r.doc_id: [p.item_id for p in r.passages] for r in found} == {0: ["q0"], 1: ["q1"], 2: [], 3: [], 4: [], 5: ["q0"]}
    place = found[0].passages[0]
    assert rows[0][1].encode()[place.start : place.end].decode() == items[0][1] and place.similarity == 1


@pytest.mark.parametrize("every", [4, 5])
@pytest.mark.parametrize("intact", [0, 3])
def test_edited_items_are_found_with_and_without_intact_copies(spark, every, intact):
    rng = random.Random(8)
    items = [(i, _text(rng, 20 + 4 * i)) for i in range(10)]
    # Deliberately edited copies, made up for this test.
    edited = [(i, " ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(t.split()))) for i, t in items]
    rows = [(i, f"{_text(rng, 50)} {t} {_text(rng, 50)}") for i, t in edited]
    rows += [(100 + i, t) for i, t in items for _ in range(intact)]
    found = contamination.find_passages(
        spark.createDataFrame(rows, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    ).collect()
    assert all([p.item_id for p in r.passages] == [r.doc_id % 100] for r in found)


def test_pipeline_keeps_columns_and_drops_copies(spark):
    import corpus_pipeline

    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
