"""Filter audits, vector codes and web archives against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from seqkiln.llm import filter_audit, jobs, vector_codes, web_archives


def _plain_failures(text: str) -> list[bool]:
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", text) if w]
    return [
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search("[#$%&*|]", text)),
    ]


def test_filter_audit_equals_running_the_filters_in_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "ONE two", "a|b", "É x " * 60, "w " * 70000]
    for _ in range(60):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, 60)) for _ in range(rng.choice([10, 49, 50, 120]))]
        texts.append(" ".join(words) + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVW"]))
    texts += texts[5:40] + [texts[9]] * 50
    docs = [(i, t, rng.choice([None, "", "a", "b"]), "clash") for i, t in enumerate(texts)]
    rng.shuffle(docs)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)]
    got = filter_audit.audit_orders(
        filter_audit.count_failures(
            spark.createDataFrame(docs, "doc_id long, text string, source string, cell string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        ),
        "ABCDE",
    )
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    seen, fails, part = set(), {}, {}
    for i, text, source, _ in sorted(docs):
        text = text or ""
        fails[i], part[i] = [*_plain_failures(text), text in seen], source or ""
        seen.add(text)
    want, total = {}, {}
    for order in permutations(range(5)):
        left = set(fails)
        for step, f in enumerate(order):
            gone = {i for i in left if fails[i][f]}
            for p in ("", "a", "b"):
                own = [i for i in gone if part[i] == p]
                total[p, f] = total.get((p, f), 0) + len(own)
                want[p, "".join("ABCDE"[x] for x in order), step + 1] = [
                    sum(part[i] == p for i in left - gone),
                    len(own),
                    sum(part[i] == p and fails[i][f] for i in fails.keys() - left),
                    sum(part[i] == p and fails[i][f] and sum(fails[i]) == 1 for i in fails),
                    sum(marks.get(i, (0, 0))[0] for i in own),
                    sum(marks.get(i, (0, 0))[1] for i in own),
                ]
            left -= gone
    rows = got.collect()
    assert len(rows) == len(want) == 3 * 120 * 5
    for r in rows:
        assert list(r[3:9]) == want[r.part, r.filter_order, r.step], r
        assert r.shapley == total[r.part, "ABCDE".index(r.filter_order[r.step - 1])]


def test_filter_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(docs, labels), "ABCDE").count() == 0


def test_nearest_entries_equal_a_full_comparison():
    rng = np.random.default_rng(1)
    for spread in (2, 9, 200):
        for entries in (1, 2, 64):
            points, books = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (entries, 4))
            distance = ((points[:, None] - books) ** 2).sum(2)
            for assigned in (np.zeros(500, np.int64), rng.integers(0, entries, 500), distance.argmin(1)):
                found, away = vector_codes.nearest_entries(points, books, assigned)
                assert (found == distance.argmin(1)).all() and (away == distance.min(1)).all()


def _plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        away = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        codes = away.argmin(2)
        if r < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    books[p, e] = cut[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    return codes, away.min(2).sum(1), books


@pytest.mark.parametrize("n", [3, 64, 900])
def test_vector_codes_equal_plain_k_means(spark, n):
    rng = np.random.default_rng(n)
    vectors = rng.integers(-9, 9, (n, 32))
    vectors[n // 2 :: 3] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(-1, None, 1), (-2, [1, 2], 1), (-3, [], 1), (n + 5, [0] * 16, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, error int").repartition(5)
    coded, books = vector_codes.code_vectors(df)
    codes, error, plain = _plain_codes(vectors, 16, 64, 2)
    got = {r.vec_id: r for r in coded.collect()}
    assert set(got) == set(range(n)) and (books == plain).all()
    for i in range(n):
        assert list(got[i].code) == codes[i].tolist() and got[i].error == error[i] and got[i].embedding == rows[i][1]


def test_vector_codes_of_odd_tables(spark, tmp_path):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<long>")
    assert vector_codes.code_vectors(none)[0].count() == 0
    with pytest.raises(Exception, match="below 2"):
        vector_codes.code_vectors(spark.createDataFrame([(1, [1 << 40] * 16)], "vec_id long, embedding array<long>"))
    rows = [(i, [float(i % 7) / 3] * 16, None if i % 3 else 4) for i in range(90)] + [(99, [float("nan")] * 16, 4)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.code_vectors(spark, str(tmp_path)).toPandas()
    assert len(got) == 90 and (got.code.str.len() == 32).all() and got.codebooks_sha256.nunique() == 1
    for known, own in got.groupby(got.vec_id % 3 == 0):
        assert (own.label_error == own.error.sum()).all(), known


def test_merging_runs_equals_sorting():
    rng = random.Random(3)
    for k in (0, 1, 2, 3, 8, 13):
        runs = [sorted((rng.randint(0, 20), i) for _ in range(rng.randint(0, 30))) for i in range(k)]
        assert list(web_archives.merged([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_archives_return_every_page(spark, tmp_path):
    # The repeated page quotes an archive record, as a page about archives might.
    long = "WARC/1.0\r\nWARC-Type: response\r\n\r\nÄ text\r\n\r\n" * 40
    pages = [(i, f"https://www.Example.org:80/{i % 5}?q#top", long) for i in range(400)]
    pages += [(1000, None, None), (1001, "no address", ""), (1002, "http://a.b/\r\nWARC-Type: revisit", "short"), (1003, "http://a.b/", "short")]
    pages += [(1004, "http://b.b/x", "y" * 999), (1005, "http://b.b/x", "y" * 999), (1006, "http://b.b/x", "\r\n\r\n" * 300), (1007, "", "z" * 3_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7)
    web_archives.write_archives(df, f"{tmp_path}/archives")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # many tasks read parts of one archive
    try:
        records = web_archives.read_archives(spark, f"{tmp_path}/archives")
        got = {int(r.key): r for r in records.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(got) == len(pages)
    for i, url, html in pages:
        data = (html or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest()), i
        again = i < 399
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "399", None) if again else ("response", None, html or "")), i
    assert got[7].url_key == "org,example)/2?q" and got[1000].url_key == ")" and got[1002].url.endswith("%0D%0AWARC-Type: revisit")

    order = ["url_key", "captured_at", "key"]
    merged = web_archives.merge_captures(records.drop("payload"), order)
    rows = [tuple(r[c] for c in order) for r in merged.collect()]
    assert rows == sorted(rows) and len(rows) == len(pages)


def test_archives_of_no_pages_and_torn_archives(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    web_archives.write_archives(empty, f"{tmp_path}/none")
    assert web_archives.read_archives(spark, f"{tmp_path}/none").count() == 0
    web_archives.write_archives(spark.createDataFrame([(1, "http://a.b/", "text")], empty.schema).coalesce(1), f"{tmp_path}/one")
    path = next((tmp_path / "one").glob("part-*"))
    (tmp_path / "torn").mkdir()
    (tmp_path / "torn" / "part-0.txt").write_bytes(path.read_bytes()[:-6])
    with pytest.raises(Exception, match="torn archive record"):
        web_archives.read_archives(spark, f"{tmp_path}/torn").collect()
