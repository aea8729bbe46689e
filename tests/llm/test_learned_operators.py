"""Language, toxicity, secrets and page text on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqkiln.llm import language, page_text, secret_scan, toxicity
from seqkiln.llm import jobs
from tests.conftest import tables_dir

# Invented sentences, made up for these tests.
SAMPLES = {
    "en": "the weather was nice and they walked with the dog through the old town near the river",
    "de": "das wetter war schön und sie gingen mit dem hund durch die alte stadt nahe am großen fluss",
}


def _texts(lang: str, n: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), SAMPLES[lang].split()
    return [" ".join(rng.choice(words) for _ in range(rng.randint(8, 60))) for _ in range(n)]


def test_languages_of_new_texts_and_odd_rows(spark):
    rows = [(t, lang) for lang in SAMPLES for t in _texts(lang, 40, 1)]
    model = language.fit_centres(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    new = [(t, lang) for lang in SAMPLES for t in _texts(lang, 20, 2)]
    odd = [(None, "null"), ("", "empty"), ("123 !?", "digits"), ("漢字仮名交じり文を書く", "foreign")]
    out = language.identify_languages(spark.createDataFrame([*new, *odd, new[0]], "text string, score string"), model).collect()
    assert len(out) == 45 and all(r.lang_pred in SAMPLES and r.accepted and 0 < r.score <= 1 for r in out[:40])
    assert [r.lang_pred for r in out[:40]] == ["en"] * 20 + ["de"] * 20
    assert [r.lang_pred for r in out[40:43]] == ["und"] * 3 and not any(r.accepted for r in out[40:44])
    empty = language.fit_centres(spark.createDataFrame([], "text string, lang string"))
    assert language.identify_languages(spark.createDataFrame([("a",)], "text string"), empty).first().lang_pred == "und"


def test_held_out_languages_are_right(spark):
    folder = tables_dir("sf0.01")
    truth = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    rows = jobs.predict_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


@pytest.mark.parametrize("unknown", ["en", "de", "fr", "es"])
def test_unknown_languages_are_turned_away_and_known_ones_kept(spark, unknown):
    docs = spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet").select("doc_id", "text", "lang")
    learned = docs.where((F.col("lang") != unknown) & (F.col("doc_id") % 5 != 0))
    new = docs.where((F.col("lang") == unknown) | (F.col("doc_id") % 5 == 0))
    rows = language.identify_languages(new, language.fit_centres(learned)).collect()
    assert np.mean([r.accepted for r in rows if r.lang == unknown]) < 0.1
    assert np.mean([r.accepted for r in rows if r.lang != unknown]) > 0.95


def test_segments_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(200):
        places = sorted(rng.sample(range(40), rng.randint(0, 12)))
        weights = [rng.uniform(0.5, 3) for _ in places]
        scores = [-0.4] * 40
        for p, w in zip(places, weights):
            scores[p] = w
        found = toxicity.maximal_segments(places, weights, -0.4)
        best = max((sum(scores[a:b]) for a in range(40) for b in range(a + 1, 41)), default=0)
        assert max((s for s, *_ in found), default=-0.4) == pytest.approx(best)
        assert all(s == pytest.approx(sum(scores[a:b])) for s, a, b in found)
        assert all(x[2] <= y[1] for x, y in zip(found, found[1:]))


def test_toxic_passages_are_found(spark):
    rng, clean = random.Random(4), _texts("en", 300, 5)
    # "blarg" and "snerk" stand for insults; they are made up for this test.
    toxic = [" ".join(w + rng.choice(["", "", " blarg", " Snerk!"]) for w in t.split()) for t in clean[:60]]
    rows = [(t, 0) for t in clean[60:]] + [(t, 1) for t in toxic] + [(None, 1), ("a", None)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = ["the dog " * 30 + "is a blarg snerk blarg " + "the town " * 30, "the dog walked", "", None]
    out = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in new], "text string"), model).collect()
    assert [r.predicted for r in out] == [1, 0, 0, 0] and all(0 <= r.score <= 1 for r in out)
    passage = out[0].passages[0]
    assert new[0][passage.start : passage.end] == "blarg snerk blarg"
    nothing = toxicity.fit_toxicity(spark.createDataFrame([("a", 0)], "text string, toxic int"))
    assert toxicity.score_toxicity(spark.createDataFrame([("a",)], "text string"), nothing).first().predicted == 0


def test_secrets_are_masked_and_look_alikes_stay(spark):
    rng, rows = random.Random(6), []
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # invented, no real credential
    for text in _texts("en", 120, 7):
        rows.append((f'{text} token = "{key()}" {text}', "app/a.py"))
        rows.append((f"{text} commit {key()} {text} 1234567890123456789", None))
    docs = spark.createDataFrame(rows, "text string, source string")
    model = secret_scan.fit_secrets(docs)
    secret = key()
    new = [(f'é password: "{secret}" end', "x"), (f"see commit {secret} there", "x"), (None, None), ("", "x")]
    found = secret_scan.find_secrets(spark.createDataFrame(new, "text string, source string"), model)
    out = found.withColumn("masked", secret_scan.masked(found.text, found.secrets)).collect()
    assert [len(r.secrets) for r in out] == [1, 0, 0, 0]
    assert out[0].masked == 'é password: "[secret]" end' and out[2].masked is None
    none = secret_scan.fit_secrets(spark.createDataFrame([], "text string, source string"))
    assert secret_scan.find_secrets(spark.createDataFrame(new, "text string, source string"), none).count() == 4


def test_short_and_unquoted_credentials_are_masked(spark):
    rng, rows = random.Random(6), []
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))  # invented, no real credential
    for text in _texts("en", 120, 7):
        rows += [(f'{text} token = "{key()}" {text}', "a.py"), (f"{text} commit {key()} {text} the secret: walked, token = {len(text)}", None)]
    model = secret_scan.fit_secrets(spark.createDataFrame(rows, "text string, source string"))
    # Invented credentials, made up for this test.
    new = {
        'password = "Tr0ub4dor&3" end': 'password = "[secret]" end',
        "export DB_PASSWORD=Tr0ub4dor&3 end": "export DB_PASSWORD=[secret] end",
        "api_key=q8Zr2LmX0vTb7KcY4nWd end": "api_key=[secret] end",
        '{"api-key": "x7Kp2"}': '{"api-key": "[secret]"}',
        "http://a.example/?token=k3Jx9Qa end": "http://a.example/?token=[secret] end",
        "Authorization: Bearer k3Jx9Qa2 end": "Authorization: Bearer [secret] end",
        "the secret: walked with the dog": "the secret: walked with the dog",
        "author: R2D2 and token = 12": "author: R2D2 and token = 12",
    }
    found = secret_scan.find_secrets(spark.createDataFrame([(t, "x") for t in new], "text string, source string"), model)
    assert [r[0] for r in found.select(secret_scan.masked(found.text, found.secrets)).collect()] == list(new.values())


def test_templates_go_and_articles_stay(spark):
    page = lambda i, body: (i, f"http://a.example/{i}", f"<body><div>Shop <b>of</b> tools</div>{body}<div><p>Call us</p></div></body>", "old")
    rows = [page(i, f"<p>Story {i} &amp; more<p>second\n part {i}") for i in range(5)]
    rows += [(10, "http://b.example/1", "<html><nav><a>Home</a></nav><article><h1>T</h1><p>x<b>y</b><br>z<aside>ad</aside><p>Shop</article><footer>f", "old")]
    rows += [(11, None, None, None), (12, "http://b.example/2", "", None), (13, "http://b.example/3", "<script>var t='</p>'</script>plain &lt;b&gt;", None)]
    # The same article on many pages of a host is no template.
    rows += [(20 + i, "http://c.example/", "<p>One copied story</p>", None) for i in range(6)]
    out = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, text string"))
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    got = {r.page_id: r.text for r in out.collect()}
    assert [got[i] for i in range(5)] == [f"Story {i} & more second part {i}" for i in range(5)]
    assert (got[10], got[11], got[12], got[13]) == ("T xy z Shop", "", "", "plain <b>")
    assert all(got[20 + i] == "One copied story" for i in range(6))


def test_text_that_some_pages_share_stays(spark):
    story = " ".join(_texts("en", 3, 9))
    page = lambda host, i, body: (f"{host}{i}", f"http://{host}.example/{i}", body)
    shared = f"<div>{story}</div><ul><li>one</ul><table><tr><td>two</table>"
    rows = [page("article", i, f"<article><h1>Title {i}</h1>{shared}</article>") for i in range(4)]
    rows += [page("copies", i, f"<h1>Title {i}</h1>{shared}") for i in range(4)]
    # A large site: every page has its notice, and three different stories quote the same paragraph.
    texts = _texts("de", 40, 10)
    rows += [page("large", i, f"<div>Our notice</div><p>{i} {t}</p>" + "<p>A quoted line</p>" * (i < 3)) for i, t in enumerate(texts)]
    out = page_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    got = {r.page_id: r.text for r in out}
    assert all(got[f"{host}{i}"] == f"Title {i} {story} one two" for host in ("article", "copies") for i in range(4))
    assert all(got[f"large{i}"] == f"{i} {t}" + " A quoted line" * (i < 3) for i, t in enumerate(texts))
