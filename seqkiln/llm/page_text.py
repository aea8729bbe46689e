"""Main text of web pages, with the templates of their sites removed.

Every element subtree outside the article, and every box in it, is hashed, and Spark counts on how many different
pages of a host it occurs: subtrees on a good share of them are the site's menus, notices and footers, and are
deleted.  What a template leaves on a host with few pages is recognised by its markup.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqkiln.operators.joins import join_lookup
from seqkiln.session import work_path

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|noscript|template|iframe|svg|title|textarea)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Elements, and words in class, id and role attributes, that mark what is not the article.
_ASIDE = set("nav footer aside button select dialog menu head".split())
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus\w*|footer|login|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)
_MAIN = {"article", "main"}
_WRAPPED = 0.9  # an element with this share of its page or article is no box beside it, whatever its name
_BOXES = set("div section aside header footer ul ol dl table figure form fieldset".split())
_NEAR_COPY = 0.8  # a page with this share of its text on other pages too is a copy
_BLOCKS = _MAIN | set(
    "div section header footer nav aside form table ul ol dl html body p h1 h2 h3 h4 h5 h6 li tr td th dt dd blockquote pre figure figcaption address fieldset hr br head dialog menu".split()
)
_EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# An open element that the start of the same kind of element ends, and where the search for it stops.
_ENDS = {"p": ({"p"}, _BLOCKS - {"p"})} | {
    x: (kinds, {"ul", "ol", "dl", "table"}) for kinds in ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for x in kinds
}


class _Element:
    """An open element; ``marks`` are the elements around it whose names say that they are no article."""

    def __init__(self, tag: str, first: int, aside: bool, marks: tuple[int, ...], main: int, article: int):
        self.tag, self.first, self.aside, self.marks, self.main, self.article = tag, first, aside, marks, main, article
        self.parts, self.holds_main = [tag], False


def _judged(blocks: list[tuple[str, _Element]]) -> list[tuple[str, bool, bool]]:
    """Which blocks stand beside the text, and which are in the page's article.

    The longest of several articles is the page's own; the others are teasers or comments.
    """
    sizes: dict[tuple[int, int], int] = {}
    for words, e in blocks:
        if not e.aside:
            for key in ((0, e.article), *((m, e.article) for m in e.marks)):
                sizes[key] = sizes.get(key, 0) + len(words)
    boxes = {m for (m, article), n in sizes.items() if m and n < _WRAPPED * sizes[0, article]}
    asides = [e.aside or any(m in boxes for m in e.marks) for _, e in blocks]
    articles: dict[int, int] = {}
    for (words, e), aside in zip(blocks, asides):
        if e.article and not aside:
            articles[e.article] = articles.get(e.article, 0) + len(words)
    own = max(articles, key=articles.get) if articles else 0
    around = next((e.main for _, e in blocks if own and e.article == own), 0)
    inside = lambda e: e.article == own if e.article else e.main and (not own or e.main == around)
    return [(words, aside, bool(inside(e))) for (words, e), aside in zip(blocks, asides)]


def parse(source: str) -> tuple[list[tuple[str, bool, bool]], list[tuple[int, int, int, int]], list[tuple[int, int, int, int]]]:
    """Blocks of text as (text, beside the article, in the article), subtrees outside it, and boxes in it.

    A subtree is (hash, first block, block after the last, characters that are not beside the article).
    Elements around or at the main element are none.
    """
    blocks: list[tuple[str, _Element]] = []
    outside, inside, text, numbers = [], [], [], itertools.count(1)
    stack = [_Element("", 0, False, (), 0, 0)]

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append((words, stack[-1]))
            stack[-1].parts.append(words)

    def close() -> None:
        end_block()
        done = stack.pop()
        digest = xxhash.xxh64_intdigest("\x00".join(done.parts)) - (1 << 63)
        stack[-1].parts.append(f"\x01{digest}")
        stack[-1].holds_main |= done.holds_main or done.tag in _MAIN
        if not done.holds_main and len(blocks) > done.first:
            if stack[-1].main:
                if done.tag in _BOXES:
                    inside.append((digest, done.first, len(blocks)))
            elif done.tag in _BLOCKS - _MAIN - {"html", "body"}:
                outside.append((digest, done.first, len(blocks)))

    at = 0
    for found in _MARKUP.finditer(source):
        text.append(source[at : found.start()])
        at = found.end()
        ending, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        if tag in _EMPTY:
            if tag in _BLOCKS:
                text.append(" ")
        elif ending:
            if any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in _BLOCKS or tag in _ASIDE or tag in _ENDS:
            end_block()
            kinds, stop = _ENDS.get(tag, ({"p"}, _BLOCKS - {"p"}))
            if tag == "body":
                kinds, stop = {"head"}, set()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in kinds:
                    while len(stack) > k:
                        close()
                    break
                if stack[k].tag in stop:
                    break
            above, number = stack[-1], next(numbers)
            aside = above.aside or tag in _ASIDE or tag == "header" and not above.main
            if tag in _MAIN or tag in ("html", "body"):
                marks: tuple[int, ...] = ()  # names on or around the article say nothing about it
            else:
                names = " ".join(_NAMES.findall(found[4]))
                marks = above.marks + (number,) * bool(tag == "form" or names and _ASIDE_NAMES.search(names))
            main = above.main or (number if tag in _MAIN else 0)
            stack.append(_Element(tag, len(blocks), aside, marks, main, number if tag == "article" else above.article))
        # Inline elements only mark words of the block they are in.
    text.append(source[at:])
    while len(stack) > 1:
        close()
    end_block()
    judged = _judged(blocks)
    sizes = list(itertools.accumulate((0 if aside else len(words) for words, aside, _ in judged), initial=0))
    sized = lambda subtrees: [(h, a, b, sizes[b] - sizes[a]) for h, a, b in subtrees if sizes[b] > sizes[a]]
    return judged, sized(outside), sized(inside)


def _identity(blocks: list[tuple[str, bool, bool]]) -> tuple[int, int]:
    """What tells a page from others, and its characters if it has no main element (else 0).

    Copies of an article share its longest block, even if they are edited elsewhere.
    """
    own = [text for text, aside, _ in blocks if not aside]
    main = [text for text, aside, main in blocks if main and not aside]
    told = max(main, key=len) if main else "\x00".join(own)
    return xxhash.xxh64_intdigest(told) - (1 << 63), 0 if main else sum(map(len, own))


def _covered(subtrees: str) -> Column:
    """Characters in sorted subtrees: they are nested or apart, so one that ends after all before it is an outermost one."""
    return F.aggregate(
        subtrees,
        F.struct(F.lit(0).alias("last"), F.lit(0).alias("chars")),
        lambda a, s: F.struct(
            F.greatest(a["last"], -s["end"]).alias("last"), (a["chars"] + F.when(-s["end"] > a["last"], s["chars"]).otherwise(0)).alias("chars")
        ),
    )["chars"]


def _boxes(found: DataFrame, hosts: DataFrame, least_pages: int) -> DataFrame:
    """The boxes (``first``, ``last``) that most articles of a host have in them.

    If they make up a fifth of an article, it is a copy of others rather than one with boxes, and keeps them.
    """
    counts = found.groupBy("_host", "subtree").agg(F.countDistinct("body").alias("count")).where(F.col("count") >= least_pages)
    hosts = hosts.groupBy("_host").agg(F.countDistinct("body").alias("pages"))
    kept = counts.join(hosts, "_host").where(2 * F.col("count") > F.col("pages")).select("_host", "subtree")
    shared = found.join(kept, ["_host", "subtree"]).groupBy("_page", "size").agg(
        F.sort_array(F.collect_list(F.struct("first", (-F.col("last")).alias("end"), "chars"))).alias("shared")
    )
    shared = shared.where(5 * _covered("shared") < F.col("size")).select("_page", F.inline("shared"))
    return shared.select("_page", "first", (-F.col("end")).alias("last"))


def _templates(found: DataFrame, hosts: DataFrame, path: str, least_pages: int, least_share: float) -> DataFrame:
    """The subtrees (``first``, ``last``) of each page that belong to the template of its host."""
    spark = found.sparkSession
    recurring = found.select("_host", "subtree", "body").distinct().groupBy("_host", "subtree").count()
    recurring = recurring.where(F.col("count") >= least_pages).drop("count")
    found.join(recurring, ["_host", "subtree"]).groupBy("_page", "_host", "body", "total").agg(
        F.sort_array(F.collect_list(F.struct("first", (-F.col("last")).alias("end"), "chars", "subtree"))).alias("shared")
    ).write.parquet(path)
    covered = _covered("shared")
    longest = F.array_max(F.transform("shared", lambda s: F.struct((s["first"] + s["end"] == -1).alias("single"), s["chars"], s["subtree"])))
    near = covered >= _NEAR_COPY * F.col("total")
    shared = spark.read.parquet(path).withColumn("near", near & (F.col("total") > 0))
    shared = shared.withColumn("page", F.when(F.col("near"), longest["subtree"]).otherwise(F.col("body")))
    copies = shared.where("near").groupBy("_host").agg((F.countDistinct("body") - F.countDistinct("page")).alias("copies"))
    hosts = hosts.groupBy("_host").agg(F.countDistinct("body").alias("pages")).join(copies, "_host", "left")
    subtrees = shared.select("_page", "_host", "page", F.inline("shared"))
    counts = subtrees.groupBy("_host", "subtree").agg(F.countDistinct("page").alias("count")).where(F.col("count") >= least_pages)
    least = least_share * (F.col("pages") - F.coalesce("copies", F.lit(0)))
    kept = counts.join(hosts, "_host").where(F.col("count") >= least).select("_host", "subtree")
    return subtrees.join(kept, ["_host", "subtree"]).select("_page", "first", (-F.col("end")).alias("last"))


def extract_text(
    pages: DataFrame, url: str = "url", source: str = "html", least_pages: int = 3, least_share: float = 0.25
) -> DataFrame:
    """Replace the column ``source`` by ``text``, the article of each page, and its length ``n_chars``.

    Subtrees on ``least_pages`` or more different pages of a host, and on a share ``least_share`` of
    them, are deleted, and so are boxes that most articles of the host hold.  Copies count as one page, also with another title or a few edits, so a copied
    article is no template.  If a page has article or main elements, only the text of the longest article and of the main element around it stays.  Blocks are joined by one space.  A null or empty page, or one
    without an article, gives an empty text; pages without a URL share one host.
    """
    spark = pages.sparkSession

    @F.arrow_udf(
        "struct<blocks:array<struct<text:string,aside:boolean,main:boolean>>,"
        "subtrees:array<struct<subtree:bigint,first:int,last:int,chars:int>>,"
        "boxes:array<struct<subtree:bigint,first:int,last:int,chars:int>>,body:bigint,total:int,size:int>"
    )
    def parsed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = pa.struct([("text", pa.string()), ("aside", pa.bool_()), ("main", pa.bool_())])
        subtree = pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("chars", pa.int32())])
        for sources in batches:
            rows = [parse(s.as_py() or "") for s in sources]
            told = [_identity(blocks) for blocks, *_ in rows]
            size = [sum(len(text) for text, aside, main in blocks if main and not aside) for blocks, *_ in rows]
            fields = [
                pa.array([[dict(zip(("text", "aside", "main"), b)) for b in r[0]] for r in rows], pa.list_(block)),
                *(pa.array([[dict(zip(("subtree", "first", "last", "chars"), s)) for s in r[k]] for r in rows], pa.list_(subtree)) for k in (1, 2)),
                pa.array([body for body, _ in told], pa.int64()),
                pa.array([total for _, total in told], pa.int32()),
                pa.array(size, pa.int32()),
            ]
            yield pa.StructArray.from_arrays(fields, ["blocks", "subtrees", "boxes", "body", "total", "size"])

    path = work_path(spark, "pages")
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit(""))
    kept = [f"`{c}`" for c in pages.columns if c != source and c.lower() not in ("text", "n_chars")]
    pages.select(
        *kept, host.alias("_host"), F.monotonically_increasing_id().alias("_page"), parsed(source).alias("_p")
    ).write.parquet(path)
    stored = spark.read.parquet(path)

    found = stored.select("_host", "_page", "_p.body", "_p.total", F.inline("_p.subtrees"))
    hosts = stored.select("_host", "_p.body")
    gone = _templates(found, hosts, work_path(spark, "recurring"), least_pages, least_share)
    gone = gone.union(_boxes(stored.select("_host", "_page", "_p.body", "_p.size", F.inline("_p.boxes")), hosts, least_pages))
    path = work_path(spark, "templates")
    gone.groupBy("_page").agg(F.collect_list(F.struct("first", "last")).alias("_gone")).write.parquet(path)

    blocks = F.transform("_p.blocks", lambda b, i: F.struct(b["text"].alias("text"), b["main"].alias("main"), b["aside"].alias("aside"), i.alias("i")))
    left = F.filter(
        blocks,
        lambda b: ~b["aside"] & ~F.coalesce(F.exists("_gone", lambda g: (g["first"] <= b["i"]) & (b["i"] < g["last"])), F.lit(False)),
    )
    some_main = F.exists("_p.blocks", lambda b: b["main"] & ~b["aside"])
    text = F.array_join(F.transform(F.filter("_left", lambda b: b["main"] | ~some_main), lambda b: b["text"]), " ")
    return (
        join_lookup(stored, spark.read.parquet(path), "_page", "left", max_broadcast_rows=100_000)
        .withColumn("_left", left)
        .withColumn("text", text)
        .select(*kept, "text", F.char_length("text").cast("long").alias("n_chars"))
    )
