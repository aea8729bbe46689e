"""Web pages as WARC archives, with an index of all captures in order of address and time.

Pages are written as WARC records by Spark's text writer, so that a lost task leaves no half archive, and read
back by its text reader, which splits large archives between tasks.  A page whose content was captured before
is written as a short revisit record.  For the index every task sorts the captures it reads; these sorted runs are
then merged, each task taking the captures of one range of addresses from all runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.operators.joins import join_lookup
from seqkiln.session import work_path

_LINE = "\r\n"
_VERSION = "WARC/1.0"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RANGE_CAPTURES = 100_000  # captures that one task merges


def _lines(*lines: str | Column) -> Column:
    """Header lines, each ended; null ones are left out."""
    ended = [F.concat(F.lit(x) if isinstance(x, str) else x, F.lit(_LINE)) for x in lines]
    return F.concat(*(F.coalesce(x, F.lit("")) for x in ended))


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
    captured: Column | None = None, least_bytes: int = 1000,
) -> None:
    """Write one WARC record per page to the new ``folder``, with its text in UTF-8 as payload.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest key is stored in full, and the
    others refer to it.  A null payload counts as empty, a null address is left out, and line breaks in an address
    are percent-encoded.  ``captured`` is the time of capture, by default now.  If a key is repeated, all of its rows are written.
    """
    spark = pages.sparkSession
    text = F.coalesce(F.col(payload), F.lit(""))
    page = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"), text.alias("payload"),
                        F.coalesce(captured if captured is not None else F.lit(None), F.current_timestamp()).alias("captured"))
    page = page.withColumns({"sha1": F.sha1(F.col("payload").cast("binary")), "hash": F.xxhash64("payload"), "bytes": F.octet_length("payload")})
    path = work_path(spark, "repeated-payloads")
    repeated = page.where(F.col("bytes") >= least_bytes).groupBy("sha1", "hash")
    repeated.agg(F.max("order").alias("full"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").write.parquet(path)
    page = join_lookup(page, spark.read.parquet(path), ["sha1", "hash"], "left", max_broadcast_rows=100_000)

    archive = f"<urn:uuid:{uuid.uuid4()}>"
    again = F.coalesce(F.col("full") != F.col("order"), F.col("full").isNotNull())
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _line("Content-Length", F.col("bytes").cast("string")), "")
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = _lines(
        _VERSION,
        f"WARC-Warcinfo-ID: {archive}",
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:capture:"), F.coalesce("key", F.lit("")), F.lit(">")),
        _line("WARC-Target-URI", address),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(again, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:capture:"), F.col("full").cast("string"), F.lit(">"))),
        "Content-Type: application/http; msgtype=response",
        _line("Content-Length", F.octet_length(block).cast("string")),
        "",
    )
    page.select(F.concat(head, block).alias("value")).write.option("lineSep", 2 * _LINE).text(folder)


def url_key(url: Column) -> Column:
    """An address in the order of its host's labels from the right: ``org,example)/a?b``, without scheme, ``www.`` and port."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?", "")
    host = F.regexp_extract(rest, r"^[^/?#:]*", 0)
    path = F.regexp_replace(F.regexp_replace(rest, r"^[^/?#:]*(?::[0-9]*)?", ""), "#.*$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records that ``write_archives`` wrote, with key (as text), url, captured_at, record_type, refers_to and payload.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the full payload, also for revisits, whose payload is null.
    The job fails on a record that is not as long as its header says.
    """
    names = "key string, url string, url_key string, captured_at timestamp, record_type string, refers_to string, payload string, payload_bytes bigint, payload_digest string"
    start = spark.read.option("lineSep", _LINE).text(folder).head(2)
    if not start:
        return spark.createDataFrame([], names)
    # The archive's own random id in the second line of every record keeps payloads that quote a record in one piece.
    record = spark.read.option("lineSep", _LINE.join(r["value"] for r in start) + _LINE).text(folder).where("value != ''")
    after = lambda text, head: F.substring(text, F.char_length(head) + 5, F.char_length(text))
    record = record.withColumn("head", F.substring_index("value", 2 * _LINE, 1)).withColumn("block", after(F.col("value"), F.col("head")))
    field = lambda name, head="head": F.nullif(F.regexp_extract(head, rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda name: F.nullif(F.regexp_extract(field(name), "^<urn:capture:(.*)>$", 1), F.lit(""))
    # Each block is followed by two line ends.
    torn = F.octet_length("block") - 4 != field("Content-Length").cast("long")
    block = F.when(torn, F.raise_error(F.concat(F.lit("torn archive record "), field("WARC-Record-ID"))))
    record = record.withColumn("block", block.otherwise(F.expr("left(block, char_length(block) - 4)")))
    record = record.withColumn("http", F.substring_index("block", 2 * _LINE, 1))
    full = field("WARC-Type") == "response"
    payload = F.when(full, after(F.col("block"), F.col("http")))
    return record.select(
        number("WARC-Record-ID").alias("key"),
        field("WARC-Target-URI").alias("url"),
        url_key(field("WARC-Target-URI")).alias("url_key"),
        F.to_timestamp(field("WARC-Date")).alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
        payload.alias("payload"),
        F.when(full, F.octet_length(payload)).otherwise(field("Content-Length", "http").cast("long")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1(payload.cast("binary"))).otherwise(F.substring_index(field("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
    )


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each next item costs one comparison per level."""
    k = len(runs)
    end = (1,)  # after every item, which starts with 0
    take = lambda run: next(((0, *item) for item in runs[run]), end)
    heads = [take(i) for i in range(k)]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if heads[b] < heads[a] else (a, b)
    best = winners[1] if k else 0
    while k and heads[best] is not end:
        yield heads[best][1:]
        heads[best] = take(best)
        node = (best + k) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                losers[node], best = best, losers[node]
            node //= 2


def merge_captures(captures: DataFrame, order: list[str]) -> DataFrame:
    """All captures in the order of the given columns, over the whole result; nulls come first.

    Every task sorts the captures it holds and stores them as a run.  All runs are cut at the same places, and a task
    merges the pieces of one range.  The last column of ``order`` should tell captures of one address and time apart, so that
    an address with very many captures can be cut too.
    """
    spark = captures.sparkSession
    path = work_path(spark, "capture-runs")
    local = captures.sortWithinPartitions(*order)
    local.select("*", F.spark_partition_id().alias("_run"), F.monotonically_increasing_id().alias("_place")).write.parquet(path)
    runs = spark.read.parquet(path)
    names = captures.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        keys = list(zip(*([(x is not None, x) for x in table[c].to_pylist()] for c in order), range(len(table))))
        ends, run = [0], table["_run"].to_numpy()
        ends += [i for i in range(1, len(run)) if run[i] != run[i - 1]] + [len(run)]
        places = [item[-1] for item in merged([iter(keys[a:b]) for a, b in zip(ends, ends[1:])])]
        yield from table.select(names).take(places).combine_chunks().to_batches(max_chunksize=10_000)

    ranges = runs.count() // _RANGE_CAPTURES + 1
    pieces = runs.repartitionByRange(ranges, *order).sortWithinPartitions("_run", "_place")
    return pieces.mapInArrow(merge, captures.schema)
