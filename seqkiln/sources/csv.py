"""CSV sources and sinks.

* :func:`write_records` appends pre-formatted records (see ``functions.csvfmt``) as UTF-8
  part files, each starting with exactly one header line.
* :func:`read_text_csv` reads a CSV export with every field as text; quoted line breaks
  stay inside their field.
* :func:`count_records` counts records and physical lines of a CSV file set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqkiln.operators.joins import join_lookup
from seqkiln.session import reliable_checkpoint

_WHOLE, _END, _START = 0, 1, 2  # a record, or the piece of one that ends or starts in a split


def _with_header(header: str):
    def prepend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The header leads each task's output, and each task writes its own part file.
        yield pa.RecordBatch.from_arrays([pa.array([header], pa.string())], names=["value"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string())], names=["value"])

    return prepend


def write_records(
    lines: DataFrame,
    path: str,
    header: str | None,
    mode: str = "append",
    line_sep: str = "\r\n",
    line_col: str = "line",
) -> None:
    """Write one record per row of ``lines[line_col]`` to UTF-8 text part files under ``path``.

    With a ``header`` every part file begins with it, so each file is a valid CSV file on
    its own; an empty input writes header-only files.  The commit protocol publishes a
    write's files only when the whole write succeeds, so a stopped write leaves nothing.
    """
    body = lines.select(F.col(line_col).alias("value"))
    if header is not None:
        spark = lines.sparkSession
        if body.rdd.getNumPartitions() == 0:
            body = spark.createDataFrame([], "value string").repartition(1)
        body = body.mapInArrow(_with_header(header), "value string")
    body.write.mode(mode).option("lineSep", line_sep).option("encoding", "UTF-8").text(path)


def _split_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, first, record``: the records of CSV files as bytes, with quoted line breaks in them.

    Large files are read by many tasks.  A line break ends a record if an even number of quotes comes before it in
    the file; so the quotes of every split are counted first, one row per split, and tell the next one whether it
    starts inside quotes.  Records that reach over the end of a split are put together from their pieces.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line")
    )
    text = F.decode("line", "ISO-8859-1")
    quotes = F.char_length(text) - F.char_length(F.replace(text, F.lit('"'), F.lit("")))
    splits = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = reliable_checkpoint(splits.select("file", "block", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("quoted")))

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "block", "piece", "first", "record"]
        key, held, start, whole = None, [], False, True

        def rows(records: pa.Array, piece: int, first: bool) -> pa.RecordBatch:
            n = len(records)
            firsts = [first and i == 0 for i in range(n)]
            columns = [([key[0]] * n, pa.string()), ([key[1]] * n, pa.int64()), ([piece] * n, pa.int32()), (firsts, pa.bool_())]
            return pa.RecordBatch.from_arrays([*(pa.array(values, kind) for values, kind in columns), records], names)

        def rest() -> Iterator[pa.RecordBatch]:
            # What is held at the end of a split: its last record, whole or cut; or the split's only piece of one.
            if held:
                piece = _WHOLE if open_quotes % 2 == 0 and whole else _START if whole else _END
                yield rows(pa.array([b"\n".join(held)], pa.binary()), piece, start)

        for batch in batches:
            files, blocks = batch["file"].to_pylist(), batch["block"].to_numpy()
            edges = [i for i in range(1, len(batch)) if blocks[i] != blocks[i - 1] or files[i] != files[i - 1]]
            for a, b in zip([0, *edges], [*edges, len(batch)]):
                if a == b:
                    continue
                if key != (files[a], int(blocks[a])):
                    if key is not None:
                        yield from rest()
                    key, held = (files[a], int(blocks[a])), []
                    open_quotes = int(batch["quoted"][a].as_py())
                    start, whole = key[1] == 0, not open_quotes
                own = batch["line"].slice(a, b - a)
                counts = pc.count_substring(own, '"').to_numpy()
                after = open_quotes + np.cumsum(counts)
                ends = np.flatnonzero(after % 2 == 0) + 1  # a record ends after these lines
                open_quotes = int(after[-1])
                if not len(ends):
                    held += own.to_pylist()
                    continue
                head = b"\n".join([*held, *own.slice(0, int(ends[0])).to_pylist()])
                yield rows(pa.array([head], pa.binary()), _WHOLE if whole else _END, start)
                start, whole = False, True
                offsets = pa.array(ends, pa.int32())
                yield rows(pc.binary_join(pa.ListArray.from_arrays(offsets, own), b"\n"), _WHOLE, False)
                held = own.slice(int(ends[-1])).to_pylist()
        if key is not None:
            yield from rest()

    joined = join_lookup(lines, splits, ["file", "block"]).select("file", "block", "quoted", "line")
    pieces = joined.mapInArrow(join_lines, "file string, block long, piece int, first boolean, record binary")
    # At most two pieces of a split are left over, so this concerns few rows.
    cut = pieces.where(F.col("piece") != _WHOLE)
    number = F.sum((F.col("piece") == _START).cast("int")).over(Window.partitionBy("file").orderBy("block", "piece"))
    cut = cut.withColumn("number", number).groupBy("file", "number").agg(
        F.bool_or("first").alias("first"), F.sort_array(F.collect_list(F.struct("block", "piece", "record"))).alias("pieces")
    )
    mended = F.aggregate(
        F.slice("pieces", 2, F.size("pieces")), F.element_at("pieces", 1)["record"], lambda a, p: F.concat(a, F.lit(b"\n"), p["record"])
    )
    return pieces.where(F.col("piece") == _WHOLE).select("file", "first", "record").union(cut.select("file", "first", mended))


def read_text_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", header: bool = True) -> DataFrame:
    """Read CSV with no type inference: every field is a string equal to its written text.

    Quoted line breaks stay inside their fields, and large files are read by many tasks.  With ``header`` the first record
    of every file names the columns.  Empty fields read as null.  The encoding has to keep ASCII bytes as they are,
    as UTF-8 and all ISO-8859 ones do.
    """
    options = {
        "header": str(header).lower(), "encoding": encoding, "multiLine": "true", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "",
    }
    names = spark.read.options(**options).csv(path).columns  # looks at the first record alone
    records = _split_records(spark, path)
    if header:
        records = records.where("not first")
    record = F.regexp_replace(F.decode("record", encoding), "\r$", "")
    fields = F.from_csv(record, ", ".join(f"`_{i}` string" for i in range(len(names))), {k: v for k, v in options.items() if k != "header"})
    parsed = records.where(record != "").select(fields.alias("f"))
    return parsed.select(*(F.col(f"f._{i}").alias(name) for i, name in enumerate(names)))


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """``n_records`` (header included, quoted line breaks do not end a record) and ``n_lines``
    (physical line breaks inside and outside quotes)."""
    records = _split_records(spark, path).where("record not in (X'', X'0D')").agg(F.count(F.lit(1)).alias("n_records"))
    lines = spark.read.text(path).agg(F.count(F.lit(1)).alias("n_lines"))
    return records.crossJoin(lines)
