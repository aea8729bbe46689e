"""Packing of token pieces into fixed-size sequences by minimum bin slack.

Only the number of pieces of each length matters for the packing, so the search runs on a
histogram of at most ``capacity`` lengths, whatever the size of the corpus.  Each found
combination is used for as many sequences as its lengths last, and the pieces then find their
places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.llm.tokenizing import load_encoder
from seqkiln.session import work_path

_PIECE = "struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint{}>"


def token_pieces(
    df: DataFrame, tokenizer: str, capacity: int, text: str = "text", end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """One row per piece of each document: its token ids and ``end_id``, cut every ``capacity`` ids.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the checksum of the
    piece's ids as little-endian 32-bit numbers, and ``with_ids`` adds them as ``token_ids``.
    A null text is an empty one: a single end id.  Other columns stay; same names are replaced.
    """
    names = ["piece", "start", "length", "ids_crc32", *["token_ids"] * with_ids]

    @F.arrow_udf(f"array<{_PIECE.format(',token_ids:array<int>' * with_ids)}>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(tokenizer)
        for texts in batches:
            ends, rows, ids_out = [0], [], []
            for t in texts:
                ids = np.append(encode(t.as_py() or ""), end_id).astype("<u4")
                for k, a in enumerate(range(0, len(ids), capacity)):
                    part = ids[a : a + capacity]
                    rows.append((k, a, len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids_out.append(part.astype(np.int32))
                ends.append(len(rows))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            fields = [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])]
            if with_ids:
                fields.append(pa.array(ids_out, pa.list_(pa.int32())))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, names))

    kept = [f"`{c}`" for c in df.columns if c.lower() not in names and c != text]
    return df.select(*kept, F.explode(cut(F.col(text))).alias("_p")).select(*kept, *(f"_p.{n}" for n in names))


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths whose sum comes nearest to ``room`` without passing it, by subset sums in a bitset.

    Longer lengths are preferred.  Bit s of ``sums`` says that some of the lengths seen so far add up to s.
    """
    sums, seen, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left:
            lot = min(lot, left)
            seen.append((length, lot, sums))
            sums = (sums | sums << (length * lot)) & mask
            left, lot = left - lot, lot * 2
        if sums >> room:
            break
    at, chosen = sums.bit_length() - 1, []
    for length, lot, before in reversed(seen):
        if not before >> at & 1:
            chosen += [length] * lot
            at -= length * lot
    return chosen


def minimum_bin_slack(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Fill sequences with the longest piece left and the fullest combination beside it.

    ``counts`` has the number of pieces by length.  Returns (length, first rank, pieces a sequence,
    first sequence, offset): from that rank on, pieces of the length go to these sequences, so many
    in each, side by side from the offset.
    """
    left, used, sequence, places = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = [longest, *fullest({k: v for k, v in left.items() if v}, capacity - longest)]
        left[longest] += 1
        need = {x: chosen.count(x) for x in chosen}
        times = min(left[x] // n for x, n in need.items())
        offset = 0
        for length, n in need.items():
            places.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; no sequence holds more than ``capacity``.

    Lengths must lie in 1 to ``capacity``; a null or other length fails the job.  Pieces are
    written once to the shared work folder, which fixes the ranks even if an executor is lost.
    """
    spark = pieces.sparkSession
    checked = F.when(F.col(length).between(1, capacity), F.col(length)).otherwise(
        F.raise_error(F.concat(F.lit("no place for a piece of length "), F.coalesce(F.col(length).cast("string"), F.lit("null"))))
    )
    path = work_path(spark, "pieces")
    pieces.withColumn(length, checked.cast("long")).withColumns(
        {"_chunk": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    ).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_chunk", length).agg(F.count(F.lit(1)).alias("_n"))
    counts = {r[0]: r[1] for r in sizes.groupBy(length).agg(F.sum("_n")).collect()}  # at most `capacity` rows
    plan = np.array(sorted(minimum_bin_slack(counts, capacity)), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 48 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        _, first, n, sequence, offset = plan[np.searchsorted(keys, size << 48 | rank, "right") - 1].T
        time, beside = np.divmod(rank - first, np.maximum(n, 1))
        return pa.StructArray.from_arrays(
            [pa.array(sequence + time), pa.array(offset + beside * size)], ["sequence_id", "offset"]
        )

    before = Window.partitionBy(length).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_chunk", length, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_chunk", length).orderBy("_row")) - 1
    ranked = stored.withColumn("_inside", inside).join(starts, ["_chunk", length])
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.withColumn("_place", place(F.col(length), F.col("_start") + F.col("_inside"))).select(
        *(F.col(f"`{c}`") for c in kept), "_place.sequence_id", "_place.offset"
    )
