"""Pickle shard files for existing single-machine trainers, written and read by Spark tasks.

Each (split, shard) becomes a sequence file holding a protocol-2 pickle of a list over
its entities (ascending key) of lists of baskets of plain ints, and a gap file with the
gap lists in the same order.  Files go to shared storage through ``pyarrow.fs`` and are
written under a temporary name and then moved, so a retried task never leaves a partial
file.  Reading refuses any pickle that refers to a global object, because loading such a
file could run code.
"""

from __future__ import annotations

import io
import pickle
import uuid

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "split string, shard int, n_sequences bigint, seq_path string, gap_path string"
IMPORT_SCHEMA = "split string, shard int, position int, tokens array<array<int>>, gaps array<bigint>"
_ITEMS = {"tokens": "sequences", "gaps": "gap lists", "outcome": "labels"}
FILE_PATTERN = r"([^/]+)-([0-9]+)\.pkl$"


def shard_file_name(split: str, shard: int) -> str:
    return f"{split}-{int(shard):05d}.pkl"


class RefusingUnpickler(pickle.Unpickler):
    """Loads only plain data: any reference to a class or function is refused."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refused: pickle refers to global {module}.{name}")


def safe_loads(data: bytes):
    return RefusingUnpickler(io.BytesIO(data)).load()


def _put(fs: pafs.FileSystem, path: str, payload: bytes) -> None:
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp) as out:
        out.write(payload)
    fs.move(tmp, path)


def export_pickles(seqs: DataFrame, folder: str, entity: str = "patient_key", label: str | None = None) -> DataFrame:
    """Write each (split, shard) of ``seqs`` as a sequence and a gap pickle; return the manifest.

    With ``label``, that column goes to a third file of each shard, under ``labels``.
    """
    base = folder.rstrip("/")

    def write_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        fs, root = pafs.FileSystem.from_uri(base) if "://" in base else (pafs.LocalFileSystem(), base)
        pdf = pdf.sort_values(entity)
        split, shard = str(pdf["split"].iloc[0]), int(pdf["shard"].iloc[0])
        seq_list = [[[int(i) for i in basket] for basket in steps] for steps in pdf["tokens"]]
        gap_list = [[int(g) for g in gaps] for gaps in pdf["gaps"]]
        name = shard_file_name(split, shard)
        fs.create_dir(f"{root}/sequences", recursive=True)
        fs.create_dir(f"{root}/gaps", recursive=True)
        _put(fs, f"{root}/sequences/{name}", pickle.dumps(seq_list, protocol=2))
        _put(fs, f"{root}/gaps/{name}", pickle.dumps(gap_list, protocol=2))
        if label:
            fs.create_dir(f"{root}/labels", recursive=True)
            _put(fs, f"{root}/labels/{name}", pickle.dumps([int(x) for x in pdf[label]], protocol=2))
        return pd.DataFrame(
            {
                "split": [split],
                "shard": [shard],
                "n_sequences": [len(seq_list)],
                "seq_path": [f"{base}/sequences/{name}"],
                "gap_path": [f"{base}/gaps/{name}"],
            }
        )

    return seqs.select(entity, "split", "shard", "tokens", "gaps", *[label] * bool(label)).groupBy("split", "shard").applyInPandas(
        write_shard, MANIFEST_SCHEMA
    )


def _read_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pkl").load(f"{folder.rstrip('/')}/{kind}")
    return files.select(
        F.regexp_extract("path", FILE_PATTERN, 1).alias("split"),
        F.regexp_extract("path", FILE_PATTERN, 2).cast("int").alias("shard"),
        F.col("content").alias(kind),
    )


def _unpacked(spark: SparkSession, folder: str, kinds: dict[str, str], schema: str) -> DataFrame:
    """Items at the same place of each shard's files, one column per kind of file."""
    files = None
    for kind in kinds:
        own = _read_files(spark, folder, kind)
        files = own if files is None else files.join(own, ["split", "shard"], "full")

    def unpack(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                name = f"shard {row['split']}/{row['shard']}"
                missing = [kind for kind in kinds if row[kind] is None]
                if missing:
                    raise ValueError(f"{name} has no file of {' or '.join(missing)}")
                lists = {column: safe_loads(bytes(row[kind])) for kind, column in kinds.items()}
                sizes = {column: len(items) for column, items in lists.items()}
                if len(set(sizes.values())) > 1:
                    counted = ", ".join(f"{n} {_ITEMS[column]}" for column, n in sizes.items())
                    raise ValueError(f"{name} has files of different lengths: {counted}")
                n = next(iter(sizes.values()))
                yield pd.DataFrame({"split": row["split"], "shard": int(row["shard"]), "position": range(n), **lists})

    return files.mapInPandas(unpack, schema)


def import_pickles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sequence of each sequence file, with the gaps at the same position of the
    matching gap file.  Fails on a pickle that names a global, a missing file or unequal file lengths."""
    return _unpacked(spark, folder, {"sequences": "tokens", "gaps": "gaps"}, IMPORT_SCHEMA)


def import_labelled_pickles(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of :func:`import_pickles` with the outcome at the same position of the matching label file."""
    kinds = {"sequences": "tokens", "gaps": "gaps", "labels": "outcome"}
    return _unpacked(spark, folder, kinds, IMPORT_SCHEMA + ", outcome int")
