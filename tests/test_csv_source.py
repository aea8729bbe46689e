"""CSV files with line breaks in quotes, read by many tasks."""

from __future__ import annotations

import csv
import random

import pytest

from seqkiln.sources.csv import count_records, read_text_csv


@pytest.mark.parametrize("split_bytes", [200, 1000, 1 << 20])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_are_whole_wherever_a_file_is_cut(spark, tmp_path, split_bytes, end):
    rng, want = random.Random(split_bytes), []
    for name in ("a", "b"):
        # Made-up fields with line breaks, quotes, separators and accents; some records are longer than a split.
        rows = [[str(i), "".join(rng.choice(['"', "\n", "\r\n", ",", "é", " x", "word"]) for _ in range(rng.choice([0, 3, 9, 300]))), ""] for i in range(60)]
        want += [[a, b or None, None] for a, b, _ in rows]
        with open(tmp_path / f"{name}.csv", "w", encoding="latin-1", newline="") as f:
            csv.writer(f, lineterminator=end, quoting=csv.QUOTE_ALL if name == "a" else csv.QUOTE_MINIMAL).writerows([["id", "text of\nnote", "none"], *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        df = read_text_csv(spark, str(tmp_path))
        assert df.columns == ["id", "text of\nnote", "none"]
        got = [list(r) for r in df.collect()]
        assert count_records(spark, str(tmp_path)).first().n_records == 122
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    key = lambda r: (int(r[0]), r[1] or "")
    assert sorted(got, key=key) == sorted(want, key=key)
