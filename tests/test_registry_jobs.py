"""Registry extraction, sampling and CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import math
import os

import pytest
from pyspark.sql import types as T
from seqkiln.operators import extraction as ex
from seqkiln.plans import registry_jobs as rj
from seqkiln.sources.jdbc import fetch_by_keys, select_in_statement, typed_table
from tests.conftest import assert_matches_sql, duck_rows, tables_dir

CASES = [
    (rj.key_list_filter, rj.KEY_LIST_FILTER_SQL),
    (rj.union_chunks, rj.UNION_CHUNKS_SQL),
    (rj.row_range, rj.ROW_RANGE_SQL),
    (rj.csv_export, rj.CSV_EXPORT_SQL),
    (rj.extract_keys_to_csv, rj.EXTRACT_KEYS_TO_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, scale):
    folder = tables_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def _within(k, n, p):
    return abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def _csv_files(folder):
    return [f for f in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)]


def test_csv_files_have_one_header_and_read_back(spark, scratch):
    folder = tables_dir("odd")
    out = os.path.join(scratch, "csv")
    lines = rj.csv_export(spark, folder, out=out)
    rj.csv_export(spark, folder, out=out)  # a second append adds files, each with its own header
    files = _csv_files(out)
    assert files
    header = None
    records = []
    for f in files:
        with open(f, encoding="utf-8", newline="") as fh:
            text = fh.read()
        rows = list(csv.reader(io.StringIO(text)))
        header = header or rows[0]
        assert rows[0] == header
        assert sum(1 for r in rows if r == header) == 1
        records.extend(rows[1:])
        assert text.endswith("\r\n")
    assert header == rj._registry(spark, folder).columns
    assert len(records) == 2 * lines.count()
    # Records read back to the registry's values (null as the empty string).
    cols, want = duck_rows("SELECT * FROM patient_registry", folder)
    by_key = {str(r[0]): r for r in want}
    for rec in records[:200]:
        row = by_key[rec[0]]
        for got, value in zip(rec, row):
            if value is None:
                assert got == ""
            elif isinstance(value, float):
                assert float(got) == value
            else:
                assert got == (value.isoformat() if hasattr(value, "isoformat") else str(value))


def test_empty_export_writes_header_only(spark, scratch):
    folder = tables_dir("sf0.01")
    registry = rj._registry(spark, folder).limit(0)
    out = os.path.join(scratch, "empty")
    rj.export_csv(rj.registry_lines(registry), registry.columns, out)
    files = _csv_files(out)
    assert files
    for f in files:
        with open(f, encoding="utf-8") as fh:
            assert len(list(csv.reader(fh))) == 1


def test_shortest_double_text(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 1e-07), (3, 0.4342), (4, None), (5, 0.1 + 0.2)], "k int, x double")
    from seqkiln.functions.csvfmt import record_line

    got = {r.k: r.line for r in df.select("k", record_line(df).alias("line")).collect()}
    assert got == {1: "1,2.0", 2: "2,1e-07", 3: "3,0.4342", 4: '4,""', 5: "5,0.30000000000000004"}


class _RecordingCursor:
    """Stands in for a database cursor; the rows are made up for the test."""

    log: list = []

    def __init__(self, rows):
        self.rows = rows
        self.description = [("k",), ("v",)]

    def execute(self, sql, params):
        assert sql == select_in_statement("t", "k", len(params))
        self.result = [r for r in self.rows if r[0] in set(params)]
        self.params = list(params)

    def fetchall(self):
        return self.result


class _FakeConnection:
    def __init__(self):
        self._cur = _RecordingCursor([(f"k{i}", i) for i in range(50)] + [("o'b", 99)])

    def cursor(self):
        return self._cur

    def close(self):
        pass


def test_fetch_by_keys_binds_values_in_batches(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(0, 60, 2)] + [("o'b",), ("k0",), (None,)], "k string")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    got = fetch_by_keys(keys, "k", _FakeConnection, "t", schema, chunksize=7).collect()
    assert sorted(r.k for r in got) == sorted([f"k{i}" for i in range(0, 50, 2)] + ["o'b"])


def test_database_values_stay_as_they_are():
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("day", T.DateType())])
    rows = [(2**60 + 1, "9999-12-31"), (None, None)]
    assert typed_table(rows, schema).to_pylist() == [{"n": 2**60 + 1, "day": dt.date(9999, 12, 31)}, {"n": None, "day": None}]
    for row in [(1.5, None), ("many", None), (1, "soon")]:
        with pytest.raises((ValueError, TypeError)):
            typed_table([row], schema)


def test_another_request_list_adds_files_and_a_rerun_none(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    registry = rj._registry(spark, tables_dir("odd")).where("mrn is not null")
    registry.write.parquet(os.path.join(tables, "patient_registry.parquet"))
    keys = [r.mrn for r in registry.select("mrn").distinct().orderBy("mrn").limit(4).collect()]
    runs = []
    for wanted in (keys[:2], keys[2:], keys[2:]):
        requests = spark.createDataFrame([(k,) for k in wanted], "mrn string")
        requests.write.mode("overwrite").parquet(os.path.join(tables, "extract_requests.parquet"))
        rj.extract_keys_to_csv(spark, tables, out=out)
        runs.append(set(os.listdir(out)))
    assert [len(r) for r in runs] == [1, 2, 2]


def test_row_ranges_near_the_start_and_further_on_agree(spark):
    table = spark.range(0, 36_000, 3).withColumnRenamed("id", "key")
    for skip in (0, 9_990, 9_995, 11_995, 20_000):
        got = ex.row_range(table, ["key"], skip, 10).collect()
        assert sorted((r.position, r.key) for r in got) == [(i, 3 * i) for i in range(skip, min(skip + 10, 12_000))]
