"""Jobs that extract and sample the patient registry and export it as CSV.

The registry is read from the input folder; requests name records by ``mrn``.  Keys are
compared exactly: padded, lower-case or quoted variants match nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqkiln.functions.csvfmt import header_line, record_line
from seqkiln.operators import extraction as ex
from seqkiln.session import work_path
from seqkiln.sources.csv import write_records
from seqkiln.sources.tables import read_table

REGISTRY = "patient_registry"
REQUESTS = "extract_requests"
KEY = "mrn"


def _registry(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, REGISTRY)


def _requests(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, REQUESTS)


def key_list_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Registry rows whose record number appears in the request list."""
    return ex.key_list_filter(_registry(spark, tables), _requests(spark, tables), KEY)


KEY_LIST_FILTER_SQL = "SELECT * FROM patient_registry WHERE mrn IN (SELECT mrn FROM extract_requests WHERE mrn IS NOT NULL)"


def union_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch extraction results of all request batches, concatenated."""
    return ex.per_batch_results(_registry(spark, tables), _requests(spark, tables), KEY, "batch_tag")


UNION_CHUNKS_SQL = """
SELECT b.batch_tag, r.* FROM (SELECT DISTINCT batch_tag, mrn FROM extract_requests WHERE mrn IS NOT NULL) b
JOIN patient_registry r USING (mrn)
"""


def row_range(spark: SparkSession, tables: str, skiprows: int = 100, nrows: int = 1000) -> DataFrame:
    """The block of registry rows after ``skiprows`` rows in patient order."""
    block = ex.row_range(_registry(spark, tables), ["patient_key"], skiprows, nrows)
    return block.select("position", "patient_key", "mrn", "family_name", "birth_year", "enrolled_on")


ROW_RANGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY patient_key) - 1 AS position, patient_key, mrn, family_name, birth_year, enrolled_on
  FROM patient_registry
) WHERE position >= 100 AND position < 1100
"""


def registry_lines(registry: DataFrame) -> DataFrame:
    """``patient_key, line``: each registry row as a CSV record quoting every non-numeric field."""
    return registry.select("patient_key", record_line(registry).alias("line"))


def export_csv(lines: DataFrame, columns: list[str], path: str, mode: str = "append") -> None:
    """Append the records as UTF-8 CSV part files under ``path``, one quoted header each."""
    write_records(lines, path, header_line(columns), mode=mode)


def csv_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Append registry rows to UTF-8 CSV files; returns each row's record."""
    registry = _registry(spark, tables)
    lines = _stored(spark, registry_lines(registry))
    export_csv(lines, registry.columns, out or work_path(spark, "registry-csv"))
    return lines


# A record quoting every non-numeric field; risk_score in shortest round-trip form.
REGISTRY_LINE_SQL = """
concat_ws(',', patient_key::VARCHAR,
  '"' || replace(coalesce(mrn, ''), '"', '""') || '"',
  '"' || replace(coalesce(family_name, ''), '"', '""') || '"',
  '"' || replace(coalesce(given_name, ''), '"', '""') || '"',
  coalesce(birth_year::VARCHAR, '""'),
  '"' || replace(coalesce(sex, ''), '"', '""') || '"',
  '"' || replace(coalesce(postal_prefix, ''), '"', '""') || '"',
  '"' || coalesce(strftime(enrolled_on, '%Y-%m-%d'), '') || '"',
  coalesce(risk_score::VARCHAR, '""'),
  '"' || replace(coalesce(remarks, ''), '"', '""') || '"')"""

CSV_EXPORT_SQL = f"SELECT patient_key, {REGISTRY_LINE_SQL} AS line FROM patient_registry"


def _run_folder(base: str, rows: DataFrame, *settings: object) -> str:
    """A sub-folder named for the run's input rows and settings, so a rerun replaces its own files only."""
    number = F.xxhash64(*rows.columns)
    found = rows.agg(F.count(F.lit(1)), F.bit_xor(number), F.sum(number.cast("decimal(38,0)"))).first()
    digest = hashlib.sha256("|".join(map(str, [*found, *settings])).encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/run={digest}"


def _stored(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The lines as a stored table, so that the files and the returned rows come from one reading of the source."""
    path = work_path(spark, "registry-lines")
    lines.write.parquet(path)
    return spark.read.parquet(path)


def extract_keys_to_csv(
    spark: SparkSession, tables: str, chunksize: int = 1000, out: str | None = None, source: DataFrame | None = None
) -> DataFrame:
    """Fetch the requested registry records in key batches and append them to a CSV file set.

    ``source`` is the registry to fetch from: by default the table in ``tables``; for a
    database, pass the result of :func:`seqkiln.sources.jdbc.fetch_by_keys`.  The run's
    files go to a folder named for the requested keys and are replaced by a rerun, so a restart
    after a stop writes no record twice and another request list adds its own files.
    """
    requests = _requests(spark, tables)
    fetched = source if source is not None else ex.key_list_filter(_registry(spark, tables), requests, KEY)
    lines = _stored(spark, registry_lines(fetched))
    keys = requests.select(KEY).dropna().distinct()
    folder = _run_folder(out or work_path(spark, "registry-keys-csv"), keys)
    export_csv(lines, fetched.columns, folder, mode="overwrite")
    return lines


EXTRACT_KEYS_TO_CSV_SQL = f"""
SELECT patient_key, {REGISTRY_LINE_SQL} AS line FROM patient_registry
WHERE mrn IN (SELECT mrn FROM extract_requests WHERE mrn IS NOT NULL)
"""
