"""Fetching database rows for a long key list, a batch of keys per query.

Keys are numbered densely, cut into batches of ``chunksize`` and each batch becomes one
parameterised query run by an executor task: the keys travel as bound values, never as
query text, and no key list passes through the Spark driver.  Keys are de-duplicated
first, so a key repeated in the request list or across batches fetches its rows once.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Callable
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from seqkiln.functions.ranking import with_dense_position


def keyed_batches(keys: DataFrame, key: str, chunksize: int) -> DataFrame:
    """Distinct non-null keys with a ``batch`` number (0-based), ``chunksize`` keys per batch."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    placed = with_dense_position(distinct, [key], name="_pos")
    return placed.select(key, F.floor(F.col("_pos") / F.lit(chunksize)).cast("long").alias("batch"))


def _converted(value: object, kind: T.DataType, zone: str) -> object:
    """A DB-API value as Arrow takes it for ``kind``; drivers may give dates as text and flags as numbers."""
    if isinstance(kind, T.DateType):
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value)
        if isinstance(value, dt.datetime):
            if value.time() != dt.time():
                raise ValueError(f"{value} is not a date")
            value = value.date()
    elif isinstance(kind, T.TimestampType | T.TimestampNTZType):
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value)
        if isinstance(kind, T.TimestampType) and value.tzinfo is None:
            value = value.replace(tzinfo=ZoneInfo(zone))
    elif isinstance(kind, T.BooleanType) and value in (0, 1):
        value = bool(value)
    elif isinstance(kind, T.IntegralType) and isinstance(value, float | decimal.Decimal):
        if value != int(value):
            raise ValueError(f"{value} is not a whole number")
        value = int(value)
    elif isinstance(kind, T.DoubleType | T.FloatType) and isinstance(value, int | decimal.Decimal):
        value = float(value)
    return value


def typed_table(rows: list[tuple], schema: T.StructType, zone: str = "UTC") -> pa.Table:
    """Database rows as an Arrow table with every value unchanged.

    A value that does not fit its column's type raises an error; only a database null becomes null.
    """
    columns = []
    for i, field in enumerate(schema.fields):
        values = [None if row[i] is None else _converted(row[i], field.dataType, zone) for row in rows]
        columns.append(pa.array(values, to_arrow_type(field.dataType)))
    return pa.Table.from_arrays(columns, names=schema.fieldNames())


def select_in_statement(table: str, key: str, n_keys: int, paramstyle: str = "qmark") -> str:
    """``SELECT * FROM table WHERE key IN (...)`` with ``n_keys`` placeholders."""
    mark = {"qmark": "?", "format": "%s", "pyformat": "%s"}[paramstyle]
    return f"SELECT * FROM {table} WHERE {key} IN ({', '.join([mark] * n_keys)})"


def fetch_by_keys(
    keys: DataFrame,
    key: str,
    connect: Callable[[], object],
    table: str,
    schema: T.StructType,
    chunksize: int = 1000,
    paramstyle: str = "qmark",
) -> DataFrame:
    """Rows of database ``table`` whose ``key`` is one of ``keys[key]``.

    ``connect`` opens a DB-API connection on the executor (it must be picklable);
    ``schema`` is the result's schema, in the table's column order.
    """
    zone = keys.sparkSession.conf.get("spark.sql.session.timeZone")

    def fetch(batch: pa.Table) -> pa.Table:
        values = batch[key].to_pylist()
        conn = connect()
        try:
            cur = conn.cursor()
            cur.execute(select_in_statement(table, key, len(values), paramstyle), values)
            return typed_table(cur.fetchall(), schema, zone)
        finally:
            conn.close()

    batches = keyed_batches(keys, key, chunksize)
    return batches.groupBy("batch").applyInArrow(fetch, schema)
