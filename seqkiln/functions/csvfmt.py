"""CSV records that quote every non-numeric field, as Python's ``csv.QUOTE_NONNUMERIC`` does.

Integers are written plain, doubles as the shortest decimal that reads back to the same
value (``2.0``, ``0.4342``, ``1e-07``), every other value (text, dates, timestamps,
booleans) inside quotes with inner quotes doubled, and a missing value as ``""``.
Spark's own CSV writer can only quote everything or quote as needed, so the record is
built as one string column and written with the text writer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE = '"'


@F.pandas_udf(T.StringType())
def shortest_double_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal text of each double (Python's ``repr``); null stays null."""
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)), na_action=None)


def quoted(value: Column, quote: str = QUOTE) -> Column:
    """``value`` inside quotes with inner quotes doubled; a null becomes an empty quoted field."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    return F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))


def field_text(df: DataFrame, name: str, quote: str = QUOTE) -> Column:
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.coalesce(col.cast("string"), F.lit(quote * 2))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.coalesce(shortest_double_text(col.cast("double")), F.lit(quote * 2))
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(col.cast("string"), F.lit(quote * 2))
    if isinstance(dtype, T.DateType):
        return quoted(F.date_format(col, "yyyy-MM-dd"), quote)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return quoted(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), quote)
    return quoted(col, quote)


def record_line(df: DataFrame, columns: list[str] | None = None, delimiter: str = ",", quote: str = QUOTE) -> Column:
    """The CSV record (without terminator) of each row over ``columns``."""
    cols = columns or df.columns
    return F.concat_ws(delimiter, *[field_text(df, c, quote) for c in cols])


def header_line(columns: list[str], delimiter: str = ",", quote: str = QUOTE) -> str:
    return delimiter.join(quote + c.replace(quote, quote * 2) + quote for c in columns)
