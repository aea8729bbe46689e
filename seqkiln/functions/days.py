"""Lenient parsing of day text and rounding of days to whole steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

# Characters trimmed from both ends of a day text before it is parsed.
TRIM_CHARS = " \t\n\r\x0b\x0c"

# Characters a decimal day text may contain once trimmed.  Text with any other
# character ('NaN', 'Infinity', an ISO date, a '1.5d' suffix, hex) never parses.
DECIMAL_CHARS = "0123456789+-.eE"


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_day(text: Column, strict: bool = False) -> Column:
    """Read a day written as decimal text; null for null, empty, non-numeric or infinite text.

    A cheap character check plus one cast, so the expression stays inside generated
    code without a regular expression per row.  With ``strict=True`` a bad non-null
    value fails the job instead of becoming null.
    """
    trimmed = F.btrim(text, F.lit(TRIM_CHARS))
    number = trimmed.try_cast("double")
    plain = F.translate(trimmed, DECIMAL_CHARS, "") == F.lit("")
    # abs(NaN) < inf is false in Spark, so this also rejects NaN and both infinities.
    value = F.when(plain & (F.abs(number) < F.lit(float("inf"))), number)
    if strict:
        value = F.when(
            text.isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit("not a finite day number: "), text)),
        ).otherwise(value).cast("double")
    return value


def day_number(df: DataFrame, column: str, strict: bool = False) -> Column:
    """The day in ``column`` as a number: whole days since 1970-01-01 for dates and timestamps,
    the parsed text otherwise (see :func:`parse_day`)."""
    if isinstance(df.schema[column].dataType, (DateType, TimestampType, TimestampNTZType)):
        return F.unix_date(F.to_date(column)).cast("double")
    return parse_day(F.col(column), strict=strict)


def round_step(day: Column) -> Column:
    """Round a numeric day to a whole step, exact halves to the even neighbour."""
    return F.bround(day, 0).cast("long")
