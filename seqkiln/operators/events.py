"""Cleaning of a coded event feed: column roles, lenient day parsing, validation, de-duplication.

An event feed has four roles: the entity that owns a history (a patient), the time of
the event as day text, the token (a diagnosis or procedure code) and an extra column
(the coding system) that only takes part in de-duplication.  Roles are parameters so the
same operators serve any feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqkiln.functions.days import day_number, round_step


@dataclass(frozen=True)
class EventColumns:
    entity: str = "patient_key"
    time: str = "service_day"
    token: str = "code"
    extra: str = "code_system"
    arrival: str = "loaded_at"

    @property
    def event_key(self) -> list[str]:
        """Columns that identify one event after the time is parsed."""
        return [self.entity, self.time, self.token, self.extra]


FEED = EventColumns()

# Validation outcomes, in the order they are tested.
REASON_NULL_ENTITY = "null_patient"
REASON_NULL_TOKEN = "null_code"
REASON_BAD_DAY = "bad_day"


def select_by_position(df: DataFrame, positions: list[int], names: list[str]) -> DataFrame:
    """Pick columns by position and give them new names; other columns are dropped."""
    if len(positions) != len(names):
        raise ValueError("positions and names must have the same length")
    cols = df.columns
    return df.select(*[F.col(f"`{cols[p]}`").alias(n) for p, n in zip(positions, names)])


def with_parsed_day(df: DataFrame, cols: EventColumns = FEED, out: str = "day", strict: bool = False) -> DataFrame:
    """Add ``out`` (double): the day text read leniently, and ``<out>_ok``."""
    day = day_number(df, cols.time, strict=strict)
    return df.withColumn(out, day).withColumn(f"{out}_ok", F.col(out).isNotNull())


def rejection_reason(df: DataFrame, cols: EventColumns = FEED) -> Column:
    """Why a row of ``df`` cannot enter sequence building (first reason that applies), or null."""
    token = F.col(cols.token)
    return (
        F.when(F.col(cols.entity).isNull(), F.lit(REASON_NULL_ENTITY))
        .when(token.isNull() | (token == F.lit("")), F.lit(REASON_NULL_TOKEN))
        .when(day_number(df, cols.time).isNull(), F.lit(REASON_BAD_DAY))
    )


def rejected_rows(df: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """Every row that fails validation, unchanged, with a ``reason`` column."""
    return df.withColumn("reason", rejection_reason(df, cols)).where(F.col("reason").isNotNull())


def clean_events(df: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """Rows that pass validation, with the time column replaced by its number (double).

    Duplicates are kept; see :func:`distinct_events`.
    """
    day = day_number(df, cols.time)
    token = F.col(cols.token)
    return df.where(
        F.col(cols.entity).isNotNull() & token.isNotNull() & (token != F.lit("")) & day.isNotNull()
    ).withColumn(cols.time, day)


def distinct_events(clean: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """One row per distinct (entity, numeric day, token, extra)."""
    return clean.select(*cols.event_key).distinct()


def dedup_rows(df: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """Collapse rows equal in entity, parsed day, token and extra; keep the earliest arrival.

    Nulls count as equal to nulls; unparseable day text becomes a null day.
    """
    parsed = df.withColumn(cols.time, day_number(df, cols.time))
    return parsed.groupBy(*cols.event_key).agg(F.min(cols.arrival).alias(cols.arrival))


def with_step(df: DataFrame, cols: EventColumns = FEED, out: str = "t") -> DataFrame:
    """Add the whole step ``out`` (bigint): the numeric day rounded half to even."""
    return df.withColumn(out, round_step(F.col(cols.time)))


def distinct_step_events(clean: DataFrame, cols: EventColumns = FEED, t: str = "t", partitions: int | None = None) -> DataFrame:
    """Distinct events with their whole step ``t``, hash-partitioned on (entity, step).

    Partitioning on the step as well as the entity spreads a patient with a very long
    history over many tasks.  The de-duplication and the per-step baskets share this one
    exchange; only one row per (entity, step) moves again when histories are nested.
    ``partitions`` is their number, by default the session's.
    """
    stepped = with_step(clean.select(*cols.event_key), cols, t)
    keys = (cols.entity, t)
    return (stepped.repartition(partitions, *keys) if partitions else stepped.repartition(*keys)).distinct()


def clean_distinct_events(raw: DataFrame, cols: EventColumns = FEED) -> DataFrame:
    """The usual start of every sequence job: validate, parse and de-duplicate."""
    return distinct_events(clean_events(raw, cols), cols)
