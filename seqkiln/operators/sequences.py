"""Per-entity step tables and nested sequences of token baskets with gaps.

A step is one distinct rounded time of an entity; a basket is the token ids of a step's
events, ascending with repeats kept; a gap is the time since the entity's previous step
(0 for the first).  The flat per-step form (:func:`step_table`) has no per-entity size
limit; the nested form holds one whole history per row.

Raw events are never gathered per entity: baskets are built on (entity, step) groups,
so a patient with a very long history is spread over many tasks, and only one row per
step is shuffled to nest a history.  Per-entity windows run over steps, not events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqkiln.operators.events import FEED, EventColumns


def gaps_of(times: Column) -> Column:
    """0, then each element minus the one before it."""
    return F.transform(
        times, lambda x, i: F.when(i == 0, F.lit(0).cast("long")).otherwise(x - times[i - 1])
    )


def step_baskets(encoded: DataFrame, cols: EventColumns = FEED, t: str = "t") -> DataFrame:
    """``entity, t, basket``: ids of each step's events, ascending, repeats kept."""
    return encoded.groupBy(cols.entity, t).agg(
        F.sort_array(F.collect_list(F.col("token_id").cast("int"))).alias("basket")
    )


def steps_per_entity(events_with_t: DataFrame, cols: EventColumns = FEED, t: str = "t") -> DataFrame:
    """``entity, n_steps, n_events``: distinct steps and distinct events per entity."""
    return events_with_t.groupBy(cols.entity).agg(
        F.count_distinct(t).cast("int").alias("n_steps"),
        F.count_distinct(F.struct(cols.time, cols.token, cols.extra)).alias("n_events"),
    )


def entity_steps(events_with_t: DataFrame, cols: EventColumns = FEED, t: str = "t") -> DataFrame:
    """Distinct ``entity, t`` pairs."""
    return events_with_t.select(cols.entity, t).distinct()


def step_gaps(steps: DataFrame, cols: EventColumns = FEED, t: str = "t") -> DataFrame:
    """``entity, t, gap``: time since the entity's previous step, 0 for the first."""
    w = Window.partitionBy(cols.entity).orderBy(t)
    return steps.select(
        cols.entity, t, F.coalesce(F.col(t) - F.lag(t).over(w), F.lit(0)).cast("long").alias("gap")
    )


def time_since_first(steps: DataFrame, cols: EventColumns = FEED, t: str = "t") -> DataFrame:
    """``entity, t, offset``: time since the entity's first step."""
    w = Window.partitionBy(cols.entity)
    return steps.select(cols.entity, t, (F.col(t) - F.min(t).over(w)).cast("long").alias("offset"))


def nest_sequences(baskets: DataFrame, cols: EventColumns = FEED, t: str = "t", min_steps: int = 0, partitions: int | None = None) -> DataFrame:
    """One row per entity: ``n_steps, times, tokens, gaps`` in time order.

    Entities with fewer than ``min_steps`` steps are dropped after nesting, which needs
    no extra join.  ``partitions`` is the number of tasks that nest, by default the session's.
    """
    baskets = baskets.repartition(partitions, cols.entity) if partitions else baskets
    nested = baskets.groupBy(cols.entity).agg(
        F.sort_array(F.collect_list(F.struct(F.col(t).alias("t"), F.col("basket")))).alias("_steps")
    )
    times = F.col("_steps.t")
    out = nested.select(
        cols.entity,
        F.size("_steps").cast("int").alias("n_steps"),
        times.alias("times"),
        F.col("_steps.basket").alias("tokens"),
    ).withColumn("gaps", gaps_of(F.col("times")))
    if min_steps > 0:
        out = out.where(F.col("n_steps") >= min_steps)
    return out


def step_table(baskets: DataFrame, cols: EventColumns = FEED, t: str = "t", min_steps: int = 0, partitions: int | None = None) -> DataFrame:
    """Flat form: ``entity, step_no, t, basket, gap`` for entities with at least ``min_steps`` steps."""
    baskets = baskets.repartition(partitions, cols.entity) if partitions else baskets
    w = Window.partitionBy(cols.entity).orderBy(t)
    flat = baskets.select(
        cols.entity,
        (F.row_number().over(w) - 1).cast("int").alias("step_no"),
        t,
        "basket",
        F.coalesce(F.col(t) - F.lag(t).over(w), F.lit(0)).cast("long").alias("gap"),
        F.count(F.lit(1)).over(Window.partitionBy(cols.entity)).alias("_n"),
    )
    return flat.where(F.col("_n") >= min_steps).drop("_n")


def entities_with_min_steps(events_with_t: DataFrame, cols: EventColumns = FEED, t: str = "t", min_steps: int = 4) -> DataFrame:
    """Keep every event of entities having at least ``min_steps`` distinct steps.

    The step counts are an aggregate with one row per entity; the events meet them in a
    semi join, which adaptive execution broadcasts when the counts are small and splits on
    a hot entity otherwise.
    """
    counts = events_with_t.groupBy(cols.entity).agg(F.count_distinct(t).alias("_n"))
    kept = counts.where(F.col("_n") >= min_steps).select(cols.entity)
    return events_with_t.join(kept, cols.entity, "left_semi")


def positive_gap_stats(sequences: DataFrame) -> DataFrame:
    """``n_gaps, sum_gaps`` over the strictly positive gaps of nested sequences."""
    pos = F.filter("gaps", lambda g: g > 0)
    return sequences.agg(
        F.coalesce(F.sum(F.size(pos)), F.lit(0)).cast("long").alias("n_gaps"),
        F.sum(F.aggregate(pos, F.lit(0).cast("long"), lambda a, g: a + g)).alias("sum_gaps"),
    )
