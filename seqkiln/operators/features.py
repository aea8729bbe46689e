"""Model inputs from stored sequences: multi-hot steps, next-step targets, label alignment.

Everything here is a projection of one sequence row (higher-order array functions run
inside whole-stage code generation) or an equi-join with the labels on the sequence key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqkiln.sources.tables import store_counted

SEQUENCE_KEY = ["patient_key", "split", "shard"]


def distinct_ids(basket: Column) -> Column:
    """The basket's distinct ids, ascending: the non-zero positions of its multi-hot vector."""
    return F.sort_array(F.array_distinct(basket))


def multi_hot_steps(seqs: DataFrame, width: int, entity: str = "patient_key") -> DataFrame:
    """One row per step: ``entity, step_no, width, indices`` (sparse multi-hot form)."""
    steps = seqs.select(entity, F.posexplode("tokens").alias("step_no", "basket"))
    return steps.select(
        entity, F.col("step_no").cast("int"), F.lit(width).cast("int").alias("width"), distinct_ids(F.col("basket")).alias("indices")
    )


def _drop_last(arr: Column, n: Column) -> Column:
    return F.slice(arr, 1, F.greatest(n - 1, F.lit(0)))


def _drop_first(arr: Column, n: Column) -> Column:
    return F.slice(arr, 2, F.greatest(n - 1, F.lit(0)))


def next_step_targets(seqs: DataFrame) -> DataFrame:
    """``x`` all steps but the last, ``y`` all but the first, ``d`` gaps but the first;
    sequences with fewer than two steps have no target and are left out."""
    n = F.size("tokens")
    return seqs.where(n >= 2).select(
        *SEQUENCE_KEY,
        _drop_last(F.col("tokens"), n).alias("x"),
        _drop_first(F.col("tokens"), n).alias("y"),
        _drop_first(F.col("gaps"), n).alias("d"),
    )


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Labels with identical repeated rows counted once."""
    return labels.select(*SEQUENCE_KEY, "outcome").distinct()


class AlignmentError(ValueError):
    pass


def check_alignment(seqs: DataFrame, labels: DataFrame) -> dict[str, int]:
    """Counts of unmatched sequences, unmatched labels and conflicting labels."""
    keys = seqs.select(*SEQUENCE_KEY).withColumn("_s", F.lit(1))
    labs = labels.groupBy(*SEQUENCE_KEY).agg(F.count_distinct("outcome").alias("_n"))
    both = keys.join(labs, SEQUENCE_KEY, "full")
    row = both.agg(
        F.count_if(F.col("_n").isNull()).alias("unlabelled_sequences"),
        F.count_if(F.col("_s").isNull()).alias("labels_without_sequence"),
        F.count_if(F.col("_s").isNotNull() & (F.col("_n") > 1)).alias("conflicting_labels"),
    ).first()
    return row.asDict()


def align(seqs: DataFrame, labels: DataFrame, strict: bool = True) -> DataFrame:
    """Sequences paired with their outcome on (patient_key, split, shard).

    With ``strict`` any unmatched sequence or label fails the job and names the counts;
    otherwise unmatched rows on either side are dropped.  Two different outcomes for one
    sequence always fail.
    """
    labs = distinct_labels(labels)
    counts = check_alignment(seqs, labs)
    if counts["conflicting_labels"]:
        raise AlignmentError(f"{counts['conflicting_labels']} sequences have conflicting labels")
    if strict and (counts["unlabelled_sequences"] or counts["labels_without_sequence"]):
        raise AlignmentError(
            f"{counts['unlabelled_sequences']} sequences without a label and "
            f"{counts['labels_without_sequence']} labels without a sequence"
        )
    return seqs.join(labs, SEQUENCE_KEY)


def align_counted(seqs: DataFrame, labels: DataFrame, out: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Sequences paired with their outcome, and how many rows had no partner.

    One join serves both: the pairs are stored in ``<out>/rows`` and ``unlabelled_sequences``,
    ``labels_without_sequence`` and ``conflicting_labels`` in ``<out>/counts``.  Two different
    outcomes for one sequence fail.
    """
    labs = labels.groupBy(*SEQUENCE_KEY).agg(F.min("outcome").alias("outcome"), F.count_distinct("outcome").alias("_n"))
    both = seqs.withColumn("_s", F.lit(1)).join(labs, SEQUENCE_KEY, "full")
    paired, counts = store_counted(
        both,
        F.col("_s").isNotNull() & F.col("_n").isNotNull(),
        {
            "unlabelled_sequences": F.count_if(F.col("_n").isNull()),
            "labels_without_sequence": F.count_if(F.col("_s").isNull()),
            "conflicting_labels": F.count_if(F.col("_s").isNotNull() & (F.col("_n") > 1)),
        },
        out,
    )
    if counts["conflicting_labels"]:
        raise AlignmentError(f"{counts['conflicting_labels']} sequences have conflicting labels")
    return paired.drop("_s", "_n"), counts


def trainer_rows(aligned: DataFrame, width: int) -> DataFrame:
    """Recurrent-model rows: multi-hot inputs and next-step targets, next gaps and the outcome."""
    n = F.size("tokens")
    return aligned.select(
        *SEQUENCE_KEY,
        F.lit(width).cast("int").alias("width"),
        F.transform(_drop_last(F.col("tokens"), n), distinct_ids).alias("x_hot"),
        F.transform(_drop_first(F.col("tokens"), n), distinct_ids).alias("y_hot"),
        _drop_first(F.col("gaps"), n).alias("d"),
        "outcome",
    )
