"""Jobs over the coded event feed (``encounter_codes``) and a saved vocabulary.

Each job takes the folder holding the input tables, reads what it needs and returns a
DataFrame.  Jobs whose purpose includes saving a table write it under the session's
checkpoint folder (or ``out``) and return what they wrote, read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over the input tables; the
tests compare each job with its statement.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqkiln.functions.days import round_step
from seqkiln.functions.draws import uniform_draw
from seqkiln.functions.ranking import with_dense_position
from seqkiln.operators import events as ev
from seqkiln.operators import sequences as sq
from seqkiln.operators import vocab as vc
from seqkiln.operators.events import FEED
from seqkiln.operators.joins import join_lookup
from seqkiln.session import partitions_for, work_path
from seqkiln.sources.tables import read_table, write_table

FEED_TABLE = "encounter_codes"
SEED_VOCABULARY = "seed_vocabulary"

# Shared start of the statements below: validated, parsed and de-duplicated events.
CLEAN_EVENTS_CTE = """
parsed AS (
  SELECT patient_key, TRY_CAST(trim(service_day) AS DOUBLE) AS day, code, code_system, loaded_at
  FROM encounter_codes
), clean AS (
  SELECT * FROM parsed
  WHERE patient_key IS NOT NULL AND code IS NOT NULL AND code <> '' AND isfinite(day)
), ev AS (
  SELECT DISTINCT patient_key, day, code, code_system FROM clean
), vocab AS (
  SELECT code, (row_number() OVER (ORDER BY count(*) DESC, code) - 1)::INTEGER AS token_id,
         count(*) AS n
  FROM ev GROUP BY code
)"""


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, FEED_TABLE)


def _clean_distinct(spark: SparkSession, tables: str) -> DataFrame:
    return ev.clean_distinct_events(_feed(spark, tables))


def distinct_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Clean distinct events with their step, partitioned on (patient, step)."""
    return ev.distinct_step_events(ev.clean_events(_feed(spark, tables)), partitions=feed_partitions(spark, tables))


def feed_partitions(spark: SparkSession, tables: str) -> int | None:
    """Partitions that the feed's events need; the row count comes from the file footers."""
    return partitions_for(spark, _feed(spark, tables).count())


# ---------------------------------------------------------------------------- columns


def select_rename(spark: SparkSession, tables: str, positions=(0, 1, 2, 3), names=("entity", "time", "token", "extra")) -> DataFrame:
    """Pick the feed's role columns by position under standard names."""
    return ev.select_by_position(_feed(spark, tables), list(positions), list(names))


SELECT_RENAME_SQL = "SELECT patient_key AS entity, service_day AS time, code AS token, code_system AS extra FROM encounter_codes"


def cast_columns(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Every row with ``day`` (the day text read leniently) and ``day_ok``."""
    df = ev.with_parsed_day(_feed(spark, tables), FEED, out="day", strict=strict)
    return df.select("patient_key", "service_day", "day", "day_ok", "code", "code_system", "loaded_at")


CAST_COLUMNS_SQL = """
SELECT patient_key, service_day, CASE WHEN isfinite(d) THEN d END AS day,
       coalesce(isfinite(d), false) AS day_ok, code, code_system, loaded_at
FROM (SELECT *, TRY_CAST(trim(service_day) AS DOUBLE) AS d FROM encounter_codes)
"""


def round_time(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with a finite day, with the day and its step rounded half to even."""
    df = ev.with_parsed_day(_feed(spark, tables), FEED, out="day").where("day_ok")
    return df.select("patient_key", "day", round_step(F.col("day")).alias("t"), "code", "code_system")


ROUND_TIME_SQL = """
SELECT patient_key, d AS day, round_even(d, 0)::BIGINT AS t, code, code_system
FROM (SELECT *, TRY_CAST(trim(service_day) AS DOUBLE) AS d FROM encounter_codes) WHERE isfinite(d)
"""


# ------------------------------------------------------------------------- validation


def reject_bad_events(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every feed row that cannot enter sequence building, with the reason, saved as a quarantine table."""
    bad = ev.rejected_rows(_feed(spark, tables))
    path = out or work_path(spark, "quarantine")
    write_table(bad, path)
    return spark.read.parquet(path)


REJECT_BAD_EVENTS_SQL = """
SELECT patient_key, service_day, code, code_system, loaded_at,
  CASE WHEN patient_key IS NULL THEN 'null_patient'
       WHEN code IS NULL OR code = '' THEN 'null_code'
       ELSE 'bad_day' END AS reason
FROM encounter_codes
WHERE patient_key IS NULL OR code IS NULL OR code = ''
   OR NOT coalesce(isfinite(TRY_CAST(trim(service_day) AS DOUBLE)), false)
"""


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct (patient, numeric day, code, system), earliest arrival kept."""
    return ev.dedup_rows(_feed(spark, tables))


DEDUP_ROWS_SQL = """
SELECT patient_key, CASE WHEN isfinite(d) THEN d END AS service_day, code, code_system,
       min(loaded_at) AS loaded_at
FROM (SELECT *, TRY_CAST(trim(service_day) AS DOUBLE) AS d FROM encounter_codes)
GROUP BY ALL
"""


# ------------------------------------------------------------------------- vocabulary


def token_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct clean events per code with the code's rank by count, then code."""
    counts = vc.token_counts(_clean_distinct(spark, tables))
    return vc.rank_tokens(counts).select(F.col("code").alias("token"), "count", "rank")


TOKEN_FREQUENCY_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT code AS token, n AS count, token_id AS rank FROM vocab"


def vocab_build(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Frequency-ranked vocabulary of the feed's clean codes, saved as a table."""
    vocab = vc.build_vocabulary(_clean_distinct(spark, tables))
    path = out or work_path(spark, "vocabulary")
    write_table(vocab, path)
    return spark.read.parquet(path)


VOCAB_BUILD_SQL = f"WITH {CLEAN_EVENTS_CTE} SELECT code AS token, token_id, n AS count FROM vocab"


def vocab_extend(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The saved vocabulary plus the feed's new codes, written as a new version."""
    seed = read_table(spark, tables, SEED_VOCABULARY)
    extended = vc.extend_vocabulary(seed, _clean_distinct(spark, tables))
    path = out or work_path(spark, "vocabulary-extended")
    write_table(extended, path, mode="errorifexists")
    return spark.read.parquet(path)


VOCAB_EXTEND_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, fresh AS (
  SELECT code, count(*) AS n FROM ev WHERE code NOT IN (SELECT token FROM seed_vocabulary) GROUP BY code
)
SELECT token, token_id, false AS is_new FROM seed_vocabulary
UNION ALL
SELECT code, ((SELECT count(*) FROM seed_vocabulary) + row_number() OVER (ORDER BY n DESC, code) - 1)::INTEGER, true
FROM fresh
"""


def token_encode(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed row with the saved vocabulary's id of its code, null when unknown."""
    seed = read_table(spark, tables, SEED_VOCABULARY)
    return vc.encode_tokens(_feed(spark, tables), seed, how="left").select(
        "patient_key", "service_day", "code", "code_system", "loaded_at", "token_id"
    )


TOKEN_ENCODE_SQL = """
SELECT e.patient_key, e.service_day, e.code, e.code_system, e.loaded_at, v.token_id
FROM encounter_codes e LEFT JOIN seed_vocabulary v ON v.token = e.code
"""


def drop_unknown_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct clean events encoded against the saved vocabulary; unknown codes dropped."""
    seed = read_table(spark, tables, SEED_VOCABULARY)
    return vc.encode_tokens(_clean_distinct(spark, tables), seed, how="inner").select(
        "patient_key", "service_day", "code", "code_system", "token_id"
    )


DROP_UNKNOWN_TOKENS_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT ev.patient_key, ev.day AS service_day, ev.code, ev.code_system, v.token_id
FROM ev JOIN seed_vocabulary v ON v.token = ev.code
"""


def distinct_token_count(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct ids used by the encoded clean events, unknown codes and the vocabulary size."""
    seed = read_table(spark, tables, SEED_VOCABULARY)
    codes = ev.clean_events(_feed(spark, tables)).select("code").distinct()
    enc = vc.encode_tokens(codes, seed, how="left")
    size = seed.count()
    return enc.agg(
        F.count_distinct("token_id").alias("used_tokens"),
        F.count_if(F.col("token_id").isNull()).alias("unknown_codes"),
        F.lit(size).cast("long").alias("vocab_size"),
    )


DISTINCT_TOKEN_COUNT_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, codes AS (SELECT DISTINCT code FROM clean)
SELECT count(DISTINCT v.token_id) AS used_tokens, count(*) FILTER (WHERE v.token_id IS NULL) AS unknown_codes,
       (SELECT count(*) FROM seed_vocabulary) AS vocab_size
FROM codes LEFT JOIN seed_vocabulary v ON v.token = codes.code
"""


# -------------------------------------------------------------------------- steps


def _events_with_step(spark: SparkSession, tables: str) -> DataFrame:
    return ev.with_step(_clean_distinct(spark, tables))


def steps_per_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct steps and distinct events of each patient."""
    return sq.steps_per_entity(_events_with_step(spark, tables))


STEPS_PER_ENTITY_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT patient_key, count(DISTINCT round_even(day, 0))::INTEGER AS n_steps, count(*) AS n_events
FROM ev GROUP BY patient_key
"""


def step_count_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many patients have each number of distinct steps, before short histories are dropped.

    The basis for choosing the minimum step count of a build; two aggregates, one row per
    patient and then one per step count.
    """
    counts = sq.steps_per_entity(_events_with_step(spark, tables))
    return counts.groupBy("n_steps").agg(F.count(F.lit(1)).alias("n_patients"))


STEP_COUNT_HISTOGRAM_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, per AS (
  SELECT patient_key, count(DISTINCT round_even(day, 0))::INTEGER AS n_steps FROM ev GROUP BY patient_key
)
SELECT n_steps, count(*) AS n_patients FROM per GROUP BY n_steps
"""


def step_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Days from each patient's previous step to the current one."""
    return sq.step_gaps(sq.entity_steps(_events_with_step(spark, tables)))


STEPS_CTE = f"""{CLEAN_EVENTS_CTE}, steps AS (
  SELECT DISTINCT patient_key, round_even(day, 0)::BIGINT AS t FROM ev
)"""

STEP_GAPS_SQL = f"""
WITH {STEPS_CTE}
SELECT patient_key, t, coalesce(t - lag(t) OVER (PARTITION BY patient_key ORDER BY t), 0) AS gap FROM steps
"""


def time_since_first(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's steps as days since the patient's first step."""
    return sq.time_since_first(sq.entity_steps(_events_with_step(spark, tables)))


TIME_SINCE_FIRST_SQL = f"""
WITH {STEPS_CTE}
SELECT patient_key, t, t - min(t) OVER (PARTITION BY patient_key) AS offset FROM steps
"""


def _encoded_steps(
    spark: SparkSession, tables: str, vocab_out: str | None = None, persist: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Events with step and token id, and the saved vocabulary (read back from its table).

    One exchange on (patient, step) serves the de-duplication and the baskets.
    With ``persist`` the de-duplicated events are kept (memory, spilling to disk) so the
    vocabulary pass and the sequence pass share one scan and one shuffle; the caller
    unpersists them with :func:`_release` once its output is written.
    """
    events = distinct_feed(spark, tables)
    if persist:
        events = events.persist()
    vocab_path = vocab_out or work_path(spark, "vocabulary")
    write_table(vc.build_vocabulary(events), vocab_path)
    vocab = spark.read.parquet(vocab_path)
    return vc.encode_tokens(events, vocab, how="inner"), vocab


def _release(spark: SparkSession, tables: str) -> None:
    """Drop the persisted events of :func:`_encoded_steps`."""
    distinct_feed(spark, tables).unpersist()


def step_baskets(spark: SparkSession, tables: str) -> DataFrame:
    """Ids recorded for each patient on each step, ascending, repeats kept."""
    encoded, _ = _encoded_steps(spark, tables)
    return sq.step_baskets(encoded)


BASKETS_CTE = f"""{CLEAN_EVENTS_CTE}, baskets AS (
  SELECT patient_key, round_even(day, 0)::BIGINT AS t, list(token_id ORDER BY token_id) AS basket
  FROM ev JOIN vocab USING (code) GROUP BY 1, 2
), gapped AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY patient_key ORDER BY t), 0) AS gap,
         (row_number() OVER (PARTITION BY patient_key ORDER BY t) - 1)::INTEGER AS step_no,
         count(*) OVER (PARTITION BY patient_key) AS n
  FROM baskets
)"""

STEP_BASKETS_SQL = f"WITH {BASKETS_CTE} SELECT patient_key, t, basket FROM baskets"


def entity_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's baskets nested in time order, no minimum length."""
    encoded, _ = _encoded_steps(spark, tables)
    return sq.nest_sequences(sq.step_baskets(encoded), partitions=feed_partitions(spark, tables)).select("patient_key", "times", "tokens")


ENTITY_SEQUENCES_SQL = f"""
WITH {BASKETS_CTE}
SELECT patient_key, list(t ORDER BY t) AS times, list(basket ORDER BY t) AS tokens FROM baskets GROUP BY 1
"""


def gap_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's day gaps between consecutive steps, one per step."""
    steps = sq.entity_steps(_events_with_step(spark, tables))
    nested = steps.groupBy("patient_key").agg(F.sort_array(F.collect_list("t")).alias("times"))
    return nested.select("patient_key", sq.gaps_of(F.col("times")).alias("gaps"))


GAP_SEQUENCES_SQL = f"""
WITH {STEPS_CTE}
SELECT patient_key, list(gap ORDER BY t) AS gaps FROM (
  SELECT patient_key, t, coalesce(t - lag(t) OVER (PARTITION BY patient_key ORDER BY t), 0) AS gap FROM steps
) GROUP BY 1
"""


def min_steps_filter(spark: SparkSession, tables: str, min_steps: int = 4) -> DataFrame:
    """Clean distinct events of patients with at least ``min_steps`` distinct steps."""
    events = _events_with_step(spark, tables)
    kept = sq.entities_with_min_steps(events, min_steps=min_steps)
    return kept.select("patient_key", "service_day", "t", "code", "code_system")


MIN_STEPS_FILTER_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, e AS (SELECT *, round_even(day, 0)::BIGINT AS t FROM ev)
SELECT patient_key, day AS service_day, t, code, code_system FROM e
WHERE patient_key IN (SELECT patient_key FROM e GROUP BY 1 HAVING count(DISTINCT t) >= 4)
"""


def entity_time_sort(spark: SparkSession, tables: str) -> DataFrame:
    """Each patient's events ordered by day, code and system, with their position.

    The position comes from one distributed order over all events (range partitions, so a
    patient with a very long history spans many tasks) minus the position of the patient's
    first event, an aggregate with one row per patient.
    """
    events = _clean_distinct(spark, tables)
    placed = with_dense_position(events, ["patient_key", "service_day", "code", "code_system"], name="_pos")
    first = placed.groupBy("patient_key").agg(F.min("_pos").alias("_first"))
    return placed.join(first, "patient_key").select(
        "patient_key", (F.col("_pos") - F.col("_first")).cast("int").alias("seq_no"), "service_day", "code", "code_system"
    )


ENTITY_TIME_SORT_SQL = f"""
WITH {CLEAN_EVENTS_CTE}
SELECT patient_key, (row_number() OVER (PARTITION BY patient_key ORDER BY day, code, code_system) - 1)::INTEGER AS seq_no,
       day AS service_day, code, code_system
FROM ev
"""


def chunk_assign(spark: SparkSession, tables: str, nrows: int = 200_000) -> DataFrame:
    """Clean distinct events cut into numbered batches of ``nrows`` in (patient, day, code, system) order."""
    events = _clean_distinct(spark, tables)
    placed = with_dense_position(events, ["patient_key", "service_day", "code", "code_system"])
    return placed.select(
        "patient_key", "service_day", "code", "code_system", "position",
        (F.floor(F.col("position") / F.lit(nrows)) + 1).cast("int").alias("chunk"),
    )


CHUNK_ASSIGN_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, p AS (
  SELECT patient_key, day AS service_day, code, code_system,
         row_number() OVER (ORDER BY patient_key, day, code, code_system) - 1 AS position
  FROM ev
)
SELECT *, (floor(position / 200000) + 1)::INTEGER AS chunk FROM p
"""


def mean_gap(spark: SparkSession, tables: str, min_steps: int = 4) -> DataFrame:
    """Mean positive gap between consecutive steps over patients with enough steps."""
    steps = sq.entity_steps(ev.with_step(ev.clean_events(_feed(spark, tables))))
    nested = steps.groupBy("patient_key").agg(F.sort_array(F.collect_list("t")).alias("times"))
    nested = nested.where(F.size("times") >= min_steps).select(sq.gaps_of(F.col("times")).alias("gaps"))
    stats = sq.positive_gap_stats(nested)
    return stats.select("n_gaps", (F.col("sum_gaps") / F.nullif(F.col("n_gaps"), F.lit(0))).alias("mean_gap"))


MEAN_GAP_SQL = f"""
WITH {STEPS_CTE}, g AS (
  SELECT t - lag(t) OVER (PARTITION BY patient_key ORDER BY t) AS gap,
         count(*) OVER (PARTITION BY patient_key) AS n FROM steps
)
SELECT count(*) AS n_gaps, avg(gap) AS mean_gap FROM g WHERE n >= 4 AND gap > 0
"""


def entity_split(spark: SparkSession, tables: str, weights=(0.7, 0.1, 0.2), seed: int = 42) -> DataFrame:
    """Each patient assigned to train, valid or test by a draw on (seed, patient)."""
    patients = _feed(spark, tables).select("patient_key").where(F.col("patient_key").isNotNull()).distinct()
    total = float(sum(weights))
    u = uniform_draw("entity_split", seed, "patient_key")
    cut_train, cut_valid = weights[0] / total, (weights[0] + weights[1]) / total
    split = F.when(u < cut_train, "train").when(u < cut_valid, "valid").otherwise("test")
    return patients.select("patient_key", split.alias("split"))


# ---------------------------------------------------------------------- whole builds


SEQUENCE_COLUMNS = ["patient_key", "n_steps", "times", "tokens", "gaps"]


def build_sequences(spark: SparkSession, tables: str, min_steps: int = 4, out: str | None = None) -> DataFrame:
    """Patients' time-ordered code baskets and day gaps with a frequency-ranked vocabulary.

    Writes the vocabulary to ``<out>/vocabulary`` and the sequences to ``<out>/sequences``.
    """
    base = out or work_path(spark, "build")
    try:
        encoded, _ = _encoded_steps(spark, tables, vocab_out=f"{base}/vocabulary", persist=True)
        seqs = sq.nest_sequences(sq.step_baskets(encoded), min_steps=min_steps, partitions=feed_partitions(spark, tables)).select(*SEQUENCE_COLUMNS)
        write_table(seqs, f"{base}/sequences")
    finally:
        _release(spark, tables)
    return spark.read.parquet(f"{base}/sequences")


BUILD_SEQUENCES_SQL = f"""
WITH {BASKETS_CTE}
SELECT patient_key, count(*)::INTEGER AS n_steps, list(t ORDER BY t) AS times,
       list(basket ORDER BY t) AS tokens, list(gap ORDER BY t) AS gaps
FROM gapped GROUP BY patient_key HAVING count(*) >= 4
"""


def step_table(spark: SparkSession, tables: str, min_steps: int = 4) -> DataFrame:
    """Flat per-step form of the kept patients' histories, saved as a table."""
    path = work_path(spark, "step-table")
    try:
        encoded, _ = _encoded_steps(spark, tables, persist=True)
        write_table(sq.step_table(sq.step_baskets(encoded), min_steps=min_steps, partitions=feed_partitions(spark, tables)), path)
    finally:
        _release(spark, tables)
    return spark.read.parquet(path)


STEP_TABLE_SQL = f"WITH {BASKETS_CTE} SELECT patient_key, step_no, t, basket, gap FROM gapped WHERE n >= 4"


def build_heldout_sequences(spark: SparkSession, tables: str, min_steps: int = 4) -> DataFrame:
    """Sequences encoded against the saved vocabulary, which is not grown; unknown codes dropped."""
    seed = read_table(spark, tables, SEED_VOCABULARY)
    encoded = vc.encode_tokens(distinct_feed(spark, tables), seed, how="inner")
    return sq.nest_sequences(sq.step_baskets(encoded), min_steps=min_steps, partitions=feed_partitions(spark, tables)).select(*SEQUENCE_COLUMNS)


BUILD_HELDOUT_SEQUENCES_SQL = f"""
WITH {CLEAN_EVENTS_CTE}, baskets AS (
  SELECT patient_key, round_even(day, 0)::BIGINT AS t, list(token_id ORDER BY token_id) AS basket
  FROM ev JOIN seed_vocabulary v ON v.token = ev.code GROUP BY 1, 2
), gapped AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY patient_key ORDER BY t), 0) AS gap FROM baskets
)
SELECT patient_key, count(*)::INTEGER AS n_steps, list(t ORDER BY t) AS times,
       list(basket ORDER BY t) AS tokens, list(gap ORDER BY t) AS gaps
FROM gapped GROUP BY patient_key HAVING count(*) >= 4
"""


def sequence_report(spark: SparkSession, tables: str, min_steps: int = 4) -> DataFrame:
    """Kept patients, steps, vocabulary size, ids used and mean positive gap of a build.

    One row per patient and step is enough for this, so no history is nested.  The report is stored.
    """
    base = work_path(spark, "report")
    encoded, vocab = _encoded_steps(spark, tables, vocab_out=f"{base}/vocabulary", persist=True)
    try:
        steps = encoded.groupBy("patient_key", "t").agg(F.collect_set("token_id").alias("ids"))
        patients = steps.groupBy("patient_key").agg(F.count(F.lit(1)).alias("n"), (F.max("t") - F.min("t")).alias("spread"))
        kept = patients.where(F.col("n") >= min_steps)
        used = steps.join(kept.select("patient_key"), "patient_key", "left_semi").select(F.explode("ids").alias("id"))
        totals = kept.agg(
            F.count(F.lit(1)).alias("n_patients"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_steps"), F.sum("spread").alias("_spread")
        )
        totals.crossJoin(used.agg(F.count_distinct("id").alias("used_tokens"))).select(  # one row each
            "n_patients",
            "n_steps",
            F.lit(vocab.count()).cast("long").alias("vocab_size"),
            "used_tokens",
            (F.col("_spread") / F.nullif(F.col("n_steps") - F.col("n_patients"), F.lit(0))).alias("mean_gap"),
        ).write.parquet(f"{base}/totals")
    finally:
        _release(spark, tables)
    return spark.read.parquet(f"{base}/totals")


SEQUENCE_REPORT_SQL = f"""
WITH {BASKETS_CTE}, kept AS (SELECT * FROM gapped WHERE n >= 4)
SELECT (SELECT count(DISTINCT patient_key) FROM kept) AS n_patients,
       (SELECT count(*) FROM kept) AS n_steps,
       (SELECT count(*) FROM vocab) AS vocab_size,
       (SELECT count(DISTINCT id) FROM (SELECT unnest(basket) AS id FROM kept)) AS used_tokens,
       (SELECT avg(gap) FROM kept WHERE gap > 0) AS mean_gap
"""


def assign_shards(event_counts: DataFrame, rows_per_shard: int, block_rows: int = 1 << 20) -> DataFrame:
    """``patient_key, shard`` so that each shard holds about ``rows_per_shard`` events and no
    patient spans two.

    ``event_counts`` is ``patient_key, n_events``.  A patient's provisional shard is
    floor(events of all earlier patients / rows_per_shard) + 1, computed as a distributed
    exclusive prefix sum: patients get dense positions, each block of ``block_rows``
    positions sums locally, and the (few) block totals give each block's offset.
    Provisional numbers are then renumbered densely 1..S in order.
    """
    placed = with_dense_position(event_counts, ["patient_key"], name="_pos")
    placed = placed.withColumn("_block", F.floor(F.col("_pos") / F.lit(block_rows)))
    w = Window.partitionBy("_block").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.coalesce(F.sum("n_events").over(w), F.lit(0)))
    block_sums = placed.groupBy("_block").agg(F.sum("n_events").alias("_bsum"))
    all_before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a million patients: small enough to order in one task and broadcast.
    block_off = block_sums.select("_block", F.coalesce(F.sum("_bsum").over(all_before), F.lit(0)).alias("_boff"))
    before = local.join(F.broadcast(block_off), "_block").withColumn("_before", F.col("_boff") + F.col("_local"))
    provisional = before.select(
        "patient_key", (F.floor(F.col("_before") / F.lit(rows_per_shard)) + 1).cast("long").alias("_prov")
    )
    shard_ids = with_dense_position(provisional.select("_prov").distinct(), ["_prov"], name="_dense")
    numbered = join_lookup(provisional, shard_ids, "_prov")
    return numbered.select("patient_key", (F.col("_dense") + 1).cast("int").alias("shard"))


def build_sharded_sequences(
    spark: SparkSession, tables: str, rows_per_shard: int = 200_000, min_steps: int = 4, out: str | None = None
) -> DataFrame:
    """All patient sequences with one vocabulary, written as numbered shards that keep patients whole.

    Writes ``vocabulary``, ``sequences`` (partitioned by shard, each in one task) and ``report`` to a
    new folder ``build-...`` under ``out``, and then names that folder in ``out/finished_builds``.  Readers find the
    last finished build there (see :func:`read_sharded_sequences`); one that stopped half-way is never read.
    """
    base = f"{out.rstrip('/')}/build-{uuid.uuid4().hex[:12]}" if out else work_path(spark, "sharded")
    try:
        encoded, vocab = _encoded_steps(spark, tables, vocab_out=f"{base}/vocabulary", persist=True)
        seqs = sq.nest_sequences(sq.step_baskets(encoded), min_steps=min_steps, partitions=feed_partitions(spark, tables)).select(*SEQUENCE_COLUMNS)
        counts = encoded.groupBy("patient_key").agg(F.count(F.lit(1)).alias("n_events"))
        kept_counts = counts.join(seqs.select("patient_key"), "patient_key", "left_semi")
        sharded = seqs.join(assign_shards(kept_counts, rows_per_shard), "patient_key")
        write_table(sharded.repartition("shard"), f"{base}/sequences", partition_by=["shard"])
        written = spark.read.parquet(f"{base}/sequences")
    finally:
        _release(spark, tables)
    write_table(shard_report(written, vocab.count()), f"{base}/report")
    if out:
        build = spark.range(1, numPartitions=1).select(F.lit(base.rsplit("/", 1)[1]).alias("build"), F.current_timestamp().alias("finished_at"))
        build.write.mode("append").json(f"{out.rstrip('/')}/finished_builds")
    return written.select("patient_key", "shard", "n_steps", "times", "tokens", "gaps")


def read_sharded_sequences(spark: SparkSession, out: str) -> DataFrame:
    """The sequences of the last finished build under ``out``."""
    out = out.rstrip("/")
    builds = spark.read.schema("build string, finished_at timestamp").json(f"{out}/finished_builds")
    last = builds.orderBy(F.desc("finished_at"), "build").first()
    return spark.read.parquet(f"{out}/{last['build']}/sequences").select("patient_key", "shard", "n_steps", "times", "tokens", "gaps")


def shard_report(sharded: DataFrame, vocab_size: int) -> DataFrame:
    """Vocabulary size, pooled mean positive gap and the unweighted mean of per-shard means."""
    pos = F.filter("gaps", lambda g: g > 0)
    per_shard = sharded.groupBy("shard").agg(
        F.sum(F.size(pos)).alias("n"), F.sum(F.aggregate(pos, F.lit(0).cast("long"), lambda a, g: a + g)).alias("s")
    )
    return per_shard.agg(
        F.lit(vocab_size).cast("long").alias("vocab_size"),
        (F.sum("s") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_gap"),
        F.avg(F.when(F.col("n") > 0, F.col("s") / F.col("n"))).alias("mean_of_shard_means"),
    )


BUILD_SHARDED_SEQUENCES_SQL = f"""
WITH {BASKETS_CTE}, seqs AS (
  SELECT patient_key, count(*)::INTEGER AS n_steps, list(t ORDER BY t) AS times,
         list(basket ORDER BY t) AS tokens, list(gap ORDER BY t) AS gaps
  FROM gapped GROUP BY patient_key HAVING count(*) >= 4
), w AS (
  SELECT s.*, (SELECT count(*) FROM ev JOIN vocab USING (code) WHERE ev.patient_key = s.patient_key) AS n_events FROM seqs s
), p AS (
  SELECT *, floor(coalesce(sum(n_events) OVER (ORDER BY patient_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / 200000) + 1 AS prov FROM w
)
SELECT patient_key, dense_rank() OVER (ORDER BY prov)::INTEGER AS shard, n_steps, times, tokens, gaps FROM p
"""
