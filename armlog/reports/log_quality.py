"""Data quality checks on the log and catalogs for issues that silently bias or drop records."""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    lit,
    row_number,
    translate,
    trim,
    when,
)

from armlog.functions.times import MICROS_PER_HOUR, micros_between
from armlog.functions.values import present, varies, zero_if_null
from armlog.operators.folds import max_fold
from armlog.operators.timeline import Timeline
from armlog.plans.catalog import broadcast_if_small, with_name
from armlog.plans.kinds import (
    LEARNER_KEYS,
    VARIABLE_KEYS,
    RowKind,
    is_reserved,
    has_policy_and_arm,
)
from armlog.plans.log import ClassifiedRows, ExperimentLog
from armlog.plans.matching import Matching
from armlog.sources.schemas import CATALOG_KEYS
from armlog.sources.scratch import materialize
from armlog.sources.tables import read_table

# Tracking this factor times 1 / min_share items bounds the sketch error at about min_share / 7.
_SKETCH_SIZE_FACTOR = 22.5
_MAX_TRACKED_ITEMS = 1_000_000


def reward_variable_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Rank each experiment's candidate reward variables by count of rows with a policy and arm.

    Rank 1 is selected as the reward variable. The ``share`` and ``reserved`` columns show whether
    the selection is close, tied or a reserved bookkeeping variable.
    """
    log = ExperimentLog.read(spark, source)
    counts_df = (
        log.rows.where(
            present(*VARIABLE_KEYS) & has_policy_and_arm() & log.may_be_reward
        )
        .groupBy(*VARIABLE_KEYS)
        .agg(
            count("*").alias("n_rows"), count_distinct("learner_id").alias("n_learners")
        )
    )
    window = Window.partitionBy("experiment_id")
    return with_name(counts_df, log.variables, "variable_id", "name").select(
        *VARIABLE_KEYS,
        "name",
        "n_rows",
        "n_learners",
        (col("n_rows") / F.sum("n_rows").over(window)).alias("share"),
        row_number().over(window.orderBy(desc("n_rows"), "variable_id")).alias("rank"),
        is_reserved().alias("reserved"),
    )


def value_log_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows with missing fields or orphaned foreign keys for each experiment."""
    log = ExperimentLog.read(spark, source)
    df = log.rows
    for catalog, key in CATALOG_KEYS.items():
        ids = read_table(spark, source, catalog).selectExpr(
            f"id AS {key}", f"true AS in_{catalog}"
        )
        df = df.join(broadcast_if_small(ids), key, "left")

    def has_orphaned_key(catalog: str) -> Column:
        return present(CATALOG_KEYS[catalog]) & ~present(f"in_{catalog}")

    violations = {
        "n_no_learner": ~present("learner_id"),
        "n_no_time": ~present("timestamp"),
        "n_no_variable": ~present("variable_id"),
        "n_unknown_variable": has_orphaned_key("variables"),
        "n_unknown_policy": has_orphaned_key("policies"),
        "n_half_tagged": present("version_id") != present("policy_id"),
        "n_no_arm": log.is_assignment_variable & (coalesce("text", lit("")) == ""),
    }
    return df.groupBy("experiment_id", present("in_experiments").alias("known")).agg(
        count("*").alias("n_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )


def catalog_name_clashes(spark: SparkSession, source: str) -> DataFrame:
    """List catalog entries with duplicate names, ignoring ASCII case and surrounding spaces.

    ``found_by_name`` flags the entry returned by a lookup of its name. For the other entries,
    ``n_log_rows`` is the number of log rows that such a lookup misses.
    """
    catalog_dfs = (
        read_table(spark, source, catalog).select(
            lit(catalog).alias("catalog"), "id", "name"
        )
        for catalog in CATALOG_KEYS
    )
    normalized = translate(trim("name"), string.ascii_uppercase, string.ascii_lowercase)
    min_id = F.min("id").over(Window.partitionBy("catalog", normalized, "name"))
    duplicates_df = (
        reduce(DataFrame.unionByName, catalog_dfs)
        .where(present("name"))
        .withColumn(
            "n_alike", count("*").over(Window.partitionBy("catalog", normalized))
        )
        .where(col("n_alike") > 1)
        .withColumn("found_by_name", col("id") == min_id)
    )
    reference_counts_df = (
        read_table(spark, source, "value_log")
        .select(*(col(key).alias(catalog) for catalog, key in CATALOG_KEYS.items()))
        .unpivot([], list(CATALOG_KEYS), "catalog", "id")
        .groupBy("catalog", "id")
        .agg(count("*").alias("n_log_rows"))
    )
    return duplicates_df.join(reference_counts_df, ["catalog", "id"], "left").select(
        "catalog", "id", "name", *zero_if_null("n_log_rows"), "found_by_name"
    )


def late_row_report(spark: SparkSession, source: str) -> DataFrame:
    """Measure late-arriving rows to help size the lookback window for a refresh.

    IDs increase in arrival order, so a row's lateness is how far its timestamp lags behind the
    maximum timestamp of the experiment's rows with a lower ID.
    """
    log_df = read_table(spark, source, "value_log").select(
        "experiment_id", "id", "timestamp"
    )
    timeline = Timeline.of(log_df.dropna(), ["experiment_id"], ["id"])
    running_max_df = timeline.earlier(
        inclusive=True, clock=max_fold(col("timestamp"))
    ).rows
    lateness = micros_between(col("timestamp"), col("clock"))
    return running_max_df.groupBy("experiment_id").agg(
        count("*").alias("n_rows"),
        count_if(lateness > 0).alias("n_late"),
        count_if(lateness > MICROS_PER_HOUR).alias("n_over_hour"),
        count_if(lateness > 24 * MICROS_PER_HOUR).alias("n_over_day"),
        (F.max(lateness) / MICROS_PER_HOUR).alias("max_late_hrs"),
    )


def tied_match_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the assignments whose reward or context was determined by the tiebreaker.

    A match is tied if rows with the same learner, variable and timestamp have different values.
    Each such group is first aggregated to one row with a tie flag, then matched as usual.
    """
    log = ExperimentLog.read(spark, source)
    kinds = RowKind.ASSIGNMENT, RowKind.REWARD, RowKind.CONTEXT
    assignment_id = when(RowKind.ASSIGNMENT.rows, col("id")).alias("own_id")
    tie_flags_df = (
        log.of_kind(*kinds)
        .groupBy(*LEARNER_KEYS, "variable_id", "kind", "timestamp", assignment_id)
        .agg(F.min("id").alias("id"), varies("value").alias("value"))
        .withColumns({"policy_id": lit(None).cast("long"), "text": lit("")})
        .drop("own_id")
    )
    size = log.size(*kinds)
    rows = ClassifiedRows(
        tie_flags_df if size.fits(spark) else materialize(tie_flags_df), size
    )
    matching = Matching.of(rows, RowKind.REWARD, RowKind.CONTEXT, credit=False)
    matched_df = matching.with_contexts("tied", when(col("value"), True)).assignments()
    reward_tied = col("reward")
    context_tied = F.size("tied") > 0
    return matched_df.groupBy("experiment_id").agg(
        count("*").alias("n_assignments"),
        count_if(reward_tied).alias("n_reward_tied"),
        count_if(context_tied).alias("n_context_tied"),
        count_if(reward_tied | context_tied).alias("n_tied"),
    )


def approx_heavy_learners(
    spark: SparkSession, source: str, min_share: float = 0.015
) -> DataFrame:
    """Find heavy hitters (shared or bot accounts) with ``min_share`` of an experiment's rows.

    Only one frequent-items sketch per task and experiment is shuffled. With the default threshold,
    all learners with at least 2% of the rows are returned and none with under 1%. The sketch grows
    as ``min_share`` decreases; a value that would exceed the maximum size raises ``ValueError``.
    """
    if not _SKETCH_SIZE_FACTOR / _MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {_SKETCH_SIZE_FACTOR / _MAX_TRACKED_ITEMS} and 1"
        )
    log_df = read_table(spark, source, "value_log").where(present(*LEARNER_KEYS))
    top_k = int(2 / min_share)
    sketch_size = math.ceil(_SKETCH_SIZE_FACTOR / min_share)
    top_k_df = log_df.groupBy("experiment_id").agg(
        count("*").alias("n_total"),
        expr(f"approx_top_k(learner_id, {top_k}, {sketch_size})").alias("top"),
    )
    return top_k_df.select(
        "experiment_id", inline("top").alias("learner_id", "n_rows"), "n_total"
    ).where(col("n_rows") >= col("n_total") * min_share)
