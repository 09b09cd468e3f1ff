"""Point-in-time and historical views of learner contexts that complement the datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from armlog.functions.values import finite_or_null, present
from armlog.operators.asof import AsOfJoin, Direction, JoinSide
from armlog.operators.folds import max_fold, min_fold, nearest, total
from armlog.operators.runs import collapse_runs
from armlog.operators.skew import salted_join
from armlog.operators.timeline import Timeline
from armlog.plans.kinds import LEARNER_KEYS, VARIABLE_KEYS, RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import (
    match_assignments,
    match_prior_contexts,
    build_reward_timeline,
)
from armlog.sources.schemas import CONTEXT
from armlog.sources.scratch import materialize


def contexts_at_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest value of every context variable strictly before each assignment.

    Unlike dataset contexts, these never include values measured after the arm was chosen.
    """
    matched = match_prior_contexts(
        ExperimentLog.read(spark, source), "variable_id", *CONTEXT.names
    )
    context_exprs = (f"{field} AS context_{field}" for field in CONTEXT.names)
    return matched.selectExpr("assignment_id", *VARIABLE_KEYS, *context_exprs)


def previous_cutoff(spark: SparkSession, source: str) -> DataFrame:
    """Return the learner's latest cutoff strictly before each assignment's own cutoff.

    The two cutoffs bound the interval in which the assignment's contexts are new.
    """
    log = ExperimentLog.read(spark, source)
    cutoff = col("cutoff")
    lag_cutoff = col("before")
    # Cutoffs are non-decreasing over time, so take the value just before the latest increase.
    timeline = (
        build_reward_timeline(log)
        .later(reward_time=min_fold(when(RowKind.REWARD.rows, col("timestamp"))))
        .where(RowKind.ASSIGNMENT.rows)
        .with_columns(cutoff=coalesce("reward_time", "timestamp"))
        .earlier(before=nearest(cutoff))
        .earlier(
            inclusive=True,
            previous_cutoff=max_fold(when(lag_cutoff < cutoff, lag_cutoff)),
        )
    )
    return timeline.rows.withColumnRenamed("id", "assignment_id").select(
        "assignment_id", "experiment_id", "learner_id", "cutoff", "previous_cutoff"
    )


def contexts_since_previous_cutoff(spark: SparkSession, source: str) -> DataFrame:
    """Return the contexts measured since the learner's previous cutoff for each assignment.

    Per variable, ``n_fresh`` counts the rows strictly between the two cutoffs and the latest of
    them is returned, so stale values are not carried forward.
    """
    log = ExperimentLog.read(spark, source)
    matched = match_assignments(log, credit=False).where(
        present("learner_id", "cutoff")
    )
    cutoffs = materialize(matched.select("assignment_id", *LEARNER_KEYS, "cutoff"))
    contexts = log.contexts().select(
        *LEARNER_KEYS, "variable_id", "id", "value", "timestamp"
    )
    # A context is fresh only for the next cutoff, and is dropped if its timestamp equals a cutoff.
    with_next_cutoff = AsOfJoin(
        JoinSide(
            contexts.where(present("learner_id", "timestamp")), "timestamp", ["id"]
        ),
        JoinSide(cutoffs, "cutoff", ["assignment_id"]),
        LEARNER_KEYS,
        log.size(RowKind.ASSIGNMENT, RowKind.CONTEXT),
    ).nearest(Direction.FORWARD, inclusive=True)
    fresh_contexts = (
        with_next_cutoff.withColumn("cutoff", col("match.cutoff"))
        .where(col("timestamp") < col("cutoff"))
        .groupBy(*LEARNER_KEYS, "cutoff", "variable_id")
        .agg(
            count("*").alias("n_fresh"),
            F.max(struct("timestamp", "id", "value")).alias("latest"),
        )
    )
    join_keys = [*LEARNER_KEYS, "cutoff"]
    size = log.size(RowKind.ASSIGNMENT)
    return salted_join(
        cutoffs, fresh_contexts, join_keys, "assignment_id", size=size
    ).select(
        "assignment_id",
        *VARIABLE_KEYS,
        "n_fresh",
        col("latest.id").alias("context_value_id"),
        col("latest.value").alias("context_value"),
        col("latest.timestamp").alias("context_time"),
    )


def context_history_before_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the learner's measurements before each assignment, per variable.

    Imputed defaults and non-finite values are excluded.
    """
    log = ExperimentLog.read(spark, source)
    value = col("value")
    measurements = log.contexts().where(
        ~col("imputed") & finite_or_null(value).isNotNull()
    )
    history_stats = log.assignments_against(measurements).fold_per(
        "variable_id",
        Direction.BACKWARD,
        n_values=total(lit(1)),
        value_sum=total(value),
        min_value=min_fold(value),
        max_value=max_fold(value),
        first_time=min_fold(col("timestamp")),
    )
    return history_stats.rows.where(present("variable_id")).select(
        "assignment_id",
        *VARIABLE_KEYS,
        "n_values",
        (col("value_sum") / col("n_values")).alias("mean_value"),
        "min_value",
        "max_value",
        "first_time",
    )


def context_validity_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Build contiguous validity intervals (SCD Type 2) for each learner's context values.

    Rows with the same timestamp are deduplicated by keeping the highest id. An interval ends when
    the value or the ``imputed`` flag changes; the last interval has a null ``valid_to``.
    """
    log = ExperimentLog.read(spark, source)
    timestamp = col("timestamp")
    partition_keys = [*LEARNER_KEYS, "variable_id"]
    contexts = log.contexts().where(present("learner_id", "timestamp")).drop("text")
    size = log.size(RowKind.CONTEXT)
    timeline = Timeline.of(
        contexts, partition_keys, ["timestamp", "id"], size, many_steps=True
    )
    deduplicated = timeline.next_row(next_time=timestamp).where(
        ~timestamp.eqNullSafe(col("next_time"))
    )
    tracked_fields = struct("value", "imputed")
    state = struct(tracked_fields.alias("held"), timestamp)
    intervals = collapse_runs(
        deduplicated, state, tracked_fields == col("previous.held")
    )
    return intervals.select(
        "experiment_id",
        "learner_id",
        "variable_id",
        "value",
        "imputed",
        col("id").alias("first_value_id"),
        timestamp.alias("valid_from"),
        col("next_state.timestamp").alias("valid_to"),
        col("run_length").alias("n_rows"),
    )
