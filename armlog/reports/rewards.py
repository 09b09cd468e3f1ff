"""Reward attribution reports: standard matching, diagnostics and alternative strategies."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from armlog.functions.values import finite_or_null, present, zero_if_null
from armlog.operators.asof import Direction
from armlog.operators.folds import max_fold, min_fold, nearest, total
from armlog.operators.timeline import Timeline
from armlog.plans.kinds import VARIABLE_KEYS, RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import if_credited, match_assignments, build_reward_timeline


def assignment_first_reward(spark: SparkSession, source: str) -> DataFrame:
    """Match each assignment to the next reward, which several assignments may share."""
    return match_assignments(ExperimentLog.read(spark, source), credit=False)


def reward_last_wins(spark: SparkSession, source: str) -> DataFrame:
    """Match assignments to rewards, crediting a shared reward to the highest assignment ID."""
    return match_assignments(ExperimentLog.read(spark, source)).select(
        "assignment_id",
        "experiment_id",
        "reward_value_id",
        "credited",
        if_credited("reward"),
        if_credited("reward_time"),
    )


def match_candidate_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the candidate reward and context rows for each assignment.

    Candidates are all later rewards and all contexts before the cutoff. High counts indicate that
    a dataset row omits most of the learner's data.
    """
    prior_context_count = zeroifnull("contexts_before")
    timeline = (
        build_reward_timeline(ExperimentLog.read(spark, source), RowKind.CONTEXT)
        .earlier(contexts_before=total(RowKind.CONTEXT.rows.cast("int")))
        .where(~RowKind.CONTEXT.rows)
        .later(
            n_later_rewards=total(RowKind.REWARD.rows.cast("int")),
            before_reward=min_fold(when(RowKind.REWARD.rows, prior_context_count)),
        )
    )
    return timeline.rows.where(RowKind.ASSIGNMENT.rows).select(
        col("id").alias("assignment_id"),
        "experiment_id",
        *zero_if_null("n_later_rewards"),
        coalesce("before_reward", prior_context_count).alias("n_earlier_contexts"),
    )


def dataset_frozen_at_date(
    spark: SparkSession, source: str, freeze: str = "2024-05-01 00:00:00"
) -> DataFrame:
    """Build a point-in-time snapshot of assignments and rewards from rows before ``freeze`` (UTC).

    Reward variables are inferred from the snapshot alone. ``revised`` flags assignments whose
    reward or credit differs when computed from the full log.
    """
    log = ExperimentLog.read(spark, source)
    before_cutoff = col("timestamp") < lit(freeze).cast("timestamp_ntz")
    snapshot_df = match_assignments(log.with_rows(log.rows.where(before_cutoff)))
    attribution = struct("reward_value_id", "credited")
    full_df = (
        match_assignments(log)
        .withColumnRenamed("arm_time", "timestamp")
        .where(before_cutoff)
    )
    joined_df = snapshot_df.join(
        full_df.select("assignment_id", attribution.alias("final")), "assignment_id"
    )
    return joined_df.select(
        "assignment_id",
        "experiment_id",
        "learner_id",
        "arm",
        "arm_time",
        "reward_value_id",
        "credited",
        if_credited("reward"),
        (attribution != col("final")).alias("revised"),
    )


def reward_credit_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Report each reward's credited assignment, matched assignment count and attribution status.

    An unmatched reward is ``unmatchable`` if its learner or timestamp is null, ``orphan`` if the
    learner has no prior assignment, and otherwise ``surplus`` (an earlier reward matched first).
    """
    is_assignment = RowKind.ASSIGNMENT.rows
    latest_id = nearest(when(is_assignment, col("id")))
    ledger_df = _group_by_reward(
        _with_next_reward_id(spark, source).earlier(latest=latest_id)
    ).agg(
        count_if(is_assignment).alias("n_assignments"),
        F.max(when(is_assignment, col("id"))).alias("credited_assignment_id"),
        F.max(when(~is_assignment, col("latest"))).alias("latest"),
    )
    is_credited = col("n_assignments") > 0
    status = (
        when(is_credited, "credited")
        .when(present("alone"), "unmatchable")
        .when(~present("latest"), "orphan")
        .otherwise("surplus")
    )
    return ledger_df.select(
        "reward_value_id",
        "experiment_id",
        "learner_id",
        "n_assignments",
        "credited_assignment_id",
        when(is_credited, col("latest")).alias("latest_assignment_id"),
        status.alias("status"),
    )


def reward_arm_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """List rewards whose logged arm differs from the arm credited by time-based matching.

    ``better_assignment_id`` is the learner's most recent prior assignment to the logged arm.
    """
    assignment_id = when(RowKind.ASSIGNMENT.rows, col("id"))
    timeline = _with_next_reward_id(spark, source).earlier(
        by=["version_id"], same_arm=nearest(assignment_id)
    )
    attribution_df = _group_by_reward(timeline).agg(
        F.max(assignment_id).alias("assignment_id"),
        max_by("version_id", assignment_id).alias("assigned_version_id"),
        F.max(when(RowKind.REWARD.rows, col("version_id"))).alias("reward_version_id"),
        F.max(when(RowKind.REWARD.rows, col("same_arm"))).alias("better_assignment_id"),
    )
    return attribution_df.where("assigned_version_id != reward_version_id").select(
        "reward_value_id",
        "experiment_id",
        "assignment_id",
        "assigned_version_id",
        "reward_version_id",
        "better_assignment_id",
    )


def one_to_one_reward_matching(spark: SparkSession, source: str) -> DataFrame:
    """Match each reward to the learner's most recent unmatched assignment (LIFO).

    This is equivalent to bracket matching. A running sum of assignments minus rewards gives each
    row a nesting depth, and each assignment is matched to the next reward at the same depth, so
    no iteration is needed.
    """
    balance_delta = when(RowKind.ASSIGNMENT.rows, 1).otherwise(-1)
    reward = when(RowKind.REWARD.rows, struct("id", "value", "timestamp"))
    timeline = (
        build_reward_timeline(ExperimentLog.read(spark, source))
        .earlier(inclusive=True, balance=total(balance_delta))
        .with_columns(depth=col("balance") + RowKind.REWARD.rows.cast("int"))
        .later(by=["depth"], answer=nearest(reward))
    )
    return timeline.rows.where(RowKind.ASSIGNMENT.rows).select(
        col("id").alias("assignment_id"),
        "experiment_id",
        col("answer.id").alias("reward_value_id"),
        col("answer.value").alias("reward"),
        col("answer.timestamp").alias("reward_time"),
    )


def rewards_within_week(
    spark: SparkSession, source: str, hours: int = 168
) -> DataFrame:
    """Aggregate the learner's rewards over a window of ``hours`` after each assignment.

    A reward may count toward multiple assignments. The mean and maximum ignore non-finite values.
    """
    log = ExperimentLog.read(spark, source)
    finite_value = finite_or_null(col("value"))
    window_stats_df = log.assignments_against(log.rewards()).fold_following(
        timedelta(hours=hours),
        n_rewards=total(lit(1)),
        n_values=total(finite_value.isNotNull().cast("int")),
        value_sum=total(finite_value),
        max_reward=max_fold(finite_value),
        last_reward_time=max_fold(col("timestamp")),
    )
    return window_stats_df.select(
        "assignment_id",
        "experiment_id",
        *zero_if_null("n_rewards"),
        try_divide("value_sum", "n_values").alias("mean_reward"),
        "max_reward",
        "last_reward_time",
    )


def assignment_all_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Match each assignment to the next value of every outcome variable.

    Outcome variables are all of the experiment's candidate reward variables. As with rewards,
    a value shared by several assignments is credited to the highest assignment ID.
    """
    log = ExperimentLog.read(spark, source)
    outcomes = log.with_roles(log.may_be_reward & (col("n_tagged") > 0))
    asof_join = log.assignments_against(outcomes)
    matched = asof_join.fold_per(
        "variable_id",
        Direction.FORWARD,
        outcome=nearest(struct("id", "value", "timestamp")),
    )
    attributed = (
        matched.where(present("variable_id"))
        .with_columns(outcome_value_id=col("outcome.id"))
        .overall(by=["outcome_value_id"], highest=max_fold(col("assignment_id")))
    )
    return attributed.rows.select(
        "assignment_id",
        *VARIABLE_KEYS,
        "outcome_value_id",
        col("outcome.value").alias("outcome_value"),
        col("outcome.timestamp").alias("outcome_time"),
        (col("assignment_id") == col("highest")).alias("credited"),
    )


def _with_next_reward_id(spark: SparkSession, source: str) -> Timeline:
    """Add ``reward_value_id``: a reward's own ID, or the next reward's ID for an assignment."""
    reward_id = nearest(when(RowKind.REWARD.rows, col("id")))
    timeline = build_reward_timeline(ExperimentLog.read(spark, source))
    return timeline.later(inclusive=True, reward_value_id=reward_id)


def _group_by_reward(timeline: Timeline) -> GroupedData:
    df = timeline.rows.where(present("reward_value_id"))
    return df.groupBy(*timeline.keys, "reward_value_id")
