"""Reward latency: the time from an assignment to its credited reward, regardless of value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    percentile_approx,
    product,
    when,
)

from armlog.functions.times import MICROS_PER_SECOND, hours_between, micros_between
from armlog.functions.values import present
from armlog.operators.quantiles import describe_groups
from armlog.operators.slicing import Size
from armlog.plans.kinds import RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import latency_hours, match_assignments
from armlog.sources.scratch import materialize_lookup

_BUCKET_SECONDS = (0, 60, 600, 3_600, 21_600, 86_400, 604_800)
_APPROX_QUANTILES = {"q25_hrs": 0.25, "q50_hrs": 0.5, "q75_hrs": 0.75, "q99_hrs": 0.99}


def summarise_latency(
    df: DataFrame, keys: Sequence[str], size: Size | None = None
) -> DataFrame:
    """Compute the count, maximum, mean and exact quartiles of latency per group.

    Latency is the hours from ``arm_time`` to ``reward_time``. A group in which no row has both
    timestamps gets a count of 0 and null statistics.
    """
    quartiles = {"q25": 0.25, "q75": 0.75}
    summary = describe_groups(df, keys, latency_hours(), quartiles, size=size)
    metric_cols = (
        col(name).alias(f"{name}_diff_hrs") for name in ("max", "mean", *quartiles)
    )
    return summary.select(*keys, "n", *metric_cols)


def reward_latency(spark: SparkSession, source: str) -> DataFrame:
    """List every credited reward with its latency in hours."""
    return _get_credited_assignments(ExperimentLog.read(spark, source)).select(
        "assignment_id",
        "experiment_id",
        "reward_value_id",
        latency_hours().alias("diff_hrs"),
    )


def reward_latency_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise reward latency per experiment directly from the log, without exported files."""
    log = ExperimentLog.read(spark, source)
    return summarise_latency(
        _get_credited_assignments(log),
        ["experiment_id"],
        log.size_by_experiment(RowKind.REWARD),
    )


def approx_latency_quantiles(
    spark: SparkSession, source: str, accuracy: int = 4_000
) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of latency from mergeable sketches.

    Each estimate is an observed latency with a relative rank error of at most about
    ``1 / accuracy``.
    """
    probabilities = list(_APPROX_QUANTILES.values())
    by_experiment = _get_credited_assignments(
        ExperimentLog.read(spark, source)
    ).groupBy("experiment_id")
    estimates = by_experiment.agg(
        count("*").alias("n"),
        percentile_approx(latency_hours(), probabilities, accuracy).alias("at"),
    )
    quantile_cols = (
        col("at")[index].alias(name) for index, name in enumerate(_APPROX_QUANTILES)
    )
    return estimates.select("experiment_id", "n", *quantile_cols)


def reward_latency_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Count latencies per experiment and policy, in buckets from under a minute to over a week."""
    latency_seconds = (
        micros_between(col("arm_time"), col("reward_time")) / MICROS_PER_SECOND
    )
    bucket = greatest(
        *(when(col("seconds") >= start, start) for start in _BUCKET_SECONDS)
    )
    bucket_counts = (
        _get_credited_assignments(ExperimentLog.read(spark, source))
        .withColumn("seconds", latency_seconds)
        .groupBy("experiment_id", "policy_id", bucket.alias("from_seconds"))
        .agg(count("*").alias("n"))
    )
    policy_window = Window.partitionBy("experiment_id", "policy_id")
    cumulative_share = F.sum("n").over(policy_window.orderBy("from_seconds")) / F.sum(
        "n"
    ).over(policy_window)
    return bucket_counts.withColumn("cumulative_share", cumulative_share)


def time_to_reward_survival(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the share of assignments still without a reward after each hour (Kaplan-Meier).

    A shared reward counts as an event for all of its assignments. Assignments without a reward
    are right-censored at the experiment's last log timestamp.
    """
    log = ExperimentLog.read(spark, source)
    end_times = materialize_lookup(
        log.rows.groupBy("experiment_id").agg(F.max("timestamp").alias("end"))
    )
    duration_hours = hours_between(col("arm_time"), coalesce("reward_time", "end"))
    hourly_counts = (
        match_assignments(log, credit=False)
        .where(present("learner_id", "arm_time"))
        .join(end_times, "experiment_id")
        .groupBy("experiment_id", ceil(duration_hours).alias("hour"))
        .agg(count("*").alias("n_ended"), count("reward_time").alias("n_rewarded"))
    )
    experiment_window = Window.partitionBy("experiment_id")
    n_at_risk = F.sum("n_ended").over(experiment_window.orderBy(desc("hour")))
    conditional_survival = 1 - col("n_rewarded") / col("n_at_risk")
    return (
        hourly_counts.select(
            "experiment_id", "hour", n_at_risk.alias("n_at_risk"), "n_rewarded"
        )
        .where(col("n_rewarded") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(experiment_window.orderBy("hour")),
        )
    )


def _get_credited_assignments(log: ExperimentLog) -> DataFrame:
    return match_assignments(log).where("credited")
