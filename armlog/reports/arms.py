"""Reward metrics by arm and policy. Only credited rewards with a finite value are included."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    expr,
    grouping,
    lit,
    sqrt,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from armlog.functions.times import truncate_to_week
from armlog.functions.values import finite_or_null, present, zero_if_null
from armlog.operators.folds import max_fold, nearest, total
from armlog.operators.timeline import Timeline
from armlog.plans.catalog import filter_by_keys, with_name
from armlog.plans.kinds import (
    ARM_KEYS,
    BRANCH_NAME,
    UNIFORM_POLICY,
    VARIABLE_KEYS,
    RowKind,
)
from armlog.plans.log import ClassifiedRows, ExperimentLog
from armlog.plans.matching import (
    Matching,
    context_struct,
    lookup_context,
    has_arm_outcome,
    match_assignments,
    outcome,
)
from armlog.sources.tables import read_table


def arm_reward_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up assignment count, response rate and mean reward by arm, policy and experiment."""
    matched = match_assignments(ExperimentLog.read(spark, source)).withColumn(
        "earned", outcome()
    )
    keys = ["experiment_id", "policy_id", "arm"]
    level = (
        when(grouping("policy_id") == 1, "experiment")
        .when(grouping("arm") == 1, "policy")
        .otherwise("arm")
    )
    rollup = matched.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        count("*").alias("n_assignments"),
        count("earned").alias("n_rewards"),
        (count("earned") / count("*")).alias("response_rate"),
        avg("earned").alias("mean_reward"),
        stddev_samp("earned").alias("sd_reward"),
        level.alias("level"),
    )
    return rollup.select("level", *rollup.columns[:-1])


def arm_pair_contrasts(spark: SparkSession, source: str) -> DataFrame:
    """Compare mean rewards for each pair of arms in an experiment using Welch's t statistic.

    Each arm needs at least two rewards. Rewards are aggregated per arm before the self-join.
    """
    outcomes = match_assignments(ExperimentLog.read(spark, source)).where(
        has_arm_outcome()
    )
    summary = struct(
        "arm",
        count("*").alias("n"),
        avg("reward").alias("mean"),
        (var_samp("reward") / count("*")).alias("squared_error"),
        (F.min("reward") < F.max("reward")).alias("varies"),
    )
    arm_stats = (
        outcomes.groupBy(*ARM_KEYS)
        .agg(summary.alias("a"))
        .where(col("a.n") > 1)
        .drop("arm")
    )
    a, b = col("a"), col("b")
    pairs = arm_stats.join(
        arm_stats.withColumnRenamed("a", "b"), "experiment_id"
    ).where(a["arm"] < b["arm"])
    mean_diff = a["mean"] - b["mean"]
    std_error = sqrt(a["squared_error"] + b["squared_error"])
    return pairs.select(
        "experiment_id",
        a["arm"].alias("arm_a"),
        b["arm"].alias("arm_b"),
        a["n"].alias("n_a"),
        b["n"].alias("n_b"),
        mean_diff.alias("difference"),
        std_error.alias("std_error"),
        when(a["varies"] | b["varies"], try_divide(mean_diff, std_error)).alias("t"),
    )


def policy_lift_over_uniform(spark: SparkSession, source: str) -> DataFrame:
    """Compare each policy's mean reward with uniform assignment in the same experiment and week.

    Policies are grouped by name; unnamed policies are excluded.
    """
    rewarded = match_assignments(ExperimentLog.read(spark, source)).where(
        outcome().isNotNull()
    )
    weekly_means = (
        with_name(
            rewarded, read_table(spark, source, "policies"), "policy_id", "policy"
        )
        .where(present("policy"))
        .groupBy(
            "experiment_id", truncate_to_week(col("arm_time")).alias("week"), "policy"
        )
        .agg(count("*").alias("n"), avg("reward").alias("mean_reward"))
    )
    is_uniform = col("policy") == UNIFORM_POLICY
    week_window = Window.partitionBy("experiment_id", "week")
    with_baseline = weekly_means.withColumns(
        {
            "n_uniform": F.max(when(is_uniform, col("n"))).over(week_window),
            "mean_uniform": F.max(when(is_uniform, col("mean_reward"))).over(
                week_window
            ),
        }
    )
    return with_baseline.where(~is_uniform).select(
        *weekly_means.columns,
        *zero_if_null("n_uniform"),
        "mean_uniform",
        (col("mean_reward") - col("mean_uniform")).alias("lift"),
    )


def weighted_arm_values(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each arm's mean reward with inverse-propensity weights.

    An assignment's propensity is its arm's share of that policy's assignments on that day,
    which corrects for policies that shift their traffic over time.
    """
    stratum_keys = ["experiment_id", "policy_id", "day"]
    daily_stats = (
        match_assignments(ExperimentLog.read(spark, source))
        .where(present("arm", "arm_time"))
        .withColumn("day", to_date("arm_time"))
        .groupBy(*stratum_keys, "arm")
        .agg(
            count("*").alias("assigned"),
            count(outcome()).alias("answered"),
            F.sum(outcome()).alias("earned"),
        )
    )
    weight = col("weight")
    n_rewards = col("answered")
    stratum_total = F.sum("assigned").over(Window.partitionBy(*stratum_keys))
    weighted = daily_stats.withColumn("weight", stratum_total / col("assigned")).where(
        n_rewards > 0
    )
    return weighted.groupBy(*ARM_KEYS).agg(
        F.sum(n_rewards).alias("n"),
        (F.sum("earned") / F.sum(n_rewards)).alias("plain_mean"),
        (F.sum(weight * col("earned")) / F.sum(weight * n_rewards)).alias(
            "weighted_mean"
        ),
        (F.sum(weight * n_rewards) ** 2 / F.sum(weight * weight * n_rewards)).alias(
            "effective_n"
        ),
    )


def reward_by_context_level(spark: SparkSession, source: str) -> DataFrame:
    """Break down each arm's mean reward by dataset context level: low, high or unknown.

    A value is low if it is at or below the lower median of the known values among the
    experiment's rewarded assignments. Missing, imputed and non-finite values are unknown.
    """
    log = ExperimentLog.read(spark, source)
    n = col("n")
    is_known = present("value")
    variables = log.roles.where(
        RowKind.CONTEXT.rows & expr("n_tagged < n_rows")
    ).select(*VARIABLE_KEYS)
    matched = (
        Matching.of(log, RowKind.REWARD, RowKind.CONTEXT)
        .with_credit()
        .where(has_arm_outcome())
        .with_contexts("contexts", context_struct("variable_id", "value", "imputed"))
        .assignments()
        .join(variables, "experiment_id")
        .withColumn("context", lookup_context("contexts"))
    )
    value = when(~col("context.imputed"), finite_or_null(col("context.value"))).alias(
        "value"
    )
    value_stats = matched.groupBy(*VARIABLE_KEYS, value, "arm").agg(
        count("*").alias("n"),
        F.sum("reward").alias("earned"),
        bool_or(present("context")).alias("found"),
    )
    # A value is <= the lower median iff fewer than half of the known values are strictly smaller.
    is_new_value = ~col("previous").eqNullSafe(col("value"))
    size = log.size_by_experiment(RowKind.REWARD)
    ranked = (
        Timeline.of(value_stats, VARIABLE_KEYS, ["value", "arm"], size, costly=True)
        .earlier(before=total(when(is_known, n)), previous=nearest(col("value")))
        .earlier(
            inclusive=True, below=max_fold(when(is_new_value, zeroifnull("before")))
        )
        .overall(n_known=total(when(is_known, n)), in_use=max_fold(col("found")))
    )
    level = (
        when(~is_known, "unknown")
        .when(col("below") * 2 < col("n_known"), "low")
        .otherwise("high")
    )
    return (
        ranked.rows.where("in_use")
        .groupBy(*VARIABLE_KEYS, level.alias("level"), "arm")
        .agg(F.sum(n).alias("n"), (F.sum("earned") / F.sum(n)).alias("mean_reward"))
    )


def sampler_branch_rewards(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the rewards of mixed policies by the branch that selected the arm.

    A mixed policy logs its branch in a metadata row at most one second before the assignment.
    """
    log = ExperimentLog.read(spark, source)
    is_branch = col("name") == BRANCH_NAME
    mixed_log = log.part(
        filter_by_keys(log.rows, log.roles.where(is_branch), "experiment_id")
    )
    # Read branch rows separately: the branch variable may also be the experiment's reward variable.
    branch_rows = mixed_log.with_roles(is_branch).withColumns(
        {"kind": lit(RowKind.RESERVED.value), "note": struct("timestamp", "text")}
    )
    rows = mixed_log.of_kind(RowKind.ASSIGNMENT, RowKind.REWARD).unionByName(
        branch_rows, allowMissingColumns=True
    )
    matching = Matching.of(
        ClassifiedRows(rows, log.size()), RowKind.REWARD, RowKind.RESERVED
    )
    matched = matching.with_latest("last_note", col("note")).with_credit().assignments()
    within_tolerance = col("arm_time") - col("last_note.timestamp") <= timedelta(
        seconds=1
    )
    return (
        matched.withColumn("branch", col("last_note.text"))
        .where(within_tolerance & present("branch"))
        .groupBy("experiment_id", "branch")
        .agg(
            count("*").alias("n_assignments"),
            count(outcome()).alias("n_rewards"),
            avg(outcome()).alias("mean_reward"),
        )
    )
