"""Regressions that report coefficients for learner response, reward and arm effects."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    map_from_entries,
    sort_array,
    struct,
)

from armlog.functions.values import is_true, present
from armlog.models.features import Scaling, with_context_values
from armlog.models.linear import (
    fit_logistic,
    normal_equations,
    ridge_penalties,
    solve_normal_equations,
)
from armlog.plans.kinds import ARM_KEYS, LEARNER_KEYS, RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import Matching, has_arm_outcome, match_assignments
from armlog.sources.scratch import materialize_lookup, checkpoint_dataframe, materialize


def fit_response_model(spark: SparkSession, source: str, hours: int = 24) -> DataFrame:
    """Fit a logistic regression per experiment of whether a learner responds within ``hours``.

    The features are the standardised contexts known at assignment time. Every coefficient,
    including the intercept, has a standard normal prior. A reward matched to several assignments
    counts as a response to each of them.
    """
    log = ExperimentLog.read(spark, source)
    keys = ["experiment_id"]
    matching = Matching.of(log, RowKind.REWARD, RowKind.CONTEXT, credit=False)
    assignments = with_context_values(
        matching.where(present("learner_id", "timestamp")), defaults=True
    )
    responded = is_true(col("reward_time") - col("arm_time") <= timedelta(hours=hours))
    examples = checkpoint_dataframe(
        assignments.select(*keys, "known", responded.cast("double").alias("label"))
    )
    scaling = Scaling.fit(examples, keys, standardise=True)
    features = checkpoint_dataframe(scaling.with_features(examples).drop("known"))
    return scaling.coefficient_rows(fit_logistic(features, keys))


def fit_linear_reward_model(
    spark: SparkSession, source: str, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per arm of reward on the centred contexts known at assignment time.

    ``penalty`` is the L2 penalty on the context coefficients; the intercept is not penalised.
    """
    matching = Matching.of(
        ExperimentLog.read(spark, source), RowKind.REWARD, RowKind.CONTEXT
    )
    assignments = with_context_values(
        matching.with_credit().where(has_arm_outcome()), defaults=True
    )
    examples = checkpoint_dataframe(assignments.select(*ARM_KEYS, "known", "reward"))
    scaling = Scaling.fit(examples, ARM_KEYS, standardise=False)
    equations = normal_equations(
        scaling.with_features(examples), ARM_KEYS, col("reward")
    )
    coefficients = solve_normal_equations(ridge_penalties(0, penalty))
    return scaling.coefficient_rows(equations.withColumn("coefficients", coefficients))


def learner_adjusted_arm_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each arm's mean reward, adjusted for the learners who received it.

    The model is reward = arm effect + learner offset, with an L2 penalty on the offsets. Given the
    arm effects, a learner's optimal offset is their residual sum divided by (reward count + 1).
    Substituting this leaves one equation per arm, so no iteration is needed.
    """
    outcomes = match_assignments(ExperimentLog.read(spark, source)).where(
        has_arm_outcome()
    )
    agg_exprs = (count("*").alias("n"), F.sum("reward").alias("earned"))
    learner_arm_totals = materialize(
        outcomes.groupBy(*LEARNER_KEYS, "arm").agg(*agg_exprs)
    )
    arm_stats = learner_arm_totals.groupBy(*ARM_KEYS).agg(
        F.sum("n").alias("n"), (F.sum("earned") / F.sum("n")).alias("plain_mean")
    )
    sorted_arms = sort_array(collect_list(struct("arm", "n", "plain_mean")))
    experiments = materialize_lookup(
        arm_stats.groupBy("experiment_id").agg(sorted_arms.alias("arms"))
    )
    learners = (
        learner_arm_totals.groupBy(*LEARNER_KEYS)
        .agg(
            map_from_entries(collect_list(struct("arm", "n"))).alias("visits"),
            F.sum("earned").alias("earned"),
            (-1 / (F.sum("n") + 1)).alias("weight"),
        )
        .join(experiments, "experiment_id")
        .withColumn(
            "features", expr("transform(arms.arm, arm -> coalesce(visits[arm], 0D))")
        )
    )
    weight = col("weight")
    equations = normal_equations(
        learners, ["experiment_id"], weight * col("earned"), weight
    )
    arm_effects = solve_normal_equations(
        col("arms.n").cast("array<double>"), prior=col("arms.plain_mean")
    )
    solved = equations.join(experiments, "experiment_id").withColumn(
        "adjusted_mean", arm_effects
    )
    by_arm = solved.select("experiment_id", inline(arrays_zip("arms", "adjusted_mean")))
    return by_arm.select("experiment_id", "arms.*", "adjusted_mean")
