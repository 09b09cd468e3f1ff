"""Reward prediction, arm recommendation and off-policy evaluation from logged data.

Models use only contexts measured before an assignment, and imputed defaults are treated as
missing. A model is never applied to a learner it was trained on.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from armlog.models.features import with_context_values
from armlog.models.propensity import with_propensity
from armlog.models.reward_model import RewardModel
from armlog.plans.kinds import LEARNER_KEYS, RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import Matching, has_arm_outcome, outcome
from armlog.sources.scratch import checkpoint_dataframe
from armlog.sources.tables import read_table

_EXPERIMENT_KEYS = ["experiment_id"]
_NORMAL_QUANTILE_975 = 1.959964


def predict_assignment_reward(
    spark: SparkSession, source: str, hold_out: int = 5
) -> DataFrame:
    """Predict the reward of each held-out assignment from its arm and prior contexts.

    Learners whose id is divisible by ``hold_out`` are held out; the rest form the training set.
    """
    train_df, test_df = _train_test_split(
        spark, source, hold_out, trains=outcome().isNotNull()
    )
    model = RewardModel.fit(train_df, _EXPERIMENT_KEYS)
    scorable_df = test_df.join(model.coefficients, _EXPERIMENT_KEYS, "left_semi")
    return model.predict(scorable_df).select(
        "assignment_id", "experiment_id", "prediction"
    )


def learn_personalised_arm_policy(
    spark: SparkSession, source: str, hold_out: int = 5
) -> DataFrame:
    """Recommend the best arm for each held-out assignment, given its prior contexts.

    Learners whose id is divisible by ``hold_out`` are held out; the rest form the training set.
    """
    train_df, test_df = _train_test_split(
        spark, source, hold_out, trains=has_arm_outcome()
    )
    model = RewardModel.fit(train_df, _EXPERIMENT_KEYS)
    scorable_df = test_df.join(model.coefficients, _EXPERIMENT_KEYS, "left_semi")
    return model.recommend(scorable_df).select(
        "assignment_id", "experiment_id", "recommended_arm"
    )


def doubly_robust_policy_value(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the mean reward that a personalised policy would have earned in each experiment.

    Uses two-fold cross-fitting by learner: each fold gets its recommendations from a model trained
    on the other. Predictions are then corrected by the inverse-propensity-weighted residuals of
    the assignments that received the recommended arm. The propensities account for the contexts
    seen by the logging policy. The estimate is consistent if either the reward model or the
    propensities are correct (Dudik, Langford and Li, 2011).

    Returns one row per experiment with the reward count ``n`` and ``n_learners``; the observed
    ``logged_value``; the uncorrected ``model_value``; the corrected ``policy_value`` with its
    ``std_error``, clustered by learner, and 95% confidence interval ``low`` to ``high``;
    ``support``, the fraction of rewards whose recommended arm was assigned to any similar learner
    in the same period; and ``effective_n``, the effective sample size of the weighted correction.
    Estimates are null for an experiment whose learners all fall into one fold.
    """
    examples = checkpoint_dataframe(_load_examples(spark, source, has_arm_outcome()))
    fold = pmod(xxhash64("learner_id"), lit(2))
    train_df = examples.withColumn("half", fold)
    model = RewardModel.fit(train_df, [*_EXPERIMENT_KEYS, "half"])
    recommendations = model.recommend(examples.withColumn("half", 1 - fold))
    policies = read_table(spark, source, "policies")
    propensity_df = with_propensity(recommendations, train_df, model.scaling, policies)

    weight = expr("if(arm = recommended_arm, 1 / propensity, 0)")
    correction = weight * (col("reward") - col("prediction"))
    learner_totals = propensity_df.groupBy(*LEARNER_KEYS).agg(
        count("*").alias("size"),
        count("propensity").alias("supported"),
        F.sum("reward").alias("earned"),
        F.sum("prediction").alias("predicted"),
        F.sum(col("prediction") + correction).alias("corrected"),
        F.sum(weight).alias("weights"),
        F.sum(weight**2).alias("squared_weights"),
    )
    size = col("size")
    corrected = col("corrected")
    n = F.sum(size)
    value = F.sum(corrected) / n
    sum_squares = (
        F.sum(corrected**2)
        - 2 * value * F.sum(corrected * size)
        + value**2 * F.sum(size**2)
    )
    std_error = sqrt(F.abs(sum_squares)) / n
    return learner_totals.groupBy("experiment_id").agg(
        n.alias("n"),
        count("*").alias("n_learners"),
        (F.sum("earned") / n).alias("logged_value"),
        (F.sum("predicted") / n).alias("model_value"),
        value.alias("policy_value"),
        std_error.alias("std_error"),
        (value - _NORMAL_QUANTILE_975 * std_error).alias("low"),
        (value + _NORMAL_QUANTILE_975 * std_error).alias("high"),
        (F.sum("supported") / n).alias("support"),
        try_divide(F.sum("weights") ** 2, F.sum("squared_weights")).alias(
            "effective_n"
        ),
    )


def _train_test_split(
    spark: SparkSession, source: str, hold_out: int, trains: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the training examples and the held-out assignments, the latter without rewards."""
    is_held_out = col("learner_id") % hold_out == 0
    examples = checkpoint_dataframe(_load_examples(spark, source, is_held_out | trains))
    return examples.where(~is_held_out), examples.where(is_held_out).drop("reward")


def _load_examples(spark: SparkSession, source: str, condition: Column) -> DataFrame:
    matching = Matching.of(
        ExperimentLog.read(spark, source), RowKind.REWARD, RowKind.CONTEXT
    )
    assignments = with_context_values(
        matching.with_credit().where(condition), defaults=False
    )
    return assignments.drop("reward_value_id", "reward_time", "cutoff", "credited")
