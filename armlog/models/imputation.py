"""Impute unmeasured context values, improving on the platform's constant defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    var_samp,
    zeroifnull,
)

from armlog.functions.values import finite_or_null, present
from armlog.operators.skew import salted_join
from armlog.operators.slicing import Size
from armlog.plans.kinds import RowKind
from armlog.plans.log import ExperimentLog
from armlog.sources.scratch import materialize_lookup, materialize


def impute_missing_context(
    spark: SparkSession, source: str, hold_out: int = 10
) -> DataFrame:
    """Estimate each imputed default from the learner's measurements across all experiments.

    The estimate is the learner's mean for the variable, shrunk towards the mean over all learners
    according to its sampling variance relative to the between-learner variance. For evaluation,
    measurements whose id is divisible by ``hold_out`` are excluded from training, estimated as
    well, and flagged ``held_out``. Variables with no training measurements get no estimates.
    """
    log = ExperimentLog.read(spark, source)
    series_keys = ["learner_id", "variable_id"]
    contexts = log.contexts().where(present("learner_id"))
    is_measured = ~col("imputed") & finite_or_null(col("value")).isNotNull()
    is_held_out = is_measured & (col("id") % hold_out == 0)
    learner_stats = materialize(
        contexts.where(is_measured & ~is_held_out)
        .groupBy(*series_keys)
        .agg(
            count("*").alias("n"),
            avg("value").alias("own_mean"),
            var_samp("value").alias("own_variance"),
        )
    )
    # Weight learners equally so that a shared account cannot dominate the overall mean.
    within_var = coalesce(avg("own_variance"), var_samp("own_mean") / 2)
    between_var = greatest(
        var_samp("own_mean") - within_var * avg(1 / col("n")), lit(0)
    )
    variable_stats = learner_stats.groupBy("variable_id").agg(
        avg("own_mean").alias("mean"),
        within_var.alias("noise"),
        between_var.alias("signal"),
    )
    targets = contexts.where(col("imputed") | is_held_out).select(
        "id", *series_keys, "imputed"
    )
    joined = salted_join(
        targets,
        learner_stats,
        series_keys,
        "id",
        "left",
        Size(log.size(RowKind.CONTEXT).rows),
    )
    learner_offset = expr("try_divide(signal, signal + noise / n) * (own_mean - mean)")
    return joined.join(materialize_lookup(variable_stats), "variable_id").select(
        "id",
        "variable_id",
        (~col("imputed")).alias("held_out"),
        (col("mean") + zeroifnull(finite_or_null(learner_offset))).alias("estimate"),
    )
