"""Data quality reports for context columns: coverage, leakage, distribution and balance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from armlog.functions.times import hours_between
from armlog.functions.values import finite_or_null, present
from armlog.operators.quantiles import describe_groups
from armlog.plans.kinds import VARIABLE_KEYS, RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import (
    Matching,
    context_struct,
    lookup_context,
    match_prior_contexts,
    explode_contexts,
)


def context_coverage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report completeness, imputation counts and staleness for each context in each dataset.

    A context's age is the time from its measurement to the assignment's cutoff.
    """
    log = ExperimentLog.read(spark, source)
    matching = Matching.of(log, RowKind.REWARD, RowKind.CONTEXT, credit=False)
    fields = context_struct("variable_id", "value", "time", "imputed")
    age_hours = hours_between(col("time"), col("cutoff"))
    coverage = (
        explode_contexts(matching.with_contexts("contexts", fields))
        .groupBy(*VARIABLE_KEYS)
        .agg(
            count("*").alias("n_found"),
            count_if("imputed").alias("n_imputed"),
            count_if(~present("value")).alias("n_null"),
            avg(age_hours).alias("mean_age_hrs"),
            F.max(age_hours).alias("max_age_hrs"),
        )
    )
    assignment_counts = log.roles.where(log.is_assignment_variable).select(
        "experiment_id", col("n_rows").alias("n_assignments")
    )
    metric_cols = [name for name in coverage.columns if name not in VARIABLE_KEYS]
    return coverage.join(assignment_counts, "experiment_id").select(
        *VARIABLE_KEYS, "n_assignments", *metric_cols
    )


def context_leakage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count dataset contexts measured at or after assignment, which the arm may have affected.

    Of these, ``n_new`` had no value before the assignment and ``n_changed`` had a different one.
    """
    contexts = explode_contexts(
        Matching.of(
            ExperimentLog.read(spark, source),
            RowKind.REWARD,
            RowKind.CONTEXT,
            credit=False,
        )
        .with_contexts("earlier", context_struct("variable_id", "value"), prior=True)
        .with_contexts("contexts", context_struct("variable_id", "value", "time"))
    )
    prior_context = lookup_context("earlier")
    is_post_assignment = col("time") >= col("arm_time")
    has_changed = prior_context.isNotNull() & ~prior_context["value"].eqNullSafe(
        col("value")
    )
    return contexts.groupBy(*VARIABLE_KEYS).agg(
        count("*").alias("n_found"),
        count_if(is_post_assignment).alias("n_after"),
        count_if(is_post_assignment & prior_context.isNull()).alias("n_new"),
        count_if(is_post_assignment & has_changed).alias("n_changed"),
    )


def context_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each context variable per experiment, with exact quartiles.

    Imputed defaults are counted separately; statistics cover only finite, non-imputed values.
    """
    log = ExperimentLog.read(spark, source)
    imputed = col("imputed")
    quartiles = {"q25": 0.25, "median": 0.5, "q75": 0.75}
    measured_value = when(~imputed, finite_or_null(col("value")))
    size = log.size_by_experiment(RowKind.CONTEXT)
    group_stats = describe_groups(
        log.contexts(), [*VARIABLE_KEYS, "imputed"], measured_value, quartiles, size
    )
    return group_stats.groupBy(*VARIABLE_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(when(imputed, col("n_rows")).otherwise(0)).alias("n_imputed"),
        F.sum("n").alias("n_measured"),
        *(F.max(name).alias(name) for name in ("mean", "sd", "min", "max", *quartiles)),
    )


def context_balance_by_arm(spark: SparkSession, source: str) -> DataFrame:
    """Check covariate balance across arms using pre-assignment contexts.

    ``std_difference`` is the standardised mean difference: the arm's mean minus the mean of all
    other arms, divided by the standard deviation of all arms combined.
    """
    log = ExperimentLog.read(spark, source)
    value = col("value")
    arm_stats = (
        match_prior_contexts(log, "variable_id", "value")
        .where(present("arm") & finite_or_null(value).isNotNull())
        .groupBy(*VARIABLE_KEYS, "arm")
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
        )
    )
    n = col("n")
    mean = col("mean")
    variable_window = Window.partitionBy(*VARIABLE_KEYS)

    def sum_all_arms(column: Column) -> Column:
        return F.sum(column).over(variable_window)

    def sum_other_arms(column: Column) -> Column:
        """Add prefix and suffix sums; subtracting a dominant arm from the total loses precision."""
        windows = (
            variable_window.orderBy(order) for order in (asc("arm"), desc("arm"))
        )
        partial_sums = (
            F.sum(column).over(w.rowsBetween(Window.unboundedPreceding, -1))
            for w in windows
        )
        return sum(zeroifnull(partial_sum) for partial_sum in partial_sums)

    pooled_stats = arm_stats.withColumns(
        {
            "other_mean": try_divide(sum_other_arms(n * mean), sum_other_arms(n)),
            "offset": mean - sum_all_arms(n * mean) / sum_all_arms(n),
            "varies": F.min("min").over(variable_window)
            < F.max("max").over(variable_window),
        }
    )
    sum_of_squares = sum_all_arms(n * (col("variance") + col("offset") ** 2))
    sd = when(col("varies"), sqrt(try_divide(sum_of_squares, sum_all_arms(n) - 1)))
    std_difference = try_divide(mean - col("other_mean"), sd).alias("std_difference")
    return pooled_stats.select(
        *VARIABLE_KEYS, "arm", n, mean, "other_mean", std_difference
    )
