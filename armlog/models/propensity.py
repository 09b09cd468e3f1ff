"""Estimate the probability that the logging policy assigned the arm a new policy recommends.

A logging policy may depend on contexts and change over time. First, a ridge regression per policy
and arm, fitted on the contexts and step functions of them, scores how likely a learner is to get
that arm. Assignments are then stratified by policy, week, recommended arm and score bucket, and
the propensity is the fraction of the stratum that received the arm (Rosenbaum and Rubin, 1984).
The score therefore needs to rank learners well, but need not be a calibrated probability.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
    size,
    transform,
    when,
)

from armlog.functions.times import truncate_to_week
from armlog.functions.values import null_safe_join, present
from armlog.models.features import Scaling
from armlog.models.linear import (
    dot,
    normal_equations,
    ridge_penalties,
    solve_normal_equations,
)
from armlog.plans.catalog import with_name
from armlog.plans.kinds import UNIFORM_POLICY
from armlog.sources.scratch import Lookup, materialize_lookup, materialize

# In standard deviations from a context's mean.
_STEP_THRESHOLDS = (-1.0, -0.5, 0.0, 0.5, 1.0)
# Buckets are narrower at low propensities, where a small error has a large effect on the inverse.
_CLASS_BOUNDS = (0.05, 0.15, 0.3, 0.5, 0.7)
_L2_PENALTY = 10.0


def with_propensity(
    recommendations: DataFrame,
    examples: DataFrame,
    scaling: Scaling,
    policies: DataFrame,
) -> DataFrame:
    """Add the ``propensity`` of each row's ``recommended_arm``, or null if it is 0.

    Each row is scored by a model fitted on the ``examples`` with the same ``scaling`` keys. A
    uniform policy is independent of time and context, so it is not stratified by week or score.
    """
    models = _fit_assignment_model(examples, scaling).withColumnRenamed(
        "arm", "recommended_arm"
    )
    join_keys = [*scaling.keys, "policy_id", "recommended_arm"]
    scored = null_safe_join(
        _with_step_features(recommendations, scaling), models, join_keys, "left"
    )
    scored = scored.withColumn("score", dot("features", "coefficients"))
    is_adaptive = ~col("policy").eqNullSafe(UNIFORM_POLICY)
    score_bucket = sum((col("score") > bound).cast("int") for bound in _CLASS_BOUNDS)
    stratified = materialize(
        with_name(scored, policies, "policy_id", "policy").select(
            *recommendations.drop("known").columns,
            when(is_adaptive, truncate_to_week(col("arm_time"))).alias("period"),
            when(is_adaptive, score_bucket).alias("score_class"),
        )
    )
    stratum_keys = [
        "experiment_id",
        "policy_id",
        "period",
        "recommended_arm",
        "score_class",
    ]
    propensity = avg(expr("int(arm = recommended_arm)")).alias("propensity")
    propensities = materialize_lookup(
        stratified.groupBy(*stratum_keys).agg(propensity).where("propensity > 0")
    )
    return null_safe_join(stratified, propensities, stratum_keys, "left")


def _with_step_features(df: DataFrame, scaling: Scaling) -> DataFrame:
    indicators = transform(
        F.slice("features", 2, size("features")),
        lambda value: array(
            *((value > threshold).cast("double") for threshold in _STEP_THRESHOLDS)
        ),
    )
    features = concat("features", flatten(indicators))
    return scaling.with_features(df).withColumn("features", features)


def _fit_assignment_model(examples: DataFrame, scaling: Scaling) -> DataFrame:
    """Fit the ``coefficients`` that predict whether a policy assigns each ``arm``."""
    policy_keys = [*scaling.keys, "policy_id"]
    # Duplicate each row with a null arm to get the policy-wide Gram matrix, which all arms share.
    exploded = _with_step_features(examples, scaling).withColumn(
        "arm", explode(array("arm", lit(None)))
    )
    gram_matrix = F.max(when(~present("arm"), col("products"))).over(
        Window.partitionBy(*policy_keys)
    )
    equations = normal_equations(exploded, [*policy_keys, "arm"], lit(1.0)).withColumn(
        "products", gram_matrix
    )
    coefficients = solve_normal_equations(ridge_penalties(0, _L2_PENALTY)).alias(
        "coefficients"
    )
    models = equations.where(present("arm")).select(*policy_keys, "arm", coefficients)
    return Lookup.measured(models).rows
