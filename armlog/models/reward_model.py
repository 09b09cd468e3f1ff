"""Reward model that predicts each arm's reward from learner features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_entries,
    map_from_entries,
    struct,
    transform,
    when,
)

from armlog.functions.values import present
from armlog.models.features import Scaling
from armlog.models.linear import (
    dot,
    normal_equations,
    ridge_penalties,
    solve_normal_equations,
)
from armlog.sources.scratch import Lookup

# With standardised features, a penalty is equivalent to that many pseudo-examples with no effect.
_SHARED_PENALTY = 30.0
_ARM_LEVEL_PENALTY = 20.0
_ARM_SLOPE_PENALTY = 100.0


@dataclass(frozen=True)
class RewardModel:
    """A shared ridge regression per group, plus per-arm regressions shrunk towards it.

    Predictions for an arm with little data stay close to the experiment-wide model, and unseen
    arms fall back to it.
    """

    scaling: Scaling
    coefficients: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, keys: Sequence[str]) -> "RewardModel":
        """Fit on the ``reward``, ``arm`` and ``known`` columns. Scans ``examples`` repeatedly."""
        scaling = Scaling.fit(examples, keys, standardise=True)
        # Emit each example twice: once for its arm, and once with a null arm for the shared model.
        arm_or_null = explode(array_distinct(array("arm", lit(None))))
        exploded_df = scaling.with_features(examples).withColumn("arm", arm_or_null)
        shared_coefs = F.max(when(~present("arm"), col("alone"))).over(
            Window.partitionBy(*keys)
        )
        arm_coefs = solve_normal_equations(
            ridge_penalties(_ARM_LEVEL_PENALTY, _ARM_SLOPE_PENALTY), col("shared")
        )
        arm_entry = when(present("arm"), struct("arm", "shrunk"))
        coefficients = (
            normal_equations(exploded_df, [*keys, "arm"], col("reward"))
            .withColumn(
                "alone", solve_normal_equations(ridge_penalties(0, _SHARED_PENALTY))
            )
            .withColumn("shared", shared_coefs)
            .withColumn("shrunk", arm_coefs)
            .groupBy(*keys, "shared")
            .agg(map_from_entries(collect_list(arm_entry)).alias("by_arm"))
        )
        return cls(scaling, Lookup.measured(coefficients).rows)

    def predict(self, assignments: DataFrame) -> DataFrame:
        """Add a ``prediction`` column for the assigned arm, or null if the group has no model."""
        arm_coefs = expr("coalesce(by_arm[arm], shared)")
        joined_df = self._with_coefficients(assignments)
        return joined_df.select(
            *assignments.columns, dot("features", arm_coefs).alias("prediction")
        )

    def recommend(self, assignments: DataFrame) -> DataFrame:
        """Add the highest-scoring arm as ``recommended_arm``, along with its ``prediction``."""
        candidates = transform(
            map_entries("by_arm"),
            lambda entry: struct(
                dot("features", entry["value"]).alias("prediction"),
                entry["key"].alias("recommended_arm"),
            ),
        )
        scored_df = self._with_coefficients(assignments).withColumn(
            "best", array_max(candidates)
        )
        return scored_df.select(*assignments.columns, "best.*")

    def _with_coefficients(self, assignments: DataFrame) -> DataFrame:
        features_df = self.scaling.with_features(assignments)
        return features_df.join(self.coefficients, self.scaling.keys, "left")
