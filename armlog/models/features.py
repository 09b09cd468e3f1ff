"""Build model features from the contexts known at assignment time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    map_from_entries,
    posexplode_outer,
    sort_array,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from armlog.functions.values import finite_or_null
from armlog.plans.matching import Matching
from armlog.sources.scratch import materialize_lookup


def with_context_values(matching: Matching, defaults: bool) -> DataFrame:
    """Return the assignments with a ``known`` map from variable id to prior context value.

    Non-finite values are dropped, as are imputed values unless ``defaults`` is set. There is no
    fallback to an older value.
    """
    is_valid = finite_or_null(col("value")).isNotNull() & (
        lit(defaults) | ~col("imputed")
    )
    entry = when(is_valid, struct("variable_id", "value"))
    assignments = matching.with_contexts("known", entry, prior=True).assignments()
    return assignments.withColumn("known", map_from_entries("known"))


@dataclass(frozen=True)
class Scaling:
    """Feature selection and scaling parameters for each group of examples.

    ``groups`` holds the group keys, the example count ``n``, and ``scales``: the variable_id, mean
    and spread of every non-constant variable, sorted by id.
    """

    keys: list[str]
    groups: DataFrame

    @classmethod
    def fit(
        cls, examples: DataFrame, keys: Sequence[str], standardise: bool
    ) -> "Scaling":
        """Fit the scaling on the ``known`` values. The spread is 1 unless ``standardise`` is set."""
        entries = posexplode_outer("known").alias("index", "variable_id", "value")
        variable_stats = (
            examples.select(*keys, entries)
            .groupBy(*keys, "variable_id")
            .agg(
                count_if(zeroifnull("index") == 0).alias("n_first"),
                avg("value").alias("mean"),
                (stddev_pop("value") if standardise else lit(1.0)).alias("spread"),
                (F.min("value") < F.max("value")).alias("varies"),
            )
        )
        scale = when(col("varies"), struct("variable_id", "mean", "spread"))
        groups = variable_stats.groupBy(*keys).agg(
            F.sum("n_first").alias("n"), sort_array(collect_list(scale)).alias("scales")
        )
        return cls(list(keys), materialize_lookup(groups))

    def with_features(self, examples: DataFrame) -> DataFrame:
        """Add ``features``: 1 for the intercept, followed by the scaled values (0 if missing)."""
        scaled = "nanvl(coalesce(try_divide(known[s.variable_id] - s.mean, s.spread), 0D), 0D)"
        features = expr(f"concat(array(1D), transform(scales, s -> {scaled}))")
        with_scales = examples.join(self.groups.drop("n"), self.keys, "left")
        return with_scales.withColumn("features", features).drop("scales")

    def coefficient_rows(self, models: DataFrame) -> DataFrame:
        """Explode ``coefficients`` into one row each. The intercept has a null variable_id."""
        terms = expr("concat(array(bigint(NULL)), scales.variable_id)").alias(
            "variable_id"
        )
        term_cols = inline(arrays_zip(terms, col("coefficients").alias("coefficient")))
        exploded = models.join(self.groups, self.keys).select(
            *self.keys, "n", term_cols
        )
        return exploded.select(*self.keys, "variable_id", "n", "coefficient")
