"""Exact quantiles and summary statistics for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. This module instead
counts the values, ranks them on a timeline and selects the required ranks in a plain aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, sqrt, try_divide, when

from armlog.operators.folds import total
from armlog.operators.slicing import Size
from armlog.operators.timeline import Timeline


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    size: Size | None = None,
) -> DataFrame:
    """Compute summary statistics of ``value`` per group, ignoring nulls. All-null groups are kept.

    Returns the keys, ``n_rows``, ``n`` (non-null count), ``mean``, ``sd`` (sample), ``min``,
    ``max`` and one column per entry in ``quantiles``. Quantile q is at zero-based position
    q * (n - 1) in the sorted values, with linear interpolation between positions.
    """
    x, count = col("_value"), col("_count")
    value_counts_df = (
        df.select(*keys, value.alias("_value"))
        .groupBy(*keys, x)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_count", when(x.isNotNull(), col("_rows")).otherwise(0))
    )
    ranked_df = (
        Timeline.of(value_counts_df, keys, ["_value"], size, costly=True)
        .earlier(inclusive=True, _through=total(count))
        .overall(_n=total(count), _sum=total(x * count))
        .rows
    )

    def value_at(rank: Column) -> Column:
        return F.max(
            when((col("_through") - count <= rank) & (rank < col("_through")), x)
        )

    def quantile(q: float) -> Column:
        position = (col("_n") - 1) * q
        lower = value_at(floor(position))
        return lower + (value_at(ceil(position)) - lower) * F.max(
            position - floor(position)
        )

    n = F.sum(count)
    mean = try_divide(col("_sum"), col("_n"))
    sum_of_squares = F.sum(count * (x - mean) * (x - mean))
    return ranked_df.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        n.alias("n"),
        F.max(mean).alias("mean"),
        when(n > 1, sqrt(sum_of_squares / (n - 1))).alias("sd"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        *(quantile(q).alias(name) for name, q in quantiles.items()),
    )
