"""Null, NaN and comparison helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, isnan, when, zeroifnull


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN values with null."""
    return when(~isnan(value), value)


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def present(*col_names: str) -> Column:
    """Check that all of the given columns are non-null."""
    return expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def is_in_numbers(col_name: str, numbers: Iterable[int]) -> Column:
    """Check whether a column is in ``numbers``, avoiding the JVM call per value of ``isin``."""
    in_list = ", ".join(f"{number:d}" for number in sorted(set(numbers)))
    return expr(f"`{col_name}` IN ({in_list})" if in_list else "false")


def varies(col_name: str) -> Column:
    """Return an aggregate that is true if a column has multiple distinct values, including null."""
    is_partly_null = count(col_name).between(1, count("*") - 1)
    return is_partly_null | ~F.min(col_name).eqNullSafe(F.max(col_name))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer cannot inline it downstream."""
    return explode(array(value))


def zero_if_null(*col_names: str) -> list[Column]:
    """Replace nulls with 0 in the given count columns, such as after an outer join."""
    return [zeroifnull(col_name).alias(col_name) for col_name in col_names]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
