"""Mergeable aggregates for ``Timeline`` windows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    collect_set,
    flatten,
    greatest,
    last,
    least,
    sort_array,
)


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregate of ``value``. Like SQL aggregates, it ignores nulls.

    ``merge`` merges two partial results, the second of which is nearer to the current row.
    ``combine`` aggregates partial results over a window when ``aggregate`` cannot be reused.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    combine: Callable[[Column, WindowSpec], Column] | None = None
    depends_on_order: bool = False

    def of_parts(self, partials: Column, window: WindowSpec) -> Column:
        """Combine the partial results in ``partials`` over ``window``."""
        return (
            self.combine(partials, window)
            if self.combine
            else self.aggregate(partials).over(window)
        )


def total(value: Column) -> Fold:
    """Return a fold that sums ``value``."""
    return Fold(value, F.sum, lambda far, near: coalesce(far + near, far, near))


def min_fold(value: Column) -> Fold:
    """Return a fold that takes the minimum of ``value``."""
    return Fold(value, F.min, least)


def max_fold(value: Column) -> Fold:
    """Return a fold that takes the maximum of ``value``."""
    return Fold(value, F.max, greatest)


def nearest(value: Column) -> Fold:
    """Return a fold that takes the non-null ``value`` closest to the current row."""
    return Fold(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda far, near: coalesce(near, far),
        depends_on_order=True,
    )


def distinct(value: Column) -> Fold:
    """Return a fold that collects distinct values into an array, for low-cardinality columns."""

    def union_partials(partials: Column, window: WindowSpec) -> Column:
        return array_distinct(flatten(collect_set(sort_array(partials)).over(window)))

    return Fold(
        value,
        collect_set,
        lambda far, near: coalesce(array_union(far, near), near),
        union_partials,
    )
