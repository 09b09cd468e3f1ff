"""Skew-resistant window functions over ordered groups.

A plain window sends each group to one task. A ``Timeline`` does that only for groups that fit,
and splits larger ones into slices of consecutive rows. The window is evaluated within each slice,
and the contribution of the group's other slices is pre-aggregated to one row per slice and
joined back. Results equal those of the plain window.

All steps reuse the first step's shuffle; reversing the direction costs only a local sort. The
number of tasks scales with the row count, which keeps memory per task bounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from armlog.functions.values import null_safe_join
from armlog.operators.folds import Fold, distinct, nearest
from armlog.operators.slicing import SLICE_COLUMN, Size, Slicing
from armlog.sources.scratch import materialize_lookup, materialize


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    EARLIER = "earlier"
    LATER = "later"
    NEXT = "next"
    OVERALL = "overall"

    def ordered(
        self, partition_keys: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        """Return a window partitioned by ``partition_keys`` and sorted in scan order."""
        # Scan later rows in descending order: Spark recomputes an unbounded-following frame
        # for every row, but evaluates an unbounded-preceding frame incrementally.
        columns = map(desc, order_by) if self is WindowFrame.LATER else order_by
        return Window.partitionBy(*partition_keys).orderBy(*columns)

    def window(
        self, partition_keys: Sequence[str], order_by: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """Return the window spec for this frame, including the current row if ``inclusive``."""
        if self is WindowFrame.OVERALL:
            return Window.partitionBy(*partition_keys)
        window = self.ordered(partition_keys, order_by)
        if self is WindowFrame.NEXT:
            return window.rowsBetween(1, 1)
        return window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1
        )


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by ``keys`` (null-safe) and sorted by ``order`` (nulls first).

    Each step takes named folds and adds one column per fold. ``by`` adds further partition
    columns for that step. Sorting is fastest when the first key has the highest cardinality.
    ``n_tasks`` is the partition count for the pending shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    data: DataFrame
    slicing: Slicing | None
    large_groups: DataFrame | None = None
    n_tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: Size | None = None,
        costly: bool = False,
        many_steps: bool = False,
    ) -> "Timeline":
        """Build a timeline from ``df``, counting its rows first unless ``size`` is given.

        Rows that tie on ``order_by`` stay in one slice, so it should end in a unique column.
        Slicing scans the input several times, so ``costly`` input is materialized first. Each
        step rescans the large groups, so ``many_steps`` materializes just those groups.
        """
        if costly and not (size and size.fits(df.sparkSession)):
            df, size = materialize(df), None
        size = size or Size(df.count())
        slicing = Slicing.plan(df, keys, order_by, size)
        n_tasks = size.n_tasks(df.sparkSession)
        if not slicing:
            return cls(tuple(keys), tuple(order_by), df, None, None, n_tasks)
        df = slicing.number(df)
        large_groups = materialize(df.where(slicing.is_large)) if many_steps else None
        return cls(tuple(keys), tuple(order_by), df, slicing, large_groups, n_tasks)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by previous steps."""
        return self.data.drop(SLICE_COLUMN) if self.slicing else self.data

    def earlier(
        self, by: Sequence[str] = (), inclusive: bool = False, **folds: Fold
    ) -> "Timeline":
        """Aggregate over the preceding rows, including the current row if ``inclusive``."""
        return self._fold(
            WindowFrame.EARLIER, by, inclusive, folds, self._from_other_slices
        )

    def later(
        self, by: Sequence[str] = (), inclusive: bool = False, **folds: Fold
    ) -> "Timeline":
        """Aggregate over the following rows, including the current row if ``inclusive``."""
        return self._fold(
            WindowFrame.LATER, by, inclusive, folds, self._from_other_slices
        )

    def overall(self, by: Sequence[str] = (), **folds: Fold) -> "Timeline":
        """Aggregate over all rows in each row's group."""
        return self._fold(WindowFrame.OVERALL, by, True, folds, self._from_other_slices)

    def next_row(self, **values: Column) -> "Timeline":
        """Add the lead of each of the non-null ``values``; null on the last row of a group."""
        folds = {name: nearest(value) for name, value in values.items()}
        return self._fold(WindowFrame.NEXT, (), False, folds, self._from_other_slices)

    def per_category(
        self, category: str, frame: WindowFrame, is_probe: Column, **folds: Fold
    ) -> "Timeline":
        """Aggregate the earlier or later rows per ``category`` for rows matching ``is_probe``.

        Probe rows have no category of their own and are exploded to one row per category in
        their frame.
        """
        category_folds = {"_seen": distinct(col(category))}
        with_categories = self._fold(
            frame, (), False, category_folds, self._from_other_slices
        )
        categories = when(is_probe, col("_seen")).otherwise(array(category))
        exploded = with_categories.with_columns(**{category: explode_outer(categories)})
        # Exploded copies do not affect the aggregates, so aggregate the slices from pre-shuffle rows.
        return exploded._fold(frame, [category], False, folds, self._for_all_slices)

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``."""
        return self._after(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns other than the key and sort columns."""
        return self._after(lambda df: df.withColumns(columns))

    def _after(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        large_groups = (
            None if self.large_groups is None else transform(self.large_groups)
        )
        return replace(self, data=transform(self.data), large_groups=large_groups)

    def _dealt_out(self) -> "Timeline":
        keys = [SLICE_COLUMN, *self.keys] if self.slicing else self.keys
        if not (self.n_tasks and keys):
            return self
        return replace(
            self, data=self.data.repartition(self.n_tasks, *keys), n_tasks=None
        )

    def _fold(
        self,
        frame: WindowFrame,
        by: Sequence[str],
        inclusive: bool,
        folds: Mapping[str, Fold],
        aggregate_slices: Callable[
            [WindowFrame, list[str], Mapping[str, Fold]], DataFrame
        ],
    ) -> "Timeline":
        group_keys = [*self.keys, *by]
        window = frame.window(
            [SLICE_COLUMN, *group_keys] if self.slicing else group_keys,
            self.order,
            inclusive,
        )
        windowed = self._dealt_out().with_columns(
            **{
                name: fold.aggregate(fold.value).over(window)
                for name, fold in folds.items()
            }
        )
        if not self.slicing:
            return windowed

        cross_slice_df = materialize_lookup(aggregate_slices(frame, group_keys, folds))
        merged_columns = {}
        for name, fold in folds.items():
            merge = coalesce if frame is WindowFrame.OVERALL else fold.merge
            merged_columns[name] = merge(col(f"_carried_{name}"), col(name))

        def merge_cross_slice_aggregates(df: DataFrame) -> DataFrame:
            joined_df = null_safe_join(
                df, cross_slice_df, [*group_keys, SLICE_COLUMN], "left"
            ).withColumns(merged_columns)
            return joined_df.drop(*(f"_carried_{name}" for name in folds))

        return windowed._after(merge_cross_slice_aggregates)

    def _from_other_slices(
        self, frame: WindowFrame, group_keys: list[str], folds: Mapping[str, Fold]
    ) -> DataFrame:
        """Aggregate over the slices in each slice's frame, omitting frames with no other slice."""
        slice_window = frame.window(group_keys, [SLICE_COLUMN], inclusive=False)
        cross_slice_df = self._summaries(frame, group_keys, folds).select(
            SLICE_COLUMN,
            *group_keys,
            count("*").over(slice_window).alias("_n_slices"),
            *_combine_partial_aggregates(folds, slice_window),
        )
        n_own_slices = 1 if frame is WindowFrame.OVERALL else 0
        return cross_slice_df.where(col("_n_slices") > n_own_slices).drop("_n_slices")

    def _for_all_slices(
        self, frame: WindowFrame, group_keys: list[str], folds: Mapping[str, Fold]
    ) -> DataFrame:
        """Like ``_from_other_slices``, but also cover slices where a group has no rows yet."""
        slice_window = frame.window(group_keys, [SLICE_COLUMN], inclusive=True)
        last_slice = (
            F.max(SLICE_COLUMN) if frame is WindowFrame.EARLIER else F.min(SLICE_COLUMN)
        )
        end_slice = coalesce(
            lead(SLICE_COLUMN).over(frame.ordered(group_keys, [SLICE_COLUMN])),
            last_slice.over(Window.partitionBy(*self.keys)),
        )
        cross_slice_df = self._summaries(frame, group_keys, folds).select(
            SLICE_COLUMN,
            *group_keys,
            end_slice.alias("_until"),
            *_combine_partial_aggregates(folds, slice_window),
        )
        target_slices = array_except(
            sequence(SLICE_COLUMN, "_until"), array(SLICE_COLUMN)
        )
        return cross_slice_df.withColumn(SLICE_COLUMN, explode(target_slices)).drop(
            "_until"
        )

    def _summaries(
        self, frame: WindowFrame, group_keys: list[str], folds: Mapping[str, Fold]
    ) -> DataFrame:
        last_in_scan_order = max_by if frame is WindowFrame.EARLIER else min_by
        sort_key = struct(*self.order)

        def build_partial_aggregate(fold: Fold) -> Column:
            if fold.depends_on_order:
                return last_in_scan_order(
                    fold.value, when(fold.value.isNotNull(), sort_key)
                )
            return fold.aggregate(fold.value)

        df = self.data if self.large_groups is None else self.large_groups
        grouped = df.where(self.slicing.is_large).groupBy(SLICE_COLUMN, *group_keys)
        return grouped.agg(
            *(build_partial_aggregate(fold).alias(name) for name, fold in folds.items())
        )


def _combine_partial_aggregates(
    folds: Mapping[str, Fold], slice_window: WindowSpec
) -> list[Column]:
    return [
        folds[name].of_parts(col(name), slice_window).alias(f"_carried_{name}")
        for name in folds
    ]
