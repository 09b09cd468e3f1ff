"""As-of and time-range joins that avoid a per-key Cartesian product.

Both sides are unioned into one timeline and scanned, so the cost is a sort of the combined rows.
Rows with a null join key or timestamp never match.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, when

from armlog.functions.times import epoch_micros, timedelta_to_micros
from armlog.functions.values import present
from armlog.operators.folds import Fold, nearest
from armlog.operators.slicing import Size
from armlog.operators.timeline import WindowFrame, Timeline


class Direction(Enum):
    """The direction in time to search for matching right rows."""

    BACKWARD = WindowFrame.EARLIER
    FORWARD = WindowFrame.LATER


@dataclass(frozen=True)
class JoinSide:
    """One side of a join: a DataFrame, its timestamp column and its tie-breaker columns.

    Among right rows with equal timestamps, a backward join picks the highest ``ties`` value and a
    forward join the lowest. On either side, ``ties`` also lets a skewed timestamp be split across
    tasks.
    """

    rows: DataFrame
    time: str
    ties: Sequence[str] = ()


@dataclass(frozen=True)
class AsOfJoin:
    """Matches left rows to right rows by time, within the join keys ``by``.

    ``size`` and ``costly`` describe both sides combined; see ``Timeline.of``.
    """

    left: JoinSide
    right: JoinSide
    by: Sequence[str]
    size: Size | None = None
    costly: bool = False

    def nearest(
        self,
        direction: Direction,
        *,
        inclusive: bool = False,
        tolerance: timedelta | None = None,
    ) -> DataFrame:
        """Return every left row with the nearest right row as a ``match`` struct, or null.

        ``inclusive`` allows matches with an equal timestamp. Matches further away than
        ``tolerance`` are set to null.
        """
        timeline, folds = self._merged(
            direction, inclusive, {"match": self._right_row()}
        )
        scan = timeline.earlier if direction is Direction.BACKWARD else timeline.later
        joined_df = scan(**folds).rows.where("_is_left")
        is_valid_match = present("_time")
        if tolerance is not None:
            is_valid_match &= (
                F.abs(col("match")[self.right.time] - col("_time")) <= tolerance
            )
        match = when(is_valid_match, col("match"))
        return joined_df.select(*self.left.rows.columns, match.alias("match"))

    def nearest_per(self, category: str, direction: Direction) -> DataFrame:
        """Like ``fold_per``, but return each category's nearest right row as a ``match`` struct."""
        joined = self.fold_per(category, direction, match=self._right_row(category))
        return joined.rows.select(*self.left.rows.columns, category, "match")

    def fold_per(self, category: str, direction: Direction, **folds: Fold) -> Timeline:
        """Aggregate the right rows strictly before (or after) each left row, per ``category``.

        ``folds`` refer to the right side's columns. The result has one row per left row and
        matching category; a left row with no match appears once with a null category. Left rows
        are replicated only for matching categories, so they never expand beyond the output size.
        The result is returned as a timeline so that later steps avoid another shuffle.
        """
        timeline, folds = self._merged(direction, False, folds, category)
        is_probe_row = col("_is_left") & present("_time")
        aggregated = timeline.per_category(
            category, direction.value, is_probe_row, **folds
        )
        return aggregated.where(col("_is_left"))

    def fold_following(self, duration: timedelta, **folds: Fold) -> DataFrame:
        """Aggregate the right rows strictly after each left row and at most ``duration`` later.

        ``folds`` refer to the right side's columns. Time is bucketed into blocks of ``duration``,
        so each window covers the rest of its own block plus the start of the next. Each right row
        is duplicated into the previous block. Two running aggregates then give the exact result
        for any window, even for non-invertible aggregates such as max.
        """
        union_df, tie_cols, folds = self._stacked(folds)
        block_width = timedelta_to_micros(duration)
        micros = epoch_micros(col("_time"))
        block_shift = col("_early")
        shifts = when(col("_is_left"), lit([0])).otherwise(lit([0, 1]))
        exploded_df = union_df.select(
            "*", explode(shifts).alias("_early"), micros.alias("_micros")
        )
        offset = pmod("_micros", lit(block_width))
        block_start = col("_micros") - offset - block_shift.cast("long") * block_width
        timeline = Timeline.of(
            exploded_df.withColumns({"_block": block_start, "_offset": offset}),
            [*self.by, "_block"],
            ["_offset", "_is_left", *tie_cols],
            self.size and self.size.times(2),
            self.costly,
        )

        def mask_folds(prefix: str, condition: Column) -> dict[str, Fold]:
            return {
                prefix + name: replace(fold, value=when(condition, fold.value))
                for name, fold in folds.items()
            }

        partials = timeline.earlier(**mask_folds("_next_", block_shift == 1)).later(
            **mask_folds("_own_", block_shift == 0)
        )
        window_aggs = (
            fold.merge(col(f"_next_{name}"), col(f"_own_{name}")).alias(name)
            for name, fold in folds.items()
        )
        return partials.rows.where("_is_left").select(
            *self.left.rows.columns, *window_aggs
        )

    def _right_row(self, *exclude: str) -> Fold:
        columns = (
            name for name in self.right.rows.columns if name not in (*self.by, *exclude)
        )
        return nearest(struct(*columns))

    def _stacked(
        self, folds: dict[str, Fold], *categories: str
    ) -> tuple[DataFrame, list[str], dict[str, Fold]]:
        """Return the union of both sides, its tie-breaker columns and ``folds`` rebound to it."""

        def build_sort_columns(side: JoinSide, side_name: str) -> dict[str, Column]:
            tie_breakers = {
                f"_{side_name}_{index}": col(tie) for index, tie in enumerate(side.ties)
            }
            return {
                "_time": col(side.time),
                "_is_left": lit(side_name == "left"),
                **tie_breakers,
            }

        value_cols = {f"_value_{name}": fold.value for name, fold in folds.items()}
        left_cols = build_sort_columns(self.left, "left")
        right_cols = build_sort_columns(self.right, "right")
        right_df = (
            self.right.rows.where(present(*self.by, *categories, self.right.time))
            .withColumns(right_cols | value_cols)
            .select(*self.by, *categories, *right_cols, *value_cols)
        )
        union_df = self.left.rows.withColumns(left_cols).unionByName(
            right_df, allowMissingColumns=True
        )
        tie_cols = [
            name for name in left_cols | right_cols if name not in ("_time", "_is_left")
        ]
        rebound_folds = {
            name: replace(fold, value=col(f"_value_{name}"))
            for name, fold in folds.items()
        }
        return union_df, tie_cols, rebound_folds

    def _merged(
        self,
        direction: Direction,
        inclusive: bool,
        folds: dict[str, Fold],
        *categories: str,
    ) -> tuple[Timeline, dict[str, Fold]]:
        union_df, tie_cols, folds = self._stacked(folds, *categories)
        left_sorts_last = (direction is Direction.BACKWARD) == inclusive
        union_df = union_df.withColumn("_turn", col("_is_left") == left_sorts_last)
        return (
            Timeline.of(
                union_df, self.by, ["_time", "_turn", *tie_cols], self.size, self.costly
            ),
            folds,
        )
