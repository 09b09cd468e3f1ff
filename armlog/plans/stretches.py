"""Partition learner histories into slices that fit in one task and can be matched independently.

Nearly every learner fits in one slice. A skewed learner, such as a shared guest account, is split
into slices by time. Where possible each slice ends with a reward, so all it needs from other
slices is the latest preceding context of each variable. If rewards are too sparse for that,
a slice may also need:

* the first reward after it, which matches its last assignments;
* the latest context of each variable before that reward;
* the highest assignment id that shares a reward with its own assignments, at either boundary.

These boundary rows are found by pre-aggregation and replicated to the slices that need them.
Plain windows over a slice then give its own assignments exactly the same matches as the full
history would, and the log is still shuffled only once.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from armlog.functions.times import epoch_micros
from armlog.functions.values import is_in_numbers, is_true, present
from armlog.operators.slicing import SLICE_COLUMN, Size, Slicing
from armlog.plans.kinds import LEARNER_KEYS, RowKind

SLICE_PARTITION_KEYS = [SLICE_COLUMN, *LEARNER_KEYS]
TIME_ORDER = ["timestamp", "kind", "id"]


def partition_with_boundary_rows(
    df: DataFrame, size: Size, replicated_kinds: Collection[RowKind]
) -> DataFrame:
    """Partition log rows by ``SLICE_PARTITION_KEYS``, adding replicas flagged as ``borrowed``.

    ``df`` must have a ``kind`` column and a ``series`` column within which a later context
    supersedes an earlier one. Only rows of ``replicated_kinds`` are replicated. Rows without a
    learner or a timestamp cannot be matched and are dropped, unless they are assignments.
    """
    is_matchable = present("learner_id", "timestamp")
    df = df.where(is_matchable | RowKind.ASSIGNMENT.rows)
    slicing = Slicing.plan(
        df, LEARNER_KEYS, TIME_ORDER, size, seam=RowKind.REWARD.rows | ~is_matchable
    )
    if not slicing:
        single_slice_columns = {
            SLICE_COLUMN: xxhash64(*LEARNER_KEYS),
            "borrowed": lit(False),
        }
        return _dealt_out(df, LEARNER_KEYS, size).withColumns(single_slice_columns)
    df = slicing.number(df)
    sliced_df = df.withColumn("borrowed", lit(False))
    if slicing.at_seams:
        replicated_kinds = set(replicated_kinds) - {RowKind.REWARD, RowKind.ASSIGNMENT}
    if replicated_kinds:
        candidates_df = df.where(
            slicing.is_large & is_matchable & is_in_numbers("kind", replicated_kinds)
        )
        split_by_rewards = (
            RowKind.REWARD in replicated_kinds and len(replicated_kinds) > 1
        )
        replicas_df = _replicate_boundary_rows(
            slicing.with_extent(_select_boundary_rows(candidates_df, split_by_rewards))
        )
        sliced_df = sliced_df.union(replicas_df.select(*df.columns, lit(True)))
    return _dealt_out(sliced_df, SLICE_PARTITION_KEYS, size)


def _dealt_out(df: DataFrame, keys: Collection[str], size: Size) -> DataFrame:
    n_tasks = size.n_tasks(df.sparkSession)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def _select_boundary_rows(df: DataFrame, split_by_rewards: bool) -> DataFrame:
    """Select the rows of each slice that other slices may need.

    These are the slice's first reward, plus the highest-id assignment and the latest row of each
    series, selected separately before that reward and from it onward (``answered``).
    """
    keys = [*SLICE_PARTITION_KEYS, "kind", "series"]
    payload = struct(*(name for name in df.columns if name not in keys))
    timestamp = col("timestamp")
    since_first_reward = lit(False)
    if split_by_rewards:
        rewards_by_slice = df.where(RowKind.REWARD.rows).groupBy(*SLICE_PARTITION_KEYS)
        # Safe to broadcast: there is one row per slice, and the number of slices is bounded.
        reward_range_df = broadcast(
            rewards_by_slice.agg(
                F.min(timestamp).alias("_first"), F.max(timestamp).alias("_last")
            )
        )
        since_first_reward = is_true(timestamp >= col("_first"))
        is_interior_assignment = (
            RowKind.ASSIGNMENT.rows & since_first_reward & (timestamp < col("_last"))
        )
        df = df.join(reward_range_df, SLICE_PARTITION_KEYS, "left").where(
            ~is_interior_assignment
        )
    grouped = df.groupBy(*keys, since_first_reward.alias("answered"))
    return grouped.agg(max_by(payload, _boundary_priority()).alias("_row")).select(
        *keys, "answered", "_row.*"
    )


def _boundary_priority() -> Column:
    """Build a sort key maximized by the earliest reward, highest-id assignment and latest context."""
    timestamp_micros = epoch_micros(col("timestamp"))
    row_id = col("id")
    return struct(
        when(RowKind.REWARD.rows, -timestamp_micros).when(
            ~RowKind.ASSIGNMENT.rows, timestamp_micros
        ),
        when(RowKind.REWARD.rows, bitwise_not(row_id)).otherwise(row_id),
    )


def _replicate_boundary_rows(boundary_df: DataFrame) -> DataFrame:
    """Replicate each boundary row to the other slices that need it, which are always consecutive.

    The rows from one reward to the next form a reward interval. Every slice that overlaps an
    interval needs its closing reward, its highest-id assignment and its last context of each
    series. Later slices also need a context until another one supersedes it.
    """
    current_slice = col(SLICE_COLUMN)
    learner_window = Window.partitionBy(*LEARNER_KEYS)
    order_by = [SLICE_COLUMN, "answered", "kind"]
    reward_slice = when(RowKind.REWARD.rows, current_slice)
    preceding_window = learner_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    intervals_df = boundary_df.withColumn(
        "_opened", F.max(reward_slice).over(preceding_window)
    )

    interval_window = Window.partitionBy(*LEARNER_KEYS, "_opened")
    rank_window = Window.partitionBy(*LEARNER_KEYS, "_opened", "kind", "series")
    series_window = Window.partitionBy(*LEARNER_KEYS, "kind", "series").orderBy(
        *order_by
    )
    is_top_ranked = (
        row_number().over(rank_window.orderBy(_boundary_priority().desc())) == 1
    )
    start_slice = when(is_top_ranked, coalesce("_opened", "first_slice"))
    end_slice = (
        when(RowKind.REWARD.rows, current_slice)
        .when(
            RowKind.ASSIGNMENT.rows,
            when(is_top_ranked, F.max(reward_slice).over(interval_window)),
        )
        .otherwise(coalesce(lead(current_slice).over(series_window), "last_slice"))
    )
    targets_df = intervals_df.withColumn(
        "_slices",
        sequence(
            coalesce(start_slice, current_slice), coalesce(end_slice, current_slice)
        ),
    )
    return targets_df.withColumn(
        SLICE_COLUMN, explode(array_except("_slices", array(current_slice)))
    )
