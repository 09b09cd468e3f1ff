"""Handle skew by range-partitioning groups too large for one task into contiguous slices.

A small sample identifies the large groups and their slice boundaries. A row's slice is then a pure
function of the row, so it needs no extra shuffle and is stable across scans and executor loss. An
unrepresentative sample only affects where rows are processed, never the results.

``spark.armlog.maxGroupRows`` overrides the maximum size of an unsliced group, and
``spark.armlog.rowsPerTask`` overrides the number of rows, across groups, sorted in one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    get,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from armlog.functions.values import evaluate_once, is_in_numbers
from armlog.sources.scratch import materialize

SLICE_COLUMN = "_slice"

# Below the minimum, slicing costs more than it saves; above the maximum, sorts start to spill.
_MIN_GROUP_LIMIT = 100_000
_MAX_GROUP_LIMIT = 4_000_000
# Once sampled, groups above this fraction of the limit are sliced, since several may share a task.
_SLICING_THRESHOLD_RATIO = 1 / 3
# Past _USUAL_SLICES, slices grow up to the group limit. They exceed it only past _MAX_SLICES
# (8 trillion rows in large groups), which caps the boundary array at about 100 MB.
_USUAL_SLICES = 50_000
_MAX_SLICES = 2_000_000
# Slices are hash-partitioned across tasks, so they must be small to keep the tasks balanced.
_SLICES_PER_LIMIT = 12
_SAMPLES_PER_SLICE = 16
# Maximum number of slices to merge so that the result ends at a preferred boundary (``seam``).
_MAX_SLICES_JOINED = 6
# A task buffers its rows once per sort, using about 1 KB per row in total.
_ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class Size:
    """Upper bounds on a DataFrame's row count and, if known, the size of its largest group."""

    rows: int
    largest_group: int | None = None

    def times(self, factor: int) -> "Size":
        """Return the bounds after each row is expanded into at most ``factor`` rows."""
        return Size(
            self.rows * factor, self.largest_group and self.largest_group * factor
        )

    def group_limit(self, spark: SparkSession) -> int:
        """Return the maximum size of an unsliced group, roughly one core's share of the rows."""
        rows_per_core = self.rows // spark.sparkContext.defaultParallelism
        default = min(max(rows_per_core, _MIN_GROUP_LIMIT), _MAX_GROUP_LIMIT)
        return int(spark.conf.get("spark.armlog.maxGroupRows", str(default)))

    def fits(self, spark: SparkSession) -> bool:
        """Return whether every group is guaranteed to be within the group limit."""
        return (self.largest_group or self.rows) <= self.group_limit(spark)

    def n_tasks(self, spark: SparkSession) -> int | None:
        """Return the task count for a bounded-memory sort, or None if session defaults suffice."""
        rows_per_task = int(
            spark.conf.get("spark.armlog.rowsPerTask", str(_ROWS_PER_TASK))
        )
        required_tasks = math.ceil(self.rows / rows_per_task)
        n_cores = spark.sparkContext.defaultParallelism
        # Adaptive query execution may coalesce shuffle partitions down to one per core.
        if required_tasks <= min(
            n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ):
            return None
        return math.ceil(required_tasks / n_cores) * n_cores


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the large groups in a DataFrame.

    ``is_large`` identifies rows in those groups from their keys alone. ``digest`` is the hash of
    a row's keys, and ``position`` is that hash followed by the sort columns. ``cuts`` is the
    sorted array of positions at which slices end. ``owners`` holds the key hash of each boundary,
    and ``at_seams`` indicates whether every boundary satisfies the caller's ``seam`` condition.
    """

    is_large: Column
    digest: Column
    position: Column
    cuts: Column
    owners: np.ndarray
    at_seams: bool

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        size: Size,
        seam: Column | bool = True,
    ) -> "Slicing | None":
        """Sample ``df`` to choose slice boundaries, or return None if no group needs slicing.

        Rows are grouped by ``keys`` and sorted by ``order_by``. Slices end at rows that satisfy
        ``seam``, unless such rows are too sparse in some group.
        """
        spark = df.sparkSession
        if size.fits(spark):
            return None
        key_hash = xxhash64(*keys)
        position = struct(key_hash.alias("_digest"), *order_by)
        id_cols = [
            name for name, dtype in df.dtypes if name in keys and dtype == "bigint"
        ]
        boundaries = _sample_slice_boundaries(df, id_cols, position, seam, size)
        seam_indices = np.flatnonzero(boundaries["_seam"].to_numpy())
        at_seams = (
            np.diff([-1, *seam_indices, boundaries.num_rows]).max()
            <= _MAX_SLICES_JOINED
        )
        boundaries = boundaries.take(seam_indices) if at_seams else boundaries
        if not boundaries.num_rows:
            return None

        positions = boundaries["_position"].combine_chunks()
        boundary_hashes = positions.field("_digest").to_numpy()
        keys_sql = ", ".join(f"`{key}`" for key in keys)
        hash_literals = map(str, np.unique(boundary_hashes))
        is_large = expr(f"xxhash64({keys_sql}) IN ({', '.join(hash_literals)})")
        # The hash filter is sufficient; the ID filters enable partition and row-group pruning.
        for name in id_cols:
            if not boundaries[name].null_count:
                is_large = is_in_numbers(name, boundaries[name].to_pylist()) & is_large
        single_row_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(positions)], positions)}
        )
        schema = StructType().add(
            "cuts", ArrayType(df.select(position).schema[0].dataType)
        )
        boundary_array = spark.createDataFrame(single_row_table, schema).scalar()
        return cls(
            is_large,
            key_hash,
            position,
            boundary_array,
            boundary_hashes,
            bool(at_seams),
        )

    @property
    def n_cuts(self) -> int:
        """The total number of slice boundaries across all groups."""
        return len(self.owners)

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID as ``SLICE_COLUMN``, using a binary search of the boundaries.

        IDs increase with the sort order within a large group. Unsliced groups use their key hash
        instead, which makes the column a good leading sort key.
        """
        slice_index = col(SLICE_COLUMN)
        position = col("_position")
        initial_cols = {
            SLICE_COLUMN: lit(0),
            "_position": when(self.is_large, self.position),
        }
        df = df.withColumns(initial_cols)
        for bit in reversed(range(self.n_cuts.bit_length())):
            is_past_boundary = get(self.cuts, slice_index + (2**bit - 1)) < position
            df = df.withColumn(
                SLICE_COLUMN, slice_index + when(is_past_boundary, 2**bit).otherwise(0)
            )
        slice_id = when(position.isNull(), self.digest).otherwise(slice_index)
        return df.withColumn(SLICE_COLUMN, evaluate_once(slice_id)).drop("_position")

    def with_extent(self, df: DataFrame) -> DataFrame:
        """Add the ``first_slice`` and ``last_slice`` of each row's group, or null if unsliced."""
        key_hashes, first_slices, boundary_counts = np.unique(
            self.owners, return_index=True, return_counts=True
        )
        slice_ranges = {
            "_digest": key_hashes,
            "first_slice": first_slices,
            "last_slice": first_slices + boundary_counts,
        }
        lookup_df = broadcast(df.sparkSession.createDataFrame(pa.table(slice_ranges)))
        return df.join(lookup_df, self.digest == col("_digest"), "left").drop("_digest")


def compute_slice_size(group_limit: int, n_sliced_rows: float) -> float:
    """Return the target rows per slice, given ``n_sliced_rows`` rows across all large groups."""
    capped_size = min(
        max(group_limit // _SLICES_PER_LIMIT, n_sliced_rows / _USUAL_SLICES),
        group_limit,
    )
    return max(capped_size, n_sliced_rows / _MAX_SLICES, 1)


def _sample_slice_boundaries(
    df: DataFrame,
    id_cols: Sequence[str],
    position: Column,
    seam: Column | bool,
    size: Size,
) -> pa.Table:
    """Return sorted boundaries for large groups, one per fixed-size chunk of sampled rows.

    Within each chunk, rows that satisfy ``seam`` are preferred.
    """
    group_limit = size.group_limit(df.sparkSession)
    min_slice_size = compute_slice_size(group_limit, 0)
    stride = min(_SAMPLES_PER_SLICE, min_slice_size)
    fraction = stride / min_slice_size
    candidate = struct(
        lit(seam).alias("_seam"), position.alias("_position"), *id_cols
    ).alias("cut")
    sample_df = df.sample(fraction, seed=0).select(
        position["_digest"].alias("digest"), candidate
    )
    n_sliced_rows = size.rows
    if compute_slice_size(group_limit, n_sliced_rows) > min_slice_size:
        # There could be too many slices, so estimate the large groups' total size and downsample.
        sample_df = materialize(sample_df)
        group_sizes_df = sample_df.groupBy("digest").agg(
            (count("*") / fraction).alias("n")
        )
        n_sliced_rows = (
            group_sizes_df.where(col("n") > group_limit * _SLICING_THRESHOLD_RATIO)
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )
        downsample_fraction = min_slice_size / compute_slice_size(
            group_limit, n_sliced_rows
        )
        sample_df = sample_df.sample(downsample_fraction, seed=1)
        fraction = fraction * downsample_fraction
    max_boundaries = (
        2
        * n_sliced_rows
        / (compute_slice_size(group_limit, n_sliced_rows) * _SLICING_THRESHOLD_RATIO)
    )

    group_window = Window.partitionBy("digest").orderBy("cut._position")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sample_df.withColumns(
            {
                "n": count("*").over(unbounded_window),
                "rank": row_number().over(group_window),
            }
        )
        .where(col("n") > group_limit * _SLICING_THRESHOLD_RATIO * fraction)
        .groupBy("digest", ceil(col("rank") / stride))
        .agg(F.max("cut").alias("cut"))
        .select("cut.*")
        .orderBy("_position")
        .limit(math.ceil(max_boundaries))
        .toArrow()
    )
