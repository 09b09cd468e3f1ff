"""Sum NumPy-computed vectors over groups of any size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct
from pyspark.sql.types import ArrayType, DoubleType, StructType


def sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return one row per group with ``sums``, the element-wise sum of ``aggregate_batch`` results.

    ``aggregate_batch`` maps any batch of one group's rows to a vector whose length is fixed per
    group. It runs map-side, so only vectors are shuffled and no task has to hold a whole group.
    A nested function is serialized with the job and need not be installed on the executors.
    """
    keys = list(keys)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            group_starts = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
            group_bounds = pairwise([*group_starts, len(batch)])
            vectors = pa.array(
                [aggregate_batch(batch[start:end]) for start, end in group_bounds]
            )
            yield batch.select(keys).take(group_starts).append_column("sums", vectors)

    schema = StructType([df.schema[key] for key in keys]).add(
        "sums", ArrayType(DoubleType())
    )
    return (
        df.sortWithinPartitions(*keys)
        .mapInArrow(compute_partial_sums, schema)
        .select(*keys, posexplode("sums").alias("index", "amount"))
        .groupBy(*keys, "index")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("index", "amount")))["amount"].alias("sums")
        )
    )
