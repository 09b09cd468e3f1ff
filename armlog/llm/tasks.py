"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import math
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Keep batches small: intermediate arrays are tens of times larger than the input text.
_MAX_BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the user has already configured it.

    In local mode, also default the workers' ``PYTHONPATH`` to the driver's copy of this library.
    On a cluster, the library must be installed or submitted with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_MAX_BATCH_BYTES))
    if spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[2])
        )


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, returning a column of ``return_type``."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        return pa.concat_arrays([func(*chunk.columns) for chunk in _slices(batch)])

    prepare_session(SparkSession.active())
    return arrow_udf(_copy_function_name(func, apply_in_slices), return_type)(*columns)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch of ``df``."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(chunk) for batch in batches for chunk in _slices(batch))

    prepare_session(df.sparkSession)
    return df.mapInArrow(_copy_function_name(func, apply_in_slices), schema)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` yields batches, for output too large to return at once."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            output
            for batch in batches
            for chunk in _slices(batch)
            for output in func(chunk)
        )

    prepare_session(df.sparkSession)
    return df.mapInArrow(_copy_function_name(func, apply_in_slices), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group ``df`` by ``key`` and apply ``func`` to each group. Groups must be bounded in size."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    prepare_session(df.sparkSession)
    return df.groupBy(key).applyInArrow(
        _copy_function_name(func, apply_to_group), schema
    )


def to_struct_array(**fields: object) -> pa.Array:
    """Build an Arrow struct array from the values of each field."""
    return pa.record_batch(fields).to_struct_array()


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Name ``wrapper`` after ``func`` so that query plans show the wrapped function."""
    wrapper.__name__ = getattr(func, "func", func).__name__.lstrip("_")
    return wrapper


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split an oversized batch, in case the session is configured with a much higher limit."""
    step = math.ceil(len(batch) / max(batch.nbytes // _MAX_BATCH_BYTES, 1))
    return (batch.slice(start, step) for start in range(0, len(batch), max(step, 1)))
