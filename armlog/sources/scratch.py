"""Materialization of intermediate results to shared storage, so they survive executor loss.

``spark.armlog.maxBroadcastRows`` sets the maximum row count of a broadcast table.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from armlog.sources.files import create_folder, resolve_hadoop_path, size_in_bytes

_MAX_BROADCAST_ROWS = 200_000
_MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_FETCHED_FILE_BYTES = 8 * 2**20

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="armlog-")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage, deleted on scope or application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/armlog-{purpose}-{uuid.uuid4().hex}"
    create_folder(spark, scratch_dir)
    _register_cleanup(spark, scratch_dir)
    return scratch_dir


def _register_cleanup(spark: SparkSession, temp_dir: str) -> None:
    """Delete a newly created directory when the active scope exits, or else on application exit."""
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    if scope := _SCOPE.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this block on exit, for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet under ``folder`` (default: a scratch directory) and read it back."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_dir(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Save ``df`` to a reliable checkpoint that is deleted on scope or application exit.

    This is cheaper than Parquet for nested rows that are always read in full.
    """
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)
    saved_df = df.checkpoint()
    # Spark does not clean up checkpoint files, and only the JVM API exposes their path.
    _register_cleanup(
        spark, saved_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return saved_df


@dataclass(frozen=True)
class Lookup:
    """A lookup table, expected to be small, that is computed once for joins with large tables.

    If it is within both the row and byte limits, ``rows`` is broadcast and ``local`` holds a copy
    on the driver. Otherwise it is materialized and joined with a regular shuffle.
    """

    rows: DataFrame
    local: pa.Table | None

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Collect a narrow ``df`` that is almost certainly small; if too large, recompute it."""
        return cls._fetched(df) or cls(materialize(df), None)

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Materialize a ``df`` whose row count or width grows with the data; collect if small."""
        scratch_dir = create_scratch_dir(df.sparkSession, "table")
        materialized_df = materialize(df, scratch_dir)
        if size_in_bytes(df.sparkSession, scratch_dir) > _MAX_FETCHED_FILE_BYTES:
            return cls(materialized_df, None)
        return cls._fetched(materialized_df) or cls(materialized_df, None)

    @classmethod
    def _fetched(cls, df: DataFrame) -> "Lookup | None":
        spark = df.sparkSession
        max_rows = int(
            spark.conf.get("spark.armlog.maxBroadcastRows", str(_MAX_BROADCAST_ROWS))
        )
        # Arrow rejects a null struct that has non-nullable fields.
        nested_fields = [
            field for field in df.schema.toNullable() if _is_nested(field.dataType)
        ]
        if nested_fields:
            df = df.withColumns(
                {f.name: col(f.name).cast(f.dataType) for f in nested_fields}
            )
        arrow_table = df.limit(max_rows + 1).toArrow()
        if arrow_table.num_rows > max_rows or arrow_table.nbytes > _MAX_BROADCAST_BYTES:
            return None
        return cls(
            broadcast(spark.createDataFrame(arrow_table, df.schema)), arrow_table
        )


def _is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType | MapType | StructType)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, with a broadcast hint if it is small enough."""
    return Lookup.of(df).rows
