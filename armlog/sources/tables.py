"""Read source tables from a directory of Parquet tables or from the platform's database.

A source is either a directory containing ``<table>.parquet`` or a ``jdbc:`` URL. The following
Spark configuration properties apply:

``spark.armlog.source``
    The default source for jobs that do not specify one.
``spark.armlog.table.<table>``, ``spark.armlog.column.<table>.<column>``
    The name of a table or column in the source (Parquet or JDBC). Defaults to the declared name.
``spark.armlog.jdbc.option.<name>``
    An option for Spark's JDBC data source, such as ``user`` or ``password``.
``spark.armlog.jdbc.table.<table>``
    A database view or parenthesised subquery to read ``<table>`` from.
``spark.armlog.stream.maxBytesPerTrigger``
    The maximum input size of a micro-batch in bytes. Defaults to all available data.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from armlog.functions.times import as_utc
from armlog.sources.files import exists, is_folder
from armlog.sources.schemas import CATALOG_KEYS, SCHEMAS
from armlog.sources.scratch import materialize_lookup

SOURCE_CONFIG_KEY = "spark.armlog.source"
_TABLE_PREFIX = "spark.armlog.table."
_COLUMN_PREFIX = "spark.armlog.column."
_JDBC_OPTION_PREFIX = "spark.armlog.jdbc.option."
_JDBC_TABLE_PREFIX = "spark.armlog.jdbc.table."
_JDBC_DEFAULTS = {
    "fetchsize": "10000",
    "numPartitions": "16",
    "preferTimestampNTZ": "true",
}
# By default, a file stream skips new files modified more than a week before the newest file.
_MAX_FILE_AGE = "365000d"


class SchemaMismatchError(ValueError):
    """Raised when a source table does not match its declared schema."""


def get_configured_source(spark: SparkSession) -> str:
    """Return the source set in the Spark configuration."""
    source = spark.conf.get(SOURCE_CONFIG_KEY, None)
    if not source:
        raise ValueError(f"no source was given and {SOURCE_CONFIG_KEY} is not set")
    return source


def get_table_path(folder: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_internal_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by this library, ignoring any table and column name mappings."""
    schema = SCHEMAS[name]
    return _read_with_schema(
        spark.read, get_table_path(folder, name), schema, schema.names
    )


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from ``source``, applying its declared schema if it has one."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return _read_raw_table(spark, source, name)
    if is_jdbc_source(source):
        raw_df = _read_raw_table(spark, source, name)
        raw_df = raw_df.select(
            *map(_quoted_col, _resolve_source_columns(spark, source, name))
        )
        raw_df = raw_df.toDF(*schema.names)
        tz_aware_columns = (
            name for name, dtype in raw_df.dtypes if dtype == "timestamp"
        )
        raw_df = raw_df.withColumns(
            {name: as_utc(col(name)) for name in tz_aware_columns}
        )
        typed_df = raw_df.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
        # JDBC sources provide no size statistics, so Spark would never auto-broadcast a catalog.
        return materialize_lookup(typed_df) if name in CATALOG_KEYS else typed_df
    path = get_table_path(source, _resolve_table_name(spark, name))
    return _read_with_schema(
        spark.read, path, schema, _resolve_source_columns(spark, source, name)
    )


def create_string_dataframe(spark: SparkSession, **columns: Iterable[str]) -> DataFrame:
    """Create a small DataFrame from the given string columns."""
    arrays = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def write_by_experiment(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, partitioned by experiment, and read it back."""
    writer = df.write.partitionBy("experiment_id").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def check_schema(spark: SparkSession, source: str, name: str) -> None:
    """Raise ``SchemaMismatchError`` unless the table has exactly its declared columns and types."""
    dtypes = (field.dataType.simpleString() for field in SCHEMAS[name])
    expected = dict(zip(_resolve_source_columns(spark, source, name), dtypes))
    raw_df = _read_raw_table(spark, source, name)
    actual = dict(raw_df.dtypes)
    # Partition columns exist only in directory names, so they have no stored type to validate.
    for file in raw_df.inputFiles()[:1]:
        actual.update(
            {
                column: dtype
                for column, dtype in expected.items()
                if f"/{column}=" in file
            }
        )
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} has the columns {actual}, expected {expected}"
        )


def check_mapping(spark: SparkSession, source: str) -> None:
    """Raise ``SchemaMismatchError`` if either side of a table or column mapping does not exist."""
    table_by_key = {_TABLE_PREFIX + name: name for name in SCHEMAS}
    table_by_key |= {
        f"{_COLUMN_PREFIX}{n}.{column}": n
        for n in SCHEMAS
        for column in SCHEMAS[n].names
    }
    for config_key in spark.conf.getAll:
        if config_key in table_by_key:
            read_table(spark, source, table_by_key[config_key])
        elif config_key.startswith((_TABLE_PREFIX, _COLUMN_PREFIX)):
            raise SchemaMismatchError(f"{config_key} maps no known table or column")


def stream_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream that picks up new files regardless of their age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_batch_bytes := spark.conf.get(
        "spark.armlog.stream.maxBytesPerTrigger", None
    ):
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    table = _resolve_table_name(spark, name)
    columns = _resolve_source_columns(spark, source, name)
    path = get_table_path(source, table)
    if not is_folder(spark, path):
        # The file stream source accepts a single file only through a glob pattern.
        path = get_table_path(source, f"{{{table}}}")
    return _read_with_schema(reader, path, SCHEMAS[name], columns)


def get_jdbc_options(spark: SparkSession, url: str, name: str) -> dict[str, str]:
    """Return the JDBC options for reading table ``name`` from the database at ``url``."""
    conf = spark.conf.getAll
    overrides = {
        key.removeprefix(_JDBC_OPTION_PREFIX): value
        for key, value in conf.items()
        if key.startswith(_JDBC_OPTION_PREFIX)
    }
    table = conf.get(_JDBC_TABLE_PREFIX + name, _resolve_table_name(spark, name))
    return {**_JDBC_DEFAULTS, **overrides, "url": url, "dbtable": table}


def is_jdbc_source(source: str) -> bool:
    """Return whether ``source`` is a JDBC URL rather than a directory."""
    return source.startswith("jdbc:")


def _resolve_table_name(spark: SparkSession, name: str) -> str:
    return spark.conf.get(_TABLE_PREFIX + name, name)


def _resolve_column_name(spark: SparkSession, name: str, column: str) -> str:
    return spark.conf.get(f"{_COLUMN_PREFIX}{name}.{column}", column)


def _resolve_source_columns(spark: SparkSession, source: str, name: str) -> list[str]:
    """Resolve and validate mapped column names, as a missing column would be read as all nulls."""
    columns = [
        _resolve_column_name(spark, name, column) for column in SCHEMAS[name].names
    ]
    if columns != SCHEMAS[name].names or _resolve_table_name(spark, name) != name:
        available = {
            column.lower() for column in _read_raw_table(spark, source, name).columns
        }
        if missing := [column for column in columns if column.lower() not in available]:
            raise SchemaMismatchError(
                f"{_resolve_table_name(spark, name)} lacks the columns {missing}"
            )
    return columns


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _read_with_schema(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    columns: list[str],
) -> DataFrame:
    read_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(columns, schema)]
    )
    aliased = (
        _quoted_col(name).alias(field.name) for name, field in zip(columns, schema)
    )
    return (
        reader.schema(read_schema)
        .parquet(path)
        .select(*(columns if read_schema == schema else aliased))
    )


def _read_raw_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    if not is_jdbc_source(source):
        path = get_table_path(source, mapped_name := _resolve_table_name(spark, name))
        if mapped_name != name and not exists(spark, path):
            raise SchemaMismatchError(
                f"{name} is mapped to the missing table {mapped_name}"
            )
        return spark.read.parquet(path)
    options = get_jdbc_options(spark, source, name)
    df = spark.read.format("jdbc").options(**options).load()
    if name != "value_log":
        return df
    return _read_by_id_range(df, options, _resolve_column_name(spark, name, "id"))


def _read_by_id_range(df: DataFrame, options: dict[str, str], id_col: str) -> DataFrame:
    """Read the log in parallel JDBC partitions, up to its current maximum ID."""
    reader = df.sparkSession.read.format("jdbc").options(**options)
    bounds_query = f"(SELECT min({id_col}) AS low, max({id_col}) AS high FROM {options['dbtable']}) bounds"
    min_id, max_id = reader.options(dbtable=bounds_query).load().first()
    if min_id is None:
        return df
    read_options = {
        **options,
        "partitionColumn": id_col,
        "lowerBound": min_id,
        "upperBound": max_id + 1,
    }
    return reader.options(**read_options).load().where(_quoted_col(id_col) <= max_id)
