"""Name and id lookups against the catalog tables. Names are matched exactly."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from armlog.functions.values import present
from armlog.sources.files import size_in_bytes

_MAX_PUSHDOWN_VALUES = 1_000
_MAX_CATALOG_FILES = 64
_MAX_CATALOG_BYTES = 8 * 2**20


def lookup_lowest_id(catalog_df: DataFrame, name: str) -> int | None:
    """Return the lowest id for ``name``, since names are not unique, or None if it is absent."""
    row = catalog_df.where(col("name") == name).orderBy("id").first()
    return None if row is None else row.id


def resolve_experiments(names_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    """Resolve each ``experiment`` name to its lowest ``experiment_id``, or null if unmatched.

    Repeated names are deduplicated.
    """
    joined_df = names_df.join(experiments_df, expr("experiment = name"), "left")
    return joined_df.groupBy("experiment").agg(F.min("id").alias("experiment_id"))


def with_name(
    df: DataFrame, catalog_df: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the catalog name for each row's id, or null if unmatched."""
    names_df = catalog_df.selectExpr(f"id AS {id_column}", f"name AS {name_column}")
    return df.join(broadcast_if_small(names_df), id_column, "left")


def broadcast_if_small(catalog_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a catalog projection if its input files are small."""
    spark = catalog_df.sparkSession
    files = catalog_df.inputFiles()
    has_few_files = 0 < len(files) <= _MAX_CATALOG_FILES
    is_small = (
        has_few_files
        and sum(size_in_bytes(spark, unquote(file)) for file in files)
        <= _MAX_CATALOG_BYTES
    )
    return broadcast(catalog_df) if is_small else catalog_df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose ``column`` value occurs in ``keys_df``.

    A short key list is pushed down as a filter, which prunes partitions and row groups at the scan.
    """
    non_null_keys_df = keys_df.select(column).where(present(column))
    key_rows = non_null_keys_df.head(_MAX_PUSHDOWN_VALUES + 1)
    if len(key_rows) > _MAX_PUSHDOWN_VALUES:
        return df.join(non_null_keys_df, column, "left_semi").select(*df.columns)
    return df.where(col(column).isin(sorted({row[column] for row in key_rows})))
