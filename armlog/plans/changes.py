"""Apply a change data capture (CDC) feed of inserts, updates and deletes to the log.

Only the valid change with the highest ``change_id`` is applied for each log id, so out-of-order
and duplicate deliveries do not affect the result. A delete removes the row. An insert or update
upserts the whole row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from armlog.functions.values import is_true, present
from armlog.sources.schemas import LOG_COLUMNS

OPERATIONS = ("insert", "update", "delete")


def rejection_reason() -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    is_known_op = is_true(col("op").isin(*OPERATIONS))
    return when(~present("id"), "missing_id").when(~is_known_op, "unknown_op")


def is_upsert() -> Column:
    """Return whether a valid change is an insert or update."""
    return col("op") != "delete"


def filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    """Return the changes that have an id and a known operation."""
    return changes_df.where(rejection_reason().isNull())


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Return the valid change with the highest ``change_id`` for each id."""
    non_key_columns = [name for name in changes_df.columns if name != "id"]
    latest_change = max_by(struct(*non_key_columns), "change_id").alias("newest")
    return (
        filter_valid_changes(changes_df)
        .groupBy("id")
        .agg(latest_change)
        .select("id", "newest.*")
    )


def apply_changes(log_df: DataFrame, latest_changes_df: DataFrame) -> DataFrame:
    """Merge the output of ``deduplicate_changes`` into ``log_df``."""
    unchanged_df = log_df.join(latest_changes_df, "id", "left_anti")
    return unchanged_df.unionByName(
        latest_changes_df.where(is_upsert()).select(*LOG_COLUMNS)
    )
