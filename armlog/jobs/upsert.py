"""Keep a stored copy of the log in sync with a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from armlog.functions.values import present
from armlog.plans.changes import (
    is_upsert,
    rejection_reason,
    filter_valid_changes,
    deduplicate_changes,
)
from armlog.sources.schemas import LOG_COLUMNS
from armlog.sources.scratch import materialize, create_scratch_dir
from armlog.sources.stored import StoredTable
from armlog.sources.tables import read_table


class StoredLog:
    """Three stored tables in one directory that are updated together for each batch of changes.

    ``log`` holds the current rows, each with the ``change_id`` that last wrote it. ``seen`` holds
    the deduplicated history of valid changes, so that a late-arriving older change cannot overwrite
    a newer one. ``quarantine`` holds the invalid changes with a ``reason``. A batch writes only its
    new changes and reads only the buckets of ``seen`` that its ids map to.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.log = StoredTable(spark, f"{folder}/log", ["id"])
        self.seen = StoredTable(spark, f"{folder}/seen", grouped_by=["id"])
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", ["change_id"])

    def start(self, initial_df: DataFrame) -> None:
        """Write ``initial_df`` as version 0, unless the log is already initialised."""
        if not self.log.next_version():
            self.log.merge(
                initial_df.withColumn("change_id", lit(None).cast("long")), 0
            )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes. Batch ids start at 0, and writing the log commits the batch."""
        rejected_df = changes_df.withColumn("reason", rejection_reason()).where(
            present("reason")
        )
        self.quarantine.merge(rejected_df.distinct(), batch_id)
        change_keys_df = (
            filter_valid_changes(changes_df).select("id", "change_id").distinct()
        )
        latest_changes_df = deduplicate_changes(changes_df)
        if batch_id:
            seen_df = materialize(self.seen.read_groups(change_keys_df, batch_id - 1))
            change_keys_df = change_keys_df.join(
                seen_df, change_keys_df.columns, "left_anti"
            )
            latest_seen_df = seen_df.groupBy("id").agg(
                F.max("change_id").alias("newest")
            )
            latest_changes_df = latest_changes_df.join(
                latest_seen_df, "id", "left"
            ).where("nvl(change_id > newest, true)")
        self.seen.merge(change_keys_df, batch_id)
        self.log.merge(
            latest_changes_df,
            batch_id + 1,
            keep=is_upsert(),
            columns=[*LOG_COLUMNS, "change_id"],
        )


def upsert_value_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge the source's change feed into the log stored in ``output`` and return the updated log.

    The stored log is initialised from the source log. Each upserted row carries its ``change_id``.
    Invalid changes are quarantined, and applying a feed is idempotent.
    """
    stored_log = StoredLog(spark, output or create_scratch_dir(spark, "upsert"))
    stored_log.start(read_table(spark, source, "value_log"))
    stored_log.apply(
        read_table(spark, source, "value_changes"), stored_log.log.next_version() - 1
    )
    return stored_log.log.read()
