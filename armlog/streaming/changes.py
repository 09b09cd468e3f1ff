"""Streaming upsert of the change feed into a stored log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from armlog.functions.values import present
from armlog.jobs.upsert import StoredLog
from armlog.sources.schemas import LOG_COLUMNS
from armlog.sources.scratch import create_scratch_dir
from armlog.sources.tables import read_table, stream_table
from armlog.streaming.runner import run_stream


def stream_apply_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge each micro-batch of the change feed into the log stored in ``output``.

    Changes may be duplicated or arrive out of order. Returns one row per changed id: the latest
    ``change_id``, the number of distinct changes, whether the row was ``inserted``, ``updated`` or
    ``deleted`` relative to the source log, and its current stored values.
    """
    output = output or create_scratch_dir(spark, "stream")
    stored_log = StoredLog(spark, output)
    stored_log.start(read_table(spark, source, "value_log"))
    change_feed = stream_table(spark, source, "value_changes")
    run_stream(change_feed, output, stored_log.apply)

    seen_changes = stored_log.seen.read()
    change_stats = seen_changes.groupBy("id").agg(
        F.max("change_id").alias("change_id"),
        count_distinct("change_id").alias("n_changes"),
    )
    original_df = stored_log.log.read(0).join(
        seen_changes.select("id").distinct(), "id", "left_semi"
    )
    original_ids = original_df.select("id", lit(True).alias("existed"))
    current_df = (
        stored_log.log.read()
        .where(present("change_id"))
        .withColumnRenamed("change_id", "set_by")
    )
    outcome = (
        when(~present("set_by"), "deleted")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    joined_df = change_stats.join(original_ids, "id", "left").join(
        current_df, "id", "left"
    )
    return joined_df.select(
        *change_stats.columns, outcome.alias("outcome"), *LOG_COLUMNS[1:]
    )
