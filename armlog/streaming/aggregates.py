"""Streaming jobs that incrementally maintain log aggregates, including late-arriving rows.

Each job streams the source's log, writes its table and checkpoint under ``output``, and returns
the current result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, struct

from armlog.functions.times import truncate_to_hour
from armlog.functions.values import present
from armlog.plans.kinds import RowKind, is_imputed
from armlog.plans.log import ExperimentLog
from armlog.sources.scratch import create_scratch_dir
from armlog.sources.stored import StoredTable
from armlog.sources.tables import stream_table
from armlog.streaming.runner import run_stream, pin_reward_variables


def stream_latest_contexts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each learner's latest value of every context variable, as a policy would look it up.

    The latest timestamp wins, with ties broken by highest ID, so late-arriving older rows have no
    effect. State is kept only in the stored table, and each batch reads only the affected buckets.
    """
    output = output or create_scratch_dir(spark, "stream")
    log = pin_reward_variables(ExperimentLog.read(spark, source), output)
    keys = ["experiment_id", "learner_id", "variable_id"]
    table = StoredTable(spark, f"{output}/contexts", keys, grouped_by=keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        contexts_df = log.classify(batch_df).where(
            RowKind.CONTEXT.rows & present("learner_id", "timestamp")
        )
        candidates_df = contexts_df.select(
            *keys,
            col("id").alias("context_value_id"),
            col("value").alias("context_value"),
            col("timestamp").alias("context_time"),
            is_imputed().alias("context_imputed"),
        )
        if batch_id:
            candidates_df = candidates_df.unionByName(
                table.read_groups(candidates_df, batch_id - 1)
            )
        latest = max_by(
            struct(*candidates_df.columns), struct("context_time", "context_value_id")
        )
        table.merge(
            candidates_df.groupBy(*keys).agg(latest.alias("latest")).select("latest.*"),
            batch_id,
        )

    run_stream(stream_table(spark, source, "value_log"), output, process_batch)
    return table.read()


def stream_hourly_arm_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain assignment counts and exact distinct learner counts per arm and hour.

    Use this to detect a policy that stalls or locks onto one arm. Streaming aggregations do not
    support exact distinct counts, so each batch stores per-learner assignment counts and
    recomputes the totals for the affected hours from them.
    """
    output = output or create_scratch_dir(spark, "stream")
    log = ExperimentLog.read(spark, source).with_rows(
        stream_table(spark, source, "value_log")
    )
    assignments_df = log.assignments().where(present("timestamp"))
    hour_keys = ["experiment_id", "hour_start"]
    learner_table = StoredTable(spark, f"{output}/visits", grouped_by=hour_keys)
    totals_table = StoredTable(spark, f"{output}/counts", hour_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = batch_df.groupBy(*hour_keys, "arm", "learner_id").count()
        learner_table.merge(batch_counts_df, batch_id)
        affected_df = (
            learner_table.read_groups(batch_df, batch_id)
            if batch_id
            else learner_table.read(batch_id)
        )
        totals_df = affected_df.groupBy(*hour_keys, "arm").agg(
            F.sum("count").alias("n_assignments"),
            count_distinct("learner_id").alias("n_learners"),
        )
        totals_table.merge(totals_df, batch_id)

    run_stream(
        assignments_df.withColumn("hour_start", truncate_to_hour(col("timestamp"))),
        output,
        process_batch,
    )
    return totals_table.read()
