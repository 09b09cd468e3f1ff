"""Streams that incrementally match assignments to rewards, including late-arriving rows.

Each reads the source log, writes its tables and checkpoint to ``output``, and returns the
current result. Reward variables are pinned when a stream first starts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, to_date

from armlog.functions.values import is_in_numbers, is_true, present
from armlog.plans.kinds import RowKind
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import (
    if_credited,
    latency_hours,
    match_assignments,
    match_contexts,
)
from armlog.sources.scratch import create_scratch_dir
from armlog.sources.stored import StoredTable
from armlog.sources.tables import stream_table
from armlog.streaming.history import LogHistory
from armlog.streaming.runner import run_stream, pin_reward_variables


def stream_experiment_dataset(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the dataset of all experiments, upserting revised rows as late data arrives."""
    output = output or create_scratch_dir(spark, "stream")
    log = pin_reward_variables(ExperimentLog.read(spark, source), output)
    history = LogHistory(spark, output)
    dataset_table = StoredTable(spark, f"{output}/dataset", ["assignment_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = _filter_by_kind(
            log, batch_df, RowKind.ASSIGNMENT, RowKind.REWARD, RowKind.CONTEXT
        )
        affected_rows = history.open_ends(history.add(new_rows, batch_id), batch_id)
        matched_df = match_contexts(affected_rows, "variable_id", "value_id", "value")
        updates_df = matched_df.select(
            "assignment_id",
            "experiment_id",
            "learner_id",
            "arm",
            "arm_time",
            "reward_value_id",
            if_credited("reward"),
            if_credited("reward_time"),
            "contexts",
        )
        dataset_table.merge(updates_df, batch_id)

    run_stream(stream_table(spark, source, "value_log"), output, process_batch)
    return dataset_table.read()


def stream_latency_monitor(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the count, mean and maximum of reward latencies per experiment and day.

    A late row can retract a reward's credit, and a running maximum does not support retractions.
    Each reward's latency is therefore stored, and the days affected by a batch are re-aggregated.
    """
    output = output or create_scratch_dir(spark, "stream")
    log = pin_reward_variables(ExperimentLog.read(spark, source), output)
    history = LogHistory(spark, output)
    day_keys = ["experiment_id", "day"]
    latency_table = StoredTable(
        spark,
        f"{output}/latencies",
        [*day_keys, "reward_value_id"],
        grouped_by=day_keys,
    )
    summary_table = StoredTable(spark, f"{output}/summary", day_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = history.add(_filter_matchable_rows(log, batch_df), batch_id)
        affected_rows = history.open_ends(new_rows, batch_id)
        rewards_df = affected_rows.of_kind(RowKind.REWARD).selectExpr(
            "experiment_id", "to_date(timestamp) AS day", "id AS reward_value_id"
        )
        credited_df = match_assignments(affected_rows).where("credited")
        latencies_df = credited_df.withColumns(
            {"day": to_date("reward_time"), "hours": latency_hours()}
        )
        latency_table.replace(
            rewards_df, latencies_df.select(*latency_table.keys, "hours"), batch_id
        )

        stored_df = (
            latency_table.read_groups(rewards_df, batch_id)
            if batch_id
            else latency_table.read(batch_id)
        )
        daily_stats = stored_df.groupBy(*day_keys).agg(
            count("*").alias("n"),
            avg("hours").alias("mean_diff_hrs"),
            F.max("hours").alias("max_diff_hrs"),
        )
        summary_table.replace(
            rewards_df.select(*day_keys).distinct(), daily_stats, batch_id
        )

    run_stream(stream_table(spark, source, "value_log"), output, process_batch)
    return summary_table.read()


def stream_overdue_assignments(
    spark: SparkSession, source: str, output: str | None = None, hours: int = 24
) -> DataFrame:
    """Maintain the table of assignments that received no reward within ``hours``.

    An assignment is added once the log's maximum event time reaches its deadline, and removed
    if a late-arriving row supplies a reward that met the deadline.
    """
    output = output or create_scratch_dir(spark, "stream")
    log = pin_reward_variables(ExperimentLog.read(spark, source), output)
    history = LogHistory(spark, output)
    event_time_table = StoredTable(spark, f"{output}/clock")
    pending_table = StoredTable(spark, f"{output}/waiting")
    overdue_table = StoredTable(spark, f"{output}/overdue", ["assignment_id"])
    output_columns = ["assignment_id", "experiment_id", "learner_id", "deadline"]
    timeout = timedelta(hours=hours)

    def get_max_event_time(batch_id: int) -> Column:
        max_time = (
            event_time_table.read(batch_id).agg(F.max("time").cast("string")).first()[0]
        )
        return lit(max_time).cast("timestamp_ntz")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trigger_df = history.add(_filter_matchable_rows(log, batch_df), batch_id)
        event_time = col("timestamp")
        event_time_table.merge(batch_df.agg(F.max(event_time).alias("time")), batch_id)
        now = get_max_event_time(batch_id)
        # Write only recent rows, so a filter on event time can skip all but the last few files.
        pending_df = trigger_df.where(
            RowKind.ASSIGNMENT.rows & (event_time > now - timeout)
        )
        pending_table.merge(
            pending_df.hint("rebalance").sortWithinPartitions(event_time), batch_id
        )
        if batch_id:
            is_newly_due = (event_time > get_max_event_time(batch_id - 1) - timeout) & (
                event_time <= now - timeout
            )
            trigger_df = trigger_df.unionByName(
                pending_table.read(batch_id - 1).where(is_newly_due)
            )
        affected_rows = history.open_ends(trigger_df, batch_id)
        deadline = col("arm_time") + timeout
        matched_df = match_assignments(affected_rows, credit=False).withColumn(
            "deadline", deadline
        )
        is_overdue = (deadline <= now) & ~is_true(col("reward_time") <= deadline)
        overdue_table.merge(
            matched_df, batch_id, keep=is_overdue, columns=output_columns
        )

    run_stream(stream_table(spark, source, "value_log"), output, process_batch)
    return overdue_table.read()


def _filter_by_kind(log: ExperimentLog, df: DataFrame, *kinds: RowKind) -> DataFrame:
    return log.classify(df).where(is_in_numbers("kind", kinds)).drop("name")


def _filter_matchable_rows(log: ExperimentLog, df: DataFrame) -> DataFrame:
    valid_df = df.where(present("learner_id", "timestamp"))
    return _filter_by_kind(log, valid_df, RowKind.ASSIGNMENT, RowKind.REWARD)
