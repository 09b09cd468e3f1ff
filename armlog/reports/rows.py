"""Row-level reports that classify log rows by kind and deduplicate repeated submissions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from armlog.functions.values import is_true, present
from armlog.operators.runs import collapse_runs
from armlog.operators.timeline import Timeline
from armlog.plans.catalog import with_name
from armlog.plans.kinds import RowKind, is_imputed
from armlog.plans.log import ExperimentLog
from armlog.sources.schemas import LOG_COLUMNS
from armlog.sources.tables import read_table


def label_value_log_rows(spark: SparkSession, source: str) -> DataFrame:
    """Label each log row with its kind and its experiment, variable and policy names.

    The kind is assignment, reward, context, reserved (bookkeeping) or other.
    """
    log = ExperimentLog.read(spark, source)
    df = log.classify(log.rows)
    df = with_name(
        df, read_table(spark, source, "experiments"), "experiment_id", "experiment"
    )
    df = with_name(df, read_table(spark, source, "policies"), "policy_id", "policy")
    kind_label = get(lit([kind.name.lower() for kind in RowKind]), "kind")
    return df.select(
        "id",
        "experiment",
        col("name").alias("variable"),
        "policy",
        coalesce(kind_label, lit("other")).alias("kind"),
        is_true(RowKind.CONTEXT.rows & is_imputed()).alias("imputed"),
    )


def arm_assignments(spark: SparkSession, source: str) -> DataFrame:
    """List every assignment of a learner to an arm, as logged."""
    assignments_df = ExperimentLog.read(spark, source).assignments()
    return assignments_df.select(
        col("id").alias("assignment_id"),
        "experiment_id",
        "learner_id",
        "policy_id",
        "version_id",
        "arm",
        col("timestamp").alias("arm_time"),
    )


def reward_values(spark: SparkSession, source: str) -> DataFrame:
    """List every row of each experiment's reward variable, including unmatched rewards."""
    rewards_df = ExperimentLog.read(spark, source).rewards()
    return rewards_df.select(
        "id", "experiment_id", "learner_id", "variable_id", "name", "value", "timestamp"
    )


def context_values(spark: SparkSession, source: str) -> DataFrame:
    """List every context measurement and imputed default, including those no assignment uses."""
    contexts_df = ExperimentLog.read(spark, source).contexts()
    return contexts_df.select(
        "id",
        "experiment_id",
        "learner_id",
        "variable_id",
        "name",
        "value",
        "timestamp",
        "imputed",
    )


def collapse_repeated_posts(
    spark: SparkSession, source: str, gap_seconds: int = 5
) -> DataFrame:
    """Deduplicate repeated submissions, keeping the first row so each event is counted once.

    Rows that differ only in ID and timestamp form a run while consecutive rows are at most
    ``gap_seconds`` apart. Rows with a null learner or timestamp are never merged. Adds each run's
    row count (``n_posts``) and last timestamp (``last_time``).
    """
    posts_df = read_table(spark, source, "value_log").withColumns(
        {
            "alone": when(~present("learner_id", "timestamp"), col("id")),
            # Normalising a float key would cost an extra shuffle. Adding 0 converts -0.0 to 0.0.
            "value_text": (col("value") + 0.0).cast("string"),
        }
    )
    id_columns = [
        "learner_id",
        "experiment_id",
        "variable_id",
        "version_id",
        "policy_id",
    ]
    dedup_keys = [*id_columns, "value_text", "text", "alone"]
    timeline = Timeline.of(posts_df, dedup_keys, ["timestamp", "id"], many_steps=True)
    gap = col("timestamp") - col("previous.timestamp")
    runs_df = collapse_runs(
        timeline, struct("timestamp"), gap <= timedelta(seconds=gap_seconds)
    )
    return runs_df.select(
        *LOG_COLUMNS,
        col("run_length").alias("n_posts"),
        col("last_state.timestamp").alias("last_time"),
    )
