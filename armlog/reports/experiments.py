"""Experiment-level reports: size and learner overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from armlog.functions.values import is_true, present, zero_if_null
from armlog.plans.catalog import resolve_experiments
from armlog.plans.kinds import LEARNER_KEYS
from armlog.plans.log import ExperimentLog
from armlog.sources.names import experiment_names
from armlog.sources.tables import read_table


def experiment_overview(
    spark: SparkSession, source: str, names_file: str | None = None
) -> DataFrame:
    """List every experiment's size, arm count and time range, to help choose what to download.

    ``listed`` is true if the experiment is already selected by the list of names.
    """
    log = ExperimentLog.read(spark, source)
    experiments = read_table(spark, source, "experiments")
    listed = resolve_experiments(
        experiment_names(spark, source, names_file), experiments
    )
    row_counts = log.rows.groupBy("experiment_id").agg(count("*").alias("n_rows"))
    by_experiment = log.assignments().groupBy("experiment_id")
    assignment_stats = by_experiment.agg(
        count("*").alias("n_assignments"),
        count_distinct("learner_id").alias("n_learners"),
        count_distinct("arm").alias("n_arms"),
        count_distinct("policy_id").alias("n_policies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    overview = experiments.withColumnRenamed("id", "experiment_id")
    for metrics in (
        listed.withColumn("listed", lit(True)),
        row_counts,
        assignment_stats,
    ):
        overview = overview.join(metrics, "experiment_id", "left")
    return overview.select(
        "experiment_id",
        "name",
        is_true(col("listed")).alias("listed"),
        *zero_if_null("n_rows", "n_assignments", "n_learners", "n_arms", "n_policies"),
        "first_time",
        "last_time",
    )


def experiment_learner_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the learners shared by each pair of experiments, as a check for interference.

    A shared learner is concurrent if their first-to-last assignment intervals in the two
    experiments overlap. Assignments are pre-aggregated to one interval per learner and experiment,
    so self-join fan-out depends on a learner's number of experiments, not of assignments.
    """
    assignments = ExperimentLog.read(spark, source).assignments()
    intervals = (
        assignments.where(present("learner_id", "timestamp"))
        .groupBy(*LEARNER_KEYS)
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    left, right = (
        intervals.toDF("learner_id", f"experiment_{x}", f"first_{x}", f"last_{x}")
        for x in "ab"
    )
    is_concurrent = greatest("first_a", "first_b") <= least("last_a", "last_b")
    overlap_counts = (
        left.join(right, "learner_id")
        .where(col("experiment_a") <= col("experiment_b"))
        .groupBy("experiment_a", "experiment_b")
        .agg(
            count("*").alias("n_shared"), count_if(is_concurrent).alias("n_concurrent")
        )
    )
    # For an experiment paired with itself, n_shared is its total learner count.
    is_self_pair = col("experiment_a") == col("experiment_b")
    n_learners = F.max(when(is_self_pair, col("n_shared")))
    n_a, n_b = (n_learners.over(Window.partitionBy(f"experiment_{x}")) for x in "ab")
    jaccard = col("n_shared") / (n_a + n_b - col("n_shared"))
    return overlap_counts.withColumn("jaccard", jaccard).where(~is_self_pair)
