"""Approximate distinct learner counts per experiment, using compact, mergeable sketches.

Theta sketches retain the smallest hashes of a set. An estimate therefore depends only on the set of
learners, not on duplicates or row order, and is exact until the sketch reaches capacity.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from armlog.functions.times import truncate_to_week
from armlog.functions.values import present
from armlog.plans.log import ExperimentLog
from armlog.sources.scratch import create_scratch_dir

# 2**14 hashes take at most 128 KiB and give a standard error of 0.8%.
_SKETCH_LG_K = 14


def approx_distinct_learners(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct learners assigned in each experiment.

    One sketch per experiment and week is written to ``learner_sketches`` in ``output``.
    """
    assignments_df = ExperimentLog.read(spark, source).assignments()
    sketches_df = (
        assignments_df.where(present("learner_id", "timestamp"))
        .groupBy("experiment_id", truncate_to_week(col("timestamp")).alias("week"))
        .agg(
            count("*").alias("n_assignments"),
            theta_sketch_agg("learner_id", _SKETCH_LG_K).alias("sketch"),
        )
    )
    path = f"{output or create_scratch_dir(spark, 'reach')}/learner_sketches"
    sketches_df.write.parquet(path, mode="overwrite")
    return estimate_reach_from_sketches(
        spark.read.schema(sketches_df.schema).parquet(path)
    )


def estimate_reach_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative reach from stored sketches without rescanning the log."""
    cumulative_window = Window.partitionBy("experiment_id").orderBy("week")
    cumulative_sketch = theta_union_agg("sketch", _SKETCH_LG_K).over(cumulative_window)
    return sketches_df.select(
        "experiment_id",
        "week",
        "n_assignments",
        theta_sketch_estimate("sketch").alias("learners"),
        theta_sketch_estimate(cumulative_sketch).alias("learners_to_date"),
    )
