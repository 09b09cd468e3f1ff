"""Learner-level aggregation of the experiment log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    max_by,
    sort_array,
    struct,
    when,
)

from armlog.functions.values import finite_or_null, present, varies, zero_if_null
from armlog.operators.skew import salted_join
from armlog.plans.kinds import LEARNER_KEYS, RowKind, is_imputed
from armlog.plans.log import ExperimentLog
from armlog.sources.scratch import materialize


def learner_level_dataset(spark: SparkSession, source: str) -> DataFrame:
    """Build the table for intention-to-treat analyses: one row per experiment and learner.

    Each row has the learner's first assignment (ties broken by lowest id), their assignment count
    and whether they ever ``switched`` arms. It also has the latest contexts strictly before the
    first assignment (``baseline``) and the count and mean of all finite rewards strictly after it.
    Log rows with a null learner id or timestamp are excluded.
    """
    log = ExperimentLog.read(spark, source)
    timestamp = col("timestamp")
    has_learner_and_time = present("learner_id", "timestamp")
    assignment = expr(
        "struct(timestamp AS arm_time, id AS assignment_id, policy_id, arm)"
    )
    by_learner = log.assignments().where(has_learner_and_time).groupBy(*LEARNER_KEYS)
    learners = materialize(
        by_learner.agg(
            F.min(assignment).alias("first"),
            count("*").alias("n_assignments"),
            varies("arm").alias("switched"),
        )
    )

    kinds = RowKind.REWARD, RowKind.CONTEXT
    first_arm_times = learners.select(*LEARNER_KEYS, "first.arm_time")
    events = log.of_kind(*kinds).where(has_learner_and_time)
    events = salted_join(
        events, first_arm_times, LEARNER_KEYS, "id", size=log.size(*kinds)
    )
    is_eligible = when(RowKind.REWARD.rows, timestamp > col("arm_time")).otherwise(
        timestamp < col("arm_time")
    )
    reward = when(RowKind.REWARD.rows, finite_or_null(col("value")))
    context = struct("variable_id", "value", is_imputed().alias("imputed"))
    summaries = (
        events.where(is_eligible)
        .groupBy(*LEARNER_KEYS, "variable_id")
        .agg(
            max_by(context, when(RowKind.CONTEXT.rows, struct(timestamp, "id"))).alias(
                "latest"
            ),
            count(reward).alias("n"),
            avg(reward).alias("mean"),
        )
        .groupBy(*LEARNER_KEYS)
        .agg(
            sort_array(collect_list("latest")).alias("baseline"),
            F.sum("n").alias("n_rewards"),
            F.max("mean").alias("mean_reward"),
        )
    )
    return learners.join(summaries, LEARNER_KEYS, "left").select(
        "experiment_id",
        "learner_id",
        *(
            f"first.{name}"
            for name in ("assignment_id", "policy_id", "arm", "arm_time")
        ),
        "n_assignments",
        "switched",
        coalesce("baseline", array()).alias("baseline"),
        *zero_if_null("n_rewards"),
        "mean_reward",
    )
