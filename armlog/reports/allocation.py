"""Policy allocation reports: traffic splits and the data available at assignment time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    var_pop,
    when,
)

from armlog.functions.times import hours_between, truncate_to_week
from armlog.functions.values import present, zero_if_null
from armlog.operators.folds import nearest, total
from armlog.operators.timeline import Timeline
from armlog.plans.catalog import with_name
from armlog.plans.kinds import (
    ARM_KEYS,
    COEFFICIENTS_NAME,
    LEARNER_KEYS,
    UNIFORM_POLICY,
    RowKind,
)
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import match_assignments, outcome
from armlog.sources.tables import read_table

_NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+"
_VECTOR_PATTERN = rf"\A\[ *+{_NUMBER_PATTERN}(?:[, ]++{_NUMBER_PATTERN})*+ *+\]\z"


def daily_arm_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Compute each policy's daily and cumulative traffic split across arms.

    For each day a policy is active, every arm it ever uses gets a row, zero-filled if needed.
    """
    policy_keys = ["experiment_id", "policy_id"]
    assignments = ExperimentLog.read(spark, source).assignments()
    counts_by_arm = map_from_entries(collect_list(struct("arm", "n")))
    daily_counts = (
        assignments.where(present("timestamp", "arm"))
        .groupBy(*policy_keys, to_date("timestamp").alias("day"), "arm")
        .agg(count("*").alias("n"))
        .withColumn("arms", collect_set("arm").over(Window.partitionBy(*policy_keys)))
        .groupBy(*policy_keys, "day", "arms")
        .agg(counts_by_arm.alias("by_arm"), F.sum("n").alias("n_all"))
        .withColumn("arm", explode("arms"))
        .withColumn("n", expr("coalesce(by_arm[arm], 0)"))
    )
    cumulative_window = Window.partitionBy(*policy_keys, "arm").orderBy("day")
    cumulative_count = F.sum("n").over(cumulative_window)
    return daily_counts.select(
        *policy_keys,
        "day",
        "arm",
        "n",
        (col("n") / col("n_all")).alias("share"),
        cumulative_count.alias("cumulative_n"),
        (cumulative_count / F.sum("n_all").over(cumulative_window)).alias(
            "cumulative_share"
        ),
    )


def uniform_allocation_check(spark: SparkSession, source: str) -> DataFrame:
    """Compute a chi-square statistic to check that the uniform policy split traffic evenly.

    Arms used only by other policies are included with a count of 0, so missing arms are detected.
    """
    assignments = (
        ExperimentLog.read(spark, source).assignments().where(present("version_id"))
    )
    arm_counts = (
        with_name(
            assignments, read_table(spark, source, "policies"), "policy_id", "policy"
        )
        .groupBy("experiment_id", "version_id")
        .agg(count_if(col("policy") == UNIFORM_POLICY).alias("drawn"))
    )
    n, n_arms = F.sum("drawn"), count("*")
    allocation_stats = arm_counts.groupBy("experiment_id").agg(
        n.alias("n"),
        n_arms.alias("n_arms"),
        try_divide(n_arms * var_pop("drawn"), avg("drawn")).alias("chi_square"),
        try_divide(F.min("drawn"), n).alias("min_share"),
        try_divide(F.max("drawn"), n).alias("max_share"),
    )
    return allocation_stats.where(col("n") > 0)


def arm_switch_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Count arm transitions between a learner's consecutive assignments, including self-loops."""
    assignments = ExperimentLog.read(spark, source).assignments()
    valid_assignments = assignments.select(
        *LEARNER_KEYS, "id", "timestamp", "arm"
    ).dropna()
    timeline = Timeline.of(valid_assignments, LEARNER_KEYS, ["timestamp", "id"])
    transitions = timeline.earlier(previous=nearest(struct("arm", "timestamp"))).rows
    transition_stats = (
        transitions.where(present("previous"))
        .withColumns({"from_arm": col("previous.arm"), "to_arm": col("arm")})
        .groupBy("experiment_id", "from_arm", "to_arm")
        .agg(
            count("*").alias("n_steps"),
            count_distinct("learner_id").alias("n_learners"),
            avg(hours_between(col("previous.timestamp"), col("timestamp"))).alias(
                "gap"
            ),
        )
    )
    n_outgoing = F.sum("n_steps").over(Window.partitionBy("experiment_id", "from_arm"))
    return transition_stats.select(
        "experiment_id",
        "from_arm",
        "to_arm",
        "n_steps",
        "n_learners",
        (col("n_steps") / n_outgoing).alias("share"),
        col("gap").alias("mean_gap_hrs"),
    )


def arm_evidence_at_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and mean of the assigned arm's prior rewards for each assignment.

    This covers all learners and policies, so it is everything an adaptive policy could have used.
    """
    log = ExperimentLog.read(spark, source)
    arm_event = struct(col("arm_time").alias("time"), lit(None).alias("earned"))
    reward_event = struct(col("reward_time").alias("time"), outcome().alias("earned"))
    event_array = when(outcome().isNull(), array(arm_event)).otherwise(
        array(arm_event, reward_event)
    )
    events = (
        match_assignments(log)
        .where(present("arm", "arm_time"))
        .select("assignment_id", *ARM_KEYS, inline(event_array))
    )
    # Nulls sort first, so an assignment's totals exclude rewards with the same timestamp.
    order_by = ["time", "earned", "assignment_id"]
    size = log.size_by_experiment(RowKind.ASSIGNMENT, RowKind.REWARD)
    running_totals = Timeline.of(events, ARM_KEYS, order_by, size, costly=True).earlier(
        n_prior=total(when(present("earned"), 1)), prior_sum=total(col("earned"))
    )
    return running_totals.rows.where(~present("earned")).select(
        "assignment_id",
        *ARM_KEYS,
        *zero_if_null("n_prior"),
        (col("prior_sum") / col("n_prior")).alias("prior_mean"),
    )


def coef_draw_trajectory(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the coefficients sampled by contextual policies, by week and vector position.

    Draws are logged as text like ``[0.1 -2.5]`` or ``[0.1, -2.5]``. Malformed draws are skipped
    entirely.
    """
    draws = ExperimentLog.read(spark, source).named(COEFFICIENTS_NAME)
    parsed_vector = regexp_extract_all("text", lit(_NUMBER_PATTERN), 0).cast(
        "array<double>"
    )
    coefficients = (
        draws.where(
            present("experiment_id", "timestamp") & col("text").rlike(_VECTOR_PATTERN)
        )
        .withColumn("week", truncate_to_week(col("timestamp")))
        .select(
            "experiment_id", "week", posexplode(parsed_vector).alias("index", "number")
        )
    )
    position = (col("index") + 1).alias("position")
    return coefficients.groupBy("experiment_id", "week", position).agg(
        count("*").alias("n"),
        avg("number").alias("mean"),
        stddev_samp("number").alias("sd"),
        avg((col("number") > 0).cast("int")).alias("share_positive"),
    )
