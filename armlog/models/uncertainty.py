"""Uncertainty estimates for per-arm results, based on attributed rewards only."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    count,
    exp,
    expm1,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    size,
    sort_array,
    sqrt,
    try_divide,
    xxhash64,
    zip_with,
)

from armlog.operators.vector_sums import sum_vectors
from armlog.plans.kinds import ARM_KEYS, LEARNER_KEYS
from armlog.plans.log import ExperimentLog
from armlog.plans.matching import has_arm_outcome, match_assignments

_GRID_CELLS = 1_000
# Posterior mass beyond this many standard deviations from the mean is negligible.
_POSTERIOR_RADIUS_SDS = 8
_MIN_PROBABILITY = 1e-300

# The increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def bootstrap_arm_intervals(
    spark: SparkSession, source: str, n_resamples: int = 500
) -> DataFrame:
    """Compute a 95% confidence interval for each arm's mean reward by resampling learners.

    Uses a Poisson bootstrap: each learner gets a Poisson(1) weight per resample, which needs no
    coordination between tasks. Weights are seeded by learner ID, so results are reproducible.
    """
    outcomes_df = match_assignments(ExperimentLog.read(spark, source)).where(
        has_arm_outcome()
    )
    learners_df = outcomes_df.groupBy(*LEARNER_KEYS, "arm").agg(
        count("*").cast("double").alias("n"), F.sum("reward").alias("earned")
    )
    seeded_df = learners_df.select(
        *ARM_KEYS, "n", "earned", xxhash64("learner_id").alias("seed")
    )
    totals_df = sum_vectors(
        seeded_df, ARM_KEYS, _make_bootstrap_aggregator(n_resamples)
    )
    sums = col("sums")
    reward_counts, reward_sums = (
        F.slice(sums, 4 + start, n_resamples) for start in (0, n_resamples)
    )
    # Drop empty resamples, whose mean is undefined.
    means = sort_array(array_compact(zip_with(reward_sums, reward_counts, try_divide)))
    return totals_df.withColumn("means", means).select(
        *ARM_KEYS,
        sums[1].cast("long").alias("n"),
        sums[0].cast("long").alias("n_learners"),
        (sums[2] / sums[1]).alias("mean_reward"),
        _quantile(col("means"), 0.025).alias("low"),
        _quantile(col("means"), 0.975).alias("high"),
    )


def _make_bootstrap_aggregator(
    n_resamples: int,
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that reduces a batch to a vector of partial sums.

    The vector holds the learner count, reward count and reward sum, followed by the reward counts
    of all resamples and then their reward sums.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    # Each 64-bit value yields four 16-bit draws.
    counters = np.arange(math.ceil(n_resamples / 4), dtype=np.uint64) * np.uint64(
        _SPLITMIX_INCREMENT
    )

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        bits = batch["seed"].to_numpy().view(np.uint64)[:, None] + counters
        for shift, multiplier in _SPLITMIX_STEPS:
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
        weights = poisson_lookup[bits.view(np.uint16)[:, :n_resamples]].astype(float)
        learner_totals = np.stack([batch["n"].to_numpy(), batch["earned"].to_numpy()])
        return np.concatenate(
            [
                [len(batch)],
                learner_totals.sum(axis=1),
                (learner_totals @ weights).ravel(),
            ]
        )

    return aggregate_batch


def _quantile(sorted_values: Column, q: float) -> Column:
    position = (size(sorted_values) - 1) * q
    lower, upper = (
        get(sorted_values, round_fn(position).cast("int")) for round_fn in (floor, ceil)
    )
    return lower + (upper - lower) * (position - floor(position))


def best_arm_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the posterior probability that each arm is the best in its experiment.

    Rewards in [0, 1] update a uniform prior to Beta(``alpha``, ``beta``); others are ignored.
    """
    reward = col("reward")
    posteriors_df = (
        match_assignments(ExperimentLog.read(spark, source))
        .where(has_arm_outcome() & reward.between(0, 1))
        .groupBy(*ARM_KEYS)
        .agg((1 + F.sum(reward)).alias("alpha"), (1 + F.sum(1 - reward)).alias("beta"))
    )
    return with_probability_best(posteriors_df)


def with_probability_best(posteriors_df: DataFrame) -> DataFrame:
    """Add ``p_best``, the probability that an arm's Beta draw is the largest in its experiment.

    The posteriors are integrated on a grid rather than sampled. The probability that the maximum
    falls in a cell is split among the arms in proportion to their log-CDF increase over that
    cell, so the probabilities sum to 1 per experiment.
    """
    arm_window = Window.partitionBy(*ARM_KEYS)
    cell_window = Window.partitionBy("experiment_id", "cell")
    log_mass = expr("(alpha - 1) * ln(x) + (beta - 1) * ln(1 - x) + ln(width)")
    cumulative_window = arm_window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)

    def log_cdf(window: WindowSpec) -> Column:
        cdf = F.sum("mass").over(window) / F.sum("mass").over(arm_window)
        return ln(greatest(cdf, lit(_MIN_PROBABILITY)))

    log_cdf_df = (
        _expand_to_grid(posteriors_df)
        .withColumn("mass", exp(log_mass - F.max(log_mass).over(arm_window)))
        .withColumn("level", log_cdf(cumulative_window))
        .withColumn("rise", col("level") - log_cdf(preceding_window))
    )
    total_increase = F.sum("rise").over(cell_window)
    p_max_in_cell = -exp(F.sum("level").over(cell_window)) * expm1(-total_increase)
    win_probs_df = log_cdf_df.withColumn(
        "wins", p_max_in_cell * try_divide("rise", total_increase)
    )
    by_arm = win_probs_df.groupBy(*ARM_KEYS, "alpha", "beta")
    return by_arm.agg(least(F.sum("wins"), lit(1.0)).alias("p_best"))


def _expand_to_grid(posteriors_df: DataFrame) -> DataFrame:
    """Explode each arm into one row per grid ``cell``, with the cell's ``x`` and ``width``.

    An experiment's maximum draw almost certainly exceeds a lower bound, and any competitive arm
    is within a few of its own standard deviations of that bound. Cell width grows in proportion
    to the distance from the bound, so the grid resolves an arm with a billion rewards and an arm
    with three equally well.
    """
    experiment_window = Window.partitionBy("experiment_id")
    mean = expr("alpha / (alpha + beta)")
    stddev = sqrt(mean * (1 - mean) / expr("alpha + beta + 1"))
    lower_bound = F.max(greatest(mean - _POSTERIOR_RADIUS_SDS * stddev, lit(0.0)))
    return (
        posteriors_df.withColumn("floor", lower_bound.over(experiment_window))
        .withColumn("unit", F.min(stddev).over(experiment_window))
        .selectExpr(
            "*", "-asinh(floor / unit) AS start", "asinh((1 - floor) / unit) AS stop"
        )
        .selectExpr("*", f"explode(sequence(1, {_GRID_CELLS})) AS cell")
        .selectExpr("*", f"start + (stop - start) * (cell - 0.5D) / {_GRID_CELLS} AS t")
        .selectExpr(
            *posteriors_df.columns,
            "cell",
            "floor + unit * sinh(t) AS x",
            "cosh(t) AS width",
        )
    )
