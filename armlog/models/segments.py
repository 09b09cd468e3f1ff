"""Learner segmentation for comparing subgroups across experiments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, rint, stddev_pop, struct, when

from armlog.functions.values import finite_or_null, present
from armlog.operators.clustering import fit_kmeans, nearest_centre
from armlog.plans.kinds import is_imputed
from armlog.plans.log import ExperimentLog
from armlog.sources.scratch import materialize

_SEGMENT_FEATURES = ("prior_score", "motivation")
# Differences below this tolerance are floating-point noise caused by summation order.
_PRECISION = 1e-10


def learner_segments(
    spark: SparkSession, source: str, n_segments: int = 4
) -> DataFrame:
    """Cluster learners by their standardised mean prior score and motivation.

    Uses measurements from all experiments and excludes imputed defaults. Learners missing either
    feature are dropped. Segments are numbered in ascending order of prior score.
    """
    log_df = ExperimentLog.read(spark, source).named(*_SEGMENT_FEATURES)
    measurements_df = log_df.where(
        present("learner_id") & ~present("version_id") & ~is_imputed()
    )
    value = finite_or_null(col("value"))
    means = (
        avg(when(col("name") == feature, value)).alias(feature)
        for feature in _SEGMENT_FEATURES
    )
    learners_df = materialize(
        measurements_df.groupBy("learner_id")
        .agg(*means)
        .where(present(*_SEGMENT_FEATURES))
    )

    feature_stats = learners_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _SEGMENT_FEATURES)
    ).first()
    z_scores = {
        f"{name}_z": _standardise(name, *stats)
        for name, stats in zip(_SEGMENT_FEATURES, feature_stats)
    }
    scaled_df = learners_df.withColumns(z_scores)
    segment = nearest_centre(
        list(z_scores), fit_kmeans(scaled_df, list(z_scores), n_segments)
    )
    return scaled_df.select("learner_id", *_SEGMENT_FEATURES, segment.alias("segment"))


def _standardise(name: str, mean: float | None, stddev: float | None) -> Column:
    if mean is None or stddev <= abs(mean) * _PRECISION:
        return lit(0.0)
    return rint((col(name) - mean) / stddev / _PRECISION) * _PRECISION
