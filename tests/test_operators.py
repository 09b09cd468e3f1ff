"""Test the generic operators against plain Python references, with and without slicing."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import array, col, count, lit, sqrt

from armlog.operators.asof import AsOfJoin, Direction, JoinSide
from armlog.operators.clustering import fit_kmeans
from armlog.operators.folds import min_fold, nearest, total
from armlog.operators.quantiles import describe_groups
from armlog.operators.slicing import SLICE_COLUMN, Size, Slicing, compute_slice_size
from armlog.operators.timeline import Timeline
from armlog.operators.vector_sums import sum_vectors
from tests.support.compare import (
    assert_rows_equal,
    assert_results_equal,
    to_sorted_rows,
)
from tests.support.sessions import run_concurrently, create_session
from tests.support.tables import at

_RNG = random.Random(0)
_COLUMN_CHOICES = ([1, 1, 1, 2, None], [None, *map(at, range(25))], [None, 1, 2, 5, 9])
ROWS = [(index, *map(_RNG.choice, _COLUMN_CHOICES)) for index in range(300)]
SCHEMA = "id long, key long, time timestamp_ntz, value long"
AS_OF_CASES = list(product(Direction, [False, True]))


@pytest.fixture(scope="module", params=["spark", "slicing_spark"])
def table(request):
    return (
        request.getfixturevalue(request.param).createDataFrame(ROWS, SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="module")
def joined(table):
    left, right = (
        JoinSide(table.where(f"id % 2 = {side}"), "time", ["id"]) for side in (0, 1)
    )

    def run_join(case):
        joined_df = AsOfJoin(left, right, ["key"]).nearest(
            case[0], inclusive=case[1], tolerance=timedelta(hours=1)
        )
        return to_sorted_rows(joined_df.select("id", col("match.id").alias("match")))

    return run_concurrently(run_join, AS_OF_CASES)


@pytest.mark.parametrize("case", AS_OF_CASES, ids=str)
def test_as_of_join(joined, case):
    sign = 1 if case[0] is Direction.FORWARD else -1
    allowed_gaps = [timedelta(hours=hours) for hours in ([0, 1] if case[1] else [1])]

    def find_match(key, time):
        candidates = [
            row for row in ROWS[1::2] if key and time and row[1] == key and row[2]
        ]
        ranked = sorted((sign * (row[2] - time), sign * row[0]) for row in candidates)
        return next(
            (sign * row_id for gap, row_id in ranked if gap in allowed_gaps), None
        )

    assert_rows_equal(
        joined[case].result(),
        [(row[0], find_match(row[1], row[2])) for row in ROWS[::2]],
    )


def test_timeline_window_aggregates(table):
    value = col("value")
    timeline = (
        Timeline.of(table, ["key"], ["id"])
        .earlier(before=total(value))
        .later(inclusive=True, ahead=nearest(value))
        .overall(by=["value"], lowest=min_fold(col("id")))
        .next_row(following=col("id"))
    )
    expected = []
    for row_id, key, _, row_value in ROWS:
        group = {row[0]: row[3] for row in ROWS if row[1] == key}
        preceding_sum = (
            sum(
                value
                for other_id, value in group.items()
                if other_id < row_id and value
            )
            or None
        )
        next_value = next(
            (
                value
                for other_id, value in group.items()
                if other_id >= row_id and value
            ),
            None,
        )
        min_id = min(
            other_id for other_id, value in group.items() if value == row_value
        )
        next_id = next((other_id for other_id in group if other_id > row_id), None)
        expected.append((row_id, preceding_sum, next_value, min_id, next_id))
    assert_rows_equal(
        to_sorted_rows(timeline.rows, "id", "before", "ahead", "lowest", "following"),
        expected,
    )


def test_quantiles_are_exact(table):
    quantiles = {"q0": 0.0, "q30": 0.3, "q100": 1.0}
    summary_df = describe_groups(table, ["key"], sqrt("id") * col("value"), quantiles)
    expected = []
    for key in (1, 2, None):
        values = [row[0] ** 0.5 * row[3] for row in ROWS if row[1] == key and row[3]]
        stats = [np.std(values, ddof=1), *np.quantile(values, list(quantiles.values()))]
        expected.append((key, len(values), *map(float, stats)))
    assert_rows_equal(
        to_sorted_rows(summary_df, "key", "n", "sd", *quantiles), expected
    )


def test_slice_count_per_key_is_independent_of_other_keys(slicing_spark):
    def get_max_slice_span(n_keys):
        df = slicing_spark.range(600 * n_keys).selectExpr("id", f"id % {n_keys} AS key")
        slicing = Slicing.plan(df, ["key"], ["id"], Size(600 * n_keys))
        return (
            slicing.with_extent(df)
            .selectExpr("max(last_slice - first_slice)")
            .first()[0]
        )

    assert get_max_slice_span(1) == get_max_slice_span(30)


def test_slice_size_depends_on_skewed_groups_not_input_size(spark, monkeypatch):
    limit = Size(8 * 10**12).group_limit(spark)
    assert (
        limit
        == compute_slice_size(limit, 8 * 10**12)
        == 4_000_000
        > compute_slice_size(limit, 10**9)
    )

    monkeypatch.setattr("armlog.operators.slicing._USUAL_SLICES", 20)
    df = create_session(spark, maxGroupRows=1_200).range(200_000)
    df = df.selectExpr("id", "if(id < 10000, 0, id) AS key")
    sliced_df = (
        Slicing.plan(df, ["key"], ["id"], Size(200_000)).number(df).where("key = 0")
    )
    sizes = [size for _, size in sliced_df.groupBy(SLICE_COLUMN).count().collect()]
    assert 15 < len(sizes) < 26 and max(sizes) < 1_200


def test_kmeans_raises_if_not_converged(spark, monkeypatch):
    points_df = spark.range(100).selectExpr("sin(id) AS x")
    for limit_name in ("_MAX_PASSES", "_LLOYD_STEPS"):
        with monkeypatch.context() as patch, pytest.raises(ArithmeticError):
            patch.setattr(f"armlog.operators.clustering.{limit_name}", 1)
            fit_kmeans(points_df, ["x"], 4)


def test_vectors_are_summed_per_group(table):
    actual_df = sum_vectors(
        table, ["key", "value"], lambda rows: np.array([len(rows), 0.0])
    )
    expected_df = table.groupBy("key", "value").agg(
        array(count("*"), lit(0.0)).alias("sums")
    )
    assert_results_equal(actual_df, expected_df)
