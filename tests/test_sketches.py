"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from armlog.jobs.reach import approx_distinct_learners, estimate_reach_from_sketches
from armlog.reports.latency import approx_latency_quantiles, reward_latency
from armlog.reports.log_quality import approx_heavy_learners
from armlog.statements import with_shared_ctes
from tests.support.compare import assert_results_equal, to_sorted_rows, run_sql
from tests.support.messy import VARIABLES
from tests.support.tables import LogRow, write_source


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write a log exceeding every sketch's capacity, with heavy hitters at 33%, 2% and 0.9%."""
    source = write_source(tmp_path_factory.mktemp("crowd"), variables=VARIABLES)
    visits_df = spark.range(150_000).selectExpr(
        "id AS visit", "explode(array(0, 1)) AS answers"
    )
    log_df = visits_df.selectExpr(
        "2 * visit + answers AS id",
        "3L - 2 * answers AS variable_id",
        "CASE WHEN visit % 1000 < 330 THEN -1 WHEN visit % 1000 < 350 THEN -2"
        " WHEN visit % 1000 < 359 THEN -3 ELSE visit % 100000 END AS learner_id",
        *(f"1L AS {name}" for name in ("experiment_id", "version_id", "policy_id")),
        "1D AS value",
        "'A' AS text",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MICROSECOND"
        " * (10000000 * visit + answers * (1 + pmod(hash(visit), 9000000))) AS timestamp",
    )
    log_df.write.parquet(f"{source}/value_log.parquet", mode="append")
    return source


@pytest.fixture(params=["messy", "crowd"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_learners_within_error_bound(spark, source, tmp_path):
    exact_sql = """
        WITH visits AS (
            SELECT experiment_id, learner_id, date_trunc('week', arm_time)::DATE AS week
            FROM assignments WHERE learner_id IS NOT NULL AND arm_time IS NOT NULL
        )
        SELECT experiment_id, w.week, count(*) FILTER (v.week = w.week) AS n,
               count(DISTINCT learner_id) FILTER (v.week = w.week) AS learners,
               count(DISTINCT learner_id) FILTER (v.week <= w.week) AS to_date
        FROM (SELECT DISTINCT experiment_id, week FROM visits) w JOIN visits v USING (experiment_id)
        GROUP BY ALL"""
    reach_df = approx_distinct_learners(spark, source, str(tmp_path))
    exact_counts = to_sorted_rows(run_sql(source, with_shared_ctes(exact_sql)))
    for actual, expected in zip(to_sorted_rows(reach_df), exact_counts, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)
    assert_results_equal(
        estimate_reach_from_sketches(
            spark.read.parquet(f"{tmp_path}/learner_sketches")
        ),
        reach_df,
    )


def test_approx_heavy_learners_within_error_bound(spark, source):
    exact_sql = """
        SELECT experiment_id, learner_id, count(*) AS n,
               (sum(count(*)) OVER (PARTITION BY experiment_id))::BIGINT AS total
        FROM value_log WHERE experiment_id IS NOT NULL AND learner_id IS NOT NULL
        GROUP BY experiment_id, learner_id"""
    actual = {
        row[:2]: row[2:] for row in to_sorted_rows(approx_heavy_learners(spark, source))
    }
    for experiment, learner, n_rows, n_total in to_sorted_rows(
        run_sql(source, exact_sql)
    ):
        if (experiment, learner) in actual:
            assert n_rows >= 0.01 * n_total
            assert actual[experiment, learner] == (
                pytest.approx(n_rows, abs=n_total / 100),
                n_total,
            )
        else:
            assert n_rows < 0.02 * n_total


def test_small_min_share_returns_all_heavy_learners_or_raises(spark, tmp_path):
    log = [LogRow(n, 1, n % 2_000, 1) for n in range(4_000)]
    source = write_source(tmp_path, value_log=log)
    assert approx_heavy_learners(spark, source, min_share=0.0004).count() == 2_000
    with pytest.raises(ValueError, match="min_share"):
        approx_heavy_learners(spark, source, min_share=1e-9)


def test_approx_latency_quantiles_within_rank_error_bound(spark, source):
    exact_groups = (
        reward_latency(spark, source)
        .toArrow()
        .to_pandas()
        .groupby("experiment_id")
        .diff_hrs
    )
    latencies = {experiment: sorted(hours) for experiment, hours in exact_groups}
    actual = to_sorted_rows(approx_latency_quantiles(spark, source))
    assert {row[:2] for row in actual} == {
        (key, len(hours)) for key, hours in latencies.items()
    }
    for experiment, n, *quantiles in actual:
        for probability, value in zip((0.25, 0.5, 0.75, 0.99), quantiles):
            min_rank = bisect_left(latencies[experiment], value) + 1
            max_rank = bisect_right(latencies[experiment], value)
            assert min_rank <= max_rank
            assert (
                min_rank - n / 1_000 - 1 <= probability * n <= max_rank + n / 1_000 + 1
            )
