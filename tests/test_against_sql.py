"""Tests that every job with a reference SQL query returns the same result as that query."""

import pytest

from armlog.cli import all_jobs
from armlog.statements import has_reference_sql, get_reference_sql
from tests.support.compare import assert_results_equal, run_sql
from tests.support.messy import generate_messy_tables
from tests.support.sessions import run_concurrently, create_session
from tests.support.tables import write_source

JOBS = {name: job for name, job in all_jobs().items() if has_reference_sql(job)}
NO_BROADCAST_JOBS = [
    "dataset_context_names",
    "download_and_check_latency",
    "late_row_report",
    "refresh_datasets_after_changes",
    "time_to_reward_survival",
]
ROLE_DEPENDENT_JOBS = [
    "download_status_report",
    "label_value_log_rows",
    "reward_variable_candidates",
    "value_log_integrity_audit",
]


def compare_jobs_with_sql(spark, source, job_names):
    def assert_job_matches_sql(name):
        expected = run_sql(source, get_reference_sql(JOBS[name]))
        assert expected.num_rows
        assert_results_equal(JOBS[name](spark, source), expected)

    return run_concurrently(assert_job_matches_sql, job_names)


@pytest.fixture(scope="module")
def on_generated_tables(spark, data_dir):
    return compare_jobs_with_sql(spark, f"{data_dir}/sf0.001", JOBS)


@pytest.fixture(scope="module")
def on_odd_rows(spark, messy):
    return compare_jobs_with_sql(spark, messy, JOBS)


@pytest.fixture(scope="module")
def with_large_lookups(spark, messy):
    session = create_session(spark, maxBroadcastRows=0, maxGroupRows=250)
    return compare_jobs_with_sql(session, messy, NO_BROADCAST_JOBS)


@pytest.fixture(
    scope="module", params=[{3}, {3, 22}], ids=["another id", "no assignments"]
)
def with_another_catalog(spark, tmp_path_factory, request):
    tables = generate_messy_tables(seed=2)
    tables["variables"] = [
        entry for entry in tables["variables"] if entry[0] not in request.param
    ]
    return compare_jobs_with_sql(
        spark,
        write_source(tmp_path_factory.mktemp("log"), **tables),
        ROLE_DEPENDENT_JOBS,
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_messy_data(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_generated_tables(on_generated_tables, name):
    on_generated_tables[name].result()


@pytest.mark.parametrize("name", ROLE_DEPENDENT_JOBS)
def test_matches_sql_with_changed_or_missing_assignment_variable(
    with_another_catalog, name
):
    with_another_catalog[name].result()


@pytest.mark.parametrize("name", NO_BROADCAST_JOBS)
def test_matches_sql_with_lookups_too_large_to_broadcast(with_large_lookups, name):
    with_large_lookups[name].result()
