"""Tests that every job succeeds and returns no rows when the source tables are empty."""

import pytest

from armlog.cli import all_jobs
from tests.support.sessions import run_concurrently
from tests.support.tables import write_source

JOBS = all_jobs()


@pytest.fixture(scope="module")
def row_counts(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("empty"))
    required_args = {
        "resume_download": [str(tmp_path_factory.mktemp("output"))],
        "open_dataset": ["a"],
    }

    def count_output_rows(name):
        return (
            JOBS[name](spark, source, *required_args.get(name, [])).toArrow().num_rows
        )

    return run_concurrently(count_output_rows, JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_empty_source_returns_no_rows(row_counts, name):
    assert row_counts[name].result() == 0
