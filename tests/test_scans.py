"""Test how many times each job scans the log."""

import pytest

from armlog.cli import all_jobs
from armlog.jobs.snapshot import snapshot_source_tables
from tests.support.messy import VARIABLES
from tests.support.sessions import get_rows_read_per_stage, create_session
from tests.support.tables import LogRow, at, enumerate_rows, write_source

N_ROWS = 9_000


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write two equal-sized experiments, skewed so that one learner has 10% of the rows."""
    log = [
        LogRow(
            n,
            1 + n % 3,
            n // 12 if n > 900 else -1,
            1 + n % 2,
            value=n % 7,
            timestamp=at(n),
        )
        for n in range(N_ROWS)
    ]
    log = [
        row._replace(version_id=1, policy_id=1) if row.variable_id != 2 else row
        for row in log
    ]
    experiment_tables = dict.fromkeys(
        ["experiments", "experiment_list"], enumerate_rows("ab")
    )
    source_dir = tmp_path_factory.mktemp("log")
    return write_source(
        source_dir, value_log=log, variables=VARIABLES, **experiment_tables
    )


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("context_validity_intervals", 4),
        ("previous_cutoff", 4),
        ("collapse_repeated_posts", 4),
        ("dataset_context_names", 2),
    ],
)
def test_slicing_adds_no_scan_per_step(spark, source, name, n_scans):
    session = create_session(spark, maxGroupRows=40)
    rows_read = get_rows_read_per_stage(
        spark, lambda: all_jobs()[name](session, source).toArrow()
    )
    assert sum(n_rows // N_ROWS for n_rows in rows_read) == n_scans
