"""Test that the number of matching tasks scales with the input row count."""

from armlog.reports.context_quality import context_leakage_audit
from tests.support.logs import generate_uniform_log
from tests.support.messy import VARIABLES
from tests.support.sessions import create_session, get_stage_metrics
from tests.support.tables import write_source


def test_results_unchanged_with_more_tasks_than_shuffle_partitions(spark, tmp_path):
    source = write_source(
        tmp_path, value_log=generate_uniform_log(), variables=VARIABLES
    )
    expected = sorted(context_leakage_audit(spark, source).collect())
    audit_df = context_leakage_audit(create_session(spark, rowsPerTask=200), source)
    actual = []
    stages = get_stage_metrics(spark, lambda: actual.extend(audit_df.collect()))
    assert expected and sorted(actual) == expected
    assert max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 200
