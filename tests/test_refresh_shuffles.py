"""Test that a refresh shuffles only affected rows, even if the changed keys cannot be broadcast."""

from armlog.jobs.refresh import refresh_datasets_after_changes
from tests.support.logs import N_ROWS, generate_uniform_log
from tests.support.messy import VARIABLES
from tests.support.sessions import create_session, get_stage_metrics
from tests.support.tables import write_source


def test_full_log_is_shuffled_only_for_initial_build(spark, tmp_path):
    log, results = generate_uniform_log(), []
    changes = [(1, "update", *log[3]._replace(value=99))]
    source = write_source(
        tmp_path, value_log=log, value_changes=changes, variables=VARIABLES
    )
    session = create_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stages = get_stage_metrics(
        spark, lambda: results.append(refresh_datasets_after_changes(session, source))
    )
    assert results[0].select("assignment_id", "change", "reward").collect() == [
        (2, "changed", 99)
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * N_ROWS
