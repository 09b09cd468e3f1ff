"""Tests for the table maintenance jobs: snapshot, upsert and refresh."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from armlog.jobs.refresh import refresh_datasets_after_changes
from armlog.jobs.snapshot import RowCountMismatchError, snapshot_source_tables
from armlog.jobs.upsert import StoredLog, upsert_value_log
from armlog.reports.rewards import assignment_first_reward
from armlog.sources.schemas import CATALOG_KEYS
from armlog.sources.tables import (
    SchemaMismatchError,
    check_schema,
    read_table,
    write_by_experiment,
)
from armlog.statements import get_reference_sql
from armlog.streaming.aggregates import stream_hourly_arm_counts
from tests.support.compare import assert_results_equal, run_sql
from tests.support.sessions import create_session
from tests.support.tables import write_source


def test_snapshot_matches_source_and_is_idempotent(spark, messy, tmp_path):
    session = create_session(spark, source=messy)
    output = str(tmp_path)
    first_result = snapshot_source_tables(session, output=output).toArrow()
    assert_results_equal(snapshot_source_tables(session, output=output), first_result)
    for name in ("value_log", *CATALOG_KEYS):
        check_schema(spark, output, name)
        assert_results_equal(
            read_table(spark, output, name), read_table(spark, messy, name)
        )
    assert (tmp_path / "value_log.parquet" / "experiment_id=77").is_dir()
    for job in (assignment_first_reward, stream_hourly_arm_counts):
        assert_results_equal(job(spark, output), run_sql(messy, get_reference_sql(job)))


@pytest.mark.parametrize(
    "columns",
    [
        {"id": [1]},
        {"id": ["1"], "name": ["a"]},
        {"id": [1], "name": ["a"], "note": ["b"]},
    ],
    ids=["missing column", "wrong type", "extra column"],
)
def test_snapshot_rejects_schema_mismatch(spark, tmp_path, columns):
    source = write_source(tmp_path / "source")
    pq.write_table(pa.table(columns), f"{source}/policies.parquet/part-0.parquet")
    with pytest.raises(SchemaMismatchError, match="policies"):
        snapshot_source_tables(spark, source, str(tmp_path / "copy"))
    assert not (tmp_path / "copy").exists()


def test_incomplete_snapshot_writes_no_manifest_and_recovers_on_rerun(
    spark, messy, tmp_path, monkeypatch
):
    def write_with_missing_rows(df, path):
        return write_by_experiment(df.where("id % 2 = 0"), path)

    with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
        patch.setattr(
            "armlog.jobs.snapshot.write_by_experiment", write_with_missing_rows
        )
        snapshot_source_tables(spark, messy, str(tmp_path))
    assert not (tmp_path / "manifest.parquet").exists()
    # Simulate a corrupt part file left by an interrupted write.
    (tmp_path / "value_log.parquet" / "experiment_id=1" / "part-9.parquet").write_text(
        "cut off"
    )
    snapshot_source_tables(spark, messy, str(tmp_path))
    assert_results_equal(
        *(read_table(spark, source, "value_log") for source in (str(tmp_path), messy))
    )


def test_snapshot_does_not_overwrite_source(spark, messy):
    with pytest.raises(ValueError, match="its own source"):
        snapshot_source_tables(spark, messy, f"file://{messy}/")


def test_upsert_is_idempotent(spark, messy, tmp_path):
    first_result = upsert_value_log(spark, messy, str(tmp_path)).toArrow()
    stored_log = StoredLog(spark, str(tmp_path))
    quarantine_before = stored_log.quarantine.read().toArrow()
    seen_before = stored_log.seen.read().toArrow()
    assert_results_equal(upsert_value_log(spark, messy, str(tmp_path)), first_result)
    assert_results_equal(stored_log.quarantine.read(), quarantine_before)
    assert_results_equal(stored_log.seen.read(), seen_before)
