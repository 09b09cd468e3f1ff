"""Test materialized tables, the shared directory, size-checked broadcasts and JDBC reads."""

import random
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import lit
from armlog.plans.catalog import filter_by_keys
from armlog.sources.files import exists
from armlog.sources.schemas import LOG_COLUMNS
from armlog.sources.scratch import (
    Lookup,
    checkpoint_dataframe,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from armlog.sources.tables import read_table
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.sessions import get_rows_read_per_stage, create_session


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_its_own_dirs(spark):
    outer_dir = create_scratch_dir(spark, "outside")
    with scratch_scope():
        inner_dir = create_scratch_dir(spark, "inside")
        assert exists(spark, inner_dir)
    assert exists(spark, outer_dir) and not exists(spark, inner_dir)


def test_checkpoint_is_written_to_shared_dir_and_cleaned_up(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    with scratch_scope():
        assert checkpoint_dataframe(spark.range(3)).count() == 3
        assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert set(shared_dir.glob("*/rdd-*")) == existing_checkpoints


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(("n_rows", "broadcast"), [(5, True), (6, False)])
@pytest.mark.parametrize("make", [Lookup.of, Lookup.measured])
def test_lookup_is_broadcast_only_if_small_and_never_truncated(
    spark, make, n_rows, broadcast
):
    lookup = make(create_session(spark, maxBroadcastRows=5).range(n_rows))
    assert (lookup.local is not None) == broadcast
    assert lookup.rows.count() == n_rows


def test_wide_rows_are_computed_once_and_never_collected(spark):
    df = spark.range(20).selectExpr(
        "transform(sequence(1, 100000), n -> xxhash64(id, n)) AS a"
    )
    assert get_rows_read_per_stage(spark, lambda: Lookup.measured(df)) == [20]


def test_lookup_supports_null_structs_with_non_nullable_fields(spark):
    df = spark.range(2).selectExpr(
        "if(id = 0, struct(id), NULL) AS one", "array(one) AS many"
    )
    assert_rows_equal(
        to_sorted_rows(Lookup.of(df).rows), [((0,), ((0,),)), (None, (None,))]
    )


def test_filter_by_keys_handles_large_key_list(spark):
    assert (
        filter_by_keys(spark.range(5_000), spark.range(0, 9_000, 2), "id").count()
        == 2_500
    )


def test_jdbc_log_read_is_partitioned_by_id_and_uses_utc(spark, monkeypatch):
    """No database is needed: the reader's ``load`` is mocked and the JDBC URL is a dummy."""
    settings = {"jdbc.option.user": "analyst", "table.value_log": "logged_values"}
    settings |= {
        "column.value_log.id": "row_id",
        "column.value_log.timestamp": "logged at",
    }
    session = create_session(spark, **settings)
    load_calls = []
    utc_timestamp = datetime(2024, 11, 3, 5, 30, tzinfo=UTC)
    columns = {name: lit(None) for name in LOG_COLUMNS[1:-1]} | {
        "logged at": lit(utc_timestamp)
    }

    def mock_options(reader, **options):
        reader.given = getattr(reader, "given", {}) | options
        return reader

    def mock_load(reader):
        load_calls.append(reader.given)
        if "min(row_id)" in reader.given["dbtable"]:
            return session.sql("SELECT 10L, 11L")
        return session.range(10, 13).toDF("row_id").withColumns(columns)

    monkeypatch.setattr(DataFrameReader, "options", mock_options)
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    log_df = read_table(session, "jdbc:postgresql://db.invalid/platform", "value_log")

    naive_timestamp = utc_timestamp.replace(tzinfo=None)
    assert to_sorted_rows(log_df, "id", "timestamp") == [
        (10, naive_timestamp),
        (11, naive_timestamp),
    ]
    partition_options = {
        "partitionColumn": "row_id",
        "lowerBound": 10,
        "upperBound": 12,
    }
    assert (
        load_calls[-1].items()
        >= {"user": "analyst", "dbtable": "logged_values", **partition_options}.items()
    )
