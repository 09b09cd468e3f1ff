"""Snapshot the platform's tables to cluster storage so that jobs put no load on the database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date, trunc

from armlog.operators.skew import cluster_by
from armlog.operators.slicing import Size, Slicing
from armlog.plans.catalog import with_name
from armlog.sources.files import qualify_path
from armlog.sources.schemas import CATALOG_KEYS
from armlog.sources.scratch import materialize, create_scratch_dir
from armlog.sources.tables import (
    check_schema,
    get_configured_source,
    is_jdbc_source,
    read_internal_table,
    read_table,
    get_table_path,
    write_by_experiment,
)


class RowCountMismatchError(RuntimeError):
    """Raised when a snapshot table's row count differs from that of its source."""


def snapshot_source_tables(
    spark: SparkSession, source: str | None = None, output: str | None = None
) -> DataFrame:
    """Copy the log and its catalog tables to ``output``, which can then be used as a source.

    ``source`` defaults to the configured source and must match the declared schemas. The log is
    partitioned by experiment and clustered by variable to enable partition pruning and data
    skipping. A rerun fully overwrites every table. Once row counts are reconciled with the source,
    a manifest with one row per experiment and month is written and returned. The snapshot uses the
    canonical names, so it is read without the source's name mapping configuration.
    """
    source = source or get_configured_source(spark)
    output = output or create_scratch_dir(spark, "snapshot")
    if not is_jdbc_source(source) and qualify_path(spark, source) == qualify_path(
        spark, output
    ):
        raise ValueError("a snapshot cannot be written over its own source")
    source_tables = {
        name: read_table(spark, source, name) for name in ("value_log", *CATALOG_KEYS)
    }
    for name in source_tables:
        check_schema(spark, source, name)

    expected_counts = _count_table_rows(source_tables)
    log_df = (
        materialize(source_tables["value_log"])
        if is_jdbc_source(source)
        else source_tables["value_log"]
    )
    sort_cols = ["variable_id", "id"]
    slicing = Slicing.plan(
        log_df, ["experiment_id"], sort_cols, Size(expected_counts["value_log"])
    )
    log_df = cluster_by(log_df, "experiment_id", slicing).sortWithinPartitions(
        "experiment_id", *sort_cols
    )
    write_by_experiment(log_df, get_table_path(output, "value_log"))
    for name in CATALOG_KEYS:
        source_tables[name].write.parquet(
            get_table_path(output, name), mode="overwrite"
        )
    snapshot_tables = {
        name: read_internal_table(spark, output, name) for name in source_tables
    }
    if (actual_counts := _count_table_rows(snapshot_tables)) != expected_counts:
        raise RowCountMismatchError(
            f"the source has the rows {expected_counts}, but {actual_counts} were stored"
        )

    manifest_df = _build_manifest(
        snapshot_tables["value_log"], snapshot_tables["experiments"]
    )
    manifest_df.write.parquet(get_table_path(output, "manifest"), mode="overwrite")
    return spark.read.schema(manifest_df.schema).parquet(
        get_table_path(output, "manifest")
    )


def _count_table_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    labelled_dfs = (df.select(lit(name).alias("table")) for name, df in tables.items())
    counts_df = reduce(DataFrame.union, labelled_dfs).groupBy("table").count()
    return dict.fromkeys(tables, 0) | dict(counts_df.collect())


def _build_manifest(log_df: DataFrame, experiments_df: DataFrame) -> DataFrame:
    month = trunc(to_date("timestamp"), "month").alias("month")
    monthly_stats_df = log_df.groupBy("experiment_id", month).agg(
        count("*").alias("n_rows"),
        count_distinct("learner_id").alias("n_learners"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    enriched_df = with_name(
        monthly_stats_df, experiments_df, "experiment_id", "experiment"
    )
    return enriched_df.select(
        "experiment_id", "month", "experiment", *monthly_stats_df.columns[2:]
    )
