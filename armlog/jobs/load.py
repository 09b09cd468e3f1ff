"""Load wide dataset files with differing headers into typed tables.

The source is either a directory of CSV datasets or a table directory containing ``dataset_lines``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, lit, when
from pyspark.sql.types import DataType

from armlog.functions.csv_text import read_field
from armlog.functions.values import present
from armlog.plans.records import DatasetRecords, text_of, value_of
from armlog.sources.dataset_files import context_columns
from armlog.sources.schemas import CONTEXT, CONTEXT_PREFIXES, DATASET_SCHEMA
from armlog.sources.scratch import materialize_lookup, materialize, create_scratch_dir
from armlog.sources.stored import StoredTable


def load_dataset_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the fixed columns of every record into one typed table and quarantine invalid records.

    The stored tables ``records`` and ``quarantine`` in ``output`` are keyed by file, so reloading a
    file replaces its rows in both. Returns every record with its ``status``: ``ok``, ``bad_shape``
    (field count differs from the header) or ``bad_value`` (an unparseable field or a missing
    assignment id). Data columns are null unless the status is ``ok``.
    """
    output = output or create_scratch_dir(spark, "load")
    records = DatasetRecords.read(spark, source)
    has_parse_error = greatest(
        *((text_of(name) != "") & ~present(name) for name in DATASET_SCHEMA.names)
    )
    status = (
        when(~col("well_shaped"), "bad_shape")
        .when(has_parse_error | ~present("assignment_id"), "bad_value")
        .otherwise("ok")
    )
    is_valid = col("status") == "ok"
    loaded_df = materialize(
        records.split()
        .where("is_record")
        .withColumns({name: value_of(name) for name in DATASET_SCHEMA.names})
        .withColumn("status", status)
        .select(
            "file_name",
            "line_no",
            "status",
            *(when(is_valid, col(name)).alias(name) for name in DATASET_SCHEMA.names),
            when(~is_valid, col("line")).alias("line"),
        )
    )
    files_df = materialize_lookup(records.lines.select("file_name").distinct())
    valid_df = loaded_df.where(is_valid).drop("status", "line")
    invalid_df = loaded_df.where(~is_valid).select(
        "file_name", "line_no", "line", col("status").alias("reason")
    )
    StoredTable(spark, f"{output}/records", ["file_name"]).replace(files_df, valid_df)
    StoredTable(spark, f"{output}/quarantine", ["file_name"]).replace(
        files_df, invalid_df
    )
    return loaded_df.drop("line")


def unpivot_dataset_contexts(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot the context columns of wide dataset files into one long table to pool experiments.

    Returns one row per well-formed record and context that has an id. Unparseable fields are null.
    """
    return DatasetRecords.read(spark, source).contexts()


def open_dataset(
    spark: SparkSession, source: str, name: str, contexts: Sequence[str] = ()
) -> DataFrame:
    """Read only the dataset of experiment ``name`` as a typed wide table.

    The result has four columns for each of ``contexts``, which defaults to every context in the
    header. Truncated or malformed records are skipped, and missing, empty or unparseable fields are
    null. A missing or blank file yields an empty DataFrame.
    """
    records = DatasetRecords.read(spark, source, gapless=False, only=f"{name}.csv")
    header = next((row.field_names for row in records.headers.take(1)), [])

    def parse_field(field_name: str, data_type: DataType) -> Column:
        text = (
            get("fields", header.index(field_name)) if field_name in header else lit("")
        )
        return read_field(text, data_type)

    fixed_cols = (
        parse_field(field.name, field.dataType).alias(field.name)
        for field in DATASET_SCHEMA
    )
    context_cols = (
        parse_field(CONTEXT_PREFIXES[field] + context, CONTEXT[field].dataType).alias(
            column
        )
        for context, field, column in context_columns(
            spark, contexts or _parse_context_names(header)
        )
    )
    return records.split().where("intact").select(*fixed_cols, *context_cols)


def open_dataset_by_name(
    spark: SparkSession,
    source: str,
    name: str = "ratios_trial_1",
    contexts: Sequence[str] = ("prior_score", "motivation"),
) -> DataFrame:
    """Read one dataset with a schema determined by ``contexts`` rather than by the file header."""
    return open_dataset(spark, source, name, contexts)


def _parse_context_names(header: Sequence[str | None]) -> list[str]:
    """Return the sorted context names in ``header``, matching unambiguous prefixes first."""
    unmatched_fields, contexts = set(header) - {None}, set()
    for prefix in map(CONTEXT_PREFIXES.get, ("time", "imputed", "value_id", "value")):
        contexts |= {
            name.removeprefix(prefix)
            for name in unmatched_fields
            if name.startswith(prefix)
        }
        unmatched_fields -= {
            field_prefix + name
            for name in contexts
            for field_prefix in CONTEXT_PREFIXES.values()
        }
    return sorted(contexts)
