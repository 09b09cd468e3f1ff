"""Diff two directories of dataset files to validate a new download against an earlier one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import TimestampNTZType

from armlog.functions.csv_text import read_field
from armlog.plans.records import DatasetRecords, text_of
from armlog.sources.schemas import CONTEXT_PREFIXES
from armlog.sources.scratch import create_scratch_dir
from armlog.sources.tables import get_table_path

_SIDES = ("old", "new")
_NUMERIC_COLUMNS = ("assignment_id", "learner_id", "reward_value_id", "reward")
_TIMESTAMP_COLUMNS = ("arm_time", "reward_time")


def compare_dataset_folders(
    spark: SparkSession, source: str, new: str | None = None, output: str | None = None
) -> DataFrame:
    """Classify each assignment in each file as added, removed, changed or the same.

    ``source`` contains the old files. ``new`` contains the new ones and defaults to the
    ``redownload_lines`` table in ``source``. Fields are matched by name, and missing fields are
    treated as empty. Formatting differences are ignored: quoting, a trailing ``.0`` on numbers and
    timestamp offsets. If an assignment has duplicate records, the first is compared.

    Two tables are written to ``output``. ``files`` records whether each file is present, blank or
    absent in each directory. ``unusable`` contains the records that are truncated, malformed or
    missing an assignment id.
    """
    paths = source, new or get_table_path(source, "redownload_lines")
    datasets = [DatasetRecords.read(spark, path, gapless=False) for path in paths]
    old, new = (
        dataset.split().withColumn("folder", lit(side))
        for side, dataset in zip(_SIDES, datasets)
    )
    records_df = old.union(new).where("is_record")
    is_usable = col("intact") & (text_of("assignment_id") != "")

    output = output or create_scratch_dir(spark, "compare")
    _get_file_statuses(*datasets).write.parquet(f"{output}/files", mode="overwrite")
    unusable_df = records_df.where(~is_usable).select(
        "folder", "file_name", "line_no", "line"
    )
    unusable_df.write.parquet(f"{output}/unusable", mode="overwrite")

    key = _strip_zero_decimal(text_of("assignment_id")).alias("assignment_id")
    normalised_df = records_df.where(is_usable).select(
        "file_name", key, "folder", "line_no", _normalised_fields()
    )
    line_no_by_side = {
        side: when(col("folder") == side, col("line_no")) for side in _SIDES
    }
    paired_df = normalised_df.groupBy("file_name", "assignment_id").agg(
        *(
            count(line_no).alias(f"n_{side}")
            for side, line_no in line_no_by_side.items()
        ),
        *(
            min_by("content", line_no).alias(side)
            for side, line_no in line_no_by_side.items()
        ),
    )
    changed_fields = array_union(
        *(array_except(*pair)["name"] for pair in (_SIDES, _SIDES[::-1]))
    )
    status = (
        when(col("n_old") == 0, "added")
        .when(col("n_new") == 0, "removed")
        .when(size("changed_fields") > 0, "changed")
        .otherwise("same")
    )
    diff_df = paired_df.withColumn(
        "changed_fields", coalesce(sort_array(changed_fields), array())
    )
    return diff_df.select(
        *paired_df.columns[:4], status.alias("status"), "changed_fields"
    )


def _strip_zero_decimal(text: Column) -> Column:
    return regexp_replace(text, r"\.0\z", "")


def _normalised_fields() -> Column:
    """Return a record's named, non-empty fields as structs of ``name`` and ``text`` or ``time``."""

    def parse_field(text: Column, name: Column) -> Column:
        is_numeric = name.isin(*_NUMERIC_COLUMNS) | name.startswith(
            CONTEXT_PREFIXES["value"]
        )
        is_timestamp = name.isin(*_TIMESTAMP_COLUMNS) | name.startswith(
            CONTEXT_PREFIXES["time"]
        )
        return struct(
            name.alias("name"),
            when(is_numeric, _strip_zero_decimal(text)).otherwise(text).alias("text"),
            when(is_timestamp, read_field(text, TimestampNTZType())).alias("time"),
        )

    def clear_timestamp_text(field: Column) -> Column:
        return field.withField("text", when(field["time"].isNull(), field["text"]))

    fields = zip_with("fields", "field_names", parse_field)
    non_empty_fields = F.filter(
        fields, lambda field: (field["name"] != "") & (field["text"] != "")
    )
    return transform(non_empty_fields, clear_timestamp_text).alias("content")


def _get_file_statuses(*datasets: DatasetRecords) -> DataFrame:
    status = when(col("is_blank"), "blank").otherwise("present")
    old, new = (
        dataset.files().select("file_name", status.alias(side))
        for side, dataset in zip(_SIDES, datasets)
    )
    return old.join(new, "file_name", "full").fillna("absent", list(_SIDES))
