"""Reward latency and data quality checks for dataset files.

The source is either a directory of CSV datasets or a table directory containing ``dataset_lines``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    regexp_replace,
    when,
)

from armlog.functions.values import present, zero_if_null
from armlog.jobs.download import Download
from armlog.operators.slicing import Size
from armlog.plans.records import DatasetRecords, text_of, value_of
from armlog.reports.latency import summarise_latency
from armlog.sources.names import experiment_names
from armlog.sources.scratch import materialize_lookup

_TIMESTAMP_COLUMNS = ("arm_time", "reward_time")


def check_dataset_latency(spark: SparkSession, source: str) -> DataFrame:
    """Summarise assignment-to-reward latency in hours for each dataset file in a directory.

    Records with the wrong field count or without two parseable timestamps are skipped. A file that
    is blank or has no rewards gets a count of 0 and null statistics.
    """
    records = DatasetRecords.read(spark, source, gapless=False)
    timestamps_df = records.split().select(
        "file_name",
        *(
            when(col("well_shaped"), value_of(name)).alias(name)
            for name in _TIMESTAMP_COLUMNS
        ),
    )
    summary_df = summarise_latency(timestamps_df, ["file_name"], Size(records.n_lines))
    experiment = regexp_replace("file_name", r"\.csv\z", "").alias("experiment")
    return summary_df.select("file_name", experiment, *summary_df.columns[1:])


def check_listed_datasets(
    spark: SparkSession, source: str, names_file: str | None = None
) -> DataFrame:
    """Summarise reward latency for each listed dataset and report the status of each file.

    The ``status`` of a file is ``unlisted``, ``absent``, ``blank``, ``no_rewards`` or ``ok``.
    Statistics are computed only for listed files, from intact records with two parseable
    timestamps.
    """
    records = DatasetRecords.read(spark, source, gapless=False)
    names_df = experiment_names(spark, source, names_file).distinct()
    listed_df = names_df.selectExpr(
        "experiment || '.csv' AS file_name", "true AS listed"
    )
    intact_df = (
        records.split().join(materialize_lookup(listed_df), "file_name").where("intact")
    )
    timestamps_df = intact_df.select(
        "file_name", *(value_of(name).alias(name) for name in _TIMESTAMP_COLUMNS)
    )
    summary_df = summarise_latency(timestamps_df, ["file_name"], Size(records.n_lines))
    status = (
        when(~present("listed"), "unlisted")
        .when(~present("is_blank"), "absent")
        .when(col("is_blank"), "blank")
        .when(col("n") > 0, "ok")
        .otherwise("no_rewards")
    )
    files_df = listed_df.join(records.files(), "file_name", "full")
    return files_df.join(summary_df, "file_name", "left").select(
        "file_name", status.alias("status"), *zero_if_null("n"), *summary_df.columns[2:]
    )


def download_and_check_latency(
    spark: SparkSession,
    source: str,
    names_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Download the listed datasets, then summarise reward latency from the written files."""
    download = Download(spark, source, output)
    names_df = experiment_names(spark, source, names_file)
    download.complete(names_df)
    return summarise_latency(download.records(names_df), ["experiment"])


def validate_dataset_files(spark: SparkSession, source: str) -> DataFrame:
    """Check each file for duplicate assignments or rewards and invalid or out-of-order timestamps.

    Records with the wrong field count are counted and then excluded from the other checks.
    A file passes if it has at least one record and no violations.
    """
    is_well_formed = col("well_shaped")

    def normalise_id(name: str, condition: Column) -> Column:
        text = text_of(name)
        return when(condition & (text != ""), regexp_replace(text, r"\.0\z", "")).alias(
            name
        )

    def count_duplicates(name: str) -> Column:
        return F.count(name) - count_distinct(name)

    has_reward = text_of("reward_time") != ""
    parsed_df = DatasetRecords.read(spark, source, gapless=False).split()
    records_df = parsed_df.select(
        "file_name",
        "is_record",
        is_well_formed,
        has_reward.alias("rewarded"),
        normalise_id("assignment_id", is_well_formed),
        normalise_id("reward_value_id", is_well_formed & has_reward),
        *(value_of(name).alias(name) for name in _TIMESTAMP_COLUMNS),
    )
    has_invalid_timestamp = ~present("arm_time") | (
        col("rewarded") & ~present("reward_time")
    )
    violation_counts = {
        "n_misshapen": count_if(col("is_record") & ~is_well_formed),
        "n_repeated_assignments": count_duplicates("assignment_id"),
        "n_repeated_rewards": count_duplicates("reward_value_id"),
        "n_bad_times": count_if(is_well_formed & has_invalid_timestamp),
        "n_not_later": count_if(
            is_well_formed & (col("reward_time") <= col("arm_time"))
        ),
    }
    counts_df = records_df.groupBy("file_name").agg(
        count_if("is_record").alias("n_records"),
        *(count.alias(name) for name, count in violation_counts.items()),
    )
    return counts_df.withColumn(
        "passed", (col("n_records") > 0) & (greatest(*violation_counts) == 0)
    )
