"""Tests for reading, validating, comparing and loading folders of external CSV datasets."""

from datetime import datetime, timedelta

import pytest

from armlog.jobs.check import (
    check_dataset_latency,
    check_listed_datasets,
    validate_dataset_files,
)
from armlog.jobs.compare import compare_dataset_folders
from armlog.jobs.load import load_dataset_files, open_dataset
from tests.support.compare import assert_rows_equal, to_sorted_rows
from tests.support.messy import DATASET_FILES, UPDATED_DATASET_FILES
from tests.support.sessions import get_rows_read_per_stage
from tests.support.tables import at

# Synthetic test data: several of the records below are deliberately truncated.
HEADER = "assignment_id,arm,arm_time,reward_time"
TIMESTAMP_FIELDS = f"{at(0)},{at(2)}"


def write_files(folder, files, line_terminator="\n"):
    folder.mkdir()
    for name, records in files.items():
        (folder / name).write_bytes(
            "".join(record + line_terminator for record in records).encode()
        )
    return str(folder)


def test_unterminated_quote_does_not_affect_other_records(spark, tmp_path):
    records = [f"{n},A,{TIMESTAMP_FIELDS}" for n in range(104)]
    records[1], records[102] = '1,"cut o', f'102,"x, y",{TIMESTAMP_FIELDS}'
    folder = write_files(tmp_path / "files", {"cut.csv": [HEADER, *records]})
    assert to_sorted_rows(check_dataset_latency(spark, folder), "n") == [(103,)]
    assert to_sorted_rows(
        validate_dataset_files(spark, folder), "n_records", "n_misshapen"
    ) == [(104, 1)]


def test_checks_only_datasets_listed_in_names_file(spark, tmp_path):
    rewarded_records = [
        HEADER,
        f"1,A,{TIMESTAMP_FIELDS}",
        f'2,5" disk,{TIMESTAMP_FIELDS}',
        f'3,A,{at(0)},"{at(9)}',
    ]
    files = {
        "a.csv": rewarded_records,
        "A.csv": rewarded_records,
        "b.csv": ["", ""],
        "c .csv": [HEADER, "1,A,,"],
    }
    names_file = tmp_path / "names.txt"
    names_file.write_text("a\nb\nc \n\na\n")
    result_df = check_listed_datasets(
        spark, write_files(tmp_path / "files", files), str(names_file)
    )
    assert to_sorted_rows(result_df, "file_name", "status", "n", "max_diff_hrs") == [
        (".csv", "absent", 0, None),
        ("A.csv", "unlisted", 0, None),
        ("a.csv", "ok", 1, 2.0),
        ("b.csv", "blank", 0, None),
        ("c .csv", "no_rewards", 0, None),
    ]


def test_open_dataset_reads_one_file_with_all_context_columns(spark, tmp_path):
    folder = write_files(
        tmp_path / "files", DATASET_FILES | {"other.csv": ["x"] * 5_000}
    )
    assert (
        max(
            get_rows_read_per_stage(
                spark, lambda: open_dataset(spark, folder, "wide").collect()
            )
        )
        < 100
    )
    dataset_df = open_dataset(spark, folder, "wide")
    assert dataset_df.columns[11::4] == [
        "context_time_M",
        "context_time_a,b",
        "context_time_m (2)",
    ]
    assert sorted(
        row[13:17] for row in dataset_df.where("`context_value_id_a,b` > 0").collect()
    ) == [
        (7, -0.5, datetime(2022, 1, 1), True),
        (9, None, None, None),
    ]
    assert open_dataset(spark, folder, "Wide").isEmpty()


def test_folder_comparison_ignores_formatting_differences(spark, tmp_path):
    old_dir = write_files(tmp_path / "old", DATASET_FILES)
    new_dir = write_files(tmp_path / "new", UPDATED_DATASET_FILES)
    diff_df = compare_dataset_folders(spark, old_dir, new_dir, str(tmp_path))
    diff_df = diff_df.where("file_name IN ('clean.csv.csv', 'old+100%.csv')")
    assert to_sorted_rows(diff_df.drop("file_name")) == [
        ("1", 1, 0, "removed", ()),
        ("1", 1, 1, "changed", ("arm",)),
        ("2", 1, 0, "removed", ()),
        ("3", 0, 1, "added", ()),
        ("3", 1, 1, "changed", ("reward", "reward_time")),
        ("9223372036854775807", 1, 0, "removed", ()),
    ]
    file_statuses, rejected_rows = (
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/{t}"))
        for t in ("files", "unusable")
    )
    assert {
        ("failed.csv", "blank", "absent"),
        ("only header.csv", "present", "blank"),
    } < set(file_statuses)
    assert ("new", "wide.csv", 3, '2,,"') in rejected_rows


def test_latency_stats_are_exact_for_file_too_large_for_one_task(spark, tmp_path):
    seconds = range(120_001)
    records = [f"{at(0)},{at(0) + timedelta(seconds=second)}" for second in seconds]
    folder = write_files(
        tmp_path / "files", {"long.csv": ["arm_time,reward_time", *records]}
    )
    latency_quantiles = (q * seconds[-1] / 3_600 for q in (1, 0.5, 0.25, 0.75))
    expected = ("long.csv", "long", len(seconds), *latency_quantiles)
    assert_rows_equal(to_sorted_rows(check_dataset_latency(spark, folder)), [expected])


def test_latency_check_includes_zero_byte_file(spark, tmp_path):
    folder = write_files(tmp_path / "files", {"nothing.csv": []})
    assert to_sorted_rows(check_dataset_latency(spark, folder), "experiment", "n") == [
        ("nothing", 0)
    ]
