"""Tests for download output and for failure, rerun and resume behaviour."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pandas as pd
import pytest

from armlog.jobs.check import check_dataset_latency, download_and_check_latency
from armlog.reports.datasets import download_status_report
from armlog.sources.tables import read_table
from tests.support import example
from tests.support.compare import to_sorted_rows
from tests.support.tables import at, write_source


def read_datasets(output_dir: Path) -> dict[str, list[list[str]]]:
    """Read each dataset's header and records, asserting that its part files share one header."""
    datasets = {}
    for partition_dir in (output_dir / "datasets").glob("file_name=*"):
        parts = [
            read_csv_records(part) for part in sorted(partition_dir.glob("part-*"))
        ]
        assert all(part[0] == parts[0][0] for part in parts)
        name = unquote(partition_dir.name.removeprefix("file_name="))
        datasets[name] = [
            parts[0][0],
            *(record for part in parts for record in part[1:]),
        ]
    return datasets


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("example"), **example.TABLES)


def test_status_report_includes_failure_reasons(spark, source):
    assert to_sorted_rows(download_status_report(spark, source)) == [
        ("../missing", "unknown_experiment", 0, 0, 0, 0),
        ("main", "ok", 6, 2, 2, 0),
        ("two views", "duplicate_context_name", 0, 0, 0, 0),
        ("unanswered", "no_reward_variable", 0, 0, 0, 0),
    ]
