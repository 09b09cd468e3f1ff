"""Tests for the command-line interface."""

import pytest

from armlog.cli import all_jobs, main
from armlog.reports.commerce import events_next_purchase
from tests.support.compare import assert_results_equal


def test_help_lists_every_job(capsys):
    for args in (
        [],
        *([name] for name in ("bootstrap_arm_intervals", "resume_download")),
    ):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())


def test_passes_options_to_job_and_saves_result(spark, messy, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "events_next_purchase",
            "--source",
            messy,
            "--hours",
            "1",
            "--save",
            output_path,
        ]
    )
    assert_results_equal(
        spark.read.parquet(output_path), events_next_purchase(spark, messy, hours=1)
    )
