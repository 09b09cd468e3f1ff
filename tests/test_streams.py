"""Test that streams converge to the batch result regardless of arrival order or interruptions."""

import os
import random
import time

import pytest

from armlog.cli import all_jobs
from armlog.streaming.history import LogHistory
from tests.support.sessions import get_rows_read_per_stage
from tests.support.tables import at

STREAMS = {name: job for name, job in all_jobs().items() if name.startswith("stream_")}
# The last table each stream writes. Stopping at that write leaves a micro-batch partially written.
FINAL_OUTPUT_TABLES = ("contexts", "counts", "dataset", "log", "overdue", "summary")


def split_into_batches(rows: list[tuple]) -> list[list[tuple]]:
    """Split rows into three time-ordered batches and one out-of-order batch of a random 20%."""
    shuffled = random.Random(0).sample(rows, len(rows))
    late_rows = shuffled[: len(rows) // 5]
    on_time_rows = shuffled[len(rows) // 5 :]
    on_time_rows.sort(key=lambda row: row[-1] or at(0))
    batch_size = len(on_time_rows) // 3
    return [
        on_time_rows[:batch_size],
        on_time_rows[batch_size : 2 * batch_size],
        late_rows,
        on_time_rows[2 * batch_size :],
    ]


def test_single_row_batch_scans_one_history_bucket_once(spark, tmp_path):
    log_df = spark.range(32_001).selectExpr(
        "id",
        "id DIV 4 AS learner_id",
        "1L AS experiment_id",
        "1 + id % 3 AS variable_id",
        "int(variable_id) AS kind",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS timestamp",
    )
    history = LogHistory(spark, str(tmp_path))
    history.add(log_df.where("id <> 6"), 0)
    late_batch = history.add(log_df.where("id = 6"), 1)
    rows_read = get_rows_read_per_stage(
        spark, lambda: history.open_ends(late_batch, 1).rows.count()
    )
    assert 1_500 < max(rows_read) <= sum(rows_read) < 2_500
