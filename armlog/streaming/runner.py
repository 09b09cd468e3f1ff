"""Run a stream into stored tables with exactly-once semantics.

Spark's checkpoint gives a micro-batch the same id and the same rows when it is replayed after a
restart. Each batch derives the table versions for its id from the preceding versions, so replays
are idempotent. No watermark is set, so late rows are never dropped.

Set ``spark.armlog.stream.interval`` (for example, to ``1 minute``) to keep a stream running.
Without it, the stream processes the available files and stops, and the next call resumes from
the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from armlog.plans.log import ExperimentLog
from armlog.sources.scratch import materialize_lookup, scratch_scope
from armlog.sources.stored import StoredTable


def run_stream(
    stream: DataFrame, output: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch id."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    interval = stream.sparkSession.conf.get("spark.armlog.stream.interval", None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(run_batch)
    )
    writer.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).start().awaitTermination()


def pin_reward_variables(log: ExperimentLog, output: str) -> ExperimentLog:
    """Return the log with its reward variables as of the first run of the stream to ``output``."""
    pinned_table = StoredTable(log.rows.sparkSession, f"{output}/reward_variables")
    if pinned_table.next_version():
        return log.with_rewards(materialize_lookup(pinned_table.read()))
    pinned_table.merge(log.reward_variables.hint("rebalance"))
    return log.with_rewards(log.reward_variables)
