"""History of the rows a stream has ingested, with lookup of those that new rows can affect.

A late row may revise matches of any age, and the data is skewed: one learner may account for a
third of the log. The history is therefore a stored table to join against, not per-learner state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from armlog.functions.values import is_true, present
from armlog.operators.skew import lookup_join
from armlog.plans.kinds import LEARNER_KEYS, RowKind
from armlog.plans.log import ClassifiedRows
from armlog.sources.scratch import Lookup, materialize
from armlog.sources.stored import StoredTable


class LogHistory:
    """Stored log rows with their ``kind`` and the id of the ``batch`` that ingested them."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = StoredTable(spark, f"{output}/history", grouped_by=LEARNER_KEYS)

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch to the history and return its rows as read back from storage."""
        self.table.merge(batch_df.withColumn("batch", lit(batch_id)), batch_id)
        return self.table.read_folder(batch_id).where(col("batch") == batch_id)

    def open_ends(self, trigger_df: DataFrame, batch_id: int) -> ClassifiedRows:
        """Return the rows needed to rematch every assignment that ``trigger_df`` could affect.

        A learner's cutoff is their last reward before their earliest row in ``trigger_df``; all
        earlier assignments are final. Only rows after the cutoff are returned, plus the latest
        context of each variable before it. Only the affected learners' buckets are read, once.
        The older rows of a high-volume learner are aggregated, but not sorted or rematched.
        """
        if batch_id == 0:
            return ClassifiedRows(self.table.read(batch_id))
        event_time = col("timestamp")
        cutoff = col("closed")
        is_matchable = present("learner_id", "timestamp")
        by_learner = trigger_df.where(is_matchable).groupBy(*LEARNER_KEYS)
        start_lookup = Lookup.measured(by_learner.agg(F.min(event_time).alias("start")))
        history_df = materialize(
            self.table.read_groups(start_lookup.rows, batch_id).where(is_matchable)
        )
        cutoffs_df = (
            lookup_join(
                history_df.where(RowKind.REWARD.rows), start_lookup, LEARNER_KEYS, "id"
            )
            .where(event_time < col("start"))
            .groupBy(*LEARNER_KEYS)
            .agg(F.max(event_time).alias("closed"))
        )
        cutoff_lookup = Lookup.measured(
            start_lookup.rows.join(cutoffs_df, LEARNER_KEYS, "left")
        )
        affected_df = lookup_join(history_df, cutoff_lookup, LEARNER_KEYS, "id")
        is_final = is_true(
            when(RowKind.REWARD.rows, event_time <= cutoff).otherwise(
                event_time < cutoff
            )
        )
        latest_contexts = (
            affected_df.where(is_final & RowKind.CONTEXT.rows)
            .groupBy(*LEARNER_KEYS, "variable_id")
            .agg(
                max_by(struct(*history_df.columns), struct(event_time, "id")).alias(
                    "latest"
                )
            )
            .select("latest.*")
        )
        recent_df = affected_df.where(~is_final).select(*history_df.columns)
        rematch_df = recent_df.unionByName(latest_contexts).unionByName(
            trigger_df.where(~is_matchable)
        )
        return ClassifiedRows(materialize(rematch_df))
