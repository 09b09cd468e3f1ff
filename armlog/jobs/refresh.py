"""Incrementally refresh stored datasets after changes to the log, avoiding a full rebuild."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from armlog.functions.values import present
from armlog.operators.key_filter import KeyFilter
from armlog.plans.changes import (
    apply_changes,
    is_upsert,
    filter_valid_changes,
    deduplicate_changes,
)
from armlog.plans.kinds import LEARNER_KEYS, VARIABLE_KEYS, RowKind, has_policy_and_arm
from armlog.plans.log import ClassifiedRows, ExperimentLog
from armlog.plans.matching import if_credited, match_contexts
from armlog.sources.scratch import (
    materialize_lookup,
    checkpoint_dataframe,
    materialize,
    create_scratch_dir,
)
from armlog.sources.stored import StoredTable
from armlog.sources.tables import read_table


def refresh_datasets_after_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored dataset from the change feed and return the diff.

    The stored table ``dataset`` in ``output`` is initialised from the base log, and the feed
    contains every change since. Only the affected learners are recomputed, along with entire
    experiments whose reward variable changed. Returns each assignment that was ``added``,
    ``removed`` or ``changed``, with its new row. The refresh is idempotent, so a rerun returns no
    rows.
    """
    output = output or create_scratch_dir(spark, "refresh")
    dataset_table = StoredTable(spark, f"{output}/dataset", ["assignment_id"])
    reward_vars_table = StoredTable(spark, f"{output}/reward_variables")
    base_log = ExperimentLog.read(spark, source)
    changes_df = read_table(spark, source, "value_changes")
    if not dataset_table.next_version():
        reward_vars_table.merge(_select_reward_variables(base_log), 0)
        dataset_table.merge(_build_dataset_rows(base_log), 0)

    latest_changes_df = materialize(deduplicate_changes(changes_df))
    candidates_df, unchanged_df = KeyFilter.of(latest_changes_df, "id").split(
        base_log.rows
    )
    candidate_ids_df = candidates_df.drop("value", "text", "timestamp")
    replaced_df = materialize(
        candidate_ids_df.join(latest_changes_df, "id", "left_semi")
    )
    reward_vars_df = materialize_lookup(
        _select_reward_variables(
            base_log, (replaced_df, -1), (latest_changes_df.where(is_upsert()), 1)
        )
    )
    # Record the selected reward variables before writing any dataset rows that depend on them.
    reward_vars_table.merge(reward_vars_df.hint("rebalance"))
    scope = _Scope.of(replaced_df, changes_df, reward_vars_table.read())

    updated_df = apply_changes(
        scope.within(candidates_df), latest_changes_df
    ).unionByName(scope.within(unchanged_df))
    classified_df = (
        base_log.with_rewards(reward_vars_df)
        .classify(updated_df)
        .where(~RowKind.RESERVED.rows)
    )
    rebuilt_df = _build_dataset_rows(ClassifiedRows(materialize(classified_df)))
    diff_df = checkpoint_dataframe(
        _diff_dataset_rows(scope.within(dataset_table.read()), rebuilt_df)
    )
    dataset_table.merge(
        diff_df, keep=col("change") != "removed", columns=rebuilt_df.columns
    )
    return diff_df


@dataclass(frozen=True)
class _Scope:
    """The learners and entire experiments whose dataset rows may be affected by the changes.

    False positives from the learner filter are harmless: recomputing them yields the same rows.
    """

    learners: KeyFilter
    experiments: DataFrame

    @classmethod
    def of(
        cls, replaced_df: DataFrame, changes_df: DataFrame, reward_vars_df: DataFrame
    ) -> "_Scope":
        upserts_df = filter_valid_changes(changes_df).where(is_upsert())
        learners_df = replaced_df.select(*LEARNER_KEYS).union(
            upserts_df.select(*LEARNER_KEYS)
        )
        reward_changed_df = (
            reward_vars_df.distinct()
            .groupBy("experiment_id")
            .count()
            .where("count > 1")
        )
        return cls(
            KeyFilter.of(learners_df, *LEARNER_KEYS),
            materialize_lookup(
                reward_changed_df.selectExpr("experiment_id", "true AS switched")
            ),
        )

    def within(self, df: DataFrame) -> DataFrame:
        flagged_df = self.learners.mark(df, "touched").join(
            self.experiments, "experiment_id", "left"
        )
        return flagged_df.where("touched OR switched").select(*df.columns)


def _build_dataset_rows(log: ExperimentLog | ClassifiedRows) -> DataFrame:
    """Build one row per assignment with its ids, attributed reward and context values."""
    matched_df = match_contexts(log, "variable_id", "value")
    return matched_df.select(
        "assignment_id",
        "experiment_id",
        "learner_id",
        "policy_id",
        "arm",
        "arm_time",
        "reward_value_id",
        if_credited("reward"),
        "contexts",
    )


def _select_reward_variables(
    log: ExperimentLog, *adjustments: tuple[DataFrame, int]
) -> DataFrame:
    """Select each experiment's reward variable, or null, after adding (1) or removing (-1) rows."""
    tag_counts_df = log.roles.select(*VARIABLE_KEYS, "n_tagged")
    for delta_df, sign in adjustments:
        keyed_df = delta_df.where(present(*VARIABLE_KEYS))
        tag_counts_df = tag_counts_df.union(
            keyed_df.select(*VARIABLE_KEYS, has_policy_and_arm().cast("long") * sign)
        )
    totals_df = tag_counts_df.groupBy(*VARIABLE_KEYS).agg(
        F.sum("n_tagged").alias("n_tagged")
    )
    return totals_df.groupBy("experiment_id").agg(
        log.most_tagged_variable.alias("variable_id")
    )


def _diff_dataset_rows(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    old_df, new_df = (
        df.select("assignment_id", struct(*rebuilt_df.columns[1:]).alias(name))
        for name, df in (("old", stored_df), ("new", rebuilt_df))
    )
    change_type = (
        when(~present("old"), "added")
        .when(~present("new"), "removed")
        .otherwise("changed")
    )
    diff_df = old_df.join(new_df, "assignment_id", "full").where(
        ~col("old").eqNullSafe(col("new"))
    )
    return diff_df.select("assignment_id", change_type.alias("change"), "new.*")
