"""Match assignments to rewards and contexts across all experiments.

Within one experiment and learner:

* an assignment's **reward** is the earliest one strictly after it (ties: lowest id);
* a reward that several assignments share is **credited** to the highest assignment id;
* an assignment's **cutoff** is its reward's timestamp, or its own if it has no reward;
* its **contexts** are the latest of each variable strictly before the cutoff (ties: highest id),
  and its **prior contexts** are those strictly before the assignment itself.

Rows without a learner or a timestamp are never matched.

The log is shuffled once, by learner, and no step requires a self-join:

1. A backward scan attaches the next reward to each assignment. It also gives every row a position
   (``place``): the number of assignments and rewards from that row to the end.
2. A context is valid from its own position down to that of its variable's next row.
3. Positions are bucketed into small blocks. Each block collects the contexts whose validity range
   overlaps it, and each assignment keeps those that are valid at its cutoff position.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode_outer,
    expr,
    last,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from armlog.functions.times import hours_between
from armlog.functions.values import finite_or_null, present
from armlog.operators.timeline import WindowFrame, Timeline
from armlog.plans.kinds import LEARNER_KEYS, RowKind, is_imputed
from armlog.plans.log import ClassifiedRows, ExperimentLog
from armlog.plans.stretches import (
    SLICE_PARTITION_KEYS,
    TIME_ORDER,
    partition_with_boundary_rows,
)

_POSITIONS_PER_BLOCK = 8
# Maps context fields to log columns where the names differ.
_CONTEXT_COLUMNS = {"value_id": "id", "time": "timestamp"}


@dataclass(frozen=True)
class Matching:
    """Log rows partitioned by slice; ``found`` lists the assignment columns added so far.

    No step triggers a shuffle. Call ``assignments`` to get the result.
    """

    rows: DataFrame
    has_rivals: bool
    found: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        log: ExperimentLog | ClassifiedRows,
        *kinds: RowKind,
        credit: bool = True,
        series: str = "variable_id",
    ) -> "Matching":
        """Co-partition the assignments with the rows of ``kinds`` and match their rewards.

        ``credit`` enables ``with_credit``, which can cost an extra scan for skewed learners.
        A context supersedes earlier ones with the same value in the ``series`` column.
        """
        include_rewards = RowKind.REWARD in kinds
        include_contexts = RowKind.CONTEXT in kinds
        df = log.of_kind(RowKind.ASSIGNMENT, *kinds).where(
            ~RowKind.CONTEXT.rows | present(series)
        )
        df = df.withColumns(
            {
                "arm": when(RowKind.ASSIGNMENT.rows, col("text")),
                "imputed": is_imputed(),
                "series": when(
                    RowKind.CONTEXT.rows & lit(include_contexts), col(series)
                ),
            }
        )
        supports_credit = include_rewards and credit
        replicated_kinds = [*kinds, RowKind.ASSIGNMENT] if supports_credit else kinds
        df = partition_with_boundary_rows(
            df.drop("text"), log.size(RowKind.ASSIGNMENT, *kinds), replicated_kinds
        )

        following_window = WindowFrame.LATER.window(
            SLICE_PARTITION_KEYS, TIME_ORDER, inclusive=True
        )
        reward_struct = when(
            RowKind.REWARD.rows, struct("id", "value", "timestamp", "place")
        )
        windowed_df = (
            df.withColumn(
                "place", count_if(~RowKind.CONTEXT.rows).over(following_window)
            )
            .withColumn(
                "answer", last(reward_struct, ignorenulls=True).over(following_window)
            )
            .where(~RowKind.REWARD.rows)
        )
        can_match_reward = (
            RowKind.ASSIGNMENT.rows & present("timestamp") & lit(include_rewards)
        )
        reward = when(can_match_reward, col("answer"))
        with_cutoff_df = windowed_df.withColumn(
            "cutoff_place", coalesce(reward["place"], "place")
        )
        return cls(with_cutoff_df, supports_credit)._adding(
            reward_value_id=reward["id"],
            reward=reward["value"],
            reward_time=reward["timestamp"],
            cutoff=coalesce(reward["timestamp"], "timestamp"),
        )

    def where(self, condition: Column) -> "Matching":
        """Filter assignments by ``condition``. If credit is needed, call ``with_credit`` first."""
        return replace(self, rows=self.rows.where(~RowKind.ASSIGNMENT.rows | condition))

    def with_credit(self) -> "Matching":
        """Add ``credited``. Assignments that share a reward are adjacent when sorted by cutoff."""
        if not self.has_rivals:
            raise ValueError(
                "this matching was set up without rewards or without credit"
            )
        next_shares_reward = expr("next_reward_value_id <=> reward_value_id")
        return self._with_neighbours()._adding(
            credited=present("reward_value_id") & ~next_shares_reward
        )

    def with_contexts(
        self, name: str, value: Column, prior: bool = False
    ) -> "Matching":
        """Add the array ``name`` with the non-null ``value`` of each context (or ``prior`` context)."""
        position_column = "place" if prior else "cutoff_place"
        block = when(RowKind.CONTEXT.rows, col("block")).otherwise(
            _block_index(position_column)
        )
        entry = struct("place", "next_place", value.alias("value"))
        entry = when(RowKind.CONTEXT.rows & value.isNotNull(), entry)
        # The frame covers only higher kinds, so assignments collect contexts and contexts collect nothing.
        block_window = Window.partitionBy(*SLICE_PARTITION_KEYS, "block").orderBy(
            desc("kind")
        )
        candidates = collect_list(entry).over(
            block_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        df = (
            self._in_blocks()
            .withColumn("block", block)
            .withColumn("nearby", candidates)
        )
        valid_values_sql = f"filter(nearby, c -> c.next_place < {position_column} AND {position_column} <= c.place).value"
        return replace(self, rows=df)._adding(**{name: expr(valid_values_sql)})

    def with_latest(self, name: str, value: Column) -> "Matching":
        """Add the column ``name`` with the learner's last non-null ``value`` as of the assignment."""
        preceding_window = WindowFrame.EARLIER.window(
            SLICE_PARTITION_KEYS, TIME_ORDER, inclusive=True
        )
        return self._adding(
            **{name: last(value, ignorenulls=True).over(preceding_window)}
        )

    def assignments(self) -> DataFrame:
        """Return the assignments with their ids, ``arm``, ``arm_time`` and all added columns."""
        return self.rows.where(RowKind.ASSIGNMENT.rows & ~col("borrowed")).selectExpr(
            "id AS assignment_id",
            "experiment_id",
            "learner_id",
            "policy_id",
            "arm",
            "timestamp AS arm_time",
            *self.found,
        )

    def _with_neighbours(self) -> "Matching":
        """Add lead columns from the next assignment, or from the next context in the same series."""
        if "next_place" in self.rows.columns:
            return self
        order_by = ["cutoff", "kind", "reward_value_id", "id"]
        series_window = Window.partitionBy(*SLICE_PARTITION_KEYS, "series").orderBy(
            *order_by
        )
        lead_columns = {
            "next_reward_value_id": lead("reward_value_id").over(series_window),
            "next_place": lead("place", default=0).over(series_window),
        }
        return replace(self, rows=self.rows.withColumns(lead_columns))

    def _in_blocks(self) -> DataFrame:
        """Return the rows with each context exploded to every ``block`` in which it is valid."""
        if "block" in self.rows.columns:
            return self.rows
        df = self._with_neighbours().rows.where(
            ~RowKind.CONTEXT.rows | expr("next_place < place")
        )
        blocks = sequence(_block_index("next_place + 1"), _block_index("place"))
        return df.withColumn("block", explode_outer(when(RowKind.CONTEXT.rows, blocks)))

    def _adding(self, **columns: Column) -> "Matching":
        return replace(
            self, rows=self.rows.withColumns(columns), found=(*self.found, *columns)
        )


def _block_index(position_sql: str) -> Column:
    return expr(f"({position_sql}) DIV {_POSITIONS_PER_BLOCK}")


def match_assignments(
    log: ExperimentLog | ClassifiedRows, credit: bool = True
) -> DataFrame:
    """Return each assignment with ``reward_value_id``, ``reward``, ``reward_time`` and ``cutoff``.

    A shared reward appears on each of its assignments; ``credit`` adds the ``credited`` flag.
    """
    matching = Matching.of(log, RowKind.REWARD, credit=credit)
    return (matching.with_credit() if credit else matching).assignments()


def match_contexts(
    log: ExperimentLog | ClassifiedRows, *fields: str, series: str = "variable_id"
) -> DataFrame:
    """Return each assignment with its reward, credit and sorted ``contexts`` structs of ``fields``."""
    matching = Matching.of(
        log, RowKind.REWARD, RowKind.CONTEXT, series=series
    ).with_credit()
    matched_df = matching.with_contexts(
        "contexts", context_struct(*fields)
    ).assignments()
    return matched_df.withColumn("contexts", sort_array("contexts"))


def match_prior_contexts(log: ExperimentLog, *fields: str) -> DataFrame:
    """Return one row per assignment and prior context, with the context's ``fields`` as columns."""
    matching = Matching.of(log, RowKind.CONTEXT)
    return explode_contexts(
        matching.with_contexts("contexts", context_struct(*fields), prior=True)
    )


def explode_contexts(matching: Matching) -> DataFrame:
    """Explode ``contexts`` to one row per assignment and context, flattening the struct fields."""
    # A non-outer explode would make Spark evaluate the array twice more to check for emptiness.
    exploded_df = matching.assignments().withColumn(
        "context", explode_outer("contexts")
    )
    return exploded_df.where(present("context")).select("*", "context.*")


def context_struct(*fields: str) -> Column:
    """Build a context struct from any of variable_id, name, value_id, value, time and imputed."""
    fields_sql = ", ".join(
        f"{_CONTEXT_COLUMNS.get(field, field)} AS {field}" for field in fields
    )
    return expr(f"struct({fields_sql})")


def lookup_context(contexts_column: str) -> Column:
    """Return the element of the ``contexts_column`` array with the row's ``variable_id``, or null."""
    return expr(
        f"get({contexts_column}, int(array_position({contexts_column}.variable_id, variable_id)) - 1)"
    )


def build_reward_timeline(log: ExperimentLog, *extra_kinds: RowKind) -> Timeline:
    """Build a per-learner timeline of assignments, rewards and ``extra_kinds`` for window aggregates.

    A row without a learner or timestamp forms its own group, marked by a non-null ``alone``.
    """
    kinds = (RowKind.ASSIGNMENT, RowKind.REWARD, *extra_kinds)
    singleton_key = when(~present("learner_id", "timestamp"), col("id"))
    df = log.of_kind(*kinds).withColumn("alone", singleton_key).drop("text")
    return Timeline.of(
        df, [*LEARNER_KEYS, "alone"], TIME_ORDER, log.size(*kinds), many_steps=True
    )


def if_credited(name: str) -> Column:
    """Return the reward column ``name`` as datasets expose it: null unless credited."""
    return when(col("credited"), col(name)).alias(name)


def outcome() -> Column:
    """Return an assignment's reward if it is credited and finite, otherwise null."""
    return when(col("credited"), finite_or_null(col("reward")))


def latency_hours() -> Column:
    """Return the hours between an assignment and its reward."""
    return hours_between(col("arm_time"), col("reward_time"))


def has_arm_outcome() -> Column:
    """Return whether a matched assignment has an arm and a non-null outcome."""
    return present("arm") & outcome().isNotNull()
