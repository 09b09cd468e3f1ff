"""Access to the value log, with rows classified as defined in ``armlog.plans.kinds``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by, when, zeroifnull

from armlog.functions.values import is_in_numbers, present
from armlog.operators.asof import AsOfJoin, JoinSide
from armlog.operators.slicing import Size
from armlog.plans.catalog import lookup_lowest_id, filter_by_keys, with_name
from armlog.plans.kinds import (
    ASSIGNMENT_NAME,
    LEARNER_KEYS,
    EXCLUDED_REWARD_ID,
    VARIABLE_KEYS,
    RowKind,
    is_imputed,
    is_reserved,
    has_policy_and_arm,
)
from armlog.sources.scratch import Lookup, materialize_lookup
from armlog.sources.tables import read_table

# Counting by a few hash buckets is cheap, and the largest bucket bounds any learner's row count.
_LEARNER_BUCKET = "pmod(hash(learner_id), 16)"


@dataclass(frozen=True)
class ClassifiedRows:
    """Log rows that already have a ``kind`` column and can be matched without a catalog."""

    rows: DataFrame
    bounds: Size | None = None

    def of_kind(self, *kinds: RowKind) -> DataFrame:
        """Return the rows of the given kinds."""
        return self.rows.where(is_in_numbers("kind", kinds))

    def size(self, *kinds: RowKind) -> Size:
        """Return ``bounds`` if set, otherwise compute them by counting the rows of ``kinds``."""
        if self.bounds:
            return self.bounds
        bucket_counts_df = (
            self.of_kind(*kinds).groupBy("experiment_id", expr(_LEARNER_BUCKET)).count()
        )
        return Size(
            *bucket_counts_df.agg(zeroifnull(F.sum("count")), F.max("count")).first()
        )


class ExperimentLog:
    """Value log rows and the variable catalog used to classify them.

    Reward variables are inferred from the rows, unless ``reward_variables`` provides one
    ``variable_id`` per ``experiment_id``.
    """

    def __init__(
        self,
        rows: DataFrame,
        variables: DataFrame,
        reward_variables: DataFrame | None = None,
    ) -> None:
        self.rows = rows
        self.variables = variables
        self._given_rewards = reward_variables

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "ExperimentLog":
        """Read the full log from ``source``."""
        return cls(
            read_table(spark, source, "value_log"),
            read_table(spark, source, "variables"),
        )

    def with_rows(self, rows: DataFrame) -> "ExperimentLog":
        """Return a log over ``rows`` with the same catalog and any explicit reward variables."""
        log = ExperimentLog(rows, self.variables, self._given_rewards)
        log.assignment_variable = self.assignment_variable
        return log

    def with_rewards(self, reward_variables: DataFrame) -> "ExperimentLog":
        """Return a log over the same rows with the given reward variables."""
        log = ExperimentLog(self.rows, self.variables, reward_variables)
        log.assignment_variable = self.assignment_variable
        return log

    def part(self, rows: DataFrame) -> "ExperimentLog":
        """Return a log over a subset of this log's rows, reusing the full log's variable roles."""
        log = self.with_rows(rows)
        log._census = self._census
        return log

    @cached_property
    def assignment_variable(self) -> int | None:
        """The id of the assignment variable, or None if the catalog has none."""
        return lookup_lowest_id(self.variables, ASSIGNMENT_NAME)

    @property
    def is_assignment_variable(self) -> Column:
        """Whether ``variable_id`` is the assignment variable."""
        return is_in_numbers("variable_id", {self.assignment_variable} - {None})

    @property
    def may_be_reward(self) -> Column:
        """Whether ``variable_id`` is eligible to be an experiment's reward variable."""
        return ~is_in_numbers(
            "variable_id", {self.assignment_variable, EXCLUDED_REWARD_ID} - {None}
        )

    @property
    def most_tagged_variable(self) -> Column:
        """An aggregate selecting the eligible ``variable_id`` with the highest ``n_tagged``."""
        is_candidate = self.may_be_reward & expr("n_tagged > 0")
        return min_by(
            "variable_id", when(is_candidate, expr("struct(-n_tagged, variable_id)"))
        )

    @property
    def roles(self) -> DataFrame:
        """The ``name``, ``kind``, ``n_rows`` and ``n_tagged`` of each experiment's variables."""
        return self._census.rows

    @property
    def reward_variables(self) -> DataFrame:
        """The reward ``variable_id`` for each ``experiment_id`` that has one."""
        if self._given_rewards is not None:
            return self._given_rewards.select(*VARIABLE_KEYS)
        return self.roles.where(RowKind.REWARD.rows).select(*VARIABLE_KEYS)

    def size(self, *kinds: RowKind) -> Size:
        """Return size bounds for ``kinds`` (default: all), grouped by experiment and learner."""
        return self._size(kinds, "n_in_fullest_bucket")

    def size_by_experiment(self, *kinds: RowKind) -> Size:
        """Return size bounds for ``kinds`` (default: all), grouped by experiment."""
        return self._size(kinds, "n_rows")

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the variable's ``name`` and the row's ``kind``, null if unknown. Supports streaming."""
        rows = self._with_variable_kind(self._with_reward_id(rows))
        return rows.withColumn(
            "kind", when(present(*VARIABLE_KEYS) & _kind_applies(), col("kind"))
        )

    def with_roles(self, condition: Column) -> DataFrame:
        """Return the rows whose ``roles`` entry matches ``condition``, with its name and kind."""
        roles_df = self.roles.where(condition).select(*VARIABLE_KEYS, "name", "kind")
        return filter_by_keys(self.rows, roles_df, "variable_id").join(
            roles_df, VARIABLE_KEYS
        )

    def of_kind(self, *kinds: RowKind) -> DataFrame:
        """Return the rows of the given kinds, with their variable's ``name`` and their ``kind``."""
        rows = self.rows
        local_roles = self._local_roles(kinds)
        if local_roles is not None:
            rows = rows.where(
                is_in_numbers("variable_id", local_roles["variable_id"].to_pylist())
            )
        roles_df = self.roles.where(is_in_numbers("kind", kinds)).select(
            *VARIABLE_KEYS, "name", "kind"
        )
        rows = rows.join(roles_df, VARIABLE_KEYS)
        return rows.where(_kind_applies()) if RowKind.CONTEXT in kinds else rows

    def assignments(self) -> DataFrame:
        """Return the assignments with their ``arm``, using a filter that needs no extra log scan."""
        rows = self.rows.where(self.is_assignment_variable & present("experiment_id"))
        return rows.withColumnRenamed("text", "arm")

    def assignments_against(self, right_df: DataFrame) -> AsOfJoin:
        """Build an as-of join from each ``assignment_id`` to the learner's rows in ``right_df``."""
        assignments_df = self.assignments().selectExpr(
            "id AS assignment_id", *LEARNER_KEYS, "timestamp"
        )
        left = JoinSide(assignments_df, "timestamp", ["assignment_id"])
        return AsOfJoin(
            left, JoinSide(right_df, "timestamp", ["id"]), LEARNER_KEYS, self.size()
        )

    def rewards(self) -> DataFrame:
        """Return the reward rows."""
        return self.of_kind(RowKind.REWARD)

    def contexts(self) -> DataFrame:
        """Return the context rows with an ``imputed`` flag."""
        return self.of_kind(RowKind.CONTEXT).withColumn("imputed", is_imputed())

    def named(self, *names: str) -> DataFrame:
        """Return the rows of the variables in ``names`` across all experiments, with ``name``."""
        return self.of_variables(self.variables.where(col("name").isin(*names)))

    def of_variables(self, variables: DataFrame) -> DataFrame:
        """Return the rows of the given catalog entries across all experiments, with ``name``."""
        variables = materialize_lookup(
            variables.selectExpr("id AS variable_id", "name")
        )
        return filter_by_keys(self.rows, variables, "variable_id").join(
            variables, "variable_id"
        )

    @cached_property
    def _census(self) -> Lookup:
        """Row counts and kind for every variable, from one pre-aggregated scan of the id columns."""
        counts_df = (
            self.rows.where(present(*VARIABLE_KEYS))
            .groupBy(*VARIABLE_KEYS, expr(_LEARNER_BUCKET))
            .agg(
                count("*").alias("n_rows"),
                count_if(has_policy_and_arm()).alias("n_tagged"),
            )
            .repartition("experiment_id")
            .groupBy(*VARIABLE_KEYS)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_tagged").alias("n_tagged"),
                F.max("n_rows").alias("n_in_fullest_bucket"),
            )
        )
        if self._given_rewards is None:
            reward_id = self.most_tagged_variable.over(
                Window.partitionBy("experiment_id")
            )
            counts_df = counts_df.withColumn("_reward_id", reward_id)
        else:
            counts_df = self._with_reward_id(counts_df)
        return Lookup.of(self._with_variable_kind(counts_df))

    def _size(self, kinds: Sequence[RowKind], count_column: str) -> Size:
        roles = self._local_roles(kinds or list(RowKind))
        if roles is None:
            return Size(self.rows.count())
        group_sizes = roles.group_by("experiment_id").aggregate([(count_column, "sum")])
        max_group_size = pc.max(group_sizes[f"{count_column}_sum"])
        return Size(
            pc.sum(roles["n_rows"], min_count=0).as_py(), max_group_size.as_py()
        )

    def _local_roles(self, kinds: Sequence[RowKind]) -> pa.Table | None:
        roles = self._census.local
        return (
            None
            if roles is None
            else roles.filter(pc.field("kind").isin(list(map(int, kinds))))
        )

    def _with_reward_id(self, rows: DataFrame) -> DataFrame:
        reward_ids_df = self.reward_variables.withColumnRenamed(
            "variable_id", "_reward_id"
        )
        return rows.join(reward_ids_df, "experiment_id", "left")

    def _with_variable_kind(self, rows: DataFrame) -> DataFrame:
        kind = (
            when(self.is_assignment_variable, RowKind.ASSIGNMENT.value)
            .when(expr("variable_id = _reward_id"), RowKind.REWARD.value)
            .when(is_reserved(), RowKind.RESERVED.value)
            .otherwise(RowKind.CONTEXT.value)
        )
        named_df = with_name(rows, self.variables, "variable_id", "name")
        return named_df.withColumn("kind", kind).drop("_reward_id")


def _kind_applies() -> Column:
    """Return whether a row inherits its variable's ``kind``; a row with an arm is not a context."""
    return ~(RowKind.CONTEXT.rows & present("version_id"))
