"""Dry-run reports for a download: reward variable, status and columns per listed experiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    posexplode,
    size,
    sort_array,
    zeroifnull,
)

from armlog.functions.values import present
from armlog.plans.dataset import (
    Datasets,
    column_layout,
    found_context_names,
    match_selection,
    outline_of,
)
from armlog.plans.kinds import VARIABLE_KEYS
from armlog.plans.selection import Selection
from armlog.sources.names import experiment_names
from armlog.sources.tables import read_table

# Placeholder for experiments without a reward name.
FALLBACK_REWARD_NAME = "dummy reward name"


def discover_reward_variables(
    spark: SparkSession, source: str, names_file: str | None = None
) -> DataFrame:
    """Identify the reward variable of each listed experiment.

    This is the variable with the most rows tagged with both a policy and an arm; ``n_rows`` is
    the count of those rows.
    """
    selection = _load_selection(spark, source, names_file)
    tagged_counts = selection.log.roles.select(*VARIABLE_KEYS, "n_tagged")
    return selection.experiments.join(tagged_counts, VARIABLE_KEYS, "left").select(
        "experiment",
        "experiment_id",
        col("variable_id").alias("reward_variable_id"),
        zeroifnull("n_tagged").alias("n_rows"),
        coalesce("reward_name", lit(FALLBACK_REWARD_NAME)).alias("reward_name"),
    )


def download_status_report(
    spark: SparkSession, source: str, names_file: str | None = None
) -> DataFrame:
    """Report the build status, failure reason and dataset size for each listed experiment name.

    A build fails if the name is unknown, if there is no named reward variable, or if an assignment
    has two contexts with the same name or two unnamed contexts. ``n_dropped`` counts the unnamed
    contexts excluded from the dataset.
    """
    selection = _load_selection(spark, source, names_file)
    summary = outline_of(selection, match_selection(selection))
    n_names = size("context_names").cast("long").alias("n_context_names")
    return summary.select(
        "experiment", "status", "n_rows", "n_rewards", n_names, "n_dropped"
    )


def experiment_dataset_wide(
    spark: SparkSession,
    source: str,
    names_file: str | None = None,
    contexts: Sequence[str] = (),
) -> DataFrame:
    """Combine the listed experiments' datasets into one wide table.

    Each entry in ``contexts`` adds four columns. By default, all contexts from all datasets are
    included.
    """
    selection = _load_selection(spark, source, names_file)
    return Datasets.build(selection, read_table(spark, source, "policies")).wide(
        contexts
    )


def dataset_context_names(
    spark: SparkSession, source: str, names_file: str | None = None
) -> DataFrame:
    """List the names of the contexts matched to each listed experiment's assignments."""
    selection = _load_selection(spark, source, names_file)
    context_names = found_context_names(selection).join(
        selection.experiments, "experiment_id"
    )
    return context_names.select("experiment", col("name").alias("context_name"))


def dataset_column_layout(
    spark: SparkSession, source: str, names_file: str | None = None
) -> DataFrame:
    """List the wide dataset's columns, in order, for each listed experiment that has a reward."""
    selection = _load_selection(spark, source, names_file)
    valid_experiments = selection.experiments.where(~present("failure"))
    context_names = (
        valid_experiments.join(found_context_names(selection), "experiment_id", "left")
        .groupBy("experiment")
        .agg(sort_array(collect_set("name")).alias("names"))
    )
    layout = context_names.select("experiment", posexplode(column_layout(col("names"))))
    return layout.select("experiment", (col("pos") + 1).alias("position"), "col.*")


def _load_selection(
    spark: SparkSession, source: str, names_file: str | None
) -> Selection:
    return Selection.of(spark, source, experiment_names(spark, source, names_file))
