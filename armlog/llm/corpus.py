"""Shared helpers for corpus operators: text normalisation, deduplication and intermediate tables.

Intermediate tables are written as Parquet to the cluster's shared storage, so results survive
executor loss. Aggregates are materialized before being joined back to their input rows: both sides
of the join are then plain shuffles, so adaptive query execution can split skewed partitions.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    translate,
)

from armlog.sources.scratch import materialize, create_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column, chars_to_replace: str = "") -> Column:
    """Lowercase only the letters A-Z and replace each of ``chars_to_replace`` with a space."""
    return translate(
        text, _UPPER + chars_to_replace, _LOWER + " " * len(chars_to_replace)
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Deduplicate ``rows`` by ``key``, keeping the row with the greatest ``order_by`` value.

    All rows with a null key are kept. If there are no duplicates, only the key column is read and
    shuffled.
    """
    keyed_df = rows.where(col(key).isNotNull())
    if (
        keyed_df.select(col(key).alias("key"))
        .groupBy("key")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return rows
    window = Window.partitionBy(f"row.{key}").orderBy(
        desc(f"row.{order_by}"), to_json("row")
    )
    ranked_df = keyed_df.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(window)
    )
    return (
        ranked_df.where("rank = 1").select("row.*").union(rows.where(col(key).isNull()))
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join where both sides grow with the corpus, so one plan fits all sizes."""
    return rows.hint("merge")


def save(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as an intermediate table and clean up the resulting shuffle files."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, folder)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables saved in this block on exit, except the one saved by the yielded function."""
    result_dir = create_scratch_dir(spark, "result")
    with scratch_scope():
        yield partial(save, folder=result_dir)
