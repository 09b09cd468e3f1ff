"""Distributed connected components, computed by alternating hooking and shortcutting steps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from armlog.llm.corpus import save


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node id reachable from it.

    Each row of ``edges_df`` has a ``node`` and a smaller ``parent``. The root (smallest node) of
    each component is omitted from the result. A component never has to fit in one partition,
    because each node is only grouped with its smaller neighbours.
    """
    while True:
        hooked_df = save(_hook_to_min_parent(edges_df))
        parents_df = hooked_df.where("is_lowest").select(
            col("node").alias("parent"), col("parent").alias("grandparent")
        )
        two_hop_df = hooked_df.join(parents_df, "parent", "left")
        if two_hop_df.where("NOT is_lowest OR grandparent IS NOT NULL").isEmpty():
            return hooked_df.select("node", col("parent").alias("component"))
        edges_df = two_hop_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def relabel(df: DataFrame, col_name: str, components_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``col_name`` with their component ids."""
    labels_df = components_df.toDF(col_name, "_component")
    labelled_df = df.join(labels_df, col_name, "left")
    return labelled_df.withColumn(col_name, coalesce("_component", col_name)).select(
        *df.columns
    )


def _hook_to_min_parent(edges_df: DataFrame) -> DataFrame:
    """Link each node, and all of its other parents, to its minimum parent."""
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    is_min_parent = col("parent") == col("lowest")
    return (
        edges_df.distinct()
        .withColumn("lowest", min_parent)
        .select(
            when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
            col("lowest").alias("parent"),
            is_min_parent.alias("is_lowest"),
        )
    )
