"""Reports that apply the as-of join operator to generic event and order tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from armlog.operators.asof import AsOfJoin, Direction, JoinSide
from armlog.operators.slicing import Size
from armlog.sources.tables import read_table


def events_next_purchase(
    spark: SparkSession, source: str, hours: int = 48
) -> DataFrame:
    """Join each signup to the user's first purchase strictly after it, within ``hours``.

    Ties are broken by lowest event id, then by lowest value, with nulls last.
    """
    # Events may be exact duplicates, so the file row index is needed to spread them across tasks.
    events = read_table(spark, source, "events").withColumn(
        "row", col("_metadata.row_index")
    )
    signups = events.where(col("event_type") == "signup")
    purchases = events.where(col("event_type") == "purchase").select(
        "user_id", "ts", "event_id", isnull("value").alias("no_value"), "value", "row"
    )
    asof_join = AsOfJoin(
        JoinSide(signups.select("event_id", "user_id", "ts", "row"), "ts", ["row"]),
        JoinSide(purchases, "ts", ["event_id", "no_value", "value", "row"]),
        ["user_id"],
        Size(events.count()),
    )
    return asof_join.nearest(
        Direction.FORWARD, tolerance=timedelta(hours=hours)
    ).select(
        "event_id",
        "user_id",
        "ts",
        col("match.event_id").alias("purchase_id"),
        col("match.ts").alias("purchase_ts"),
        col("match.value").alias("purchase_value"),
    )


def orders_latest_earlier_by_priority(spark: SparkSession, source: str) -> DataFrame:
    """Join each order to the customer's latest order from an earlier date, per priority.

    Ties are broken by highest order key. An unmatched order yields a single row with nulls.
    """
    orders = read_table(spark, source, "orders").withColumnRenamed(
        "o_orderpriority", "priority"
    )
    columns = ["o_orderkey", "o_custkey", "o_orderdate"]
    asof_join = AsOfJoin(
        JoinSide(orders.select(*columns), "o_orderdate", ["o_orderkey"]),
        JoinSide(
            orders.select(*columns, "priority", "o_totalprice"),
            "o_orderdate",
            ["o_orderkey"],
        ),
        ["o_custkey"],
        Size(orders.count()).times(2),
    )
    return asof_join.nearest_per("priority", Direction.BACKWARD).select(
        "o_orderkey",
        "priority",
        col("match.o_orderkey").alias("earlier_orderkey"),
        col("match.o_orderdate").alias("earlier_date"),
        col("match.o_totalprice").alias("earlier_price"),
    )
