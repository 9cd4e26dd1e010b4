"""Merge refunds into a dedicated silver table and compute daily net revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillflow.functions.measures import count_where, sum_money, paid_revenue
from tillflow.functions.utc import utc_day
from tillflow.layers.silver import ORDER_ROUTE, REFUND_ROUTE
from tillflow.operators.keyed import join_on, union_all
from tillflow.plans.silver import run_silver
from tillflow.schemas import BRONZE_EVENTS, ORDER_EVENTS, REFUND_EVENTS
from tillflow.sources.tables import resolve_table_path, create_scratch_store


def net_revenue(orders_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Return paid revenue, refunds issued and net revenue for each day.

    A refund is deducted once, uncapped, if its ``order_id`` matches any paid order. Unmatched refunds are only counted.
    """
    paid_orders_df = (
        orders_df.filter("NOT is_failed")
        .select("order_id", lit(True).alias("matched"))
        .distinct()
    )
    return (
        union_all(
            [
                orders_df,
                join_on(refunds_df, paid_orders_df, ["order_id"], "left").withColumn(
                    "is_refund", lit(True)
                ),
            ]
        )
        .groupBy(utc_day().alias("event_date"))
        .agg(
            paid_revenue().alias("gross_revenue"),
            count_where("matched").alias("refunds"),
            sum_money("total_amount", where="matched").alias("refunded_amount"),
            count_where("is_refund AND matched IS NULL").alias("unmatched_refunds"),
        )
        .withColumn("net_revenue", expr("gross_revenue - refunded_amount"))
    )


def merge_refunds(
    spark: SparkSession, bronze: str, silver: str, sink_format: str = "parquet"
) -> DataFrame:
    """Merge bronze orders and refunds into ``silver``, and return the ``net_revenue`` of the merged tables."""
    store = run_silver(
        spark, bronze, silver, [ORDER_ROUTE, REFUND_ROUTE], sink_format=sink_format
    ).after
    return net_revenue(store.read(ORDER_EVENTS), store.read(REFUND_EVENTS))


def query_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge orders and refunds into a scratch store with a copy of the order table, and return daily net revenue."""
    silver = create_scratch_store(spark, data_dir, "silver", cloning=[ORDER_EVENTS])
    return merge_refunds(
        spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS), silver
    )
