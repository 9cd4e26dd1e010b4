"""The three gold marts, built from the staging views.

Failed orders are included in every order metric except revenue. Each event table is pre-aggregated by
day or product before any join, which avoids joining raw events or skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from tillflow.functions.measures import count_where, sum_money, percent, sum_or_zero
from tillflow.layers.staging import (
    STG_CART_EVENTS,
    STG_ORDERS,
    STG_PAGE_VIEWS,
    build_staging_views,
)
from tillflow.operators.keyed import union_all
from tillflow.schemas import (
    DIM_PRODUCT_PERFORMANCE,
    FCT_CONVERSION_FUNNEL,
    FCT_ORDERS,
    PRODUCT_COLUMNS,
    Table,
)
from tillflow.sources.tables import SilverTables, read_silver


def fct_orders(stg_orders: DataFrame) -> DataFrame:
    """Build the orders fact table: every order event with its revenue and a 0/1 success flag."""
    measures = {
        "revenue": expr("if(NOT is_failed, total_amount, 0D)"),
        "successful_order_flag": expr("if(NOT is_failed, 1, 0)"),
    }
    return stg_orders.withColumns(measures).select(*FCT_ORDERS.schema.names)


def count_daily_viewers(stg_views: DataFrame) -> DataFrame:
    """Return the exact distinct count of users with a page view per day."""
    by_day = stg_views.groupBy(expr("view_date AS event_date"))
    return by_day.agg(count_distinct("user_id").alias("users_who_viewed"))


def count_daily_cart_users(stg_carts: DataFrame) -> DataFrame:
    """Return the exact distinct count of users with a cart event per day."""
    by_day = stg_carts.groupBy(expr("cart_date AS event_date"))
    return by_day.agg(count_distinct("user_id").alias("users_who_carted"))


def aggregate_daily_orders(orders_fact: DataFrame) -> DataFrame:
    """Return distinct ordering users, order count and revenue per day."""
    return orders_fact.groupBy(expr("order_date AS event_date")).agg(
        count_distinct("user_id").alias("users_who_ordered"),
        count("*").alias("total_orders"),
        sum_money("revenue").alias("total_revenue"),
    )


def with_funnel_rates(daily_funnel: DataFrame) -> DataFrame:
    """Add view-to-cart and view-to-order rates, as percentages of users who viewed."""
    return daily_funnel.withColumns(
        {
            "view_to_cart_rate": percent("users_who_carted", "users_who_viewed"),
            "view_to_order_rate": percent("users_who_ordered", "users_who_viewed"),
        }
    )


def aggregate_daily_funnel(activity: DataFrame) -> DataFrame:
    """Return daily users per funnel stage, orders and revenue, including days without views.

    ``activity`` has ``event_date``, ``user_id``, ``revenue`` and a ``kind``: 'view', 'cart' or 'order'.
    Aggregating by user and day first lets all three exact distinct counts share one shuffle.
    """
    daily_user_activity = activity.groupBy("event_date", "user_id").agg(
        expr("bool_or(kind = 'view') AS viewed"),
        expr("bool_or(kind = 'cart') AS carted"),
        count_where("kind = 'order'").alias("orders"),
        sum_money("revenue").alias("revenue"),
    )
    return daily_user_activity.groupBy("event_date").agg(
        count_where("viewed").alias("users_who_viewed"),
        count_where("carted").alias("users_who_carted"),
        count_where("orders > 0").alias("users_who_ordered"),
        F.sum("orders").alias("total_orders"),
        sum_money("revenue").alias("total_revenue"),
    )


def conversion_funnel(
    stg_views: DataFrame, stg_carts: DataFrame, orders_fact: DataFrame
) -> DataFrame:
    """Build the funnel mart: daily viewers, cart users, order metrics and conversion rates, latest day first.

    The stages are counted independently, so a rate can exceed 100. Days without views are excluded,
    even if they have orders.
    """
    activity = union_all(
        [
            stg_views.selectExpr(
                "view_date AS event_date", "user_id", "'view' AS kind"
            ),
            stg_carts.selectExpr(
                "cart_date AS event_date", "user_id", "'cart' AS kind"
            ),
            orders_fact.selectExpr(
                "order_date AS event_date", "user_id", "'order' AS kind", "revenue"
            ),
        ]
    )
    return with_funnel_rates(
        aggregate_daily_funnel(activity).filter("users_who_viewed > 0")
    ).orderBy(desc("event_date"))


def aggregate_product_views(stg_views: DataFrame) -> DataFrame:
    """Return views and exact distinct viewers for each product id, name and category."""
    return stg_views.groupBy(*PRODUCT_COLUMNS).agg(
        count("*").alias("total_views"),
        count_distinct("user_id").alias("unique_viewers"),
    )


def aggregate_product_carts(stg_carts: DataFrame) -> DataFrame:
    """Return cart adds and units added for each product id, including a null id."""
    return stg_carts.groupBy("product_id").agg(
        count("*").alias("total_cart_adds"),
        sum_or_zero("quantity").alias("total_units_carted"),
    )


def aggregate_product_orders(orders_fact: DataFrame) -> DataFrame:
    """Return orders, units, revenue and average order value for each product id."""
    return orders_fact.groupBy("product_id").agg(
        count("*").alias("total_orders"),
        sum_or_zero("quantity").alias("total_units_sold"),
        sum_money("revenue").alias("total_revenue"),
        (sum_money("total_amount") / count("*")).alias("avg_order_value"),
    )


def with_sales(
    product_views: DataFrame, stg_carts: DataFrame, orders_fact: DataFrame
) -> DataFrame:
    """Add cart metrics, order metrics and the conversion rate to the output of ``aggregate_product_views``.

    The join key is the product id only: a renamed product repeats its full sales under each name, and
    products without views are excluded. ``reports.products.product_dimension`` counts each sale once.
    """
    return with_sales_totals(
        product_views,
        aggregate_product_carts(stg_carts),
        aggregate_product_orders(orders_fact),
    )


def with_sales_totals(product_views: DataFrame, *sales_totals: DataFrame) -> DataFrame:
    """Like ``with_sales``, but takes totals pre-aggregated to one row per product id."""
    products = _left_join_or_zero(product_views, "product_id", *sales_totals)
    products_with_rate = products.withColumn(
        "product_conversion_rate", percent("total_orders", "total_views")
    )
    return products_with_rate.select(*DIM_PRODUCT_PERFORMANCE.schema.names)


def sort_by_revenue_desc(products: DataFrame) -> DataFrame:
    """Sort products by revenue in descending order."""
    return products.orderBy(desc("total_revenue"), *PRODUCT_COLUMNS)


def product_performance(
    stg_views: DataFrame, stg_carts: DataFrame, orders_fact: DataFrame
) -> DataFrame:
    """Build the product mart: traffic and sales for each viewed id, name and category, highest revenue first."""
    return sort_by_revenue_desc(
        with_sales(aggregate_product_views(stg_views), stg_carts, orders_fact)
    )


def build_mart_inputs(silver: SilverTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the funnel and product mart inputs: staged page views, staged cart events and the orders fact table."""
    views, carts, orders = build_staging_views(silver).values()
    return views, carts, fct_orders(orders)


def build_marts(silver: SilverTables) -> dict[Table, DataFrame]:
    """Return each mart's DataFrame, keyed by table."""
    views, carts, orders_fact = build_mart_inputs(silver)
    return {
        FCT_ORDERS: orders_fact,
        FCT_CONVERSION_FUNNEL: conversion_funnel(views, carts, orders_fact),
        DIM_PRODUCT_PERFORMANCE: product_performance(views, carts, orders_fact),
    }


def _left_join_or_zero(
    df: DataFrame, join_key: str, *measure_dfs: DataFrame
) -> DataFrame:
    """Left join measures on ``join_key`` and replace their nulls with 0. Unlike ``fillna``, this preserves NaN."""
    for measure_df in measure_dfs:
        filled_columns = {
            name: expr(f"coalesce({name}, 0)")
            for name in measure_df.columns
            if name != join_key
        }
        df = df.join(measure_df, join_key, "left").withColumns(filled_columns)
    return df


def query_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders fact table."""
    return fct_orders(STG_ORDERS.read(spark, data_dir))


def query_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users with a page view per day."""
    return count_daily_viewers(STG_PAGE_VIEWS.read(spark, data_dir))


def query_daily_carters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users with a cart event per day."""
    return count_daily_cart_users(STG_CART_EVENTS.read(spark, data_dir))


def query_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct ordering users, order count and revenue per day."""
    return aggregate_daily_orders(query_fct_orders(spark, data_dir))


def query_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily conversion funnel mart."""
    return conversion_funnel(*build_mart_inputs(read_silver(spark, data_dir)))


def query_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and distinct viewers per product id, name and category."""
    return aggregate_product_views(STG_PAGE_VIEWS.read(spark, data_dir))


def query_product_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart adds and units added per product."""
    return aggregate_product_carts(STG_CART_EVENTS.read(spark, data_dir))


def query_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, units, revenue and average order value per product."""
    return aggregate_product_orders(query_fct_orders(spark, data_dir))


def query_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product performance mart."""
    return product_performance(*build_mart_inputs(read_silver(spark, data_dir)))
