"""Queries for the dashboard charts. Each takes a gold mart as input."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc, expr, trunc

from tillflow.functions.measures import (
    count_where,
    sum_money,
    percent,
    sum_or_zero,
    round_to_cents,
)
from tillflow.layers.marts import (
    build_mart_inputs,
    aggregate_product_views,
    query_conversion_funnel,
    query_fct_orders,
    with_sales,
)
from tillflow.operators.ranking import with_rank
from tillflow.schemas import PRODUCT_COLUMNS
from tillflow.sources.tables import read_silver


def total_revenue(order_fact: DataFrame) -> DataFrame:
    """Return total revenue rounded to cents, with successful and failed order counts."""
    return order_fact.agg(
        round_to_cents(sum_money("revenue")).alias("total_revenue"),
        count_where("NOT is_failed").alias("successful_orders"),
        count_where("is_failed").alias("failed_orders"),
    )


def revenue_trend(
    order_fact: DataFrame,
    grain: Literal["day", "week", "month", "quarter", "year"] = "day",
) -> DataFrame:
    """Return revenue and orders per period, oldest first. ``order_date`` is the period's first day."""
    period = col("order_date") if grain == "day" else trunc("order_date", grain)
    return (
        order_fact.groupBy(period.alias("order_date"))
        .agg(
            sum_money("revenue").alias("revenue"),
            count("*").alias("total_orders"),
            count_where("NOT is_failed").alias("successful_orders"),
            count_distinct("user_id").alias("users_who_ordered"),
        )
        .orderBy("order_date")
    )


def revenue_by_category(order_fact: DataFrame) -> DataFrame:
    """Return revenue per category, highest first. Uses the order fact because the product mart may miscount orders."""
    return (
        order_fact.groupBy("category")
        .agg(sum_money("revenue").alias("revenue"))
        .orderBy(desc("revenue"), "category")
    )


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Return the three funnel stages with the drop-off between them. Daily user counts are summed into user-days."""
    stages_sql = """stack(3,
        'viewed', 1, viewed, bigint(NULL),
        'carted', 2, carted, viewed,
        'ordered', 3, ordered, carted
    ) AS (stage, stage_order, user_days, previous)"""
    return (
        funnel.agg(
            *(
                sum_or_zero(f"users_who_{stage}").alias(stage)
                for stage in ("viewed", "carted", "ordered")
            )
        )
        .selectExpr(stages_sql)
        .withColumn("drop_off", expr("previous - user_days"))
        .withColumn("drop_off_rate", percent("drop_off", "previous"))
        .drop("previous")
    )


def product_ranking(products: DataFrame) -> DataFrame:
    """Return the product mart ranked by revenue. Ties share a rank."""
    measures = (
        "total_views",
        "total_orders",
        "total_units_sold",
        "product_conversion_rate",
    )
    product_metrics = products.select(
        *PRODUCT_COLUMNS,
        round_to_cents("total_revenue").alias("total_revenue"),
        *measures,
    )
    return (
        with_rank(product_metrics, "total_revenue", "revenue_rank")
        .select(*PRODUCT_COLUMNS, "revenue_rank", "total_revenue", *measures)
        .orderBy("revenue_rank", *PRODUCT_COLUMNS)
    )


def query_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from successful orders, with successful and failed order counts."""
    return total_revenue(query_fct_orders(spark, data_dir))


def query_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and order counts."""
    return revenue_trend(query_fct_orders(spark, data_dir))


def query_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category."""
    return revenue_by_category(query_fct_orders(spark, data_dir))


def query_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-days and drop-off at each funnel stage."""
    return funnel_stages(query_conversion_funnel(spark, data_dir))


def query_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all viewed products, ranked by revenue."""
    views, carts, order_fact = build_mart_inputs(read_silver(spark, data_dir))
    return product_ranking(
        with_sales(aggregate_product_views(views), carts, order_fact)
    )
