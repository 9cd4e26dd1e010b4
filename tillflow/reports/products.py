"""Product reports. There is no source product table, so all attributes are derived from events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct, when

from tillflow.functions.measures import (
    count_where,
    is_finite,
    sum_money,
    paid_revenue,
    percent,
    round_to_cents,
)
from tillflow.functions.utc import to_epoch_micros, utc_week
from tillflow.operators.keyed import top_per_key, union_all
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.operators.ranking import with_position
from tillflow.schemas import CART_EVENTS, ORDER_EVENTS, PAGE_VIEWS, PRODUCT_COLUMNS
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import SilverTables, read_silver, read_table


def product_dimension(silver: SilverTables) -> DataFrame:
    """Return one row per product with its latest name and category, counting each sale once."""

    def latest_non_null(column: str) -> Column:
        return expr(
            f"max(nvl2({column}, struct(last_seen, {column}), NULL)).{column} AS {column}"
        )

    # Pre-aggregating by product attributes keeps the large aggregation purely numeric, which is fastest in Spark.
    metrics_by_attributes = (
        silver.pooled()
        .filter("product_id IS NOT NULL")
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            count_where("kind = 'view'").alias("views"),
            count_where("kind = 'cart'").alias("cart_adds"),
            count_where("NOT is_failed").alias("paid_orders"),
            paid_revenue().alias("revenue"),
        )
    )
    products = metrics_by_attributes.groupBy("product_id").agg(
        latest_non_null("product_name"),
        latest_non_null("category"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.sum(metric).alias(metric)
            for metric in ("views", "cart_adds", "paid_orders")
        ),
        sum_money("revenue").alias("revenue"),
    )
    return products.withColumn("paid_conversion_rate", percent("paid_orders", "views"))


def product_price_history(carts: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category and price, with validity intervals."""
    offers = carts.filter("product_id IS NOT NULL").select(
        "product_id",
        to_epoch_micros().alias("at"),
        "event_id",
        "quantity",
        struct("product_name", "category", "price").alias("offer"),
    )
    versioned_offers = (
        ordered_by(offers, ["product_id"], ["at", "event_id"])
        .scan(previous=RunningAggregate("last", "offer", before=True))
        .scan(changes=RunningAggregate("sum", "if(offer <=> previous, 0, 1)"))
        .result()
    )
    # Each event counts toward its own version. The first event of a version also closes the previous one.
    version_rows_expr = """stack(2,
        changes, offer, true,
        changes - 1, if(offer <=> previous, NULL, previous), false
    ) AS (version, terms, belongs)"""
    return (
        versioned_offers.selectExpr("product_id", "at", "quantity", version_rows_expr)
        .filter("terms IS NOT NULL")
        .groupBy(
            "product_id",
            "version",
            "terms.product_name",
            "terms.category",
            "terms.price",
        )
        .agg(
            expr("timestamp_micros(min(at)) AS valid_from"),
            expr("timestamp_micros(max(if(belongs, NULL, at))) AS valid_to"),
            count_where("belongs").alias("cart_adds"),
            expr("sum(if(belongs, quantity, 0)) AS units"),
        )
    )


def price_elasticity(
    views: DataFrame, carts: DataFrame, min_weeks: int = 3
) -> DataFrame:
    """Return each product's price elasticity: the percent change in cart adds per view for a 1% price increase.

    Elasticity is the slope of a log-log regression with one observation per week that has both views and
    carts. Each week uses its minimum positive price. Products whose price never changed are excluded.
    """
    offers = carts.select(
        "product_id", "event_timestamp", "price", lit(True).alias("is_cart")
    )
    weekly_metrics = (
        union_all([views.select("product_id", "event_timestamp"), offers])
        .filter("product_id IS NOT NULL")
        .groupBy("product_id", utc_week())
        .agg(
            count_where("is_cart IS NULL").alias("views"),
            count("is_cart").alias("carted"),
            F.min(when(is_finite("price") & (col("price") > 0), col("price"))).alias(
                "price"
            ),
        )
    )
    return (
        weekly_metrics.filter("views > 0 AND price IS NOT NULL")
        .groupBy("product_id")
        .agg(
            count("*").alias("weeks"),
            F.sum("carted").alias("cart_adds"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            expr("round(regr_slope(ln(carted / views), ln(price)), 4) AS elasticity"),
        )
        .filter(f"weeks >= {min_weeks} AND lowest_price < highest_price")
    )


def top_products_by_category(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue per week and category, with revenue share and previous week's rank."""
    # The category is wrapped in a struct (``shelf``) to make the joins null-safe.
    group_keys = ["week_start", "shelf"]
    weekly_sales = materialize(
        orders.filter("NOT is_failed AND product_id IS NOT NULL")
        .filter(is_finite("total_amount"))
        .groupBy(utc_week().alias("week_start"), "category", "product_id")
        .agg(
            count("*").alias("orders"),
            round_to_cents(sum_money("total_amount")).alias("revenue"),
        )
    ).withColumn("shelf", struct("category"))
    category_totals = weekly_sales.groupBy(*group_keys).agg(
        sum_money("revenue").alias("total")
    )
    previous_week_ranks = with_position(
        weekly_sales, group_keys, "revenue", "product_id"
    ).selectExpr(
        "date_add(week_start, 7) AS week_start",
        "shelf",
        "product_id",
        "int(position) AS previous_position",
    )
    return (
        top_per_key(weekly_sales, group_keys, [desc("revenue"), "product_id"], top_n)
        .join(category_totals, group_keys)
        .join(previous_week_ranks, [*group_keys, "product_id"], "left")
        .withColumn("share", expr("if(total >= 0.01D, revenue / total, NULL)"))
        .select(
            "week_start",
            "category",
            "position",
            "product_id",
            "orders",
            "revenue",
            "share",
            "previous_position",
        )
    )


def query_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its current attributes and paid conversion rate."""
    return product_dimension(read_silver(spark, data_dir))


def query_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each product's price, name and category."""
    return product_price_history(read_table(spark, data_dir, CART_EVENTS))


def query_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity of each product's add-to-cart rate, to guide discounting."""
    return price_elasticity(
        read_table(spark, data_dir, PAGE_VIEWS),
        read_table(spark, data_dir, CART_EVENTS),
    )


def query_top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and week."""
    return top_products_by_category(read_table(spark, data_dir, ORDER_EVENTS))
