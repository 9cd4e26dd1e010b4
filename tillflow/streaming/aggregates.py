"""Real-time metrics maintained with Spark streaming aggregations.

No aggregation uses a watermark, because late events must still update their hour or day. Each is
defined as a plain DataFrame transformation and produces the same results in batch mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.measures import count_where, paid_revenue
from tillflow.functions.utc import HOUR, utc_day, utc_hour
from tillflow.layers.marts import with_funnel_rates
from tillflow.layers.silver import (
    CART_ROUTE,
    ORDER_ROUTE,
    REQUIRED_FIELDS,
    ROUTING_ERROR_SQL,
    all_not_null_sql,
)
from tillflow.operators.keyed import deduplicate_locally, top_per_key, union_all
from tillflow.schemas import (
    BRONZE_EVENTS,
    DAILY_FUNNEL,
    ORDER_EVENTS,
    PAGE_VIEWS,
    SILVER_TABLES,
    Table,
)
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.sources.tables import SilverTables
from tillflow.streaming.backfill import run_backfill
from tillflow.streaming.live import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_update_stream,
    start_aggregate_upsert,
)

HOURLY_REVENUE = Table(
    "hourly_revenue",
    "hour_start timestamp, category string, total_orders bigint, failed_orders bigint, revenue double",
    dated_by="hour_start",
)
FEED_HEALTH = Table(
    "feed_health",
    "hour_start timestamp, deliveries bigint, invalid bigint, unknown_type bigint, incomplete bigint, "
    "late bigint, alert boolean",
    dated_by="hour_start",
)
TRENDING_PRODUCTS = Table(
    "trending_products",
    "window_start timestamp, position int, product_id string, views bigint",
    dated_by="window_start",
)

# Alert when more than this percentage of an hour's messages fails validation.
ALERT_THRESHOLD_PERCENT = 10
TRENDING_TOP_N = 10


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate total orders, failed orders and revenue by event hour and category."""
    return orders.groupBy(utc_hour().alias("hour_start"), "category").agg(
        count("*").alias("total_orders"),
        count_where("is_failed").alias("failed_orders"),
        paid_revenue().alias("revenue"),
    )


def start_hourly_revenue(
    orders: DataFrame, location: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains ``hourly_revenue``: orders and revenue per event hour and category."""
    return start_aggregate_upsert(
        hourly_revenue(orders),
        location,
        HOURLY_REVENUE,
        ["hour_start", "category"],
        trigger,
    )


def feed_health(bronze: DataFrame) -> DataFrame:
    """Count messages and data quality issues per arrival hour, using the silver job's validation rules."""
    deliveries = bronze.select(
        utc_hour("kafka_timestamp").alias("hour_start"),
        expr(f"{all_not_null_sql(REQUIRED_FIELDS)} AS valid"),
        expr(f"{ROUTING_ERROR_SQL} AS fault"),
        expr("unix_micros(kafka_timestamp) - unix_micros(event_timestamp) AS lag"),
    )
    hourly_counts = deliveries.groupBy("hour_start").agg(
        count("*").alias("deliveries"),
        count_where("NOT valid").alias("invalid"),
        count_where("valid AND fault = 'unknown_type'").alias("unknown_type"),
        count_where("valid AND fault != 'unknown_type'").alias("incomplete"),
        count_where(f"valid AND lag > {HOUR}").alias("late"),
    )
    return hourly_counts.selectExpr(
        "*",
        f"100 * (invalid + unknown_type + incomplete) > {ALERT_THRESHOLD_PERCENT} * deliveries AS alert",
    )


def start_feed_health(
    bronze: DataFrame, location: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains ``feed_health``: invalid, unknown, incomplete and late messages per arrival hour."""
    return start_aggregate_upsert(
        feed_health(bronze), location, FEED_HEALTH, ["hour_start"], trigger
    )


def build_streaming_funnel(silver_tables: SilverTables) -> DataFrame:
    """Build the daily funnel using only operations supported in streaming.

    Streaming does not support distinct counts, so this deduplicates by day, stage and user and counts
    the remaining rows. The state key includes the user, which spreads even the busiest day over all partitions.
    """
    event_date = utc_day().alias("event_date")
    activity = silver_tables.pooled().select(event_date, "kind", "user_id")
    distinct_activity = deduplicate_locally(activity, activity.columns).dropDuplicates()
    sales = silver_tables.orders.select(
        event_date, lit("sale").alias("kind"), "total_amount", "is_failed"
    )
    daily_totals = (
        union_all([distinct_activity, sales])
        .groupBy("event_date")
        .agg(
            count_where("kind = 'view'").alias("users_who_viewed"),
            count_where("kind = 'cart'").alias("users_who_carted"),
            count_where("kind = 'order'").alias("users_who_ordered"),
            count_where("kind = 'sale'").alias("total_orders"),
            paid_revenue().alias("total_revenue"),
        )
    )
    return with_funnel_rates(daily_totals.filter("users_who_viewed > 0"))


def start_daily_funnel(
    views: DataFrame,
    carts: DataFrame,
    orders: DataFrame,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains ``daily_funnel``, with the same results as the funnel mart."""
    return start_aggregate_upsert(
        build_streaming_funnel(SilverTables(views, carts, orders)),
        location,
        DAILY_FUNNEL,
        ["event_date"],
        trigger,
    )


def count_views_by_window(views: DataFrame) -> DataFrame:
    """Count views per product in 24-hour windows that slide every 6 hours."""
    return (
        views.filter("product_id IS NOT NULL")
        .groupBy(window("event_timestamp", "24 hours", "6 hours"), "product_id")
        .agg(count("*").alias("views"))
        .selectExpr("window.start AS window_start", "product_id", "views")
    )


def rank_top_products(view_counts: DataFrame) -> DataFrame:
    """Return the most viewed products per window, breaking ties by ascending product ID."""
    return top_per_key(
        view_counts, ["window_start"], [desc("views"), "product_id"], TRENDING_TOP_N
    )


def start_trending_products(
    views: DataFrame, location: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains ``trending_products``: the ten most viewed products per window.

    Counts only increase, so the new top N is always a subset of the stored top N plus the top N of the
    counts updated by the batch. No other products need to be reread.
    """

    def merge_top_products(
        store: TableStore, updated_counts: DataFrame
    ) -> list[StagedWrite]:
        with cached(rank_top_products(updated_counts)) as batch_top_products:
            periods = store.periods_of(TRENDING_PRODUCTS, batch_top_products)
            candidates = store.read(TRENDING_PRODUCTS, periods).unionByName(
                batch_top_products
            )
            latest_counts = candidates.groupBy("window_start", "product_id").agg(
                F.max("views").alias("views")
            )
            return [
                store.stage(
                    TRENDING_PRODUCTS, rank_top_products(latest_counts), periods
                )
            ]

    return start_update_stream(
        count_views_by_window(views), location, merge_top_products, trigger
    )


def query_stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders and return the resulting ``hourly_revenue`` table."""
    columns = ("event_timestamp", "category", "is_failed", "total_amount")
    return run_backfill(
        spark, data_dir, [ORDER_EVENTS], columns, start_hourly_revenue, HOURLY_REVENUE
    )


def query_stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze events and return the resulting ``feed_health`` table."""
    columns = (
        "kafka_timestamp",
        *REQUIRED_FIELDS,
        *CART_ROUTE.needs,
        *ORDER_ROUTE.needs,
    )
    return run_backfill(
        spark, data_dir, [BRONZE_EVENTS], columns, start_feed_health, FEED_HEALTH
    )


def query_stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three silver tables and return the resulting ``daily_funnel`` table."""
    columns = ("event_timestamp", "user_id", "is_failed", "total_amount")
    return run_backfill(
        spark, data_dir, SILVER_TABLES, columns, start_daily_funnel, DAILY_FUNNEL
    )


def query_stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the page views and return the resulting ``trending_products`` table."""
    columns = ("event_timestamp", "product_id")
    return run_backfill(
        spark,
        data_dir,
        [PAGE_VIEWS],
        columns,
        start_trending_products,
        TRENDING_PRODUCTS,
    )
