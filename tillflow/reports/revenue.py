"""Revenue and payment reports: drill-down totals, daily anomalies, payment failures and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_samp, unix_date, when

from tillflow.functions.measures import (
    count_where,
    is_finite,
    sum_money,
    paid_revenue,
    percent,
    round_to_cents,
)
from tillflow.functions.utc import DAY, SECOND, utc_day, utc_month
from tillflow.operators.asof import asof_join
from tillflow.operators.keyed import union_all
from tillflow.schemas import ORDER_EVENTS
from tillflow.session import get_shuffle_partitions
from tillflow.sources.tables import read_table


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Return orders, buyers and revenue for every grouping set of month, category and payment method.

    ``rolled_up`` is the grouping id (bits 4, 2 and 1, respectively); it distinguishes subtotals from nulls in the data.
    """
    dimensions = ["order_month", "category", "payment_method"]
    measures = {
        "total_orders": count("*"),
        "failed_orders": count_where("is_failed"),
        "buyers": expr("count(DISTINCT if(is_failed, NULL, user_id))"),
        "revenue": paid_revenue(),
        "avg_order_value": sum_money("total_amount") / count("*"),
    }
    return (
        orders.withColumn("order_month", utc_month())
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *dimensions, *measures)
    )


def revenue_anomalies(
    orders: DataFrame, lookback_days: int = 14, z_threshold: float = 2.0
) -> DataFrame:
    """Compare each category's revenue on every calendar day with its trailing mean and standard deviation."""
    sales = orders.select(
        "category", utc_day().alias("order_date"), "total_amount", "is_failed"
    )
    date_range = sales.selectExpr("sequence(min(order_date), max(order_date))").scalar()
    date_spine = (
        sales.select("category")
        .distinct()
        .repartition(get_shuffle_partitions(orders.sparkSession))
        .withColumn("calendar", date_range)
        .selectExpr("category", "explode(calendar) AS order_date")
    )
    daily_revenue = (
        union_all([sales.filter(is_finite("total_amount")), date_spine])
        .groupBy("category", "order_date")
        .agg(round_to_cents(paid_revenue()).alias("revenue"))
    )

    trailing_window = (
        Window.partitionBy("category")
        .orderBy("order_date")
        .rowsBetween(-lookback_days, -1)
    )
    has_full_window = count("*").over(trailing_window) == lookback_days
    verdict_expr = f"""CASE
        WHEN baseline IS NULL OR is_flat THEN 'unknown'
        WHEN revenue - baseline > {z_threshold}D * spread THEN 'high'
        WHEN baseline - revenue > {z_threshold}D * spread THEN 'low'
        ELSE 'normal'
    END AS verdict"""
    rolling_stats = {
        "baseline": when(has_full_window, avg("revenue").over(trailing_window)),
        "spread": when(has_full_window, stddev_samp("revenue").over(trailing_window)),
        "is_flat": F.min("revenue").over(trailing_window)
        == F.max("revenue").over(trailing_window),
    }
    return daily_revenue.withColumns(rolling_stats).selectExpr(
        *daily_revenue.columns, "baseline", "spread", verdict_expr
    )


def payment_failure_rates(orders: DataFrame) -> DataFrame:
    """Return payment failure rates per day and method, with that method's rate over the previous seven days.

    ``unconfirmed`` counts orders that contribute revenue in the marts but whose status is not 'success'.
    """
    daily_payments = orders.groupBy(
        utc_day().alias("order_date"), "payment_method"
    ).agg(
        count("*").alias("attempts"),
        count_where("is_failed").alias("failures"),
        sum_money("total_amount", where="is_failed").alias("failed_amount"),
        count_where("NOT is_failed AND NOT status <=> 'success'").alias("unconfirmed"),
    )
    prior_week_window = (
        Window.partitionBy("payment_method")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-7, -1)
    )
    prior_totals = {
        f"prior_{metric}": F.sum(metric).over(prior_week_window)
        for metric in ("attempts", "failures")
    }
    return daily_payments.withColumns(prior_totals).select(
        *daily_payments.columns,
        percent("failures", "attempts").alias("failure_rate"),
        percent("prior_failures", "prior_attempts").alias("prior_week_rate"),
    )


def payment_recovery(orders: DataFrame, retry_window: int = DAY) -> DataFrame:
    """Match each failed payment to the next successful one for that user and product within ``retry_window``."""
    join_keys = ["user_id", "product_id"]
    return asof_join(
        orders.filter("is_failed").select(
            "event_id", *join_keys, "total_amount", "payment_method", "event_timestamp"
        ),
        orders.filter("NOT is_failed"),
        join_keys,
        retry_window,
        "ahead",
        nearest=["event_id", "payment_method"],
        strictly=True,
    ).selectExpr(
        "event_id",
        "user_id",
        "total_amount",
        "nearest IS NOT NULL AS recovered",
        "nearest.event_id AS recovery_event_id",
        f"nearest.distance / {SECOND} AS seconds_to_recovery",
        "nvl2(nearest, NOT payment_method <=> nearest.payment_method, NULL) AS method_changed",
    )


def query_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by month, category and payment method, with all subtotals."""
    return revenue_cube(read_table(spark, data_dir, ORDER_EVENTS))


def query_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a category's revenue is an outlier against its trailing baseline."""
    return revenue_anomalies(read_table(spark, data_dir, ORDER_EVENTS))


def query_payment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment failure rates by day and method."""
    return payment_failure_rates(read_table(spark, data_dir, ORDER_EVENTS))


def query_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed payment was successfully retried within a day."""
    return payment_recovery(read_table(spark, data_dir, ORDER_EVENTS))
