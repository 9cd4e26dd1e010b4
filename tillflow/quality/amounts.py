"""Financial audits: order total validation, duplicate payments, and mart reconciliation against the order fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from tillflow.functions.measures import (
    is_finite,
    line_total,
    paid_revenue,
    round_to_cents,
)
from tillflow.functions.utc import MINUTE, SECOND, to_epoch_micros, utc_day
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.schemas import (
    DIM_PRODUCT_PERFORMANCE,
    FCT_CONVERSION_FUNNEL,
    ORDER_EVENTS,
    PAGE_VIEWS,
    PRODUCT_COLUMNS,
    Table,
)
from tillflow.sources.tables import read_table


def order_amount_audit(orders: DataFrame) -> DataFrame:
    """Return orders whose reported total is unverifiable or is not a positive quantity times a positive price."""
    charged = round_to_cents("total_amount")
    expected = col("expected_amount")
    issue = (
        when(expected.isNull() | ~is_finite("total_amount"), "unverifiable")
        .when(expr("least(quantity, price, total_amount) <= 0"), "not_positive")
        .when(charged > expected, "overcharged")
        .when(charged < expected, "undercharged")
    )
    return (
        orders.select("event_id", "order_id", "quantity", "price", "total_amount")
        .withColumn("expected_amount", when(is_finite("price"), expr(line_total())))
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
    )


def double_charges(orders: DataFrame, max_gap_micros: int = MINUTE) -> DataFrame:
    """Return payments made within ``max_gap_micros`` of the previous one with the same user, product and total.

    Deduplication misses these because each has its own event ID. If ``same_order_id`` is true, one payment
    was reported twice and inflates revenue; otherwise the customer may actually have been charged twice.
    """
    purchase_keys = ["user_id", "product_id", "total_amount"]
    paid_orders = orders.filter("NOT is_failed AND product_id IS NOT NULL").withColumn(
        "at", to_epoch_micros()
    )
    return (
        ordered_by(paid_orders, purchase_keys, ["at", "event_id"])
        .scan(
            previous=RunningAggregate(
                "last", "struct(at, event_id, order_id)", before=True
            )
        )
        .result()
        .filter(f"at - previous.at <= {max_gap_micros}")
        .selectExpr(
            "event_id",
            "order_id",
            *purchase_keys,
            "previous.event_id AS repeats_event_id",
            f"(at - previous.at) / {SECOND} AS seconds_apart",
            "order_id = previous.order_id AS same_order_id",
        )
    )


def mart_reconciliation(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the dates and products whose orders are missing from a mart or counted more than once."""

    def find_mismatches(
        mart: Table, join_key: Column, mart_keys: DataFrame
    ) -> DataFrame:
        mart_row_counts = mart_keys.toDF("item").groupBy("item").count()
        return (
            orders.groupBy(join_key.alias("item"))
            .agg(count("*").alias("orders"), paid_revenue().alias("fact_revenue"))
            .join(mart_row_counts, "item", "left")
            .selectExpr(
                f"'{mart.name}' AS mart",
                "string(item) AS item",
                "coalesce(count, 0) AS mart_rows",
                "orders",
                "fact_revenue",
                "fact_revenue * mart_rows AS mart_revenue",
            )
            .filter("mart_rows != 1")
        )

    date_mismatches = find_mismatches(
        FCT_CONVERSION_FUNNEL, utc_day(), views.select(utc_day()).distinct()
    )
    product_keys = views.select(*PRODUCT_COLUMNS).distinct().select("product_id")
    return date_mismatches.unionByName(
        find_mismatches(DIM_PRODUCT_PERFORMANCE, col("product_id"), product_keys)
    )


def query_order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total fails validation against quantity and price."""
    return order_amount_audit(read_table(spark, data_dir, ORDER_EVENTS))


def query_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments repeated within a minute under a different event ID, to refund or exclude from revenue."""
    return double_charges(read_table(spark, data_dir, ORDER_EVENTS))


def query_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the funnel and product marts against the order fact and return the mismatches."""
    return mart_reconciliation(
        read_table(spark, data_dir, PAGE_VIEWS),
        read_table(spark, data_dir, ORDER_EVENTS),
    )
