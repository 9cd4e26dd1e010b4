"""View-to-payment conversion reports that extend the funnel mart's independent daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, when

from tillflow.functions.measures import count_where, sum_money, paid_revenue, percent
from tillflow.functions.utc import (
    DAY,
    SECOND,
    to_epoch_micros,
    utc_day,
    utc_month,
    utc_week,
)
from tillflow.operators.asof import asof_join
from tillflow.operators.keyed import union_all
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.schemas import CART_EVENTS, ORDER_EVENTS, PAGE_VIEWS
from tillflow.sources.tables import SilverTables, read_silver, read_table

USER_AND_PRODUCT = ["user_id", "product_id"]


def ordered_funnel(silver: SilverTables, journey_length: int = DAY) -> DataFrame:
    """Return daily counts of journeys that reached the cart, order and payment stages, in that order.

    A journey starts at a user's first view of a product on a given day. Scanning each user's events for a
    product in reverse time order attaches the next order and payment to each cart, and the next cart to each view.
    """
    step = expr(
        "CASE kind WHEN 'view' THEN 0 WHEN 'cart' THEN 1 ELSE if(is_failed, 2, 3) END"
    )
    events = silver.pooled().filter("product_id IS NOT NULL")
    events = events.select(
        *USER_AND_PRODUCT, "event_id", to_epoch_micros().alias("at"), step.alias("step")
    )
    views = (
        ordered_by(
            events, USER_AND_PRODUCT, ["at", "step"], descending=True, spread="event_id"
        )
        .stored()
        .scan(
            ordered=RunningAggregate("last", "if(step >= 2, at, NULL)"),
            paid=RunningAggregate("last", "if(step = 3, at, NULL)"),
        )
        .scan(
            onward=RunningAggregate(
                "last", "if(step = 1, struct(at AS carted, ordered, paid), NULL)"
            )
        )
        .result()
        .filter("step = 0")
    )
    stages = ("carted", "ordered", "paid")
    stages_reached_expr = " + ".join(
        f"if(onward.{stage} - at <= {journey_length}, 1, 0)" for stage in stages
    )
    return (
        views.groupBy(
            *USER_AND_PRODUCT, utc_day("timestamp_micros(at)").alias("event_date")
        )
        .agg(expr(f"min_by({stages_reached_expr}, at) AS reached"))
        .groupBy("event_date")
        .agg(
            count("*").alias("journeys"),
            *(
                count_where(f"reached >= {stage_number}").alias(stage)
                for stage_number, stage in enumerate(stages, 1)
            ),
        )
        .withColumn("paid_rate", percent("paid", "journeys"))
    )


def funnel_by_period_and_category(silver: SilverTables) -> DataFrame:
    """Return distinct users per stage for each week and month, per category and across all categories."""
    stages = {"view": "viewed", "cart": "carted", "order": "ordered"}
    group_keys = ["grain", "period_start", "all_categories", "category"]
    # Pre-aggregate events by user before expanding each row into the four grouping sets.
    user_activity = (
        silver.pooled()
        .groupBy(
            "user_id",
            expr("category AS label"),
            utc_week().alias("week"),
            utc_month().alias("month"),
        )
        .agg(
            *(
                expr(f"bool_or(kind = '{kind}') AS {stage}")
                for kind, stage in stages.items()
            ),
            paid_revenue().alias("revenue"),
        )
    )
    grouping_sets_expr = f"""stack(4,
        'week', week, false, label, 'week', week, true, string(NULL),
        'month', month, false, label, 'month', month, true, string(NULL)
    ) AS ({", ".join(group_keys)})"""
    return (
        user_activity.selectExpr("*", grouping_sets_expr)
        .groupBy(*group_keys, "user_id")
        .agg(
            *(bool_or(stage).alias(stage) for stage in stages.values()),
            sum_money("revenue").alias("revenue"),
        )
        .groupBy(*group_keys)
        .agg(
            *(
                count_where(stage).alias(f"users_who_{stage}")
                for stage in stages.values()
            ),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn(
            "view_to_order_rate", percent("users_who_ordered", "users_who_viewed")
        )
    )


def cart_abandonment(
    carts: DataFrame, orders: DataFrame, conversion_window: int = DAY
) -> DataFrame:
    """Count converted, abandoned and pending carts per product. Pending carts are still within the window."""
    max_event_time = union_all(
        events.select(to_epoch_micros().alias("at")) for events in (carts, orders)
    ).select(F.max("at"))
    carts_with_next_order = asof_join(
        carts.select("event_id", *USER_AND_PRODUCT, "event_timestamp", "line_total"),
        orders.filter("NOT is_failed"),
        USER_AND_PRODUCT,
        conversion_window,
        "ahead",
        nearest=[],
    )
    outcome = (
        when(expr("nearest IS NOT NULL"), "converted")
        .when(
            to_epoch_micros() + conversion_window > max_event_time.scalar(), "pending"
        )
        .otherwise("abandoned")
    )
    return (
        carts_with_next_order.withColumn("outcome", outcome)
        .groupBy("product_id")
        .agg(
            count("*").alias("carts"),
            *(
                count_where(f"outcome = '{name}'").alias(name)
                for name in ("converted", "pending", "abandoned")
            ),
            sum_money("line_total", where="outcome = 'abandoned'").alias(
                "abandoned_value"
            ),
        )
        .withColumn("abandonment_rate", percent("abandoned", "abandoned + converted"))
    )


def order_attribution(
    orders: DataFrame, views: DataFrame, lookback: int = 7 * DAY
) -> DataFrame:
    """Attribute each order to the buyer's last prior view of the product, and count views within ``lookback``."""
    return asof_join(
        orders.select(
            "event_id", "order_id", "is_failed", *USER_AND_PRODUCT, "event_timestamp"
        ),
        views,
        USER_AND_PRODUCT,
        lookback,
        "back",
        nearest=["event_id"],
        counts={"prior_views": "true"},
    ).selectExpr(
        "event_id",
        "order_id",
        "is_failed",
        "prior_views",
        "nearest.event_id AS view_event_id",
        "timestamp_micros(unix_micros(event_timestamp) - nearest.distance) AS viewed_at",
        f"nearest.distance / {SECOND} AS seconds_to_order",
    )


def query_ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequential view, cart, order and payment funnel over user-product journeys."""
    return ordered_funnel(read_silver(spark, data_dir))


def query_funnel_by_period_and_category(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the funnel by week and month, per category and overall."""
    return funnel_by_period_and_category(read_silver(spark, data_dir))


def query_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart abandonment per product, using a one-day conversion window."""
    return cart_abandonment(
        read_table(spark, data_dir, CART_EVENTS),
        read_table(spark, data_dir, ORDER_EVENTS),
    )


def query_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last-touch view attribution for each order."""
    return order_attribution(
        read_table(spark, data_dir, ORDER_EVENTS),
        read_table(spark, data_dir, PAGE_VIEWS),
    )
