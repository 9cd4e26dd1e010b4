"""User behavior reports: sessions, retention, view bursts and customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_distinct,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    product,
    try_divide,
)

from tillflow.functions.measures import (
    count_where,
    is_finite,
    sum_money,
    paid_revenue,
    percent,
    sum_or_zero,
    round_to_cents,
)
from tillflow.functions.utc import MINUTE, to_epoch_micros, utc_day, utc_week
from tillflow.operators.keyed import union_all
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.operators.ranking import exact_percentiles
from tillflow.operators.sessions import SESSION_GAP, with_session_numbers
from tillflow.schemas import ORDER_EVENTS, PAGE_VIEWS
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import SilverTables, read_silver, read_table

ACTIVITY_WINDOWS = (1, 7, 28)
QUINTILES = (20, 40, 60, 80)


def user_sessions(silver: SilverTables, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events by inactivity gap, since the source session id changes on every view."""
    event_columns = (
        "user_id",
        "event_id",
        "kind",
        "product_id",
        "total_amount",
        "is_failed",
    )
    events = silver.pooled().select(*event_columns, to_epoch_micros().alias("at"))
    return (
        with_session_numbers(
            events, "user_id", "at", "at", gap, spread="event_id", store_slices=True
        )
        .groupBy("user_id", "session_number")
        .agg(
            expr("timestamp_micros(min(at)) AS started_at"),
            expr("timestamp_micros(max(at)) AS ended_at"),
            *(
                count_where(f"kind = '{kind}'").alias(f"{kind}s")
                for kind in ("view", "cart", "order")
            ),
            count_distinct("product_id").alias("products"),
            paid_revenue().alias("revenue"),
        )
    )


def rolling_active_users(silver: SilverTables) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts for every calendar day.

    For any date, a user is counted only under their most recent active day. This makes the counts additive,
    so daily totals, rather than individual users, are exploded over the dates they cover.
    """
    user_activity = silver.pooled().select("user_id", utc_day().alias("day"))
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(max(ACTIVITY_WINDOWS))
    )
    coverage = (
        user_activity.distinct()
        .select(
            "day",
            days_covered.alias("covered"),
            isnull(lag("day").over(user_window)).alias("is_new"),
        )
        .groupBy("day", "covered", "is_new")
        .agg(count("*").alias("users"))
        .selectExpr("*", "explode(sequence(0, covered - 1)) AS age")
        .selectExpr("date_add(day, age) AS event_date", "age", "is_new", "users")
    )
    date_spine = user_activity.selectExpr(
        "explode(sequence(min(day), max(day))) AS event_date", "true AS in_calendar"
    )
    return (
        union_all([coverage, date_spine])
        .groupBy("event_date")
        .agg(
            *(
                sum_or_zero(f"if(age < {days}, users, 0)").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            ),
            sum_or_zero("if(age = 0 AND is_new, users, 0)").alias("new_users"),
            bool_or("in_calendar").alias("in_calendar"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
        .withColumn("stickiness", try_divide("active_1d", "active_28d"))
    )


def cohort_retention(silver: SilverTables) -> DataFrame:
    """Return weekly active users, buyers and retention for each cohort, defined by first active week."""
    user_weeks = (
        silver.pooled()
        .groupBy("user_id", utc_week().alias("week"))
        .agg(expr("bool_or(NOT is_failed) AS bought"), paid_revenue().alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    return (
        user_weeks.groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(
            count("*").alias("active_users"),
            count_where("bought").alias("buyers"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_users",
            "active_users",
            "buyers",
            "revenue",
        )
        .withColumn("retention_rate", percent("active_users", "cohort_users"))
    )


def first_purchase_curve(silver: SilverTables) -> DataFrame:
    """Return the cumulative share of users with a paid order, by days since first seen.

    Uses the Kaplan-Meier estimator: users with no purchase yet are right-censored at the last observed day,
    so user growth does not bias conversion downward. Days without a first purchase are omitted.
    """
    events = silver.pooled().select("user_id", utc_day().alias("day"), "is_failed")
    users = events.groupBy("user_id").agg(
        F.min("day").alias("first_seen"),
        expr("min(if(NOT is_failed, day, NULL)) AS first_paid"),
    )
    duration_days = datediff(
        coalesce("first_paid", events.select(F.max("day")).scalar()), "first_seen"
    )
    # From here on there is one row per duration in days, regardless of the number of users.
    duration_counts = (
        users.withColumn("days_since_first_seen", duration_days)
        .groupBy("days_since_first_seen")
        .agg(count("*").alias("leaving"), count("first_paid").alias("first_purchases"))
    )
    duration_window = Window.orderBy("days_since_first_seen")
    at_risk_count = F.sum("leaving").over(
        duration_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        duration_counts.select(
            "days_since_first_seen",
            at_risk_count.alias("still_waiting"),
            "first_purchases",
        )
        .withColumn(
            "bought_share",
            1
            - product(expr("1 - first_purchases / still_waiting")).over(
                duration_window
            ),
        )
        .filter("first_purchases > 0")
    )


def view_bursts(
    views: DataFrame, window_duration: int = MINUTE, burst_threshold: int = 20
) -> DataFrame:
    """Return each user's peak view count in a sliding window, and flag suspected crawlers.

    Each view emits +1 at its timestamp and -1 after ``window_duration``, so a running sum gives the
    window count in linear time regardless of burst density.
    """
    deltas_expr = f"stack(2, viewed, 1, string(NULL), viewed + {window_duration}, -1, product_id) AS (at, change, product)"
    deltas = views.withColumn("viewed", to_epoch_micros()).selectExpr(
        "user_id", "event_id", deltas_expr
    )
    running_counts = ordered_by(
        deltas, ["user_id"], ["at", "change"], spread="event_id"
    ).scan(pace=RunningAggregate("sum", "change"))
    # A single aggregation groups the +1 rows by timestamp and the -1 rows by product.
    return (
        running_counts.result()
        .groupBy("user_id", expr("if(change = 1, at, NULL) AS viewed"), "product")
        .agg(
            count_where("change = 1").alias("tied"),
            expr("max(if(change = 1, pace, 0)) AS pace"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("tied").alias("views"),
            count("product").alias("products"),
            F.max("pace").alias("peak_views"),
            expr("timestamp_micros(min(struct(-pace, viewed)).viewed) AS peak_at"),
            expr(f"sum(if(pace >= {burst_threshold}, tied, 0)) AS burst_views"),
            expr(f"max(pace) >= {burst_threshold} AS suspected_crawler"),
        )
    )


def paying_customers(orders: DataFrame) -> DataFrame:
    """Return each customer's paid order count, spend and recency as of the table's latest date."""
    as_of_date = orders.select(F.max(utc_day())).scalar()
    return (
        orders.filter("NOT is_failed")
        .filter(is_finite("total_amount"))
        .groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            round_to_cents(sum_money("total_amount")).alias("revenue"),
            F.min("event_timestamp").alias("first_order_at"),
            F.max("event_timestamp").alias("last_order_at"),
        )
        .withColumn("recency_days", datediff(as_of_date, utc_day("last_order_at")))
    )


def customer_value(orders: DataFrame) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and spend (RFM); ties share a score.

    A score is 1 plus the number of exact quintile boundaries the customer exceeds. Comparing against these
    twelve boundaries avoids three global sorts of the customers.
    """
    customers = materialize(paying_customers(orders))
    rfm_metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "orders",
        "spend_score": "revenue",
    }
    metric_values = customers.selectExpr(
        *(f"double({metric}) AS {score}" for score, metric in rfm_metrics.items())
    )
    quintiles = exact_percentiles(
        metric_values.unpivot([], list(rfm_metrics), "score", "merit"),
        ["score"],
        "merit",
        QUINTILES,
    )
    bounds_by_score = {score: bounds for score, *bounds in quintiles.collect()}
    return customers.withColumns(
        {
            score: sum(
                (
                    (expr(metric) > bound).cast("int")
                    for bound in bounds_by_score.get(score, ())
                ),
                lit(1),
            )
            for score, metric in rfm_metrics.items()
        }
    )


def query_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, split on more than 30 minutes of inactivity."""
    return user_sessions(read_silver(spark, data_dir))


def query_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active users."""
    return rolling_active_users(read_silver(spark, data_dir))


def query_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend by weekly cohort."""
    return cohort_retention(read_silver(spark, data_dir))


def query_first_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-to-first-purchase curve for new users, to help time a welcome offer."""
    return first_purchase_curve(read_silver(spark, data_dir))


def query_view_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's peak view count in a one-minute sliding window."""
    return view_bursts(read_table(spark, data_dir, PAGE_VIEWS))


def query_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and spend (RFM) scores for paying customers."""
    return customer_value(read_table(spark, data_dir, ORDER_EVENTS))
