"""Churn model: predict which shoppers will have no page views in the next three weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unix_date

from tillflow.functions.measures import count_where, sum_or_zero
from tillflow.functions.utc import DAY, utc_day
from tillflow.learning.training import fit_classifier, get_holdout_start, with_score
from tillflow.sources.scratch import materialize, new_scratch_path
from tillflow.sources.tables import SilverTables, read_silver

CHURN_DAYS = 21

FEATURES = {
    "days_away": "log1p(days_away)",
    "recent_days": "log1p(recent_days)",
    "recent_views": "log1p(recent_views)",
    "recent_shopping": "log1p(recent_shopping)",
    # Visits missed at the user's usual visit rate: inactivity is a stronger signal for frequent visitors.
    "missed_visits": "log1p(days_away * (active_days - 1) / (days_known - days_away + 1))",
}


def aggregate_daily_activity(silver: SilverTables) -> DataFrame:
    """Return the view count, combined cart and order count, and last view time per user and epoch day."""
    return (
        silver.pooled()
        .groupBy("user_id", unix_date(utc_day()).alias("day"))
        .agg(
            count_where("kind = 'view'").alias("views"),
            count_where("kind != 'view'").alias("shopping"),
            expr("max(if(kind = 'view', event_timestamp, NULL)) AS last_viewed_at"),
        )
    )


def build_shopper_snapshot(activity: DataFrame, as_of_day: int) -> DataFrame:
    """Build features for users with a view before epoch day ``as_of_day``. Only ``churned`` uses future data."""
    has_prior_view = f"day < {as_of_day} AND views > 0"
    is_recent = f"day < {as_of_day} AND day >= {as_of_day - CHURN_DAYS}"
    return (
        activity.groupBy("user_id")
        .agg(
            expr(f"max(if({has_prior_view}, last_viewed_at, NULL)) AS last_viewed_at"),
            expr(f"{as_of_day} - min(if({has_prior_view}, day, NULL)) AS days_known"),
            count_where(has_prior_view).alias("active_days"),
            count_where(f"{is_recent} AND views > 0").alias("recent_days"),
            sum_or_zero(f"if({is_recent}, views, 0)").alias("recent_views"),
            sum_or_zero(f"if({is_recent}, shopping, 0)").alias("recent_shopping"),
            expr(
                f"NOT bool_or(views > 0 AND day >= {as_of_day} AND day < {as_of_day + CHURN_DAYS}) AS churned"
            ),
        )
        .filter("active_days > 0")
        .withColumn(
            "days_away", expr(f"{as_of_day} - unix_micros(last_viewed_at) / {DAY}")
        )
    )


def churn_model(silver: SilverTables, model_location: str) -> DataFrame:
    """Train on the snapshot from six weeks ago, save the model, and score shoppers as of three weeks ago."""
    holdout_start_day = get_holdout_start(silver.views, CHURN_DAYS) // DAY
    activity = materialize(aggregate_daily_activity(silver))
    model = fit_classifier(
        build_shopper_snapshot(activity, holdout_start_day - CHURN_DAYS),
        FEATURES,
        "churned",
        model_location,
    )
    return with_score(
        model, build_shopper_snapshot(activity, holdout_start_day)
    ).select("user_id", "last_viewed_at", "churned", "score")


def query_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted churn probability and actual outcome for each shopper."""
    return churn_model(
        read_silver(spark, data_dir), new_scratch_path(spark, "churn-model")
    )
