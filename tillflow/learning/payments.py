"""Payment failure model: predict which payments will fail, using history from strictly earlier payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tillflow.functions.measures import count_where
from tillflow.functions.utc import DAY, to_epoch_micros
from tillflow.learning.training import (
    history_confidence_sql,
    fit_classifier,
    get_holdout_start,
    log_odds_sql,
    safe_log1p_sql,
    with_score,
)
from tillflow.operators.asof import asof_join
from tillflow.operators.keyed import join_on
from tillflow.schemas import ORDER_EVENTS
from tillflow.sources.scratch import materialize, new_scratch_path, temporary_folder
from tillflow.sources.tables import read_table

HOLDOUT_DAYS = 14
# Lookback window for detecting a payment method outage from its recent failures.
OUTAGE_HOURS = 6

FEATURES = {
    "method_record": log_odds_sql("method_failures", "method_attempts"),
    "method_outage": (
        "(recent_failures - recent_attempts * (method_failures + 1) / (method_attempts + 2)) / (recent_attempts + 5)"
    ),
    "user_record": log_odds_sql("user_failures", "user_attempts"),
    "user_known": history_confidence_sql("user_attempts"),
    "retry": "is_retry",
    "amount": safe_log1p_sql("total_amount"),
}


def compute_payment_method_history(payments: DataFrame) -> DataFrame:
    """Return cumulative and rolling attempt and failure counts per method and hour, excluding the current hour."""
    hourly_counts = payments.groupBy("payment_method", "hour").agg(
        count("*").alias("attempts"), count_where("is_failed").alias("failures")
    )
    method_window = Window.partitionBy("payment_method").orderBy("hour")
    frame_starts = {"method": Window.unboundedPreceding, "recent": -OUTAGE_HOURS}
    return hourly_counts.select(
        "payment_method",
        "hour",
        *(
            coalesce(
                F.sum(metric).over(method_window.rangeBetween(start, -1)), lit(0)
            ).alias(f"{prefix}_{metric}")
            for prefix, start in frame_starts.items()
            for metric in ("attempts", "failures")
        ),
    )


def payment_examples(orders: DataFrame) -> DataFrame:
    """Return each order with point-in-time features from its user's and payment method's prior history."""
    payments = orders.selectExpr(
        "event_id",
        "user_id",
        "event_timestamp",
        "payment_method",
        "total_amount",
        "is_failed",
        "floor(unix_seconds(event_timestamp) / 3600) AS hour",
    )
    history_counts = {"user_attempts": "true", "user_failures": "is_failed"}
    with_user_history = (
        asof_join(
            payments,
            payments,
            ["user_id"],
            None,
            "back",
            nearest=["is_failed"],
            counts=history_counts,
            strictly=True,
        )
        .withColumn(
            "is_retry",
            expr(f"(nearest.is_failed AND nearest.distance <= {DAY}) <=> true"),
        )
        .drop("nearest")
    )
    with temporary_folder(payments.sparkSession, "payment-examples") as temp_dir:
        method_history = materialize(compute_payment_method_history(payments), temp_dir)
        return materialize(
            join_on(with_user_history, method_history, ["payment_method", "hour"])
        )


def train_payment_failure_model(orders: DataFrame, model_location: str) -> DataFrame:
    """Train on orders before the two-week holdout, save the model, and score the holdout."""
    holdout_start = get_holdout_start(orders, HOLDOUT_DAYS)
    examples = payment_examples(orders)
    model = fit_classifier(
        examples.filter(to_epoch_micros() < holdout_start),
        FEATURES,
        "is_failed",
        model_location,
    )
    return with_score(
        model, examples.filter(to_epoch_micros() >= holdout_start)
    ).select("event_id", "is_failed", "score")


def query_payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome for each payment in the holdout."""
    return train_payment_failure_model(
        read_table(spark, data_dir, ORDER_EVENTS),
        new_scratch_path(spark, "payment-model"),
    )
