"""Batch scoring of current shop data with saved models, meant to run more often than training."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tillflow.functions.utc import DAY, to_epoch_micros
from tillflow.learning import churn, conversion, payments, segments
from tillflow.learning.training import get_holdout_start, with_score
from tillflow.reports.shoppers import paying_customers
from tillflow.sources.tables import SilverTables


def score_open_carts(
    silver: SilverTables, model: PipelineModel, days: int = 2
) -> DataFrame:
    """Score the unconverted carts from the last ``days`` calendar days."""
    recent_carts = conversion.cart_examples(silver).filter(
        to_epoch_micros() >= get_holdout_start(silver.carts, days)
    )
    return with_score(model, recent_carts.filter("NOT converted")).select(
        "event_id", "user_id", "product_id", "score"
    )


def score_payments(
    silver: SilverTables, model: PipelineModel, days: int = 1
) -> DataFrame:
    """Score the payments from the last ``days`` calendar days using point-in-time features."""
    recent_payments = payments.payment_examples(silver.orders).filter(
        to_epoch_micros() >= get_holdout_start(silver.orders, days)
    )
    return with_score(model, recent_payments).select(
        "event_id", "user_id", "payment_method", "score"
    )


def score_shoppers(silver: SilverTables, model: PipelineModel) -> DataFrame:
    """Predict each shopper's churn probability for the three weeks after the latest day with a view."""
    snapshot_day = get_holdout_start(silver.views, days=0) // DAY
    shoppers = churn.build_shopper_snapshot(
        churn.aggregate_daily_activity(silver), snapshot_day
    )
    return with_score(model, shoppers).select("user_id", "last_viewed_at", "score")


def segment_customers(silver: SilverTables, model: PipelineModel) -> DataFrame:
    """Assign a segment to every paying customer, including those not seen in training."""
    return segments.assign_segments(model, paying_customers(silver.orders)).select(
        "user_id", "segment"
    )


class Predictor(NamedTuple):
    """``train`` saves a model at a new location and returns its results for review; ``score`` applies it."""

    train: Callable[[SilverTables, str], DataFrame]
    score: Callable[[SilverTables, PipelineModel], DataFrame]


PREDICTORS = {
    "cart-conversion": Predictor(conversion.cart_conversion_model, score_open_carts),
    "payment-failure": Predictor(
        lambda silver, location: payments.train_payment_failure_model(
            silver.orders, location
        ),
        score_payments,
    ),
    "churn": Predictor(churn.churn_model, score_shoppers),
    "segments": Predictor(
        lambda silver, location: segments.customer_segments(silver.orders, location),
        segment_customers,
    ),
}
