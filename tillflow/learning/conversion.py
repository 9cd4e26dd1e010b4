"""Cart conversion model: predict at add-to-cart time whether an order will follow within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.utc import DAY, HOUR, to_epoch_micros, add_micros
from tillflow.learning.training import (
    history_confidence_sql,
    fit_classifier,
    get_holdout_start,
    log_odds_sql,
    safe_log1p_sql,
    with_score,
)
from tillflow.operators.asof import asof_join
from tillflow.sources.scratch import materialize, new_scratch_path, temporary_folder
from tillflow.sources.tables import SilverTables, read_silver

CONVERSION_WINDOW = DAY
HOLDOUT_DAYS = 14

FEATURES = {
    "user_record": log_odds_sql("earlier_conversions", "earlier_carts"),
    "user_known": history_confidence_sql("earlier_carts"),
    "price": safe_log1p_sql("price"),
    "quantity": safe_log1p_sql("quantity"),
    "recent_views": safe_log1p_sql("recent_views"),
    "unseen": "recent_views = 0",
}


def cart_examples(silver: SilverTables) -> DataFrame:
    """Return point-in-time features and the ``converted`` label for each cart event with a product id."""
    join_keys = ["user_id", "product_id"]
    carts = silver.carts.select(
        "event_id", *join_keys, "event_timestamp", "price", "quantity"
    ).dropna(subset="product_id")
    with_next_order = asof_join(
        carts, silver.orders, join_keys, CONVERSION_WINDOW, "ahead", nearest=[]
    )
    with temporary_folder(carts.sparkSession, "cart-examples") as temp_dir:
        labelled = materialize(
            with_next_order.selectExpr(
                *carts.columns, "nearest IS NOT NULL AS converted"
            ),
            temp_dir,
        )
        with_recent_views = asof_join(
            labelled,
            silver.views,
            join_keys,
            HOUR,
            "back",
            counts={"recent_views": "true"},
        )

        # To avoid label leakage, a cart counts in the user's history only once its conversion window has closed.
        matured_carts = labelled.withColumn(
            "event_timestamp", add_micros("event_timestamp", CONVERSION_WINDOW)
        )
        history_counts = {"earlier_carts": "true", "earlier_conversions": "converted"}
        examples = asof_join(
            materialize(with_recent_views, temp_dir),
            matured_carts,
            ["user_id"],
            None,
            "back",
            counts=history_counts,
        )
        return materialize(examples)


def cart_conversion_model(silver: SilverTables, model_location: str) -> DataFrame:
    """Train on carts whose labels were final before the two-week holdout, save the model, and score the holdout."""
    holdout_start = get_holdout_start(silver.carts, HOLDOUT_DAYS)
    examples = cart_examples(silver)
    model = fit_classifier(
        examples.filter(to_epoch_micros() < holdout_start - CONVERSION_WINDOW),
        FEATURES,
        "converted",
        model_location,
    )
    return with_score(
        model, examples.filter(to_epoch_micros() >= holdout_start)
    ).select("event_id", "converted", "score")


def query_cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted conversion probability and actual outcome for each cart event in the holdout."""
    return cart_conversion_model(
        read_silver(spark, data_dir), new_scratch_path(spark, "conversion-model")
    )
