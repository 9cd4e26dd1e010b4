"""Anomaly detection: rank shoppers by anomaly score to find scrapers and card testers.

The baseline is the mean and covariance of a few behavioural features. The score is the Mahalanobis distance
from it, so correlated features, which rise together for a highly engaged customer, are not double-counted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, floor

from tillflow.functions.measures import count_where
from tillflow.functions.utc import HOUR, to_epoch_micros
from tillflow.operators.ranking import with_rank
from tillflow.reports.shoppers import view_bursts
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import SilverTables, read_silver

# Higher values are more suspicious. Additive smoothing prevents extreme values for users with few events.
FEATURES = {
    "viewing_speed": "log1p(peak_views_per_minute)",
    "views_per_hour": "log1p(views / active_hours)",
    "views_without_carts": "ln((views + 4) / (carts + 2))",
    "orders_without_views": "ln((orders + 1) / (views + 4))",
    "failed_share": "(failed_orders + 1) / (orders + 4)",
    "failures_per_hour": "log1p(peak_failures_per_hour)",
}
# Added to the diagonal of the correlation matrix to keep it invertible when features are collinear.
_RIDGE = 0.05


def aggregate_shopper_behaviour(silver: SilverTables) -> DataFrame:
    """Return one row per user with the counts used to compute the features."""
    count_conditions = {
        f"{kind}s": f"kind = '{kind}'" for kind in ("view", "cart", "order")
    } | {"failed_orders": "is_failed"}
    peak_view_rates = view_bursts(silver.views).selectExpr(
        "user_id", "peak_views AS peak_views_per_minute"
    )
    return (
        silver.pooled()
        .groupBy("user_id", floor(to_epoch_micros() / HOUR))
        .agg(
            *(
                count_where(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count("*").alias("active_hours"),
            F.max("failed_orders").alias("peak_failures_per_hour"),
        )
        .join(peak_view_rates, "user_id", "left")
        .fillna(0, "peak_views_per_minute")
    )


class BehaviourBaseline(NamedTuple):
    """Feature means and standard deviations, and the whitening matrix that decorrelates the features."""

    mean: np.ndarray
    spread: np.ndarray
    whitening: np.ndarray


def fit_baseline(shoppers: DataFrame) -> BehaviourBaseline:
    """Fit the baseline to the output of ``aggregate_shopper_behaviour`` in a single aggregation."""
    features = shoppers.withColumns(
        {name: F.expr(sql) for name, sql in FEATURES.items()}
    )
    means, covariances = features.select(
        array(*map(avg, FEATURES)),
        array(*(covar_pop(x, y) for x in FEATURES for y in FEATURES)),
    ).first()
    covariance = np.nan_to_num(np.array(covariances, dtype=float)).reshape(
        len(FEATURES), -1
    )
    stddev = np.sqrt(np.where(covariance.diagonal() > 1e-12, covariance.diagonal(), 1))
    correlation = covariance / np.outer(stddev, stddev) + _RIDGE * np.eye(len(FEATURES))
    return BehaviourBaseline(
        np.nan_to_num(np.array(means, dtype=float)),
        stddev,
        np.linalg.inv(np.linalg.cholesky(correlation)),
    )


def with_anomaly_score(shoppers: DataFrame, baseline: BehaviourBaseline) -> DataFrame:
    """Add ``score`` (the Mahalanobis distance) and ``main_reason`` (the feature with the largest absolute z-score)."""
    z_scores = {
        name: (F.expr(FEATURES[name]) - float(mean)) / float(stddev)
        for name, mean, stddev in zip(FEATURES, baseline.mean, baseline.spread)
    }
    whitened_exprs = (
        " + ".join(f"{weight}D * {name}" for weight, name in zip(row, FEATURES))
        for row in baseline.whitening
    )
    reasons_sql = ", ".join(
        f"struct(abs({name}) AS size, if({name} < 0, 'low_{name}', 'high_{name}') AS reason)"
        for name in FEATURES
    )
    return shoppers.withColumns(z_scores).selectExpr(
        *shoppers.columns,
        "sqrt({}) AS score".format(
            " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)
        ),
        f"greatest({reasons_sql}).reason AS main_reason",
    )


def rank_anomalous_shoppers(silver: SilverTables) -> DataFrame:
    """Return all users with their anomaly ``score`` and underlying counts, highest score first."""
    shoppers = materialize(aggregate_shopper_behaviour(silver))
    return (
        with_rank(with_anomaly_score(shoppers, fit_baseline(shoppers)), "score", "rank")
        .select("rank", "user_id", "score", "main_reason", *shoppers.columns[1:])
        .orderBy("rank", "user_id")
    )


def query_unusual_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank shoppers by how anomalous their browsing and payment behaviour is."""
    return rank_anomalous_shoppers(read_silver(spark, data_dir))
