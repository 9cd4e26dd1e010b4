"""Demand model: forecast paid orders per category.

A single category is too noisy to estimate its own weekly seasonality. Seasonality and trend are therefore
fitted on shop-wide daily totals, and only the recent level is estimated per category.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, floor, lit, posexplode

from tillflow.functions.utc import DAY, to_epoch_micros
from tillflow.learning.training import get_holdout_start
from tillflow.schemas import ORDER_EVENTS
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import read_table

HORIZON_DAYS = 14
BASELINE_DAYS = 28
# Half-life of the exponentially decaying recency weights.
HALF_LIFE_DAYS = 28
# Standard deviations of the zero-mean priors on weekday effects and daily growth, on a log scale.
WEEKDAY_PRIOR = 0.15
TREND_PRIOR = 0.001
# Relative day-to-day noise, and the number of standard deviations beyond which a day is an outlier.
DAILY_NOISE = 0.08
OUTLIER_THRESHOLD = 4


def fit_total_demand(daily_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit daily totals. Return expected demand over the history and horizon, and a mask of inlier days.

    Outliers such as campaigns and outages are excluded. The model is a recency-weighted Poisson regression
    on weekday and trend, with priors that shrink it towards a constant when there are few orders.
    """
    num_days = len(daily_totals)
    day_offsets = np.arange(-num_days, HORIZON_DAYS)
    recency_weights = _recency_weights(num_days)
    weekday_medians = np.resize(
        [
            _weighted_median(daily_totals[offset::7], recency_weights[offset::7])
            for offset in range(min(num_days, 7))
        ],
        num_days,
    )
    is_inlier = np.abs(daily_totals - weekday_medians) <= OUTLIER_THRESHOLD * np.sqrt(
        1 + weekday_medians + (DAILY_NOISE * weekday_medians) ** 2
    )
    if not daily_totals[is_inlier].any():
        return np.ones(len(day_offsets)), np.ones(num_days, dtype=bool)

    design_matrix = np.column_stack(
        [
            np.ones(len(day_offsets)),
            _damped_time(day_offsets),
            day_offsets[:, None] % 7 == np.arange(7),
        ]
    )
    penalty = np.diag([0, TREND_PRIOR**-2, *[WEEKDAY_PRIOR**-2] * 7])
    x_train = design_matrix[:num_days][is_inlier]
    y_train = daily_totals[is_inlier]
    coefficients = np.array(
        [
            np.log(1 + np.average(y_train, weights=recency_weights[is_inlier])),
            *[0.0] * 8,
        ]
    )
    for _ in range(25):
        expected = np.exp(x_train @ coefficients)
        sample_weights = recency_weights[is_inlier] / (1 + DAILY_NOISE**2 * expected)
        gradient = (
            x_train.T @ (sample_weights * (y_train - expected)) - penalty @ coefficients
        )
        coefficients += np.clip(
            np.linalg.solve(
                (x_train.T * sample_weights * expected) @ x_train + penalty, gradient
            ),
            -1,
            1,
        )
    return np.exp(design_matrix @ coefficients), is_inlier


def _recency_weights(num_days: int) -> np.ndarray:
    """Return exponential decay weights for the last ``num_days`` days, oldest first, clipped to stay above zero."""
    return np.maximum(0.5 ** (np.arange(num_days, 0, -1) / HALF_LIFE_DAYS), 1e-200)


def _damped_time(day_offsets: np.ndarray) -> np.ndarray:
    """Return the damped trend term, which is nearly linear for small offsets and saturates over years."""
    return 365 * np.tanh(day_offsets / 365)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")


def forecast_demand(orders: DataFrame) -> DataFrame:
    """Forecast the two-week holdout from all earlier days, with actual demand and a 28-day average baseline."""
    holdout_start = get_holdout_start(orders, HORIZON_DAYS)
    demand = materialize(
        orders.filter("NOT is_failed AND category IS NOT NULL")
        .groupBy(
            "category",
            floor((to_epoch_micros() - holdout_start) / DAY).cast("int").alias("day"),
        )
        .agg(count("*").alias("orders"))
    )
    totals_by_day = dict(
        demand.filter("day < 0").groupBy("day").sum("orders").collect()
    )
    day_offsets = np.arange(min(totals_by_day, default=-1), 0)
    daily_totals = np.array(
        [totals_by_day.get(day, 0) for day in day_offsets], dtype=float
    )
    expected, is_inlier = fit_total_demand(daily_totals)

    # Scale high outliers (campaigns) down to the fitted demand, and treat low outliers (outages) as partial days.
    fitted = expected[: len(day_offsets)]
    recency_weights = _recency_weights(len(day_offsets))
    scale_factors = np.where(
        is_inlier, 1, np.minimum(fitted / np.maximum(daily_totals, 1), 1)
    )
    weights = (
        recency_weights
        * scale_factors
        / (
            recency_weights * np.where(is_inlier, fitted, daily_totals * scale_factors)
        ).sum()
    )
    day_weights = pa.table(
        {"day": day_offsets[daily_totals > 0], "weight": weights[daily_totals > 0]}
    )
    return (
        demand.join(orders.sparkSession.createDataFrame(day_weights), "day")
        .groupBy("category")
        .agg(
            expr("sum(weight * orders) AS level"),
            expr(
                f"sum(if(day >= {-BASELINE_DAYS}, orders, 0)) / {BASELINE_DAYS} AS baseline"
            ),
        )
        .select(
            "*",
            posexplode(lit(expected[len(day_offsets) :].tolist())).alias(
                "day", "expected"
            ),
        )
        .join(demand, ["category", "day"], "left")
        .selectExpr(
            "category",
            f"date_from_unix_date({holdout_start // DAY} + day) AS order_date",
            "coalesce(orders, 0) AS actual",
            "baseline",
            "level * expected AS forecast",
        )
    )


def query_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week forecast of paid orders per category, with actual demand."""
    return forecast_demand(read_table(spark, data_dir, ORDER_EVENTS))
