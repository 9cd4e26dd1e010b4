"""Tests that models match or beat simple baselines on holdout data and do not leak future information."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, run_duckdb_query, to_tuples
from tests.shop import at, make_table_df, order, make_silver, view
from tillflow.catalog import load_sql_definition
from tillflow.learning import (
    churn,
    conversion,
    demand,
    outliers,
    payments,
    recommendations,
    segments,
)
from tillflow.learning.training import with_score
from tillflow.schemas import ORDER_EVENTS
from tillflow.sources.tables import SilverTables, read_silver, read_table


def holdout_cutoff_sql(table: str, days: int) -> str:
    return f"(SELECT date_trunc('day', max(event_timestamp)) - INTERVAL {days - 1} DAY FROM {table})"


# For each holdout row, these queries return the expected model output (excluding the score), then a baseline.
CONVERSION_SQL = f"""
    WITH labelled AS (
        SELECT *, EXISTS (
            FROM order_events o WHERE o.user_id = c.user_id AND o.product_id = c.product_id
                AND o.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + INTERVAL 24 HOUR
        ) AS converted
        FROM cart_events c WHERE product_id IS NOT NULL
    ), training AS (FROM labelled WHERE event_timestamp < {holdout_cutoff_sql("cart_events", 14)} - INTERVAL 24 HOUR)
    SELECT event_id, converted, coalesce(share, (SELECT avg(converted::INT) FROM training))
    FROM labelled LEFT JOIN (SELECT user_id, avg(converted::INT) AS share FROM training GROUP BY ALL) USING (user_id)
    WHERE event_timestamp >= {holdout_cutoff_sql("cart_events", 14)}
"""
PAYMENTS_SQL = f"""
    WITH training AS (FROM order_events WHERE event_timestamp < {holdout_cutoff_sql("order_events", 14)}),
    methods AS (SELECT payment_method, avg(is_failed::INT) AS share FROM training GROUP BY ALL)
    SELECT event_id, is_failed, coalesce(share, (SELECT avg(is_failed::INT) FROM training))
    FROM order_events LEFT JOIN methods USING (payment_method)
    WHERE event_timestamp >= {holdout_cutoff_sql("order_events", 14)}
"""
CHURN_SQL = f"""
    SELECT user_id, max(event_timestamp) FILTER (is_past) AS last_view, bool_and(is_past), -epoch(last_view)
    FROM (SELECT *, event_timestamp < {holdout_cutoff_sql("page_views", 21)} AS is_past FROM page_views)
    GROUP BY user_id
    HAVING bool_or(is_past)
"""
DEMAND_SQL = f"""
    WITH paid AS (
        SELECT category, event_timestamp::DATE - {holdout_cutoff_sql("order_events", 14)}::DATE AS day
        FROM order_events WHERE NOT is_failed AND category IS NOT NULL
    )
    SELECT category, {holdout_cutoff_sql("order_events", 14)}::DATE + ahead::INT, count(*) FILTER (day = ahead),
        count(*) FILTER (day BETWEEN -28 AND -1) / 28
    FROM (SELECT *, unnest(range(14)) AS ahead FROM paid)
    GROUP BY category, ahead
    HAVING min(day) < 0
"""
VIEWED_SQL = f"""
    WITH views AS (FROM page_views WHERE product_id IS NOT NULL)
    SELECT DISTINCT user_id, product_id, event_timestamp < {holdout_cutoff_sql("views", 14)} FROM views
"""


def compute_roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = labels.sum()
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def held_out(
    scored_df, data_dir: str, sql: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assert that non-score columns match the reference SQL, then return labels, scores and baseline scores."""
    actual = sorted(to_tuples(scored_df))
    expected = sorted(run_duckdb_query(data_dir, sql))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(0 <= row[-1] <= 1 for row in actual)
    return tuple(
        np.array([row[column] for row in rows])
        for rows, column in ((actual, -2), (actual, -1), (expected, -1))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (conversion.query_cart_conversion_model, CONVERSION_SQL),
        (payments.query_payment_failure_model, PAYMENTS_SQL),
    ],
    ids=["cart conversion", "payment failure"],
)
def test_event_scores_match_historical_baseline_auc_and_are_calibrated(
    spark, data_dir, query, sql
):
    labels, scores, baseline = held_out(query(spark, data_dir), data_dir, sql)
    if len(labels) >= 100:
        assert (
            compute_roc_auc(labels, scores)
            >= compute_roc_auc(labels, baseline) - len(labels) ** -0.5
        )
        assert scores.mean() == pytest.approx(baseline.mean(), abs=0.1)


def test_churn_scores_match_recency_baseline_auc(spark, data_dir):
    labels, scores, baseline = held_out(
        churn.query_churn_model(spark, data_dir), data_dir, CHURN_SQL
    )
    if len(labels) >= 100:
        assert (
            compute_roc_auc(labels, scores)
            >= compute_roc_auc(labels, baseline) - len(labels) ** -0.5
        )


def test_cart_features_do_not_leak_future_events(spark, awkward_dir):
    silver = read_silver(spark, awkward_dir)
    is_past = col("event_timestamp") <= at(days=1, minutes=30)
    full_history_df = conversion.cart_examples(silver).where(is_past)
    point_in_time_df = conversion.cart_examples(
        SilverTables(*(table.where(is_past) for table in silver))
    )
    assert_same_rows(
        full_history_df.drop("converted"), point_in_time_df.drop("converted")
    )


def test_saved_payment_model_scores_do_not_depend_on_label_or_future_events(
    spark, awkward_dir, places
):
    orders = read_table(spark, awkward_dir, ORDER_EVENTS)
    cutoff = at(days=37, minutes=30)
    scores = dict(
        to_tuples(
            payments.train_payment_failure_model(orders, places.output).select(
                "event_id", "score"
            )
        )
    )

    at_cutoff = col("event_timestamp") == cutoff
    flipped_df = orders.where(col("event_timestamp") <= cutoff).withColumn(
        "is_failed", col("is_failed") != at_cutoff
    )
    rescored = with_score(
        PipelineModel.load(places.output),
        payments.payment_examples(flipped_df).where(at_cutoff),
    ).collect()
    assert rescored and all(
        row.score == pytest.approx(scores[row.event_id]) for row in rescored
    )


def test_forecast_beats_four_week_average(spark, data_dir):
    forecast = demand.query_demand_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in forecast], run_duckdb_query(data_dir, DEMAND_SQL)
    )
    actual, baseline, predicted = np.array([row[-3:] for row in forecast]).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    if actual.sum() >= 100:
        max_error_ratio = 1 if actual.sum() >= 1000 else 1.15
        assert math.dist(predicted, actual) <= max_error_ratio * math.dist(
            baseline, actual
        )


def test_forecast_captures_weekly_seasonality_and_ignores_spike_and_holdout(spark):
    def get_order_count(day: int) -> int:
        return 1 if day >= 56 else 400 if day == 45 else 80 if day % 7 == 5 else 40

    orders = [
        order(f"{day} {i}", at(days=day))
        for day in range(70)
        for i in range(get_order_count(day))
    ]
    for row in demand.forecast_demand(
        make_table_df(spark, ORDER_EVENTS, orders)
    ).collect():
        assert row.forecast == pytest.approx(
            80 if row.order_date.weekday() == 5 else 40, rel=0.1
        )


def test_segments_beat_spend_quintile_inertia_and_match_saved_model(
    spark, data_dir, places
):
    result = segments.customer_segments(
        read_table(spark, data_dir, ORDER_EVENTS), places.output
    )
    rfm_sql = f"SELECT user_id, recency_days, orders, revenue FROM ({load_sql_definition('paying_customers')})"
    assert_same_rows(result.drop("segment"), run_duckdb_query(data_dir, rfm_sql))
    assert_same_rows(
        segments.assign_segments(
            PipelineModel.load(places.output), result.drop("segment")
        ),
        result,
    )

    customers = result.orderBy("revenue", "user_id").collect()
    features = np.log1p(np.maximum([row[1:4] for row in customers], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in customers])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_centroid == labels).mean() >= 0.95
    quintile_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(features, 5)
    )
    assert ((features - centroids[labels]) ** 2).sum() <= quintile_inertia


@pytest.mark.parametrize("amounts", [[10.0], [10.0, 10.0], [-5.0, 0.0, 10.0, 99.0]])
def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(
    spark, places, amounts
):
    orders = [
        order(f"o{i}", user_id=f"u{i}", total_amount=amount)
        for i, amount in enumerate(amounts)
    ]
    assignments = segments.customer_segments(
        make_table_df(spark, ORDER_EVENTS, orders), places.output
    ).collect()
    assert len(assignments) == len(amounts)
    assert len({row.segment for row in assignments}) == len(
        {max(amount, 0) for amount in amounts}
    )


def test_recommendations_fill_top_k_with_unseen_products_and_beat_popularity_baseline(
    spark, data_dir
):
    viewed = pd.DataFrame(
        run_duckdb_query(data_dir, VIEWED_SQL), columns=["user", "item", "is_past"]
    )
    train = viewed[viewed.is_past]
    holdout = set(viewed[~viewed.is_past][["user", "item"]].itertuples(index=False))
    viewer_counts = train.item.value_counts().to_dict()
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recs_by_user = {}
    for row in sorted(
        recommendations.query_product_recommendations(spark, data_dir).collect()
    ):
        recs_by_user.setdefault(row.user_id, []).append(row)

    hits = baseline_hits = 0
    for user, seen in train.groupby("user").item.agg(set).items():
        eligible, rows = [
            item for item in popular_items if item not in seen
        ], recs_by_user.pop(user, [])
        assert [row.position for row in rows] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len({row.product_id for row in rows} & set(eligible)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(row.hit == ((user, row.product_id) in holdout) for row in rows)
        hits += sum(row.hit for row in rows)
        baseline_hits += sum((user, item) in holdout for item in eligible[:10])
    assert not recs_by_user
    assert hits >= baseline_hits or baseline_hits < 20


def test_forecast_includes_category_without_recent_demand(spark):
    orders = [order(f"o{day}", at(days=day)) for day in range(120)] + [
        order("old", category="Old")
    ]
    forecast = demand.forecast_demand(make_silver(spark, orders=orders).orders)
    min_forecast = dict(forecast.groupBy("category").min("forecast").collect())
    assert 0 < min_forecast["Old"] < 0.01 and min_forecast["Home"] == pytest.approx(
        1, abs=0.05
    )


def test_all_neighbours_of_high_fan_out_product_can_be_recommended(spark, places):
    views = [
        view("v", user_id=user, product_id=f"hit {i}", category="Hits")
        for user in "ab"
        for i in range(200)
    ]
    for i in range(30):
        views.append(view("v", user_id=f"mover {i}", product_id="hub", category="Hubs"))
        views.append(
            view("w", at(minutes=1), user_id=f"mover {i}", product_id=f"next {i}")
        )
    views += [
        view(f"v{i}", user_id="shopper", product_id="hub", category="Hubs")
        for i in range(9)
    ]
    recommendations.write_recommendations(
        make_silver(spark, views), places.output, places=30
    )
    recs_df = read_table(spark, places.output, recommendations.RECOMMENDATIONS).where(
        "user_id = 'shopper'"
    )
    assert_same_rows(recs_df.select("product_id"), [(f"next {i}",) for i in range(30)])


def test_injected_scraper_and_card_tester_rank_among_top_anomalies(spark, sample_dir):
    # Both shoppers are synthetic.
    scraper_views = [
        view(f"s{i}", at(seconds=i), user_id="scraper") for i in range(400)
    ]
    card_tester_orders = [
        order(f"t{i}", at(minutes=i), "failed", user_id="tester") for i in range(25)
    ]
    injected = make_silver(spark, scraper_views, [], card_tester_orders)
    silver = SilverTables(
        *(
            df.unionByName(extra_df)
            for df, extra_df in zip(read_silver(spark, sample_dir), injected)
        )
    )

    ranked = outliers.rank_anomalous_shoppers(silver).collect()
    assert len(ranked) == silver.pooled().select("user_id").distinct().count()
    reasons = {row.user_id: row.main_reason for row in ranked[:4]}
    assert reasons["scraper"].startswith("high_view") and reasons["tester"].startswith(
        ("high_fail", "high_orders")
    )


def test_identical_shoppers_have_zero_anomaly_score(spark):
    silver = make_silver(spark, [view(user, user_id=user) for user in ("", "a", "A")])
    assert_same_rows(
        outliers.rank_anomalous_shoppers(silver).select("rank", "score"), 3 * [(1, 0.0)]
    )
