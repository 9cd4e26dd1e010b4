"""Tests for the product and category Markov chains, checked against dense linear algebra."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import run_duckdb_query, to_tuples
from tests.shop import make_silver, view
from tillflow.catalog import load_sql_definition
from tillflow.operators import markov
from tillflow.reports.browsing import (
    category_attribution,
    query_category_attribution,
    query_product_browse_rank,
)

JOURNEYS_SQL = """
    WITH won AS (
        SELECT DISTINCT user_id, event_timestamp::DATE AS day, true AS won FROM order_events WHERE NOT is_failed
    )
    SELECT list(category ORDER BY event_timestamp, event_id), won IS NOT NULL
    FROM (SELECT *, event_timestamp::DATE AS day FROM page_views) LEFT JOIN won USING (user_id, day)
    WHERE category IS NOT NULL
    GROUP BY user_id, day, won
"""


def test_browse_rank_is_the_stationary_distribution(spark, data_dir):
    ranked = query_product_browse_rank(spark, data_dir).collect()
    product_index = {row.product_id: i for i, row in enumerate(ranked)}
    viewed_products = run_duckdb_query(
        data_dir,
        "SELECT DISTINCT product_id FROM page_views WHERE product_id IS NOT NULL",
    )
    assert sorted((row.product_id,) for row in ranked) == sorted(viewed_products)

    num_products = len(ranked)
    transition_counts = np.zeros((num_products, num_products))
    for _user, source, target in run_duckdb_query(
        data_dir, load_sql_definition("product_moves")
    ):
        transition_counts[product_index[source], product_index[target]] += 1
    out_degree = transition_counts.sum(axis=1, keepdims=True)
    transition_probs = np.where(
        out_degree > 0, transition_counts / np.maximum(out_degree, 1), 1 / num_products
    )
    stationary = np.linalg.solve(
        np.eye(num_products) - 0.85 * transition_probs.T,
        np.full(num_products, 0.15 / num_products),
    )

    assert [(row.moves_in, row.moves_out) for row in ranked] == list(
        zip(transition_counts.sum(axis=0), transition_counts.sum(axis=1))
    )
    assert [row.score for row in ranked] == pytest.approx(stationary, rel=1e-3)
    assert sum(row.score for row in ranked) == pytest.approx(1)


def reference_removal_attribution(data_dir: str) -> dict[str, tuple]:
    journeys = run_duckdb_query(data_dir, JOURNEYS_SQL)
    categories = sorted(
        {category for path, _converted in journeys for category in path}
    )
    start_state, conversion_state, null_state = range(
        len(categories), len(categories) + 3
    )
    transition_counts = np.zeros((null_state + 1, null_state + 1))
    for path, converted in journeys:
        for source, target in pairwise(
            [
                start_state,
                *map(categories.index, path),
                conversion_state if converted else null_state,
            ]
        ):
            transition_counts[source, target] += 1

    def compute_conversion_probs(removed_state: int) -> np.ndarray:
        transition_probs = transition_counts / np.maximum(
            transition_counts.sum(axis=1, keepdims=True), 1
        )
        transition_probs[removed_state] = 0
        return np.linalg.inv(np.eye(len(transition_counts)) - transition_probs)[
            :, conversion_state
        ]

    baseline = compute_conversion_probs(removed_state=null_state)
    return {
        category: (
            transition_counts[i].sum(),
            baseline[i],
            1 - compute_conversion_probs(i)[start_state] / baseline[start_state],
        )
        for i, category in enumerate(categories)
    }


def assert_attribution(spark, data_dir: str) -> None:
    expected = reference_removal_attribution(data_dir)
    actual = {
        category: metrics
        for category, *metrics in to_tuples(query_category_attribution(spark, data_dir))
    }
    assert actual == {
        category: pytest.approx(metrics, abs=1e-9)
        for category, metrics in expected.items()
    }


def test_attribution_matches_reference_removal_effects(spark, data_dir):
    assert_attribution(spark, data_dir)


def test_attribution_matches_reference_with_small_block_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(markov, "BLOCK_STATES", 2)
    assert_attribution(spark, awkward_dir)


def test_removal_effects_match_fixed_point_iteration_for_1000_categories(spark):
    num_states, rng = 1000, np.random.default_rng(1)
    sources = np.repeat(np.arange(num_states), 8)
    targets = rng.integers(num_states, size=8 * num_states)
    transition_probs = rng.uniform(0, 0.11, 8 * num_states)
    direct_conversion_probs = rng.uniform(0, 0.1, num_states)
    start_counts = rng.integers(9, size=num_states)
    states_df = spark.createDataFrame(
        pa.table(
            {
                "state": np.arange(num_states).astype(str),
                "starts": start_counts,
                "wins": direct_conversion_probs,
            }
        )
    )
    transitions = pa.table(
        {
            "source": sources.astype(str),
            "target": targets.astype(str),
            "chance": transition_probs,
        }
    )
    actual = {
        int(state): metrics
        for state, *metrics in to_tuples(
            markov.removal_effects(states_df, spark.createDataFrame(transitions))
        )
    }

    def compute_conversion_probs(removed_state: int | None) -> np.ndarray:
        probs = np.zeros(num_states)
        for _ in range(200):
            probs = (
                direct_conversion_probs
                + np.bincount(sources, transition_probs * probs[targets])
            ) * (np.arange(num_states) != removed_state)
        return probs

    baseline = compute_conversion_probs(removed_state=None)
    assert [actual[state][0] for state in range(num_states)] == pytest.approx(
        baseline, abs=1e-12
    )
    for state in range(0, num_states, 20):
        assert actual[state][1] == pytest.approx(
            1
            - (start_counts * compute_conversion_probs(state)).sum()
            / (start_counts * baseline).sum()
        )


def test_removal_effect_is_null_without_purchases(spark):
    views, _carts, orders = make_silver(spark, [view("v")])
    assert to_tuples(category_attribution(views, orders)) == [("Home", 1, 0.0, None)]
