"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows, run_duckdb_query, to_tuples
from tests.shop import at, make_table_df, view
from tillflow.catalog import load_sql_definition
from tillflow.reports import estimates
from tillflow.schemas import PAGE_VIEWS
from tillflow.sources.tables import read_table

REACH_SQL = """
    WITH visits AS (SELECT product_id, user_id, date_trunc('month', event_timestamp)::DATE AS month FROM page_views)
    SELECT product_id, months.month, count(*) FILTER (visits.month = months.month),
        count(DISTINCT user_id) FILTER (visits.month = months.month), count(DISTINCT user_id)
    FROM (SELECT DISTINCT product_id, month FROM visits) months JOIN visits USING (product_id)
    WHERE visits.month <= months.month
    GROUP BY ALL
"""
ORDER_VALUES_SQL = """
    SELECT category, date_trunc('month', event_timestamp)::DATE, list(total_amount ORDER BY total_amount)
    FROM order_events
    WHERE NOT is_failed AND isfinite(total_amount)
    GROUP BY ALL
"""
AUDIENCES_SQL = "SELECT category, list(DISTINCT user_id) FROM page_views WHERE category IS NOT NULL GROUP BY ALL"


def within_tolerance(exact, share: float = 0.05, slack: int = 2):
    return pytest.approx(exact, rel=share, abs=slack)


def test_approx_funnel_is_within_tolerance(spark, data_dir):
    exact = {
        day: user_counts
        for day, *user_counts in run_duckdb_query(
            data_dir, load_sql_definition("conversion_funnel")
        )
    }
    estimated = to_tuples(estimates.query_approx_daily_funnel(spark, data_dir))
    view_counts = run_duckdb_query(
        data_dir, "SELECT event_timestamp::DATE, count(*) FROM page_views GROUP BY ALL"
    )
    assert_same_rows([row[:2] for row in estimated], view_counts)
    for day, _views, *user_counts, _cart_rate, order_rate in estimated:
        assert user_counts == within_tolerance(exact[day][:3])
        assert [count == 0 for count in user_counts] == [
            count == 0 for count in exact[day][:3]
        ]
        assert order_rate == pytest.approx(
            100 * user_counts[2] / user_counts[0], abs=0.00501
        )


def test_reach_from_stored_sketches_is_within_tolerance(spark, data_dir):
    estimated = sorted(to_tuples(estimates.query_approx_product_reach(spark, data_dir)))
    exact = sorted(run_duckdb_query(data_dir, REACH_SQL))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        actual[3:] == within_tolerance(expected[3:], 0.15, 3)
        for actual, expected in zip(estimated, exact)
    )
    assert sum(
        actual[3:] == within_tolerance(expected[3:], 0.05, 1)
        for actual, expected in zip(estimated, exact)
    ) >= 0.99 * len(exact)


def test_reprocessing_a_day_overwrites_its_sketches(spark, places):
    for views in (
        [view("a"), view("b", at(days=1), product_id="P2")],
        [view("b", at(days=1), user_id="")],
    ):
        estimates.store_daily_reach(
            make_table_df(spark, PAGE_VIEWS, views), places.output
        )
    reach_df = estimates.approx_product_reach(
        read_table(spark, places.output, estimates.DAILY_REACH)
    )
    assert to_tuples(reach_df.drop("month_start")) == [("P1", 2, 2, 2)]


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = {
        (category, month): amounts
        for category, month, amounts in run_duckdb_query(data_dir, ORDER_VALUES_SQL)
    }
    for category, month, order_count, *quantiles in to_tuples(
        estimates.query_approx_order_value_quantiles(spark, data_dir)
    ):
        amounts = groups.pop((category, month))
        assert order_count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.25, 0.5, 0.9, 0.99), quantiles, strict=True):
            low_rank = bisect_left(amounts, amount)
            high_rank = bisect_right(amounts, amount)
            assert (
                low_rank < high_rank
                and low_rank <= (probability + 0.005) * order_count
                and high_rank >= (probability - 0.005) * order_count
            )
    assert not groups


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    reported = estimates.query_approx_heavy_hitters(spark, data_dir).collect()
    for column in ("product_id", "user_id", "event_id"):
        exact = dict(
            run_duckdb_query(
                data_dir,
                f"SELECT {column}, count({column}) FROM bronze_events GROUP BY ALL",
            )
        )
        total = sum(exact.values())
        heavy_hitters = {
            row.key_value: row for row in reported if row.column_name == column
        }
        assert {
            value for value, row_count in exact.items() if row_count >= total / 1000
        } <= heavy_hitters.keys()
        for value, row in heavy_hitters.items():
            assert row.total_rows == total
            assert (
                exact[value] >= total / 2000 >= abs(row.estimated_rows - exact[value])
            )


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 1000 = 1 THEN 'just enough' WHEN id % 2001 = 2 THEN 'too few' WHEN id % 3 = 0 THEN 'hot' END"
    df = spark.range(0, 2_000_000, numPartitions=16).selectExpr(
        f"coalesce({name_expr}, string(id)) AS name"
    )
    estimated = dict(
        to_tuples(
            estimates.approx_heavy_hitters(df, ["name"]).select(
                "key_value", "estimated_rows"
            )
        )
    )
    assert estimated == within_tolerance(
        {"hot": 666_001, "just enough": 2000}, share=0, slack=1000
    )


def test_approx_audience_overlap_is_within_tolerance(spark, data_dir):
    audiences = {
        category: set(users)
        for category, users in run_duckdb_query(data_dir, AUDIENCES_SQL)
    }
    estimated = sorted(
        to_tuples(estimates.query_approx_audience_overlap(spark, data_dir))
    )
    assert [row[:2] for row in estimated] == list(combinations(sorted(audiences), 2))
    for category_a, category_b, *sizes, overlap in estimated:
        a = audiences[category_a]
        b = audiences[category_b]
        assert sizes == within_tolerance([len(a), len(b), len(a | b)])
        assert 0 <= overlap <= min(sizes) and abs(overlap - len(a & b)) <= max(
            0.05 * len(a | b), 2
        )
