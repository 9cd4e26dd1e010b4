"""End-to-end tests that run twenty messages through every layer and check hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import assert_same_rows, to_tuples
from tests.shop import make_table_df, make_message
from tillflow.layers import marts, silver
from tillflow.layers.bronze import bronze_rows
from tillflow.layers.staging import build_staging_views
from tillflow.quality.checks import run_checks, unique_violations
from tillflow.reports import dashboard
from tillflow.schemas import TOPIC_MESSAGES
from tillflow.sources.tables import SilverTables

LAMP = {"product_id": "P1", "product_name": "Lamp", "category": "Home"}
MAT = {"product_id": "P2", "product_name": "Mat", "category": "Sports"}
PAN = {"product_id": "P3", "product_name": "Pan", "category": "Kitchen"}


def sent(
    event_type: str, event_id: str, user_id: str | None, time: str, **fields: object
) -> dict:
    return {
        "event_type": event_type,
        "event_id": event_id,
        "user_id": user_id,
        "timestamp": f"2024-03-{time}",
    } | fields


def make_order_message(
    event_id: str,
    user_id: str,
    time: str,
    order_id: str | None,
    total: float | None,
    **fields: object,
) -> dict:
    return sent(
        "order_placed",
        event_id,
        user_id,
        time,
        order_id=order_id,
        total_amount=total,
        **fields,
    )


# Synthetic test data, including the malformed last message.
MESSAGES = [
    sent("page_view", "v1", "u1", "01T09:00:00.000001", **LAMP),
    sent("page_view", "v1", "u1", "01T09:00:00.000001", **LAMP),
    sent("page_view", "v2", "u2", "01T10:00:00", **LAMP, extra=1),
    sent("page_view", "v3", "u1", "01T23:30:00-02:00", **MAT),
    sent("page_view", "v4", "u1", "02T08:00:00", **LAMP | {"product_name": "Lamp XL"}),
    sent("page_view", "v5", "u3", "01T11:00:00"),
    sent("add_to_cart", "c1", "u1", "01T09:01:00", **LAMP, quantity=3, price=19.99),
    sent("add_to_cart", "c2", "u2", "02T09:00:00", **MAT, quantity=1, price=10.0),
    sent("add_to_cart", "c3", "u3", "02T09:05:00", **MAT, quantity=2, price=10.0),
    sent("add_to_cart", "c4", "u2", "01T10:01:00", **LAMP, quantity="two", price=19.99),
    make_order_message(
        "e1", "u1", "01T09:02:00", "o1", 39.98, **LAMP, quantity=2, status="success"
    ),
    make_order_message(
        "e2", "u2", "01T10:02:00", "o2", 19.99, **LAMP, quantity=1, status="failed"
    ),
    make_order_message("e3", "u3", "02T09:06:00", "o3", 10.0, **MAT, quantity=1),
    make_order_message(
        "e4", "u3", "03T00:00:00", "o3", 5.0, **PAN, quantity=1, status="FAILED"
    ),
    make_order_message("e5", "u1", "01T12:00:00", None, 7.0),
    make_order_message("e6", "u1", "01T12:01:00", "o6", None),
    sent("refund", "x1", "u1", "01T13:00:00"),
    sent("page_view", "x2", None, "01T13:01:00"),
    sent("page_view", "x3", "u4", "not-a-time"),
    "{broken",
]


@pytest.fixture(scope="module")
def bronze(spark):
    messages_df = make_table_df(
        spark,
        TOPIC_MESSAGES,
        [make_message(offset, payload) for offset, payload in enumerate(MESSAGES, 1)],
    )
    return spark.createDataFrame(bronze_rows(messages_df).toArrow())


@pytest.fixture(scope="module")
def tables(bronze):
    return SilverTables(*silver.split_events(silver.clean_events(bronze)).values())


def test_every_message_is_either_in_silver_or_rejected(bronze, tables):
    assert to_tuples(silver.summarize_cleaning(bronze)) == [(20, 16, 4)]
    assert_same_rows(
        silver.count_table_rows(tables._asdict()),
        [("views", 5), ("carts", 3), ("orders", 4)],
    )
    assert dict(
        to_tuples(silver.get_rejected_rows(bronze).select("offset", "reason"))
    ) == {
        2: "duplicate",
        10: "incomplete_cart",
        15: "incomplete_order",
        16: "incomplete_order",
        17: "unknown_type",
        18: "null_user_id",
        19: "null_event_timestamp",
        20: "null_event_id",
    }


def test_revenue_excludes_only_exact_failed_status(tables):
    assert_same_rows(tables.carts.select("line_total"), [(59.97,), (10.0,), (20.0,)])
    assert to_tuples(silver.count_order_outcomes(tables.orders)) == [(3, 1)]
    assert to_tuples(silver.compute_revenue_snapshot(tables.orders)) == [(54.98,)]


def test_only_order_id_uniqueness_check_fails(tables):
    results_df = run_checks(build_staging_views(tables))
    assert results_df.count() == 8
    assert to_tuples(results_df.filter("should_warn OR should_error")) == [
        ("unique_stg_orders_order_id", 1, True, True)
    ]
    assert to_tuples(unique_violations(tables.orders, "order_id")) == [("o3", 2)]


def test_funnel_sorts_newest_first_with_uncapped_rates_and_omits_days_without_views(
    tables,
):
    funnel_df = marts.conversion_funnel(*marts.build_mart_inputs(tables))
    assert to_tuples(funnel_df) == [
        (date(2024, 3, 2), 1, 2, 1, 1, 10.0, 200.0, 100.0),
        (date(2024, 3, 1), 3, 1, 2, 2, 39.98, 33.33, 66.67),
    ]
    assert to_tuples(dashboard.funnel_stages(funnel_df)) == [
        ("viewed", 1, 4, None, None),
        ("carted", 2, 3, 1, 25.0),
        ("ordered", 3, 3, 0, 0.0),
    ]


def test_product_mart_repeats_renamed_products_and_omits_unviewed_products(tables):
    products_df = marts.product_performance(*marts.build_mart_inputs(tables))
    assert to_tuples(products_df) == [
        ("P1", "Lamp", "Home", 2, 2, 1, 2, 3, 39.98, 29.985, 100.0),
        ("P1", "Lamp XL", "Home", 1, 1, 1, 2, 3, 39.98, 29.985, 200.0),
        ("P2", "Mat", "Sports", 1, 1, 2, 1, 1, 10.0, 10.0, 100.0),
        (None, None, None, 1, 1, 0, 0, 0, 0.0, 0.0, 0.0),
    ]
    ranked = [
        (row.product_name, row.revenue_rank)
        for row in dashboard.product_ranking(products_df).collect()
    ]
    assert ranked == [("Lamp", 1), ("Lamp XL", 1), ("Mat", 3), (None, 4)]


def test_revenue_charts_count_each_order_once(tables):
    *_, fct_orders_df = marts.build_mart_inputs(tables)
    assert to_tuples(dashboard.total_revenue(fct_orders_df)) == [(54.98, 3, 1)]
    assert to_tuples(dashboard.revenue_by_category(fct_orders_df)) == [
        ("Home", 39.98),
        ("Sports", 10.0),
        ("Kitchen", 5.0),
    ]
    assert [
        row.revenue for row in dashboard.revenue_trend(fct_orders_df).collect()
    ] == [39.98, 10.0, 5.0]
    assert to_tuples(dashboard.revenue_trend(fct_orders_df, "month")) == [
        (date(2024, 3, 1), 54.98, 4, 3, 3)
    ]
