"""Tests that audits and reports detect known anomalies and patterns. All events are synthetic."""

from __future__ import annotations

import math

from tests.comparing import assert_same_rows, to_tuples
from tests.shop import (
    at,
    cart,
    make_bronze_row,
    make_table_df,
    make_message,
    order,
    make_silver,
    view,
)
from tillflow.layers.bronze import bronze_rows
from tillflow.layers.silver import CART_ROUTE, route_events
from tillflow.plans.quarantine import dead_letter_malformed
from tillflow.quality.amounts import double_charges, order_amount_audit
from tillflow.quality.deliveries import feed_outages, offset_gaps
from tillflow.quality.labels import category_spellings
from tillflow.reports.products import price_elasticity
from tillflow.reports.shoppers import first_purchase_curve, view_bursts
from tillflow.schemas import BRONZE_EVENTS, ORDER_EVENTS, PAGE_VIEWS, TOPIC_MESSAGES


def test_outages_flag_day_without_carts_but_not_day_after_traffic_spike(spark):
    daily_counts = {
        "page_view": [20, 20, 900, 20],
        "add_to_cart": [20, 20, 0, 20],
        "order_placed": [2, 0, 1, 0],
    }
    arrivals = [
        (event_type, day)
        for event_type, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    rows = [
        make_bronze_row(offset, event_type, view("e", at(days=day)))
        for offset, (event_type, day) in enumerate(arrivals)
    ]
    daily_status_df = feed_outages(make_table_df(spark, BRONZE_EVENTS, rows))
    assert daily_status_df.count() == 12
    assert to_tuples(daily_status_df.filter("outage")) == [
        ("add_to_cart", at(days=2).date(), 0, 20.0, True)
    ]


def test_outages_flag_every_day_of_long_gap_and_account_for_partial_day(spark):
    hours = range(14 * 24 + 2)
    rows = [
        make_bronze_row(hour, "page_view", view("e", at(hours=hour)))
        for hour in hours
        for _ in range(6)
    ]
    rows += [
        make_bronze_row(hour, "add_to_cart", view("e", at(hours=hour)))
        for hour in hours
        if not 3 <= hour // 24 < 13
    ]
    rows += [
        make_bronze_row(hour, "order_placed", view("e", at(hours=hour)))
        for hour in hours[:-2]
        for _ in range(6)
    ]
    outages_df = feed_outages(make_table_df(spark, BRONZE_EVENTS, rows)).filter(
        "outage"
    )
    expected = [("add_to_cart", at(days=day).date(), 24.0) for day in range(3, 13)]
    assert_same_rows(
        outages_df.select("event_type", "arrival_date", "usual"),
        [*expected, ("order_placed", at(days=14).date(), 12.0)],
    )


def test_stopped_feed_is_flagged_as_outage_up_to_given_time(spark):
    rows = [
        make_bronze_row(hour, "page_view", view("e", at(hours=hour)))
        for hour in range(48)
    ]
    outages_df = feed_outages(
        make_table_df(spark, BRONZE_EVENTS, rows), now=at(days=3, hours=20)
    ).filter("outage")
    assert_same_rows(
        outages_df.select("arrival_date"), [(at(days=2).date(),), (at(days=3).date(),)]
    )


def test_totals_round_half_away_from_zero_and_preserve_large_and_non_finite_values(
    spark,
):
    totals = {
        1.005: 3.02,
        -1.005: -3.02,
        1.00499: 3.01,
        1e15: 3e15,
        math.inf: math.inf,
        math.nan: math.nan,
    }
    carts = [
        make_bronze_row(0, "add_to_cart", cart("c", quantity=3, price=price))
        for price in totals
    ]
    cart_events_df = route_events(
        make_table_df(spark, BRONZE_EVENTS, carts), CART_ROUTE
    )
    assert_same_rows(cart_events_df.select("price", "line_total"), list(totals.items()))
    orders_df = make_table_df(
        spark, ORDER_EVENTS, [order("o", quantity=3, price=1.005, total_amount=3.02)]
    )
    assert order_amount_audit(orders_df).isEmpty()


def test_rejects_payload_with_injected_end_marker(spark, places):
    # The payload is crafted to look as if the parser's end marker followed its JSON object.
    forged_df = make_table_df(
        spark,
        TOPIC_MESSAGES,
        [make_message(0, '{"event_id":"x"},{"_end_of_payload":true}] junk')],
    )
    assert to_tuples(bronze_rows(forged_df).select("event_id")) == [(None,)]
    assert to_tuples(
        dead_letter_malformed(forged_df, places.output).select("reason")
    ) == [("not_an_object",)]


def test_offset_gap_of_any_length_is_reported_as_one_row(spark):
    rows = [
        make_bronze_row(offset, "page_view", view("e"))
        for offset in (5, 6, 6, 6, 2**40)
    ]
    findings_df = offset_gaps(make_table_df(spark, BRONZE_EVENTS, rows)).drop(
        "partition", "noticed_at"
    )
    assert_same_rows(
        findings_df, [(6, 6, "repeat", 2), (7, 2**40 - 1, "gap", 2**40 - 7)]
    )


def test_double_charge_requires_matching_payment_within_one_minute(spark):
    orders = [
        order("a first"),
        order("b reported twice", order_id="order-a first"),
        order("clicked again", at(seconds=60)),
        order("declined", at(seconds=61), "failed"),
        order("another total", at(seconds=62), total_amount=20.0),
        order("much later", at(seconds=121)),
    ]
    actual_df = double_charges(make_table_df(spark, ORDER_EVENTS, orders)).select(
        "event_id", "seconds_apart", "same_order_id"
    )
    assert_same_rows(
        actual_df, [("b reported twice", 0.0, True), ("clicked again", 60.0, False)]
    )


def test_category_spellings_normalize_case_whitespace_and_unicode_form_but_not_accents(
    spark,
):
    canonical = "Décor"
    variants = ["Décor", "DÉCOR", " Décor "]
    views = [
        view(f"v{i}", category=name)
        for i, name in enumerate([canonical, canonical, *variants, "Decor"])
    ]
    actual = dict(
        to_tuples(
            category_spellings(make_silver(spark, views)).select("category", "usual")
        )
    )
    assert actual == dict.fromkeys([canonical, *variants], canonical) | {
        "Decor": "Decor"
    }


def test_elasticity_is_minus_one_when_doubling_price_halves_cart_rate(spark):
    views = [
        view("v", at(weeks=week), product_id=product_id)
        for product_id in ("P1", "fixed")
        for week in 10 * [0, 1, 2]
    ]
    carts = [
        cart("c", at(weeks=week), price=10.0 * 2**week)
        for week in (0, 0, 0, 0, 1, 1, 2)
    ]
    carts += [cart("c", at(weeks=week), product_id="fixed") for week in (0, 1, 2)]
    silver = make_silver(spark, views, carts)
    assert to_tuples(price_elasticity(silver.views, silver.carts)) == [
        ("P1", 3, 7, 10.0, 40.0, -1.0)
    ]


def test_first_purchase_curve_counts_new_users_only_within_observation_window(spark):
    views = [view("v", user_id=user_id) for user_id in ("quick", "slow", "never")] + [
        view("v", at(days=5), user_id="new")
    ]
    orders = [order("o", user_id="quick"), order("o", at(days=3), user_id="slow")]
    orders.append(order("o", status="failed", user_id="never"))
    assert_same_rows(
        first_purchase_curve(make_silver(spark, views, [], orders)),
        [(0, 4, 1, 0.25), (3, 2, 1, 0.625)],
    )


def test_view_bursts_assign_same_rate_to_tied_timestamps_across_partitions(spark):
    views = [view(f"v{i}") for i in range(6000)] + [
        view("a minute on", at(minutes=1), product_id="P2")
    ]
    assert to_tuples(view_bursts(make_table_df(spark, PAGE_VIEWS, views))) == [
        ("u1", 6001, 2, 6000, at(), 6000, True)
    ]
