"""Tests that bronze storage formats preserve every message for silver. The malformed payloads are synthetic."""

from __future__ import annotations

import pytest

from tests.comparing import assert_same_rows
from tests.shop import (
    append_parquet_file,
    cart,
    make_message,
    order,
    make_payload,
    view,
)
from tillflow.plans.formats import run_format_trial
from tillflow.schemas import TOPIC_MESSAGES
from tillflow.sources.topic import FileTopic

# (offset, payload, expected silver table). All messages have the same Kafka timestamp.
INPUT_MESSAGES = [
    (0, make_payload("page_view", view("resent", user_id=None)), None),
    (1, make_payload("page_view", view("resent")), "page_views"),
    (2, make_payload("page_view", view("resent")), None),
    (3, make_payload("add_to_cart", cart("incomplete at first", price=None)), None),
    (4, make_payload("add_to_cart", cart("incomplete at first")), None),
    (5, make_payload("add_to_cart", cart("")), "cart_events"),
    (6, make_payload("order_placed", order("stored twice")), "order_events"),
    (6, make_payload("order_placed", order("stored twice")), "order_events"),
    (7, make_payload("page_view", view(None)), None),
    (8, '{"event_id": "cut', None),
    (9, "", None),
    (10, None, None),
    (None, make_payload("page_view", view("nowhere")), None),
]


@pytest.mark.parametrize("sink_format", ["orc", "json"])
def test_format_trial_flags_retained_rows_without_repeating_deduplication(
    spark, places, sink_format
):
    append_parquet_file(
        places.topic,
        TOPIC_MESSAGES,
        [make_message(offset, payload) for offset, payload, _ in INPUT_MESSAGES],
    )
    trial_df = run_format_trial(spark, FileTopic(places.topic), sink_format)
    plan = trial_df._jdf.queryExecution().executedPlan().toString()

    assert_same_rows(
        trial_df.select("offset", "silver_table"),
        [(offset, table) for offset, _, table in INPUT_MESSAGES],
    )
    assert plan.count(f"FileScan {sink_format}") == 1
    assert (
        "Window" not in plan
        and "Broadcast" not in plan
        and "InMemoryTableScan" not in plan
    )
