"""Generate a small random e-commerce dataset full of edge cases. All data, including corrupt payloads, is synthetic.

Timestamps fall on or just off half-hour boundaries, so ties and exact boundary values are common. The data
is skewed toward one user, one product and one event id. Arrival order is independent of event time, and
event ids are reused across layers and event types.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from tests.shop import Record, at, make_bronze_row, make_message, order, make_payload
from tillflow.schemas import (
    BRONZE_EVENTS,
    CART_EVENTS,
    ORDER_EVENTS,
    PAGE_VIEWS,
    TOPIC_MESSAGES,
    Table,
)

USER_IDS = ["hot"] * 12 + ["", "HOT", "hot "] + [f"u{i}" for i in range(20)]
# The last two sort differently by code point than by UTF-16 code unit.
PRODUCT_IDS = ["P1"] * 6 + [
    None,
    "",
    "p1",
    *(f"P{i}" for i in range(2, 9)),
    "Ａ",
    "\U0001f6d2",
]
CATEGORIES = ["Home"] * 4 + [None, "", "home", "Décor", "Décor"]
PRICES = [10.0] * 8 + [0.0, 0.1, 0.2, 19.99, 3.35, 1234.56]
STATUSES = ["success"] * 3 + ["failed"] * 5 + [None, "FAILED", "failed ", "pending"]
EVENT_TYPES = ["page_view", "add_to_cart", "order_placed"] * 4 + [
    "PAGE_VIEW",
    "refund",
    "",
]
DAYS = [-9, -3, -2, -1, 0, 0, 0, 1, 1, 6, 7, 7, 8, 20, 28, 29, 37, 38]
NULLABLE_FIELDS = (
    "event_id",
    "user_id",
    "event_type",
    "event_timestamp",
    "quantity",
    "price",
    "order_id",
    "total_amount",
)
MISTYPED_VALUES = ["2", 2.5, 2.0, 2**31, True, [1], {"amount": 1}, None, ""]


def generate_edge_case_tables(seed: int) -> dict[Table, list[Record]]:
    rng = random.Random(seed)

    def generate_timestamp() -> datetime:
        half_hour = rng.choice([0, 1, 2, 3, 5, 46, 47])
        jitter_micros = rng.choice([0, 0, 0, 0, 1, -1, 59_999_999, 60_000_000])
        return at(
            days=rng.choice(DAYS), minutes=30 * half_hour, microseconds=jitter_micros
        )

    def generate_event(event_id: str) -> Record:
        quantity = rng.choice([1, 1, 1, 2, 3, 0, -1])
        price = rng.choice(PRICES)
        total = round(quantity * price, 2)
        arrival_time = generate_timestamp()
        return order(
            event_id,
            generate_timestamp(),
            rng.choice(STATUSES),
            user_id=rng.choice(USER_IDS),
            product_id=rng.choice(PRODUCT_IDS),
            product_name=rng.choice(["Lamp"] * 6 + ["Lamp XL", None]),
            category=rng.choice(CATEGORIES),
            quantity=quantity,
            price=price,
            line_total=total,
            order_id=f"o{rng.randrange(3000)}",
            total_amount=round(total + rng.choice([0, 0, 0, 0.01, -0.01]), 2),
            payment_method=rng.choice(["credit_card", "credit_card", "e_wallet", None]),
            kafka_timestamp=arrival_time,
            ingested_at=arrival_time + timedelta(days=rng.choice([0, 0, 10, 45])),
        )

    def generate_silver_rows(num_rows: int, missing_day: int) -> list[Record]:
        rows = [generate_event(f"e{i}") for i in rng.sample(range(900), num_rows)]
        for row, amount in zip(rows, (math.nan, math.nan, math.inf, -math.inf)):
            row.update(
                price=amount, line_total=amount, total_amount=amount, product_id="P8"
            )
        rows[4].update(
            quantity=2**31 - 1, product_id=f"only in the table of {num_rows}"
        )
        return [
            row
            for row in rows
            if row["event_timestamp"].date() != at(days=missing_day).date()
        ]

    def generate_bronze_rows(num_rows: int) -> list[Record]:
        rows = []
        for offset in rng.sample(range(num_rows * 5 // 4), num_rows):
            event_id = "storm" if rng.random() < 0.2 else f"e{rng.randrange(700, 1100)}"
            row = make_bronze_row(
                2**32 + offset // 3,
                rng.choice(EVENT_TYPES),
                generate_event(event_id),
                partition=offset % 3,
            )
            if rng.random() < 0.3:
                row[rng.choice(NULLABLE_FIELDS)] = None
            rows.append(row)
        return rows

    def to_kafka_message(row: Record) -> Record:
        payload = make_payload(row["event_type"], row)
        if rng.random() < 0.2:
            payload[
                rng.choice(["quantity", "price", "total_amount", "user_id", "device"])
            ] = rng.choice(MISTYPED_VALUES)
        payload["timestamp"] += rng.choice(["", "", "Z", "+05:30", "-08:00", "?"])
        text = json.dumps(
            payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        if rng.random() < 0.1:
            text = rng.choice(
                [
                    None,
                    "",
                    " ",
                    "null",
                    "7",
                    "{}",
                    f"[{text}]",
                    text[:-1],
                    text + text,
                    text + "]",
                ]
            )
        return make_message(
            row["offset"], text, row["kafka_timestamp"], row["partition"]
        )

    bronze_rows = generate_bronze_rows(600)
    resent_rows = [
        {**row, "partition": 3, "offset": offset}
        for offset, row in enumerate(bronze_rows[:40])
    ]
    return {
        PAGE_VIEWS: generate_silver_rows(600, missing_day=20),
        CART_EVENTS: generate_silver_rows(400, missing_day=6),
        ORDER_EVENTS: generate_silver_rows(500, missing_day=6),
        BRONZE_EVENTS: bronze_rows + resent_rows + rng.choices(bronze_rows[:50], k=60),
        TOPIC_MESSAGES: [to_kafka_message(row) for row in generate_bronze_rows(600)],
    }
