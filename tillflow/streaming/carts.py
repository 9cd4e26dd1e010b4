"""Streaming detection of carts not paid within an hour, used to send reminders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.utc import HOUR, add_micros
from tillflow.operators.asof import asof_join
from tillflow.operators.keyed import union_all
from tillflow.schemas import CART_EVENTS, ORDER_EVENTS, Table
from tillflow.sources.merging import stage_append
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.streaming.backfill import run_backfill
from tillflow.streaming.live import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    affected_by,
    start_update_stream,
)

PAYMENT_TIMEOUT = HOUR

ABANDONED_CARTS = Table(
    "abandoned_carts",
    "event_id string, user_id string, product_id string, line_total double, due_at timestamp, "
    "failed_attempts bigint",
    dated_by="due_at",
)
# Orders are retained to match late-arriving carts. ``due_at`` is the deadline of the latest cart an order can match.
PAYMENT_ATTEMPTS = Table(
    "payment_attempts",
    "event_id string, user_id string, product_id string, is_failed boolean, due_at timestamp",
    dated_by="due_at",
)

_COMMON_COLUMNS = ("event_id", "user_id", "product_id", "event_timestamp")


def match_payments(store: TableStore, batch: DataFrame) -> list[StagedWrite]:
    """Match new and stored unpaid carts against new and stored orders. Paid carts are removed permanently."""
    join_keys = ["user_id", "product_id"]
    # Adding the payment timeout to both carts and orders preserves the intervals between them.
    batch = batch.withColumn("due_at", add_micros("event_timestamp", PAYMENT_TIMEOUT))
    with cached(batch) as events, affected_by(
        events, store, ABANDONED_CARTS, join_keys
    ) as affected_state:
        new_orders = events.filter("NOT is_cart").select(*PAYMENT_ATTEMPTS.schema.names)
        pending_carts = affected_state.read(ABANDONED_CARTS).drop("failed_attempts")
        carts = asof_join(
            pending_carts.unionByName(
                events.filter("is_cart").select(*pending_carts.columns)
            ),
            affected_state.read(PAYMENT_ATTEMPTS).unionByName(new_orders),
            join_keys,
            PAYMENT_TIMEOUT,
            "ahead",
            counts={"payments": "NOT is_failed", "failed_attempts": "is_failed"},
            time="due_at",
        )
        unpaid_carts_write = affected_state.stage(
            ABANDONED_CARTS, carts.filter("payments = 0")
        )
        return [unpaid_carts_write, stage_append(store, PAYMENT_ATTEMPTS, new_orders)]


def start_abandoned_carts(
    carts: DataFrame,
    orders: DataFrame,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Start a query that maintains ``abandoned_carts``: all carts with no matching successful order so far.

    A reminder can be sent once a row's ``due_at`` has passed. A late-arriving payment retracts the row,
    which a stream-stream join could not do.
    """
    events = union_all(
        [
            carts.selectExpr(*_COMMON_COLUMNS, "true AS is_cart", "line_total"),
            orders.selectExpr(*_COMMON_COLUMNS, "false AS is_cart", "is_failed"),
        ]
    )
    return start_update_stream(events, location, match_payments, trigger)


def query_stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the carts and orders and return the unpaid carts."""
    columns = (*_COMMON_COLUMNS, "line_total", "is_failed")
    return run_backfill(
        spark,
        data_dir,
        [CART_EVENTS, ORDER_EVENTS],
        columns,
        start_abandoned_carts,
        ABANDONED_CARTS,
    )
