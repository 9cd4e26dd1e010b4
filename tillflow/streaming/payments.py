"""Streaming alerts for users with several consecutive failed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.measures import sum_money
from tillflow.functions.utc import to_epoch_micros
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.schemas import ORDER_EVENTS, Table
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.streaming.backfill import run_backfill
from tillflow.streaming.live import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    affected_by,
    start_update_stream,
)

MIN_FAILURES = 3

# ``closed_at`` is the time of the user's next successful payment, or null if there is none yet.
PAYMENT_ALERTS = Table(
    "payment_alerts",
    "user_id string, first_event_id string, started_at timestamp, ended_at timestamp, failures bigint, "
    "failed_amount double, resolved boolean, closed_at timestamp",
    dated_by="closed_at",
)
PAYMENTS = Table(
    "payments",
    "user_id string, event_id string, event_timestamp timestamp, is_failed boolean, total_amount double, "
    "closed_at timestamp",
    dated_by="closed_at",
)

_INPUT_COLUMNS = ("user_id", "event_id", "event_timestamp", "is_failed", "total_amount")


def with_next_successful_payment(orders: DataFrame) -> DataFrame:
    """Add the timestamp and event ID of the user's first successful payment at or after each order."""
    next_success = RunningAggregate(
        "last",
        "if(is_failed, NULL, struct(event_timestamp AS closed_at, event_id AS closed_by))",
    )
    newest_first = ordered_by(
        orders.withColumn("at", to_epoch_micros()),
        ["user_id"],
        ["at", "event_id"],
        descending=True,
    )
    return (
        newest_first.scan(closing=next_success)
        .result()
        .select(*orders.columns, "closing.*")
    )


def find_failure_streaks(payments: DataFrame) -> DataFrame:
    """Return streaks of at least ``MIN_FAILURES`` failures, grouped by user and next successful payment, if any."""
    return (
        payments.filter("is_failed")
        .groupBy("user_id", "closed_at", "closed_by")
        .agg(
            expr("min(struct(event_timestamp, event_id)).event_id AS first_event_id"),
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("failures"),
            sum_money("total_amount").alias("failed_amount"),
            expr("closed_at IS NOT NULL AS resolved"),
        )
        .filter(f"failures >= {MIN_FAILURES}")
    )


def merge_payments(store: TableStore, batch: DataFrame) -> list[StagedWrite]:
    """Merge new orders into the stored payments. A late success splits a streak, and a late failure extends one."""
    with (
        cached(batch) as orders,
        affected_by(orders, store, PAYMENTS, ["user_id"]) as affected_state,
        cached(
            with_next_successful_payment(
                affected_state.read(PAYMENTS).drop("closed_at").unionByName(orders)
            )
        ) as payments,
    ):
        return affected_state.stage_all(
            {PAYMENTS: payments, PAYMENT_ALERTS: find_failure_streaks(payments)}
        )


def start_payment_alerts(
    orders: DataFrame, location: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains ``payment_alerts``: one row per user's streak of three or more failed payments."""
    return start_update_stream(
        orders.select(*_INPUT_COLUMNS), location, merge_payments, trigger
    )


def query_stream_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders and return the resulting ``payment_alerts`` table."""
    return run_backfill(
        spark,
        data_dir,
        [ORDER_EVENTS],
        _INPUT_COLUMNS,
        start_payment_alerts,
        PAYMENT_ALERTS,
    ).drop("closed_at")
