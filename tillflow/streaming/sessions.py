"""Streaming sessionization of page views. A late-arriving view may extend a stored session or merge two sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.utc import to_epoch_micros
from tillflow.operators.keyed import join_on, union_all
from tillflow.operators.sessions import SESSION_GAP, with_session_numbers
from tillflow.schemas import PAGE_VIEWS, Table
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.streaming.backfill import run_backfill
from tillflow.streaming.live import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    affected_by,
    start_update_stream,
)

SESSIONS = Table(
    "sessions",
    "user_id string, started_at timestamp, ended_at timestamp, views bigint, products bigint",
    dated_by="ended_at",
)
# One row per session and product, so that distinct product counts stay exact when sessions are merged.
SESSION_PRODUCTS = Table(
    "session_products",
    "user_id string, started_at timestamp, ended_at timestamp, product_id string, views bigint",
    dated_by="ended_at",
)

_INPUT_COLUMNS = ("event_id", "user_id", "event_timestamp", "product_id")
_SESSION_KEYS = ["user_id", "session_number"]


def merge_views(store: TableStore, batch: DataFrame) -> list[StagedWrite]:
    """Treat each new view as a zero-length session and merge it with stored sessions within the session gap."""
    with cached(batch) as views, affected_by(
        views, store, SESSION_PRODUCTS, ["user_id"], SESSION_GAP
    ) as affected_state:
        view_intervals = views.selectExpr(
            "*",
            "event_timestamp AS started_at",
            "event_timestamp AS ended_at",
            "1L AS views",
        )
        with cached(
            _aggregate_session_products(
                union_all([affected_state.read(SESSION_PRODUCTS), view_intervals])
            )
        ) as product_views:
            sessions = product_views.groupBy(*_SESSION_KEYS).agg(
                expr("timestamp_micros(min(first_at)) AS started_at"),
                expr("timestamp_micros(max(last_at)) AS ended_at"),
                F.sum("views").alias("views"),
                count("product_id").alias("products"),
            )
            session_products = join_on(
                product_views, sessions.drop("views"), _SESSION_KEYS
            )
            return affected_state.stage_all(
                {SESSIONS: sessions, SESSION_PRODUCTS: session_products}
            )


def _aggregate_session_products(intervals: DataFrame) -> DataFrame:
    epoch_intervals = intervals.withColumns(
        {
            "first_at": to_epoch_micros("started_at"),
            "last_at": to_epoch_micros("ended_at"),
        }
    )
    return (
        with_session_numbers(
            epoch_intervals, "user_id", "first_at", "last_at", spread="event_hash"
        )
        .groupBy(*_SESSION_KEYS, "product_id")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("views").alias("views"),
        )
    )


def start_sessions(
    views: DataFrame, location: str, trigger: Trigger = PROCESSING_TIME_TRIGGER
) -> StreamingQuery:
    """Start a query that maintains ``sessions``: one row per session, including open sessions."""
    projected_views = views.select(
        *_INPUT_COLUMNS, F.hash("event_id").alias("event_hash")
    ).drop("event_id")
    return start_update_stream(projected_views, location, merge_views, trigger)


def query_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the page views and return the resulting ``sessions`` table."""
    return run_backfill(
        spark, data_dir, [PAGE_VIEWS], _INPUT_COLUMNS, start_sessions, SESSIONS
    )
