"""Streaming upserts from the topic directly into the silver tables, without waiting for the hourly merge."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from tillflow.layers.bronze import bronze_rows
from tillflow.layers.silver import ORDER_ROUTE, ROUTES, EventRoute
from tillflow.plans.incremental import stage_new_events
from tillflow.schemas import ORDER_EVENTS, TOPIC_MESSAGES
from tillflow.sources.tables import open_silver_store, read_table, create_scratch_store
from tillflow.streaming.backfill import backfill
from tillflow.streaming.live import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start_update_stream,
)


def start_silver_upsert(
    messages: DataFrame,
    silver: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    routes: Sequence[EventRoute] = ROUTES,
) -> StreamingQuery:
    """Parse, validate and merge each batch of messages into the target tables of ``routes``.

    The result is the same as processing the whole stream in a single batch, regardless of arrival order.
    """
    events = bronze_rows(messages).drop("raw_json", "timestamp")
    store = open_silver_store(messages.sparkSession, silver)
    return start_update_stream(
        events, store.location, partial(stage_new_events, routes=routes), trigger
    )


def query_stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a clone of the order table and flag the rows written by the stream."""
    silver_path = create_scratch_store(
        spark, data_dir, "silver", cloning=[ORDER_EVENTS]
    )
    backfill(
        spark,
        data_dir,
        [TOPIC_MESSAGES],
        partial(start_silver_upsert, routes=[ORDER_ROUTE]),
        silver_path,
    )
    original_orders = read_table(spark, data_dir, ORDER_EVENTS).selectExpr(
        "event_id", "processed_at", "true AS untouched"
    )
    return (
        read_table(spark, silver_path, ORDER_EVENTS)
        .join(original_orders, ["event_id", "processed_at"], "left")
        .withColumn("from_stream", isnull("untouched"))
        .drop(
            "product_name",
            "category",
            "price",
            "ingested_at",
            "processed_at",
            "untouched",
        )
    )
