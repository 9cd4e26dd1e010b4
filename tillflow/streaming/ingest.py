"""Streaming ingestion that writes each topic message as exactly one row of the append-only bronze table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.utc import utc_day
from tillflow.layers.bronze import bronze_rows
from tillflow.schemas import EVENT_FIELDS
from tillflow.sources.bronze import (
    INGEST_DATE,
    format_options,
    read_bronze_merged_schema,
)
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.topic import StartingOffsets, Topic, open_exported_topic
from tillflow.streaming.live import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
    start,
)


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    checkpoint_path: str,
    *,
    fields: Mapping[str, str] = EVENT_FIELDS,
    starting: StartingOffsets = "earliest",
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    sink_format: str = "parquet",
) -> StreamingQuery:
    """Parse the topic's messages and append them all to ``bronze``, including duplicate and malformed ones.

    A restart resumes from ``checkpoint_path``. Spark's file sink logs the files of each committed batch,
    so an interrupted batch is never visible to readers and is rewritten. To add columns, restart
    with more ``fields``; existing rows are unchanged. Readers must be configured with the
    same ``sink_format``.
    """
    events = bronze_rows(topic.stream(spark, checkpoint_path, starting), fields)
    writer = (
        events.withColumn(INGEST_DATE, utc_day("ingested_at"))
        .writeStream.format(sink_format)
        .options(**format_options(sink_format))
        .partitionBy(INGEST_DATE)
        .option("path", bronze)
    )
    return start(spark, writer, checkpoint_path, trigger)


def ingest_available_now(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    checkpoint_path: str,
    *,
    fields: Mapping[str, str] = EVENT_FIELDS,
    starting: StartingOffsets = "earliest",
    sink_format: str = "parquet",
) -> None:
    """Ingest the messages currently available in the topic, then stop."""
    options = {"fields": fields, "starting": starting, "sink_format": sink_format}
    start_ingest(
        spark, topic, bronze, checkpoint_path, trigger=AVAILABLE_NOW_TRIGGER, **options
    ).awaitTermination()


def query_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new bronze table and return its rows without the run-specific ``ingested_at``."""
    bronze_path = new_scratch_path(spark, "bronze")
    ingest_available_now(
        spark,
        open_exported_topic(spark, data_dir),
        bronze_path,
        new_scratch_path(spark, "progress"),
    )
    return read_bronze_merged_schema(spark, bronze_path).drop("ingested_at")
