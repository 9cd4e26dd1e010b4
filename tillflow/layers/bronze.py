"""Transform topic messages into bronze rows. Every step supports batch and streaming input and preserves all rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, current_timestamp, expr, inline, lit

from tillflow.functions.payloads import parse_iso_timestamp, parse_json_fields
from tillflow.schemas import EVENT_FIELDS, POSITION_COLUMNS
from tillflow.sources.topic import open_exported_topic


def decode_envelope(messages_df: DataFrame) -> DataFrame:
    """Decode each payload as UTF-8, keeping the message's Kafka timestamp and position columns."""
    return messages_df.select(
        col("timestamp").alias("kafka_timestamp"),
        *POSITION_COLUMNS,
        expr("make_valid_utf8(string(value)) AS raw_json"),
    )


def parse_events(
    decoded_df: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Add one column per event field. Missing values and type mismatches become null; unknown keys are ignored."""
    # Parse inside a generator so Spark does not re-parse the JSON for each field or in downstream filters.
    parsed_df = decoded_df.select(
        inline(array(parse_json_fields("raw_json", fields))), "*"
    )
    return parsed_df.select(*fields, *decoded_df.columns)


def with_event_time(events_df: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, parsed from the producer's timestamp string, or null if the string is invalid."""
    return events_df.withColumn("event_timestamp", parse_iso_timestamp("`timestamp`"))


def with_ingested_at(
    events_df: DataFrame, ingestion_time: datetime | None = None
) -> DataFrame:
    """Add ``ingested_at`` from ``ingestion_time``, defaulting to the query or micro-batch timestamp."""
    return events_df.withColumn(
        "ingested_at",
        current_timestamp() if ingestion_time is None else lit(ingestion_time),
    )


def bronze_rows(
    messages_df: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Return one bronze row per message, retaining ``raw_json`` so that messages can be reprocessed."""
    events_df = with_ingested_at(
        with_event_time(parse_events(decode_envelope(messages_df), fields))
    )
    return events_df.select(
        *fields,
        "kafka_timestamp",
        *POSITION_COLUMNS,
        "event_timestamp",
        "ingested_at",
        "raw_json",
    )


def query_envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded payload, Kafka timestamp and position columns."""
    return decode_envelope(open_exported_topic(spark, data_dir).read(spark))


def query_parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's event fields in batch mode."""
    return parse_events(query_envelope_decode(spark, data_dir)).drop("raw_json")


def query_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw timestamp string and parsed event timestamp."""
    timestamps_df = parse_events(
        query_envelope_decode(spark, data_dir), {"timestamp": "string"}
    )
    return with_event_time(timestamps_df).select(
        *POSITION_COLUMNS, "timestamp", "event_timestamp"
    )
