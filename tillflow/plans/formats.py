"""End-to-end check of bronze storage formats: each must preserve all values from the topic through to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.layers.silver import clean_events
from tillflow.operators.keyed import union_all
from tillflow.plans.silver import merge_into_silver
from tillflow.schemas import POSITION_COLUMNS
from tillflow.sources.bronze import read_declared_columns, read_bronze_merged_schema
from tillflow.sources.scratch import cached, materialize, new_scratch_path
from tillflow.sources.tables import union_event_tables
from tillflow.sources.topic import Topic, open_exported_topic
from tillflow.streaming.ingest import ingest_available_now


def run_format_trial(spark: SparkSession, topic: Topic, sink_format: str) -> DataFrame:
    """Load a topic into silver via a new ``sink_format`` bronze table. Return each message with its silver table."""
    bronze, progress, silver = (
        new_scratch_path(spark, label) for label in ("bronze", "progress", "silver")
    )
    ingest_available_now(spark, topic, bronze, progress, sink_format=sink_format)
    events = read_declared_columns(spark, bronze, sink_format)
    with cached(clean_events(events)) as cleaned:
        merge_result = merge_into_silver(events, silver, cleaned=cleaned)
        silver_events = union_event_tables(merge_result.after).selectExpr(
            "event_id", "table_name AS silver_table"
        )
        destinations = materialize(
            cleaned.join(silver_events, "event_id").select(
                *POSITION_COLUMNS, "silver_table"
            )
        )
    detail_cols = (
        "kafka_timestamp",
        "event_id",
        "event_timestamp",
        "quantity",
        "total_amount",
        "raw_json",
    )
    return (
        read_bronze_merged_schema(spark, bronze, sink_format)
        # Force a sort-merge join: Kafka positions compress so well that Spark would broadcast millions of rows.
        .join(destinations.hint("merge"), list(POSITION_COLUMNS), "left").select(
            lit(sink_format).alias("sink_format"),
            *POSITION_COLUMNS,
            *detail_cols,
            "silver_table",
        )
    )


def query_bronze_sink_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into silver via ORC and JSON bronze tables, and return every message as stored in each format."""
    topic = open_exported_topic(spark, data_dir)
    return union_all(
        run_format_trial(spark, topic, sink_format) for sink_format in ("orc", "json")
    )
