"""Quarantine rejected events and malformed messages so they can be counted, repaired and replayed.

Each run overwrites its table, so reruns never create duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.layers.silver import get_rejected_rows
from tillflow.quality.messages import malformed_messages
from tillflow.schemas import BRONZE_EVENTS, POSITION_COLUMNS, Table
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.store import TableStore
from tillflow.sources.tables import read_table
from tillflow.sources.topic import open_exported_topic


def quarantine_rejected(bronze: DataFrame, location: str) -> DataFrame:
    """Write the bronze rows not routed to any silver table to ``rejected_events``, and return that table."""
    return _overwrite_table(location, "rejected_events", get_rejected_rows(bronze))


def dead_letter_malformed(messages_df: DataFrame, location: str) -> DataFrame:
    """Write malformed messages with their original bytes to ``dead_letters``, and return that table."""
    return _overwrite_table(location, "dead_letters", malformed_messages(messages_df))


def _overwrite_table(location: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(df.sparkSession, location)
    table = Table(name, df.schema.toNullable().toDDL())
    store.commit(store.stage(table, df))
    return store.read(table)


def query_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected bronze rows, and return them with their rejection reasons."""
    rejected_df = quarantine_rejected(
        read_table(spark, data_dir, BRONZE_EVENTS),
        new_scratch_path(spark, "quarantine"),
    )
    return rejected_df.select(*POSITION_COLUMNS, "event_id", "event_type", "reason")


def query_malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed topic messages to the dead-letter table, and return them with their error details."""
    dead_letters_df = dead_letter_malformed(
        open_exported_topic(spark, data_dir).read(spark),
        new_scratch_path(spark, "dead-letters"),
    )
    return dead_letters_df.select(
        *POSITION_COLUMNS, "reason", "bad_fields", "payload_bytes"
    )
