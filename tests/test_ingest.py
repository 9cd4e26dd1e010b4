"""Tests for exactly-once ingestion across restarts, crashes and schema changes."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows, to_tuples
from tests.shop import append_parquet_file, data_files, make_message
from tillflow.schemas import EVENT_FIELDS, TOPIC_MESSAGES
from tillflow.sources.bronze import read_bronze, read_bronze_merged_schema
from tillflow.sources.topic import FileTopic, KafkaTopic
from tillflow.streaming.ingest import ingest_available_now, start_ingest


class FailingTopic(FileTopic):
    """A topic whose reader crashes at offset 3."""

    def stream(self, spark, progress, starting="earliest"):
        failing_expr = expr("if(offset = 3, raise_error('made-up crash'), value)")
        return (
            super().stream(spark, progress, starting).withColumn("value", failing_expr)
        )


def send_messages(places, *offsets, partition=0):
    payload = {"event_id": "the same every time", "device": "phone"}
    append_parquet_file(
        places.topic,
        TOPIC_MESSAGES,
        [make_message(offset, payload, partition=partition) for offset in offsets],
    )


def drain(spark, places, topic_cls=FileTopic, **options):
    ingest_available_now(
        spark, topic_cls(places.topic), places.bronze, places.progress, **options
    )


def read_stored_offsets(spark, places):
    return sorted(
        row.offset
        for row in read_bronze_merged_schema(spark, places.bronze)
        .select("offset")
        .collect()
    )


def test_restart_appends_only_new_messages(spark, places):
    send_messages(places, 0, 1)
    drain(spark, places)
    initial_files = data_files(places.bronze)
    send_messages(places, 2)
    drain(spark, places)
    drain(spark, places)

    assert initial_files.items() < data_files(places.bronze).items()
    ingestion_times = dict(
        to_tuples(read_bronze(spark, places.bronze).select("offset", "ingested_at"))
    )
    assert read_stored_offsets(spark, places) == [0, 1, 2]
    assert ingestion_times[0] == ingestion_times[1] < ingestion_times[2]


def test_failed_batch_is_not_visible_and_is_retried(spark, places):
    send_messages(places, 0, 1)
    drain(spark, places)
    send_messages(places, 2)
    send_messages(places, 3)
    with pytest.raises(StreamingQueryException):
        drain(spark, places, FailingTopic)
    # Simulate a node failure, which leaves orphan files behind (a task failure does not).
    (committed_file,) = data_files(places.bronze)
    shutil.copy(committed_file, committed_file.with_name("left-behind.parquet"))
    assert read_stored_offsets(spark, places) == [0, 1]

    drain(spark, places)
    assert read_stored_offsets(spark, places) == [0, 1, 2, 3]


def test_batch_written_without_checkpoint_commit_is_not_duplicated(spark, places):
    send_messages(places, 0, 1)
    drain(spark, places)
    for commit_file in Path(places.progress, "commits").iterdir():
        commit_file.unlink()
    drain(spark, places)
    assert read_stored_offsets(spark, places) == [0, 1]


def test_added_field_is_null_in_older_rows(spark, places):
    send_messages(places, 0)
    drain(spark, places)
    send_messages(places, 1)
    drain(spark, places, fields=EVENT_FIELDS | {"device": "string"})
    assert_same_rows(
        read_bronze_merged_schema(spark, places.bronze).select("offset", "device"),
        [(0, None), (1, "phone")],
    )


def test_starting_from_latest_skips_backlog_only_on_first_run(spark, places):
    send_messages(places, 10, 11)
    drain(spark, places, starting="latest")
    assert read_stored_offsets(spark, places) == []

    send_messages(places, 12)
    send_messages(places, 0, partition=1)
    drain(spark, places, starting="latest")
    assert read_stored_offsets(spark, places) == [0, 12]


def test_existing_checkpoint_overrides_starting_from_latest(spark, places):
    send_messages(places, 0)
    drain(spark, places)
    send_messages(places, 1)
    drain(spark, places, starting="latest")
    assert read_stored_offsets(spark, places) == [0, 1]


def test_streaming_ingest_runs_until_stopped(spark, places):
    send_messages(places, 0)
    query = start_ingest(spark, FileTopic(places.topic), places.bronze, places.progress)
    try:
        query.processAllAvailable()
        send_messages(places, 1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert read_stored_offsets(spark, places) == [0, 1]


def test_kafka_reader_options_set_starting_offsets_and_min_partitions(spark):
    # The broker address is a placeholder; no connection is made.
    topic = KafkaTopic("broker.invalid:9092", "shop", {"maxOffsetsPerTrigger": "1000"})
    assert topic.reader_options(spark, "latest") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "shop",
        "startingOffsets": "latest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "1000",
    }
