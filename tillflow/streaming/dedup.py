"""Streaming deduplication of redelivered events with bounded state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.utc import HOUR, to_epoch_micros
from tillflow.layers.silver import require_fields
from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import deduplicate
from tillflow.schemas import BRONZE_EVENTS, DELIVERY_ORDER, Table
from tillflow.sources import files
from tillflow.sources.scratch import cached, new_scratch_path
from tillflow.sources.store import UNDATED, StagedWrite, TableStore
from tillflow.sources.tables import read_table
from tillflow.streaming.backfill import backfill
from tillflow.streaming.live import (
    PROCESSING_TIME_TRIGGER,
    Trigger,
    apply_batch_idempotently,
    get_checkpoint_path,
    start,
)

RECENT_IDS = Table("recent_ids", "known_id string, passed_at bigint")
# Each batch appends its IDs. After this many batches, the table is compacted and expired IDs are evicted.
BATCHES_PER_SWEEP = 8


def start_bounded_dedup(
    bronze: DataFrame,
    location: str,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    memory: int = HOUR,
) -> StreamingQuery:
    """Append valid events to ``location`` as Parquet, dropping duplicates within ``memory`` microseconds.

    A row is dropped only if a duplicate was already emitted, so an early or late Kafka timestamp never loses an
    event, whereas a watermark would discard late rows. IDs expire by Kafka timestamp, so state size depends on
    throughput rather than total history. A duplicate that arrives after its ID has expired is emitted again.
    """
    spark = bronze.sparkSession
    checkpoint_path = get_checkpoint_path(location)
    state = TableStore(spark, get_state_path(location))
    outbox = Table("outbox", bronze.schema.toDDL())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch_idempotently(
            state,
            batch,
            batch_id,
            checkpoint_path,
            partial(_stage_deduplicated_batch, outbox=outbox, memory=memory),
        )
        # Publish only committed files. After a crash, the batch is replayed and the remaining files are published.
        outbox_dir = state.path(*state.folders(outbox)[UNDATED])
        for filename in files.list_directory(spark, outbox_dir):
            if filename.startswith("part-"):
                files.publish(
                    spark, f"{outbox_dir}/{filename}", f"{location}/{filename}"
                )

    return start(
        spark,
        require_fields(bronze).writeStream.foreachBatch(process_batch),
        checkpoint_path,
        trigger,
    )


def get_state_path(location: str) -> str:
    """Return the deduplication state path, a subdirectory of the output that readers ignore."""
    return f"{location.rstrip('/')}/_state"


def _stage_deduplicated_batch(
    state: TableStore, batch: DataFrame, outbox: Table, memory: int
) -> list[StagedWrite]:
    deduplicated = deduplicate(batch, ["event_id"], DELIVERY_ORDER).withColumn(
        "_at", to_epoch_micros("kafka_timestamp")
    )
    with cached(deduplicated) as events:
        # Use the median as the current time because it is robust to a few incorrect Kafka timestamps.
        row_count, min_arrival, median_arrival = events.selectExpr(
            "count(*)", "min(_at)", "approx_percentile(_at, 0.5)"
        ).first()
        if not row_count:
            return [state.stage(outbox, events)]
        seen_ids = state.read(RECENT_IDS)
        recent_ids = seen_ids.filter(col("passed_at") > min_arrival - memory)
        candidate_ids = filter_possible_matches(
            recent_ids,
            events.selectExpr("event_id AS known_id"),
            ["known_id"],
            row_count,
        )
        is_duplicate = expr(f"event_id = known_id AND abs(_at - passed_at) < {memory}")
        outbox_write = state.stage(
            outbox, events.join(candidate_ids, is_duplicate, "left_anti")
        )

    new_ids = (
        state.preview(outbox_write)
        .read(outbox)
        .select("event_id", to_epoch_micros("kafka_timestamp"))
        .toDF(*seen_ids.columns)
    )
    if len(state.folders(RECENT_IDS).get(UNDATED, ())) < BATCHES_PER_SWEEP:
        return [outbox_write, state.stage(RECENT_IDS, new_ids, replacing=())]
    return [
        outbox_write,
        state.stage(
            RECENT_IDS,
            new_ids.union(seen_ids.filter(col("passed_at") > median_arrival - memory)),
        ),
    ]


def query_stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze events through bounded deduplication and count input and output rows per event ID."""
    location = new_scratch_path(spark, "deduplicated")
    backfill(
        spark,
        data_dir,
        [BRONZE_EVENTS],
        start_bounded_dedup,
        location,
        in_arrival_order=True,
    )
    received = require_fields(read_table(spark, data_dir, BRONZE_EVENTS)).selectExpr(
        "event_id", "false AS passed"
    )
    emitted = (
        spark.read.schema(BRONZE_EVENTS.ddl)
        .parquet(location)
        .selectExpr("event_id", "true AS passed")
    )
    return (
        received.unionByName(emitted)
        .groupBy("event_id")
        .agg(
            expr("count_if(NOT passed) AS copies"), expr("count_if(passed) AS emitted")
        )
    )
