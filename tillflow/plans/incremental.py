"""Incrementally merge new bronze rows into silver, with the same result as processing all of bronze at once.

Deduplication depends on every delivery of an event, including those that were not routed to any table.
A narrow ledger therefore records the earliest delivery of each event ID. A duplicate is applied only if it
precedes the recorded delivery, which also makes the merge idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_seconds

from tillflow.functions.utc import utc_midnight
from tillflow.layers.silver import ROUTES, EventRoute, clean_events, route_events
from tillflow.operators.bloom import filter_exact_matches
from tillflow.schemas import BRONZE_EVENTS, DELIVERY_ORDER, Table
from tillflow.session import run_concurrently
from tillflow.sources.bronze import read_bronze
from tillflow.sources.merging import stage_append, stage_upsert
from tillflow.sources.progress import read_incremental_batch
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.sources.tables import (
    resolve_table_path,
    union_event_tables,
    open_silver_store,
    create_scratch_store,
    read_repaired_rows,
)

EVENT_LEDGER = Table(
    "event_ledger",
    "event_id string, kafka_timestamp timestamp, `partition` int, `offset` bigint",
    dated_by="kafka_timestamp",
)

_KEY_COLUMNS = ["event_id"]


def stage_new_events(
    store: TableStore, bronze_rows: DataFrame, routes: Sequence[EventRoute] = ROUTES
) -> list[StagedWrite]:
    """Stage the ledger and table writes for a batch of bronze rows. The caller must commit them atomically.

    A late-arriving duplicate with an earlier delivery replaces the stored row. If it is routed elsewhere or
    not at all, the original table reverts to its baseline (pre-ledger) row for that event, if there is one.
    """
    baselines = []
    if not store.has(EVENT_LEDGER):
        baselines = [
            StagedWrite(baseline_of(route.table).name, store.folders(route.table))
            for route in routes
        ]
    store = store.preview(*baselines)
    processed_at = datetime.now(UTC)

    with _cache_rows_to_upsert(store, bronze_rows) as upserts_df:
        upsert_count, replacement_count = upserts_df.selectExpr(
            "count(*)", "count_if(displaces)"
        ).first()

        def stage_ledger() -> StagedWrite:
            if not replacement_count:
                return stage_append(store, EVENT_LEDGER, upserts_df)
            return stage_upsert(
                store,
                EVENT_LEDGER,
                upserts_df,
                _KEY_COLUMNS,
                upserts_df.filter("displaces"),
                replacement_count,
            )

        def stage_route(route: EventRoute) -> StagedWrite:
            routed_df = route_events(upserts_df, route, processed_at)
            baseline = baseline_of(route.table)
            is_ledger_complete = not (
                store.folders(baseline) or store.notes.get("merged_in_full")
            )
            if is_ledger_complete and not replacement_count:
                return stage_append(store, route.table, routed_df)
            if replacement_count:
                to_restore_df = upserts_df.filter(f"displaces AND NOT {route.accepts}")
                routed_df = routed_df.unionByName(
                    filter_exact_matches(
                        store.read(baseline),
                        to_restore_df,
                        _KEY_COLUMNS,
                        replacement_count,
                    )
                )
            return stage_upsert(
                store,
                route.table,
                routed_df,
                _KEY_COLUMNS,
                upserts_df.filter(f"displaces OR {route.accepts}"),
                upsert_count,
            )

        tasks = (
            [stage_ledger, *(partial(stage_route, route) for route in routes)]
            if upsert_count or baselines
            else []
        )
        return baselines + run_concurrently(store.spark, lambda task: task(), tasks)


def merge_unread(
    bronze: DataFrame,
    silver: str,
    before: datetime | None = None,
    sink_format: str = "parquet",
) -> TableStore:
    """Merge the unprocessed files of ``bronze`` into silver, optionally only rows ingested ``before`` a cutoff.

    The tables and the list of processed files are committed atomically. Files written by compaction are
    reprocessed, which is safe because the merge is idempotent.
    """
    store = open_silver_store(bronze.sparkSession, silver)
    if batch := read_incremental_batch(store, bronze, sink_format, before):
        store.commit(*stage_new_events(store, batch.rows), batch.progress)
    return store


def last_ingestion_midnight(bronze: DataFrame) -> datetime:
    """Return the start of the latest UTC day on which a row was ingested."""
    (epoch_seconds,) = bronze.select(
        unix_seconds(utc_midnight("max(ingested_at)"))
    ).first()
    return datetime.fromtimestamp(epoch_seconds or 0, UTC)


@contextmanager
def _cache_rows_to_upsert(
    store: TableStore, bronze_rows: DataFrame
) -> Iterator[DataFrame]:
    """Cache and yield the cleaned rows that are new or precede the recorded delivery. ``displaces`` flags the latter."""
    if (repairs_df := read_repaired_rows(store)) is not None:
        repairs_df = repairs_df.filter(
            col("kafka_timestamp")
            >= bronze_rows.select(F.min("kafka_timestamp")).scalar()
        )
    with cached(clean_events(bronze_rows, repairs_df)) as incoming_df:
        if not store.folders(EVENT_LEDGER):
            yield incoming_df.withColumn("displaces", lit(False))
            return
        ledger_matches_df = filter_exact_matches(
            store.read(EVENT_LEDGER), incoming_df, _KEY_COLUMNS, incoming_df.count()
        )
        delivery_order = struct(*DELIVERY_ORDER)
        recorded_df = ledger_matches_df.select(
            *_KEY_COLUMNS, delivery_order.alias("recorded")
        )
        joined_df = incoming_df.join(recorded_df, _KEY_COLUMNS, "left").withColumn(
            "displaces", delivery_order < col("recorded")
        )
        with cached(
            joined_df.filter("recorded IS NULL OR displaces").drop("recorded")
        ) as upserts_df:
            yield upserts_df


def baseline_of(table: Table) -> Table:
    """Return the baseline table: a snapshot from before the first incremental merge that shares that version's files."""
    return replace(table, name=f"{table.name}_baseline")


def query_silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver in three batches, the last two covering a week of ingestion each, and return the final rows."""
    bronze = read_bronze(spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS))
    silver = create_scratch_store(spark, data_dir, "silver")
    last_day = last_ingestion_midnight(bronze)
    for cutoff in (last_day - timedelta(days=14), last_day - timedelta(days=7), None):
        merge_unread(bronze, silver, cutoff)

    events_df = union_event_tables(TableStore(spark, silver))
    detail_columns = (
        "user_id",
        "product_id",
        "quantity",
        "total_amount",
        "event_timestamp",
        "kafka_timestamp",
    )
    return events_df.select("table_name", "event_id", *detail_columns)
