"""Shared streaming utilities: triggers, state store configuration and incremental table updates."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.functions.utc import utc_day
from tillflow.operators.bloom import filter_exact_matches
from tillflow.schemas import Table
from tillflow.session import run_concurrently, overriding
from tillflow.sources import files
from tillflow.sources.merging import stage_upsert
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore, period_name, period_sort_key

# Arguments for ``DataStreamWriter.trigger``: run until stopped, or until all available data is processed.
Trigger = Mapping[str, Any]
PROCESSING_TIME_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

BatchUpdateFn = Callable[[TableStore, DataFrame], Sequence[StagedWrite]]

# A batch is treated as a bulk load if its row count is at least this fraction of the stored rows it can affect.
BULK_SHARE = 0.2

# Use RocksDB to keep state off the heap, checkpoint only the changelog, and skip the key lookups for row counts.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class CheckpointMismatchError(RuntimeError):
    """Raised when a query's checkpoint does not match its output tables."""


def start(
    spark: SparkSession, writer: DataStreamWriter, progress: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a streaming query with ``progress`` as its checkpoint location."""
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    with overriding(spark, defaults):
        return writer.option("checkpointLocation", progress).trigger(**trigger).start()


def get_checkpoint_path(location: str) -> str:
    """Return a job's checkpoint path, nested in its output so it cannot be paired with another output by mistake."""
    return f"{location.rstrip('/')}/_progress"


def apply_batch_idempotently(
    store: TableStore,
    batch: DataFrame,
    batch_id: int,
    progress: str,
    update_fn: BatchUpdateFn,
) -> None:
    """Commit a batch's changes together with its batch ID and stream ID, so that replaying it is a no-op.

    Batch IDs are only meaningful within one checkpoint (``progress``). If the checkpoint or the tables were lost,
    replaced or rolled back, the batch is rejected before any data is written or offsets are committed.
    """
    stream_id = json.loads(files.read_text(store.spark, f"{progress}/metadata"))["id"]
    last_batch_id = store.notes.get("batch_id", -1)
    if store.notes.get("stream_id", stream_id) != stream_id or batch_id not in (
        last_batch_id,
        last_batch_id + 1,
    ):
        raise CheckpointMismatchError(
            f"{store.location} holds batch {last_batch_id} of stream {store.notes.get('stream_id')}, but {progress} is at "
            f"batch {batch_id} of stream {stream_id}. Restore the progress, or start the job with a new output."
        )
    if batch_id > last_batch_id:
        store.commit(*update_fn(store, batch), batch_id=batch_id, stream_id=stream_id)
    else:
        # Stateful operators commit their state only when the batch is fully consumed.
        batch.write.format("noop").mode("append").save()


def start_update_stream(
    stream: DataFrame, location: str, update_fn: BatchUpdateFn, trigger: Trigger
) -> StreamingQuery:
    """Apply ``update_fn`` to the tables at ``location`` for each micro-batch of new or updated rows."""
    spark = stream.sparkSession
    checkpoint_path = get_checkpoint_path(location)
    store = TableStore(spark, location)
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: apply_batch_idempotently(
            store, batch, batch_id, checkpoint_path, update_fn
        )
    )
    return start(spark, writer, checkpoint_path, trigger)


def start_aggregate_upsert(
    aggregate: DataFrame,
    location: str,
    table: Table,
    keys: Sequence[str],
    trigger: Trigger,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups updated in each batch."""

    def upsert_batch(store: TableStore, batch: DataFrame) -> list[StagedWrite]:
        with cached(batch) as updates:
            return [stage_upsert(store, table, updates, keys)]

    return start_update_stream(aggregate, location, upsert_batch, trigger)


class AffectedPeriods:
    """The periods (date partitions) of a store that a batch can affect, from its earliest event onwards.

    Jobs that accept arbitrarily late events keep their state in tables, partitioned by the latest event time that
    can still change a row. They read the affected rows, recompute them with the batch, and stage the result.
    """

    def __init__(self, store: TableStore, first_period: str) -> None:
        self._store = store
        self._first_period = first_period

    def read(self, table: Table) -> DataFrame:
        return self._store.read(table, self._periods(table))

    def stage(self, table: Table, recomputed: DataFrame) -> StagedWrite:
        """Stage ``recomputed`` to replace the rows returned by ``read``."""
        return self._store.stage(table, recomputed, self._periods(table))

    def stage_all(self, recomputed: Mapping[Table, DataFrame]) -> list[StagedWrite]:
        return run_concurrently(
            self._store.spark,
            lambda table: self.stage(table, recomputed[table]),
            recomputed,
        )

    def _periods(self, table: Table) -> set[str]:
        min_sort_key = period_sort_key(self._first_period)
        return {
            period
            for period in self._store.folders(table)
            if period_sort_key(period) >= min_sort_key
        }


class AffectedKeys(AffectedPeriods):
    """The affected periods, filtered to ``batch_keys``. A period is rewritten only if one of its rows changes."""

    def __init__(
        self,
        store: TableStore,
        first_period: str,
        batch_keys: DataFrame,
        count: int,
        cache_stack: ExitStack,
    ) -> None:
        super().__init__(store, first_period)
        self._touched = batch_keys
        self._count = count
        self._caches = cache_stack
        self._rows: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table not in self._rows:
            matched_rows = filter_exact_matches(
                super().read(table), self._touched, self._touched.columns, self._count
            )
            self._rows[table] = self._caches.enter_context(cached(matched_rows))
        return self._rows[table]

    def stage(self, table: Table, recomputed: DataFrame) -> StagedWrite:
        columns = table.schema.names
        before = self.read(table).withColumn("change", lit(-1))
        after = recomputed.select(*columns, lit(1).alias("change"))
        net_changes = (
            before.unionByName(after)
            .groupBy(*columns)
            .agg(F.sum("change").alias("change"))
        )
        with cached(net_changes.filter("change != 0")) as changes:
            return stage_upsert(
                self._store,
                table,
                changes.filter("change > 0"),
                columns,
                changes.filter("change < 0"),
            )


@contextmanager
def affected_by(
    batch: DataFrame,
    store: TableStore,
    state: Table,
    keys: Sequence[str],
    margin: int = 0,
) -> Iterator[AffectedPeriods]:
    """Yield the part of a store that a batch can change, with a lookback of ``margin`` microseconds.

    A batch that is large relative to the affected periods of ``state`` touches most keys, so those periods are fully
    rewritten. Otherwise only the batch's keys are recomputed, so one very late event does not rewrite all history.
    """
    lower_bound_sql = f"timestamp_micros(unix_micros(min(event_timestamp)) - {margin})"
    first_period, batch_size = batch.select(
        period_name(utc_day(lower_bound_sql)), F.count("*")
    ).first()
    affected_periods = AffectedPeriods(store, first_period)
    if (
        not store.has(state)
        or batch_size >= BULK_SHARE * affected_periods.read(state).count()
    ):
        yield affected_periods
    else:
        with ExitStack() as cache_stack:
            yield AffectedKeys(
                store,
                first_period,
                batch.select(*keys).distinct(),
                batch_size,
                cache_stack,
            )
