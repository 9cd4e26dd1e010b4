"""Run a streaming job over stored tables to rebuild its output or test a change against historical data."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import TOPIC_MESSAGES, Table
from tillflow.session import run_concurrently, overriding
from tillflow.sources import files
from tillflow.sources.scratch import temporary_folder
from tillflow.sources.store import TableStore
from tillflow.sources.tables import get_parquet_path, read_table, create_scratch_store
from tillflow.sources.topic import stream_files
from tillflow.streaming.live import AVAILABLE_NOW_TRIGGER

# Takes one stream per input table, then the output location and the trigger.
StartJob = Callable[..., StreamingQuery]

# Each batch is split into at least one file per core, unless the files would have fewer rows than this.
_MIN_FILE_ROWS = 10_000


class ReplayFeed:
    """Stages rows on disk and publishes them to the ``inbox`` directory one numbered batch at a time."""

    def __init__(
        self,
        rows: DataFrame,
        batch_index_col: Column,
        base_dir: str,
        rows_per_file: int = 0,
    ) -> None:
        self.inbox = f"{base_dir}/inbox"
        self._spark = rows.sparkSession
        self._waiting = f"{base_dir}/waiting"
        writer = rows.withColumn("step", batch_index_col).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy("step").parquet(self._waiting)
        files.make_directory(self._spark, self.inbox)

    def release(self, batch_index: int) -> None:
        partition_path = f"{self._waiting}/step={batch_index}"
        if files.exists(self._spark, partition_path):
            files.publish(self._spark, partition_path, f"{self.inbox}/{batch_index}")


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    start_job: StartJob,
    location: str,
    *,
    batches: int = 3,
    columns: Collection[str] | None = None,
    in_arrival_order: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Stream ``tables`` from ``data_dir`` through ``start_job`` into ``location``, in roughly equal batches.

    Plain Parquet tables with enough files are streamed in place. Otherwise, or if ``in_arrival_order``
    is set, the required ``columns`` are first copied into one directory per batch. Adaptive query
    execution cannot coalesce ``state_partitions``, so the default is one per core.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or spark.sparkContext.defaultParallelism
        )
    }

    def process_available(streams: Sequence[DataFrame]) -> None:
        with overriding(spark, spark_conf):
            query = start_job(*streams, location, AVAILABLE_NOW_TRIGGER)
        query.awaitTermination()

    source_dfs = {table: read_table(spark, data_dir, table) for table in tables}
    file_counts = {
        table: (
            files.count_input_files(df)
            if files.exists(spark, get_parquet_path(data_dir, table))
            else 0
        )
        for table, df in source_dfs.items()
    }
    if in_arrival_order or min(file_counts.values()) < batches:
        _replay_by_arrival(spark, source_dfs, process_available, batches, columns)
        return
    streams = [
        stream_files(
            spark,
            get_parquet_path(data_dir, table),
            table,
            {"maxFilesPerTrigger": str(math.ceil(file_count / batches))},
        )
        for table, file_count in file_counts.items()
    ]
    process_available(streams)


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    columns: Collection[str],
    start_job: StartJob,
    output_table: Table,
) -> DataFrame:
    """Backfill a job into a new scratch location and return the stored ``output_table``."""
    location = create_scratch_store(spark, data_dir, output_table.name)
    backfill(spark, data_dir, tables, start_job, location, columns=columns)
    return TableStore(spark, location).read(output_table)


def _replay_by_arrival(
    spark: SparkSession,
    source_dfs: Mapping[Table, DataFrame],
    process_available: Callable[[Sequence[DataFrame]], None],
    batches: int,
    columns: Collection[str] | None,
) -> None:
    """Replay the tables in batches split by Kafka timestamp, restarting the job from its checkpoint between batches."""

    def get_arrival_micros(table: Table) -> Column:
        return unix_micros(
            "timestamp" if table == TOPIC_MESSAGES else "kafka_timestamp"
        )

    first_table = next(iter(source_dfs))
    quantiles = [(batch_index + 1) / batches for batch_index in range(batches)]
    upper_bounds, row_count = (
        source_dfs[first_table]
        .select(
            percentile_approx(get_arrival_micros(first_table), quantiles, 100),
            count("*"),
        )
        .first()
    )
    num_cores = spark.sparkContext.defaultParallelism

    with temporary_folder(spark, "backfill") as temp_dir:

        def create_feed(table: Table) -> ReplayFeed:
            batch_index_col = sum(
                (
                    (get_arrival_micros(table) > bound).cast("int")
                    for bound in (upper_bounds or [])[:-1]
                ),
                lit(0),
            )
            selected_columns = [
                name
                for name in table.schema.names
                if columns is None or name in columns
            ]
            batched_df = source_dfs[table].select(
                *selected_columns, batch_index_col.alias("step")
            )
            return ReplayFeed(
                batched_df,
                col("step"),
                f"{temp_dir}/{table.name}",
                max(row_count // (batches * num_cores), _MIN_FILE_ROWS),
            )

        feeds = run_concurrently(spark, create_feed, source_dfs)
        streams = [
            stream_files(spark, feed.inbox, table)
            for feed, table in zip(feeds, source_dfs)
        ]
        for batch_index in range(batches):
            for feed in feeds:
                feed.release(batch_index)
            process_available(streams)
