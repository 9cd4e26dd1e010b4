"""Compaction of small bronze streaming files into a few large files per ingestion date."""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tillflow.functions.utc import utc_day
from tillflow.schemas import BRONZE_EVENTS, POSITION_COLUMNS
from tillflow.sources import files
from tillflow.sources.bronze import (
    INGEST_DATE,
    BronzeFiles,
    bronze_reader,
    read_declared_columns,
    read_bronze_merged_schema,
    write_daily_partitions,
)
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.tables import resolve_table_path

DEFAULT_FILE_BYTES = 256 * 2**20


class CopyMismatchError(RuntimeError):
    """Raised when the compacted rows do not match the source rows."""


class Fingerprint(NamedTuple):
    """Row count and checksum used to compare two datasets."""

    rows: int
    checksum: Decimal


def compact_bronze(
    spark: SparkSession,
    bronze: str,
    target: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
    sink_format: str = "parquet",
) -> None:
    """Compact ``bronze`` into the new location ``target``, in files of up to about ``file_bytes``.

    The output is staged and only renamed after verification, so readers of ``target`` see either all rows or
    none. The source is not modified, and rows that arrive later are not included.
    """
    if files.exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    staging_dir = f"{target.rstrip('/')}-{uuid.uuid4().hex}.draft"
    _write_and_verify(
        read_bronze_merged_schema(spark, bronze, sink_format),
        staging_dir,
        file_bytes,
        sink_format,
    )
    files.publish(spark, staging_dir, target)


def compact_bronze_online(
    spark: SparkSession,
    bronze: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
    sink_format: str = "parquet",
) -> None:
    """Replace the files committed by ingestion since the last compaction with a few large files.

    Safe to run during ingestion. Readers of ``bronze`` see the verified compacted files plus any newer files. The
    small files stay on disk until retention removes them.
    """
    bronze_files = BronzeFiles.at(spark, bronze, sink_format)
    if small_files := bronze_files.ingested():
        with bronze_files.replacing(small_files) as output_dir:
            _write_and_verify(
                bronze_files.whole_rows(small_files),
                output_dir,
                file_bytes,
                sink_format,
            )


def _write_and_verify(
    rows: DataFrame, output_dir: str, file_bytes: int, sink_format: str
) -> None:
    source = rows.withColumn(INGEST_DATE, utc_day("ingested_at"))
    expected = daily_fingerprints(source)
    (total_bytes,) = (
        rows.select("_metadata.file_path", "_metadata.file_size")
        .distinct()
        .agg(F.sum("file_size"))
        .first()
    )
    total_rows = sum(stats.rows for stats in expected.values())
    file_counts = {
        day: math.ceil(stats.rows / total_rows * total_bytes / file_bytes)
        for day, stats in expected.items()
    }

    partitioned = _one_task_per_file(source, file_counts).sortWithinPartitions(
        INGEST_DATE, *POSITION_COLUMNS
    )
    write_daily_partitions(partitioned, output_dir, sink_format)
    compacted = (
        bronze_reader(rows.sparkSession, sink_format)
        .schema(source.schema)
        .load(output_dir)
    )
    if daily_fingerprints(compacted) != expected:
        raise CopyMismatchError(
            f"{output_dir} does not hold the rows that were to be compacted"
        )


def daily_fingerprints(rows: DataFrame) -> dict[date, Fingerprint]:
    """Return the row count and an order-independent checksum of all columns for each ingestion date."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"`{column}`, `{column}` IS NULL" for column in rows.columns)
    stats = rows.groupBy(INGEST_DATE).agg(
        F.count("*"), expr(f"sum(cast(xxhash64({hash_args}) AS decimal(28, 0)))")
    )
    return {
        day: Fingerprint(count, checksum) for day, count, checksum in stats.collect()
    }


def _one_task_per_file(rows: DataFrame, file_counts: Mapping[date, int]) -> DataFrame:
    """Repartition each day's rows evenly into one dedicated partition per output file, regardless of date skew."""
    if not file_counts:
        return rows
    start_ids = accumulate(file_counts.values(), initial=0)
    entries = (
        f"DATE '{day}', array({start}, {count})"
        for start, (day, count) in zip(start_ids, file_counts.items())
    )
    id_range = f"map({', '.join(entries)})[{INGEST_DATE}]"
    # Hashing a unique row ID distributes even identical rows across partitions.
    partition_id = expr(
        f"{id_range}[0] + pmod(hash(`offset`, monotonically_increasing_id()), {id_range}[1])"
    )
    return (
        rows.withColumn("_task", partition_id)
        .repartitionById(sum(file_counts.values()), "_task")
        .drop("_task")
    )


def layout_report(
    spark: SparkSession, bronze: str, sink_format: str = "parquet"
) -> DataFrame:
    """Return the number of rows, distinct Kafka positions and data files for each ingestion date."""
    events = read_declared_columns(spark, bronze, sink_format).withColumn(
        INGEST_DATE, utc_day("ingested_at")
    )
    row_stats = events.groupBy(INGEST_DATE).agg(
        F.count("*").alias("row_count"),
        count_distinct(*POSITION_COLUMNS).alias("positions"),
        F.count("event_id").alias("rows_with_event_id"),
        F.min("kafka_timestamp").alias("first_kafka_timestamp"),
        F.max("kafka_timestamp").alias("last_kafka_timestamp"),
    )
    file_counts = events.groupBy(INGEST_DATE).agg(
        count_distinct("_metadata.file_name").alias("data_files")
    )
    return row_stats.join(file_counts, INGEST_DATE)


def query_bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into a new location and return its daily layout report."""
    target = new_scratch_path(spark, "bronze")
    compact_bronze(spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS), target)
    return layout_report(spark, target)
