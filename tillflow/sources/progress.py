"""Track which bronze files a job has processed.

A timestamp watermark is not enough, because rows that arrive later may have an equal or older timestamp.
"""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit

from tillflow.operators.keyed import union_all
from tillflow.schemas import BRONZE_EVENTS, Table
from tillflow.sources import files
from tillflow.sources.bronze import bronze_reader
from tillflow.sources.store import StagedWrite, TableStore

# Per-file watermarks: rows ingested before ``read_before`` (epoch microseconds) have been processed.
PROCESSED_FILES = Table("read_bronze_files", "file string, read_before bigint")

_NOTHING, _EVERYTHING = -(2**62), 2**62
# Spark includes a UUID in every output file name, so such a name always identifies the same contents.
_IMMUTABLE_FILE_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[^/]*$")


class IncrementalBatch(NamedTuple):
    """Unprocessed bronze rows, and the progress update to commit together with their output."""

    rows: DataFrame
    progress: StagedWrite


def read_incremental_batch(
    store: TableStore,
    bronze_df: DataFrame,
    sink_format: str,
    cutoff: datetime | None = None,
) -> IncrementalBatch | None:
    """Return the rows in ``bronze_df``'s files not marked as processed in ``store``, or None if no file is pending.

    Rows ingested at or after ``cutoff``, if given, are left for a later call. The file listing is joined to the
    saved progress in Spark, and only the pending files' paths are collected back to the driver.
    """
    spark = store.spark
    end_us = (
        _EVERYTHING
        if cutoff is None
        else (cutoff - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
    )
    if not (input_files := files.list_input_files(bronze_df)):
        return None
    watermarks_df = (
        spark.createDataFrame(
            pa.table(
                {
                    "path": input_files,
                    "file": [_identity(spark, path) for path in input_files],
                }
            )
        )
        .join(store.read(PROCESSED_FILES), "file", "left")
        .withColumn("reached", coalesce("read_before", lit(_NOTHING)))
    )
    pending = defaultdict(list)
    for path, start_us in sorted(
        watermarks_df.filter(col("reached") < end_us)
        .select("path", "reached")
        .collect()
    ):
        pending[start_us].append(files.glob_literal(path))
    if not pending:
        return None

    reader = bronze_reader(
        spark, "parquet" if sink_format == "delta" else sink_format
    ).schema(BRONZE_EVENTS.ddl)
    rows = union_all(
        _filter_by_ingest_time(reader.load(paths), start_us, end_us)
        for start_us, paths in pending.items()
    )
    progress_df = watermarks_df.select(
        "file", greatest("reached", lit(end_us)).alias("read_before")
    )
    return IncrementalBatch(rows, store.stage(PROCESSED_FILES, progress_df))


def _filter_by_ingest_time(rows: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Keep rows ingested in ``[start_us, end_us)``. Rows with a null ``ingested_at`` go in a file's first batch."""
    if start_us > _NOTHING:
        rows = rows.filter(f"ingested_at >= timestamp_micros({start_us})")
    if end_us < _EVERYTHING:
        rows = rows.filter(
            f"ingested_at < timestamp_micros({end_us}) OR ingested_at IS NULL"
        )
    return rows


def _identity(spark: SparkSession, path: str) -> str:
    """Return a file's tracking key: its path, plus its size and modification time if the name could be reused."""
    if _IMMUTABLE_FILE_PATTERN.search(path):
        return path
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{path} {status.getLen()} {status.getModificationTime()}"
