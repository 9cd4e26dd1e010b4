"""Readers and readiness checks for the bronze layer.

The ingest job owns its output files and their metadata log, so other jobs never modify either. To compact or delete
rows, they commit new files to a ``TableStore`` at ``_rewritten``, along with a table listing the files they replace.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from tillflow.schemas import BRONZE_EVENTS, Table
from tillflow.sources import files
from tillflow.sources.store import UNDATED, StagedWrite, TableStore

# The bronze partition column, which holds the UTC ingestion date.
INGEST_DATE = "ingest_date"

# Supported bronze formats, with the options needed for a lossless write/read round trip.
SINK_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "delta": {"mergeSchema": "true"},
}

_FULL_ROW_DDL = f"{BRONZE_EVENTS.ddl}, raw_json string"

# The folders of rewritten rows, and the files they replace. File names are relative to the bronze location.
_REWRITES = Table("rewrites", _FULL_ROW_DDL)
_REPLACED_FILES = Table("replaced_files", "name string")


class BronzeNotReady(RuntimeError):
    """Raised when the bronze location is missing or contains no data."""


@dataclass(frozen=True)
class BronzeFiles:
    """A snapshot of the ``current`` and ``replaced`` files in a bronze location."""

    spark: SparkSession
    location: str
    sink_format: str
    current: list[str]
    replaced: DataFrame
    rewrites: list[str]
    store: TableStore

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, sink_format: str = "parquet"
    ) -> BronzeFiles:
        location = files.qualify_path(spark, location)
        store = TableStore(spark, f"{location}/_rewritten")
        if store.has(_REWRITES):
            rewrites = store.folders(_REWRITES)[UNDATED]
            replaced_df = store.read(_REPLACED_FILES)
        else:
            rewrites, replaced_df = _read_legacy_rewrites(spark, location)
        reader = bronze_reader(spark, sink_format).schema(BRONZE_EVENTS.ddl)
        folders = (location, *map(store.path, rewrites))
        paths = {
            path
            for folder in folders
            for path in files.list_input_files(reader.load(folder))
        }
        current = _to_full_paths(
            location,
            _to_relative_names(spark, location, paths).join(
                replaced_df, "name", "left_anti"
            ),
        )
        return cls(spark, location, sink_format, current, replaced_df, rewrites, store)

    def ingested(self) -> list[str]:
        """Return the current files written by the ingest job, excluding rewrites."""
        return [
            path
            for path in self.current
            if not path.startswith(f"{self.location}/_rewritten/")
        ]

    def whole_rows(self, paths: Collection[str]) -> DataFrame:
        """Read ``paths`` with a merged schema. Columns missing from older files are null."""
        return _read_with_merged_schema(
            self.spark, list(map(files.glob_literal, paths)), self.sink_format
        )

    @contextmanager
    def replacing(self, paths: Collection[str]) -> Iterator[str]:
        """Yield a new output folder whose files atomically replace ``paths`` on exit.

        The commit fails if another job has replaced any files since this snapshot was taken.
        """
        if files.is_file(self.spark, self.location) or files.is_delta(
            self.spark, self.location
        ):
            raise ValueError(
                f"{self.location} is no folder of plain files, so its files cannot be replaced"
            )
        folder = f"{_REWRITES.name}/{uuid.uuid4().hex}"
        yield self.store.path(folder)
        files.make_directory(self.spark, self.store.path(folder))
        store = self.store.preview(
            StagedWrite(_REWRITES.name, {UNDATED: [*self.rewrites, folder]})
        )
        store.commit(
            store.stage(
                _REPLACED_FILES,
                self.replaced.union(
                    _to_relative_names(self.spark, self.location, paths)
                ),
            )
        )

    def unused(self) -> list[str]:
        """Return the replaced files that still exist, and the store's superseded or uncommitted folders."""
        folders = _to_full_paths(
            self.location,
            self.replaced.select(regexp_replace("name", "[^/]+$", "")).distinct(),
        )
        existing = [
            f"{folder}{name}"
            for folder in folders
            for name in files.list_directory(self.spark, folder)
        ]
        stale_df = _to_relative_names(self.spark, self.location, existing).join(
            self.replaced, "name", "left_semi"
        )
        # The store only checks registered tables, and a failed first rewrite leaves them unregistered.
        tables = (
            StagedWrite(table.name, self.store.folders(table))
            for table in (_REWRITES, _REPLACED_FILES)
        )
        drafts = [
            self.store.path(name)
            for name in _list_rewrite_entries(self.spark, self.location)
            if name.endswith(".draft")
        ]
        return sorted(
            _to_full_paths(self.location, stale_df)
            + self.store.preview(*tables).unused_folders()
            + drafts
        )


def bronze_reader(spark: SparkSession, sink_format: str) -> DataFrameReader:
    return spark.read.format(sink_format).options(**format_options(sink_format))


def format_options(sink_format: str) -> dict[str, str]:
    if sink_format not in SINK_FORMATS:
        raise ValueError(
            f"The bronze format must be one of {', '.join(SINK_FORMATS)}, not {sink_format!r}"
        )
    return SINK_FORMATS[sink_format]


def write_daily_partitions(rows: DataFrame, folder: str, sink_format: str) -> None:
    """Write ``rows`` to a new folder, partitioned by ``ingest_date`` to match the ingest job's layout."""
    rows.write.format(sink_format).options(**format_options(sink_format)).partitionBy(
        INGEST_DATE
    ).save(folder)


def read_bronze(
    spark: SparkSession, location: str, sink_format: str = "parquet"
) -> DataFrame:
    """Read a snapshot of the committed bronze data with its declared schema.

    The file list is fixed at call time, so every action on the result sees the same rows while the ingest job
    keeps appending. Raises ``BronzeNotReady`` if there are no files.
    """
    if not files.exists(spark, location):
        raise BronzeNotReady(
            f"The bronze location {location} does not exist; start the ingest first"
        )
    bronze_df = read_declared_columns(spark, location, sink_format)
    if not files.count_input_files(bronze_df):
        raise BronzeNotReady(f"The bronze location {location} holds no data files")
    return bronze_df


def read_declared_columns(
    spark: SparkSession, location: str, sink_format: str = "parquet"
) -> DataFrame:
    """Like ``read_bronze``, but return an empty DataFrame if the location has no files."""
    if files.is_delta(spark, location):
        return spark.read.format("delta").load(location).to(BRONZE_EVENTS.schema)
    return (
        bronze_reader(spark, sink_format)
        .schema(BRONZE_EVENTS.ddl)
        .load(_list_source_paths(spark, location, sink_format))
    )


def read_bronze_merged_schema(
    spark: SparkSession, location: str, sink_format: str = "parquet"
) -> DataFrame:
    """Read bronze with the schema merged across all files. Columns missing from older files are null.

    This opens every file, so prefer ``read_bronze`` when only the declared columns are needed.
    """
    if files.is_delta(spark, location):
        return spark.read.format("delta").load(location)
    return _read_with_merged_schema(
        spark, _list_source_paths(spark, location, sink_format), sink_format
    )


def _read_with_merged_schema(
    spark: SparkSession, paths: list[str], sink_format: str
) -> DataFrame:
    declared_df = bronze_reader(spark, sink_format).schema(_FULL_ROW_DDL).load(paths)
    if not files.count_input_files(declared_df):
        return declared_df
    merged_df = (
        bronze_reader(spark, sink_format).option("mergeSchema", True).load(paths)
    )
    if sink_format == "json":
        # JSON has no embedded schema, so keep the declared types and infer only those of new columns.
        new_fields = merged_df.drop(*declared_df.columns).schema
        merged_df = (
            bronze_reader(spark, sink_format)
            .schema(StructType([*declared_df.schema, *new_fields]))
            .load(paths)
        )
    return merged_df.drop(INGEST_DATE)


def _list_source_paths(
    spark: SparkSession, location: str, sink_format: str
) -> list[str]:
    if not _list_rewrite_entries(spark, location):
        return [location]
    return list(
        map(files.glob_literal, BronzeFiles.at(spark, location, sink_format).current)
    )


def _list_rewrite_entries(spark: SparkSession, location: str) -> list[str]:
    return (
        []
        if files.is_file(spark, location)
        else files.list_directory(spark, f"{location}/_rewritten")
    )


def _read_legacy_rewrites(
    spark: SparkSession, location: str
) -> tuple[list[str], DataFrame]:
    """Read the numbered folders and manifests of earlier releases, which apply until the next rewrite migrates them."""
    folders = [
        name
        for name in _list_rewrite_entries(spark, location)
        if re.fullmatch(r"\d+", name)
    ]
    manifests = (
        files.read_text(spark, f"{location}/_rewritten/{folder}/_replaces")
        for folder in folders
    )
    return folders, _to_relative_names(
        spark, location, [name for text in manifests for name in text.splitlines()]
    )


def _to_relative_names(
    spark: SparkSession, location: str, paths: Collection[str]
) -> DataFrame:
    names = pa.array([path.removeprefix(f"{location}/") for path in paths], pa.string())
    return spark.createDataFrame(pa.table({"name": names}))


def _to_full_paths(location: str, names_df: DataFrame) -> list[str]:
    return sorted(f"{location}/{name}" for (name,) in names_df.collect())
