"""Date-partitioned Parquet tables with atomic commits.

Overwriting a Parquet folder empties it first, so a concurrent read or a crash can expose a missing
table. Jobs write to new folders instead, and then publish a small version file that lists the
folders in each table::

    <location>/_versions/0000000002.json
    <location>/page_views/write=<id>/period=2025-03-01/part-*.parquet

A period is a partition covering one UTC day, and only changed partitions are written. A location supports one writer
at a time. Replaced folders stay on disk for active readers; ``unused_folders`` lists them for a retention job.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import DateType

from tillflow.functions.utc import utc_day
from tillflow.operators.keyed import union_all
from tillflow.schemas import Table
from tillflow.sources import files

# The period name for data that is not partitioned by date.
UNDATED = "undated"
# The column in which ``read_dated`` returns each row's partition date.
STORED_DAY = "stored_day"

# A table's folders, keyed by period name (an ISO date).
FoldersByPeriod = dict[str, list[str]]


class StagedWrite(NamedTuple):
    """A table's next state, written but not yet committed."""

    name: str
    folders: FoldersByPeriod


def period_name(day: Column) -> Column:
    """Return the period name for a date. Null dates map to the sentinel 9999-12-31."""
    return coalesce(day, expr("DATE '9999-12-31'")).cast("string")


def period_sort_key(name: str) -> tuple[int, str]:
    """Return a key that sorts periods chronologically, including those with signed years."""
    return int(name[:-6]), name[-5:]


class TableStore:
    """A snapshot of the tables at one location, taken when opened and updated by this instance's own commits."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._scans: dict[tuple, DataFrame] = {}
        self._version = {"number": 0, "tables": {}, "notes": {}}
        if latest_path := files.find_last_match(spark, self._versions, "*.json"):
            self._version = json.loads(files.read_text(spark, latest_path))

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata recorded by jobs, such as their read progress."""
        return self._version["notes"]

    def has(self, table: Table) -> bool:
        return table.name in self._version["tables"]

    def folders(self, table: Table) -> FoldersByPeriod:
        return self._version["tables"].get(table.name, {})

    def is_readable_by_period(self, table: Table) -> bool:
        """Return whether a table is partitioned by date and all of its folders still exist."""
        folders = self.folders(table)
        paths = (
            self.path(folder)
            for period_folders in folders.values()
            for folder in period_folders
        )
        return UNDATED not in folders and all(
            files.exists(self.spark, path) for path in paths
        )

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Return a table's current rows, optionally limited to ``periods``. A missing table reads as empty.

        If the table is partitioned by a date-typed column, filters on that column use partition pruning.
        """
        return self.read_dated(table, periods).drop(STORED_DAY)

    def read_dated(
        self, table: Table, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the partition column as ``stored_day`` for date-partitioned tables."""
        selected = {
            period: dirs
            for period, dirs in self.folders(table).items()
            if periods is None or period in periods
        }
        paths = tuple(
            self.path(folder) for folders in selected.values() for folder in folders
        )
        # Written folders are immutable, so reuse the scan to avoid listing them again.
        if (table, paths) not in self._scans:
            self._scans[table, paths] = self._scan(
                table, paths, is_dated=UNDATED not in selected
            )
        return self._scans[table, paths]

    def path(self, folder: str) -> str:
        """Return the full path of one of a table's ``folders``."""
        return folder if ":/" in folder else f"{self.location}/{folder}"

    def periods_of(self, table: Table, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by the partition of ``table`` they belong to."""
        return dict(rows.groupBy(self._period_in(table)).count().collect())

    def stage(
        self, table: Table, rows: DataFrame, replacing: Collection[str] | None = None
    ) -> StagedWrite:
        """Stage ``rows`` to overwrite the partitions in ``replacing``, or the whole table if it is None.

        Rows that belong to any other partition are appended to it.
        """
        write_dir = f"{table.name}/write=w{uuid.uuid4().hex}"
        path = self.path(write_dir)
        rows = rows.to(table.schema)
        if table.dated_by:
            # Rebalancing avoids small files while still splitting a skewed partition across many tasks.
            rebalanced_df = rows.withColumn("period", self._period_in(table)).hint(
                "rebalance", "period"
            )
            rebalanced_df.write.partitionBy("period").parquet(path)
            partition_dirs = [
                name
                for name in files.list_directory(self.spark, path)
                if name.startswith("period=")
            ]
            new_folders = {
                name.removeprefix("period="): f"{write_dir}/{name}"
                for name in partition_dirs
            }
        else:
            rows.write.parquet(path)
            new_folders = {UNDATED: write_dir}

        current_folders = {} if replacing is None else self.folders(table)
        folders = {
            period: list(dirs)
            for period, dirs in current_folders.items()
            if period not in replacing
        }
        for period, folder in new_folders.items():
            folders.setdefault(period, []).append(folder)
        return StagedWrite(table.name, folders)

    def stage_clone(self, table: Table, source: str) -> StagedWrite:
        """Stage a writable shallow clone of Parquet data. The first merge copies it; the source is never modified."""
        return StagedWrite(
            table.name, {UNDATED: [files.qualify_path(self.spark, source)]}
        )

    def preview(self, *staged: StagedWrite) -> TableStore:
        """Return a copy of the store with the staged writes applied, so they can be read before committing."""
        snapshot = copy.copy(self)
        snapshot._version = {
            **self._version,
            "tables": {**self._version["tables"], **dict(staged)},
        }
        return snapshot

    def commit(self, *staged: StagedWrite, **notes: Any) -> None:
        """Atomically commit the staged writes and the metadata in ``notes``."""
        version = {
            **self.preview(*staged)._version,
            "number": self._version["number"] + 1,
            "notes": {**self.notes, **notes},
        }
        temp_path = f"{self._versions}/{uuid.uuid4().hex}.draft"
        files.write_text(self.spark, temp_path, json.dumps(version))
        files.publish(
            self.spark, temp_path, f"{self._versions}/{version['number']:010d}.json"
        )
        self._version, self._scans = version, {}

    def unused_folders(self) -> list[str]:
        """Return the folders that no current table references: replaced folders and uncommitted writes."""
        tables = self._version["tables"]
        referenced = {
            folder
            for periods in tables.values()
            for folders in periods.values()
            for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def find_unused(parent: str) -> Iterator[str]:
            for name in files.list_directory(self.spark, self.path(parent)):
                folder = f"{parent}/{name}"
                if folder in referenced_parents:
                    yield from find_unused(folder)
                elif folder not in referenced and not name.startswith("_"):
                    yield self.path(folder)

        return [folder for table in tables for folder in find_unused(table)]

    @property
    def _versions(self) -> str:
        return f"{self.location}/_versions"

    def _scan(self, table: Table, paths: Sequence[str], is_dated: bool) -> DataFrame:
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            ]
            return self.spark.range(0).select(*null_columns).filter("false")
        if not is_dated:
            return self.spark.read.schema(table.ddl).parquet(*paths)
        reader = self.spark.read.schema(f"{table.ddl}, write string, period date")
        # A table may share folders stored under another table's directory, so group them by base path.
        paths_by_root = groupby(sorted(paths), lambda path: path.rsplit("/", 2)[0])
        rows = union_all(
            reader.option("basePath", root).parquet(*group)
            for root, group in paths_by_root
        )
        day_column = table.dated_by if _is_dated_by_day(table) else None
        columns = (
            f"period AS `{name}`" if name == day_column else f"`{name}`"
            for name in table.schema.names
        )
        return rows.selectExpr(*columns, f"period AS {STORED_DAY}")

    def _period_in(self, table: Table) -> Column:
        return period_name(
            col(table.dated_by) if _is_dated_by_day(table) else utc_day(table.dated_by)
        )


def _is_dated_by_day(table: Table) -> bool:
    return table.schema[table.dated_by].dataType == DateType()
