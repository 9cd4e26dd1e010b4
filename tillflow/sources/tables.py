"""Readers for the shop's tables in a data directory.

A table may be stored as plain Parquet at ``<table>.parquet``, as a Delta table or ingest output at
``<table>``, or in the ``TableStore`` written by the silver and gold jobs. Every report supports all of these.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.operators.keyed import union_all
from tillflow.schemas import (
    BRONZE_EVENTS,
    REPAIRED_EVENTS,
    SILVER_TABLES,
    TOPIC_MESSAGES,
    Table,
)
from tillflow.sources import files, scratch
from tillflow.sources.bronze import read_declared_columns
from tillflow.sources.store import STORED_DAY, StagedWrite, TableStore


class SilverTables(NamedTuple):
    """The three typed event tables. Date-partitioned tables also include the ``stored_day`` column."""

    views: DataFrame
    carts: DataFrame
    orders: DataFrame

    @classmethod
    def stored_in(
        cls, store: TableStore, periods: Collection[str] | None = None
    ) -> SilverTables:
        """Read the three tables from a store, optionally limited to ``periods``."""
        return cls(*(store.read_dated(table, periods) for table in SILVER_TABLES))

    def pooled(self) -> DataFrame:
        """Union the three tables, adding a ``kind`` column of 'view', 'cart' or 'order'."""
        kinds = ("view", "cart", "order")
        return union_all(
            df.withColumn("kind", lit(kind)) for kind, df in zip(kinds, self)
        )


def get_parquet_path(data_dir: str, table: Table) -> str:
    """Return the path of a table stored as plain Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, table: Table) -> str:
    """Return the path from ``get_parquet_path`` if it exists, otherwise the folder named after the table."""
    parquet_path = get_parquet_path(data_dir, table)
    return (
        parquet_path
        if files.exists(spark, parquet_path)
        else parquet_path.removesuffix(".parquet")
    )


def read_files(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read plain Parquet or Delta with a table's declared schema. Delta requires its connector to be installed."""
    if not files.is_delta(spark, location):
        return spark.read.schema(table.ddl).parquet(location)
    declared_columns = (col(field.name).cast(field.dataType) for field in table.schema)
    return spark.read.format("delta").load(location).select(*declared_columns)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Return a table's current rows, with its declared schema."""
    return read_partitioned_table(spark, data_dir, table).drop(STORED_DAY)


def read_partitioned_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Like ``read_table``, but include the partition column ``stored_day`` for date-partitioned tables."""
    return _read_current_rows(TableStore(spark, data_dir), table)


def read_silver(spark: SparkSession, data_dir: str) -> SilverTables:
    """Return the three event tables. Those written by this library's jobs are read from the same snapshot."""
    store = TableStore(spark, data_dir)
    return SilverTables(*(_read_current_rows(store, table) for table in SILVER_TABLES))


def open_silver_store(spark: SparkSession, location: str) -> TableStore:
    """Open a silver store for merging, failing if new, empty tables would shadow external tables at that location."""
    store = TableStore(spark, location)
    for table in SILVER_TABLES:
        if not store.has(table) and (path := _find_external_path(store, table)):
            raise FileExistsError(
                f"{path} was not written by this library; adopt it into a new location first"
            )
    return store


def union_event_tables(store: TableStore) -> DataFrame:
    """Union a store's three event tables, adding a ``table_name`` column to identify the source."""
    return union_all(
        store.read(table).withColumn("table_name", lit(table.name))
        for table in SILVER_TABLES
    )


def read_repaired_rows(store: TableStore) -> DataFrame | None:
    """Return the repaired bronze rows in a silver store, or None if that table does not exist."""
    return store.read(REPAIRED_EVENTS) if store.has(REPAIRED_EVENTS) else None


def stage_table_import(store: TableStore, table: Table, source: str) -> StagedWrite:
    """Stage a new writable table from the Parquet or Delta table at ``source``, which is never modified."""
    if store.has(table):
        raise FileExistsError(f"{store.location} already holds {table.name}")
    rows = read_files(store.spark, source, table)
    return (
        store.stage(table, rows)
        if files.is_delta(store.spark, source)
        else store.stage_clone(table, source)
    )


def create_scratch_store(
    spark: SparkSession, data_dir: str, label: str, cloning: Iterable[Table] = ()
) -> str:
    """Return a new store location for tables derived from ``data_dir``, with writable clones of ``cloning``."""
    source_store = TableStore(spark, data_dir)
    store = TableStore(spark, scratch.new_scratch_path(spark, label))

    def clone_table(table: Table) -> StagedWrite:
        if source_store.has(table):
            return store.stage(table, source_store.read(table))
        return stage_table_import(
            store, table, _require_external_path(source_store, table)
        )

    store.commit(*map(clone_table, cloning))
    return store.location


def _read_current_rows(store: TableStore, table: Table) -> DataFrame:
    if store.has(table):
        return store.read_dated(table)
    location = _require_external_path(store, table)
    if table == BRONZE_EVENTS:
        return read_declared_columns(store.spark, location)
    return read_files(store.spark, location, table)


def _require_external_path(store: TableStore, table: Table) -> str:
    if location := _find_external_path(store, table):
        return location
    raise FileNotFoundError(f"There is no table {table.name} in {store.location}")


def _find_external_path(store: TableStore, table: Table) -> str | None:
    """Return the path of a table not managed by the store, or None.

    Any other folder named after the table contains uncommitted writes.
    """
    location = resolve_table_path(store.spark, store.location, table)
    is_parquet = location == get_parquet_path(store.location, table) or table in (
        TOPIC_MESSAGES,
        BRONZE_EVENTS,
    )
    return location if is_parquet or files.is_delta(store.spark, location) else None
