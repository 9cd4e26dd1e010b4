"""Erasure of shopper data from bronze, silver and gold, so that a refresh or replay cannot restore it.

A shopper is identified by a non-null, non-empty user ID, ignoring ASCII case. The job rewrites the affected files
without the shopper's rows and switches readers to the new files. Superseded files are reported but not deleted:
the storage owner must delete them once no reader needs them.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, translate

from tillflow.functions.measures import count_where, sum_money, sum_or_zero
from tillflow.functions.utc import to_epoch_micros, utc_day
from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import union_all
from tillflow.plans.gold import run_gold
from tillflow.plans.incremental import baseline_of
from tillflow.schemas import (
    BRONZE_EVENTS,
    FCT_ORDERS,
    MARTS,
    REFUND_EVENTS,
    REPAIRED_EVENTS,
    SILVER_TABLES,
    Table,
)
from tillflow.session import run_concurrently
from tillflow.sources import files
from tillflow.sources.bronze import (
    INGEST_DATE,
    BronzeFiles,
    read_declared_columns,
    read_bronze_merged_schema,
    write_daily_partitions,
)
from tillflow.sources.scratch import ScratchDirectory, materialize, temporary_folder
from tillflow.sources.store import UNDATED, StagedWrite, TableStore
from tillflow.sources.tables import resolve_table_path, open_silver_store, read_table

# All tables in the silver store that can contain shopper data.
_PERSONAL_TABLES = (
    *SILVER_TABLES,
    *map(baseline_of, SILVER_TABLES),
    REFUND_EVENTS,
    REPAIRED_EVENTS,
)


class IncompleteErasureError(RuntimeError):
    """Raised when an erased shopper still has readable rows, for example because new ones have just arrived."""


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold locations, and the optional namespace that gold is published to."""

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    sink_format: str = "parquet"
    namespace: str | None = None

    def event_tables(self) -> dict[str, DataFrame]:
        """Return the current bronze and silver tables, keyed by name."""
        store = open_silver_store(self.spark, self.silver)
        silver_tables = {
            table.name: store.read(table)
            for table in _PERSONAL_TABLES
            if store.has(table)
        }
        return {
            BRONZE_EVENTS.name: read_declared_columns(
                self.spark, self.bronze, self.sink_format
            ),
            **silver_tables,
        }

    def marts(self) -> dict[str, DataFrame]:
        store = TableStore(self.spark, self.gold)
        return {mart.name: store.read(mart) for mart in MARTS}

    def superseded(self) -> list[str]:
        """Return the files and folders that are no longer referenced by any table."""
        stores = (
            TableStore(self.spark, location) for location in (self.silver, self.gold)
        )
        folders = [folder for store in stores for folder in store.unused_folders()]
        return (
            BronzeFiles.at(self.spark, self.bronze, self.sink_format).unused() + folders
        )


def shopper() -> Column:
    """Return the shopper ID: ``user_id`` with ASCII letters lowercased, or null if it is null or empty."""
    return nullif(
        translate("user_id", string.ascii_uppercase, string.ascii_lowercase), lit("")
    ).alias("shopper")


def shopper_activity(lake: Lake) -> DataFrame:
    """Return each ``shopper`` with their ``last_seen`` time and a row count column named after each table.

    Anonymous rows are grouped under a null shopper.
    """
    tables = lake.event_tables()
    records = union_all(
        df.select(shopper(), "kafka_timestamp", lit(name).alias("relation"))
        for name, df in tables.items()
    )
    return records.groupBy("shopper").agg(
        F.max(to_epoch_micros("kafka_timestamp")).alias("last_seen"),
        *(count_where(f"relation = '{name}'").alias(name) for name in tables),
    )


def inactive_shoppers(
    lake: Lake, retention: timedelta, activity: DataFrame | None = None
) -> DataFrame:
    """Return the ``user_id`` of each shopper last seen more than ``retention`` before the lake's latest record.

    This scans ``shopper_activity`` twice, so consider materializing it and passing it as ``activity``.
    """
    if activity is None:
        activity = shopper_activity(lake)
    cutoff = activity.select(F.max("last_seen")).scalar() - retention // timedelta(
        microseconds=1
    )
    return activity.filter(col("last_seen") < cutoff).selectExpr("shopper AS user_id")


def erase_shoppers(
    lake: Lake, selection: DataFrame | timedelta, activity: DataFrame | None = None
) -> list[str]:
    """Erase the shoppers in a DataFrame of ``user_id`` values, or those inactive for longer than a retention period.

    Only the files and date partitions containing their rows are rewritten. Gold is rebuilt without data quality
    checks. Returns the superseded paths, which still contain the erased rows until they are deleted. Every step is
    idempotent, so an interrupted erasure can be completed by rerunning it.

    Pass a freshly materialized ``shopper_activity`` as ``activity`` to avoid recomputing it.
    """
    with temporary_folder(lake.spark, "erasure") as temp_dir:
        if isinstance(selection, timedelta):
            if activity is None:
                activity = materialize(
                    shopper_activity(lake).select("shopper", "last_seen"), temp_dir
                )
            selection = inactive_shoppers(lake, selection, activity)
        shoppers = _ShopperSet(
            materialize(selection.select(shopper()).dropna().distinct(), temp_dir)
        )
        _erase_from_bronze(lake, shoppers)
        _erase_from_silver(lake, shoppers)
        run_gold(
            lake.spark, lake.silver, lake.gold, checks=(), namespace=lake.namespace
        )

        tables = [*lake.event_tables().values(), lake.marts()[FCT_ORDERS.name]]
        if remaining := shoppers.rows_in(
            union_all(df.select("user_id") for df in tables)
        ).count():
            raise IncompleteErasureError(
                f"{remaining} rows of the erased shoppers remain; run the erasure again"
            )
    return lake.superseded()


class _ShopperSet:
    """A materialized set of shopper IDs used to filter large tables."""

    def __init__(self, shoppers: DataFrame) -> None:
        self._shoppers = shoppers.toDF("_shopper")
        self._count = shoppers.count()

    def rows_in(self, rows: DataFrame) -> DataFrame:
        candidates = filter_possible_matches(
            rows.withColumn("_shopper", shopper()),
            self._shoppers,
            ["_shopper"],
            self._count,
        )
        return candidates.join(self._shoppers, "_shopper", "left_semi")

    def removed_from(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._shoppers, shopper() == col("_shopper"), "left_anti")


def _erase_from_bronze(lake: Lake, shoppers: _ShopperSet) -> None:
    events = read_declared_columns(lake.spark, lake.bronze, lake.sink_format).select(
        "user_id", "_metadata.file_path"
    )
    bronze_files = BronzeFiles.at(lake.spark, lake.bronze, lake.sink_format)
    affected = {
        files.uri_to_path(row.file_path)
        for row in shoppers.rows_in(events).select("file_path").distinct().collect()
    }
    if paths := sorted(affected.intersection(bronze_files.current)):
        retained = shoppers.removed_from(bronze_files.whole_rows(paths)).withColumn(
            INGEST_DATE, utc_day("ingested_at")
        )
        with bronze_files.replacing(paths) as output_dir:
            write_daily_partitions(
                retained.hint("rebalance", INGEST_DATE), output_dir, lake.sink_format
            )


def _erase_from_silver(lake: Lake, shoppers: _ShopperSet) -> None:
    store = open_silver_store(lake.spark, lake.silver)

    def stage_rewrite(table: Table) -> StagedWrite | None:
        days = store.periods_of(table, shoppers.rows_in(store.read(table)))
        periods = None if UNDATED in store.folders(table) else days
        return (
            store.stage(
                table, shoppers.removed_from(store.read(table, periods)), periods
            )
            if days
            else None
        )

    if staged := list(
        filter(
            None,
            run_concurrently(
                lake.spark, stage_rewrite, filter(store.has, _PERSONAL_TABLES)
            ),
        )
    ):
        store.commit(*staged)


def _copy_lake(spark: SparkSession, data_dir: str, folder: str) -> Lake:
    """Copy bronze and silver into ``folder`` and build gold there."""
    lake = Lake(spark, *(f"{folder}/{layer}" for layer in ("bronze", "silver", "gold")))
    read_bronze_merged_schema(
        spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS)
    ).write.parquet(lake.bronze)
    store = TableStore(spark, lake.silver)
    silver_tables = {
        table: read_table(spark, data_dir, table) for table in SILVER_TABLES
    }
    store.commit(
        *run_concurrently(spark, lambda item: store.stage(*item), silver_tables.items())
    )
    run_gold(spark, lake.silver, lake.gold, checks=())
    return lake


def _summarize_lake(lake: Lake, activity: DataFrame) -> DataFrame:
    """Return row and shopper counts per table, aggregated from ``activity``, and row count and revenue per mart."""
    table_names = activity.drop("shopper", "last_seen").columns
    totals = activity.agg(
        *(sum_or_zero(name).alias(f"{name}_rows") for name in table_names),
        *(
            count_where(f"{name} > 0 AND shopper IS NOT NULL").alias(f"{name}_shoppers")
            for name in table_names
        ),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_rows, {name}_shoppers" for name in table_names
    )
    summaries = [
        totals.selectExpr(
            f"stack({len(table_names)}, {stack_args}) AS (relation, row_count, shoppers)"
        )
    ]
    for name, df in lake.marts().items():
        revenue = sum_money(
            "revenue" if name == FCT_ORDERS.name else "total_revenue"
        ).alias("revenue")
        summaries.append(
            df.agg(lit(name).alias("relation"), count("*").alias("row_count"), revenue)
        )
    return union_all(summaries)


def query_shopper_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase shoppers inactive for over 30 days from a copy of the lake, and compare each table before and after."""
    scratch = ScratchDirectory(spark, "erasure")
    lake = _copy_lake(spark, data_dir, scratch.location)
    # The activity data contains the erased shoppers' IDs, so it must be deleted when the erasure finishes.
    with temporary_folder(spark, "activity") as temp_dir:
        activity = materialize(shopper_activity(lake), temp_dir)
        summary_before = materialize(_summarize_lake(lake, activity), scratch.location)
        scratch.remove(erase_shoppers(lake, timedelta(days=30), activity))
    return (
        summary_before.alias("before")
        .join(_summarize_lake(lake, shopper_activity(lake)).alias("after"), "relation")
        .selectExpr(
            "relation",
            "before.row_count AS rows_before",
            "after.row_count AS rows_after",
            "before.shoppers - after.shoppers AS shoppers_erased",
            "after.revenue AS revenue_after",
        )
    )
