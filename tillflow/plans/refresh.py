"""End-to-end pipeline runs. Each is scheduler-agnostic and safe to retry after a failure."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillflow.layers.silver import count_table_rows
from tillflow.operators.keyed import union_all
from tillflow.plans.gold import GoldRun, build_gold
from tillflow.plans.gold_update import update_gold
from tillflow.plans.incremental import merge_unread
from tillflow.plans.names import publish_catalog_views
from tillflow.plans.silver import OnCommit, merge_into_silver
from tillflow.quality.checks import STAGING_CHECKS, Check
from tillflow.schemas import (
    BRONZE_EVENTS,
    DIM_PRODUCT_PERFORMANCE,
    FCT_CONVERSION_FUNNEL,
    MARTS,
    SILVER_TABLES,
)
from tillflow.sources.bronze import read_bronze
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.store import TableStore
from tillflow.sources.tables import (
    SilverTables,
    resolve_table_path,
    create_scratch_store,
)
from tillflow.sources.topic import Topic, open_exported_topic
from tillflow.streaming.ingest import ingest_available_now


@dataclass(frozen=True)
class RefreshRun:
    """Result of a refresh: the input bronze snapshot, the resulting silver tables, and the gold run."""

    bronze: DataFrame
    silver: TableStore
    gold: GoldRun

    @property
    def ok(self) -> bool:
        """Whether the new marts passed validation and were published."""
        return self.gold.published

    def report(self) -> DataFrame:
        """Return the row count of every silver table and mart, and the failure count of every check."""
        layers = {
            "silver": (self.silver, SILVER_TABLES),
            "gold": (self.gold.built, MARTS),
        }
        row_counts = [
            count_table_rows(
                {table.name: store.read(table) for table in tables}
            ).selectExpr(
                f"'{stage}' AS stage",
                "table_name AS item",
                "row_count AS n",
                "true AS ok",
            )
            for stage, (store, tables) in layers.items()
        ]
        check_results_df = self.gold.verdicts.selectExpr(
            "'check' AS stage",
            "check_name AS item",
            "failures AS n",
            "NOT should_error AS ok",
        )
        return union_all([*row_counts, check_results_df])


def refresh(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    *,
    incremental: bool = False,
    sink_format: str = "parquet",
    checks: Sequence[Check] = STAGING_CHECKS,
    namespace: str | None = None,
    on_commit: OnCommit | None = None,
) -> RefreshRun:
    """Run the hourly refresh: check bronze, merge silver, rebuild gold, and validate before publishing.

    Raises ``BronzeNotReady`` before writing anything if bronze has no data. Ingestion can run
    concurrently: all tables are built from the bronze snapshot taken at the start. A full run merges all of
    bronze, calls ``on_commit`` for each table, and rebuilds the marts. An ``incremental`` run produces the
    same tables from only the data ingested since the last run. If ``namespace`` is set, the staging views and
    the last published marts are registered there as persistent catalog views.
    """
    bronze_df = read_bronze(spark, bronze, sink_format)
    if incremental:
        silver_store = merge_unread(bronze_df, silver, sink_format=sink_format)
        gold_run = update_gold(silver_store, gold, checks)
    else:
        silver_store = merge_into_silver(bronze_df, silver, on_commit=on_commit).after
        gold_run = build_gold(SilverTables.stored_in(silver_store), gold, checks)
    if namespace:
        publish_catalog_views(spark, namespace, silver, gold)
    return RefreshRun(bronze_df, silver_store, gold_run)


def replay(
    spark: SparkSession, bronze: str, silver: str, gold: str, **options: Any
) -> RefreshRun:
    """Rebuild silver and gold from bronze alone. Both locations must be empty, so no stale data carries over."""
    for location, tables in ((silver, SILVER_TABLES), (gold, MARTS)):
        store = TableStore(spark, location)
        if any(store.has(table) for table in tables):
            raise FileExistsError(
                f"A replay needs an empty location, but {location} holds tables"
            )
    return refresh(spark, bronze, silver, gold, **options)


def topic_to_gold(
    spark: SparkSession,
    topic: Topic,
    bronze: str,
    checkpoint: str,
    silver: str,
    gold: str,
    **options: Any,
) -> RefreshRun:
    """Ingest all available topic messages, resuming from ``checkpoint``, then ``refresh`` with the given options."""
    ingest_available_now(
        spark,
        topic,
        bronze,
        checkpoint,
        sink_format=options.get("sink_format", "parquet"),
    )
    return refresh(spark, bronze, silver, gold, **options)


def query_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh on copies of the silver tables, and return its report."""
    silver = create_scratch_store(spark, data_dir, "silver", cloning=SILVER_TABLES)
    return refresh(
        spark,
        resolve_table_path(spark, data_dir, BRONZE_EVENTS),
        silver,
        new_scratch_path(spark, "gold"),
    ).report()


def query_replay_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay bronze into new locations, and return the resulting product mart."""
    silver = create_scratch_store(spark, data_dir, "silver")
    run = replay(
        spark,
        resolve_table_path(spark, data_dir, BRONZE_EVENTS),
        silver,
        new_scratch_path(spark, "gold"),
    )
    return run.gold.built.read(DIM_PRODUCT_PERFORMANCE)


def query_topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the topic through to gold, and return the resulting daily funnel."""
    silver = create_scratch_store(spark, data_dir, "silver")
    bronze, checkpoint, gold = (
        new_scratch_path(spark, label) for label in ("bronze", "progress", "gold")
    )
    run = topic_to_gold(
        spark, open_exported_topic(spark, data_dir), bronze, checkpoint, silver, gold
    )
    return run.gold.built.read(FCT_CONVERSION_FUNNEL)
