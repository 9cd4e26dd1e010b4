"""Gold job: register the staging views, rebuild the marts, and publish them if data quality checks pass."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit

from tillflow.functions.measures import sum_money, sum_or_zero
from tillflow.layers.marts import build_marts
from tillflow.layers.staging import STAGING_VIEWS, register_staging_views
from tillflow.operators.keyed import union_all
from tillflow.plans.names import publish_catalog_views
from tillflow.quality.checks import STAGING_CHECKS, Check, verdicts
from tillflow.quality.declared import shop_checks
from tillflow.schemas import FCT_ORDERS, MARTS, PRODUCT_DAYS, Table
from tillflow.session import run_concurrently
from tillflow.sources.merging import stage_append
from tillflow.sources.scratch import new_scratch_path
from tillflow.sources.store import FoldersByPeriod, StagedWrite, TableStore
from tillflow.sources.tables import SilverTables, read_silver

log = logging.getLogger(__name__)

CHECK_RESULTS = Table(
    "check_results",
    "attempt int, checked_at timestamp, check_name string, failures bigint, "
    "should_warn boolean, should_error boolean",
)


@dataclass(frozen=True)
class GoldRun:
    """Result of one publish attempt. ``built`` holds the new marts even if they were not published."""

    attempt: int
    failed_checks: tuple[str, ...]
    built: TableStore

    @property
    def published(self) -> bool:
        return not self.failed_checks

    @property
    def verdicts(self) -> DataFrame:
        return self.built.read(CHECK_RESULTS).filter(f"attempt = {self.attempt}")


def build_gold(
    silver: SilverTables, gold: str, checks: Sequence[Check] = STAGING_CHECKS
) -> GoldRun:
    """Register the staging views, stage a full rebuild of all three marts, and publish them if ``checks`` pass."""
    store = TableStore(silver.orders.sparkSession, gold)
    views = register_staging_views(silver)
    staged_marts = run_concurrently(
        store.spark, lambda mart: store.stage(*mart), build_marts(silver).items()
    )
    if store.has(PRODUCT_DAYS):
        staged_marts.append(StagedWrite(PRODUCT_DAYS.name, {}))
    relations = views | read_staged_marts(store, staged_marts, checks)
    return publish_if_valid(
        store, staged_marts, {check: check.violations(relations) for check in checks}
    )


def read_staged_marts(
    store: TableStore, staged_marts: Sequence[StagedWrite], checks: Sequence[Check]
) -> dict[str, DataFrame]:
    """Return the staged marts referenced by ``checks``, keyed by name."""
    referenced_names = {
        name for check in checks for name in (check.view, *(check.target or ()))
    }
    return {
        mart.name: store.preview(*staged_marts).read(mart)
        for mart in MARTS
        if mart.name in referenced_names
    }


def publish_if_valid(
    store: TableStore,
    staged_marts: Sequence[StagedWrite],
    violations: Mapping[Check, DataFrame],
    source_folders: Mapping[str, FoldersByPeriod] | None = None,
) -> GoldRun:
    """Publish all ``staged_marts``, or keep the last published version if a check of severity 'error' fails.

    Results are appended to ``check_results`` either way. ``source_folders`` records the silver files the
    marts were built from, as the starting point for a later incremental update.
    """
    attempt = store.notes.get("attempt", 0) + 1
    staged_results, check_results = [], []
    if violations:
        results_df = verdicts(violations).selectExpr(
            "*", f"{attempt} AS attempt", "now() AS checked_at"
        )
        staged_results = [stage_append(store, CHECK_RESULTS, results_df)]
        check_results = (
            store.preview(*staged_results)
            .read(CHECK_RESULTS)
            .filter(f"attempt = {attempt}")
            .collect()
        )

    failed_checks = tuple(
        sorted(result.check_name for result in check_results if result.should_error)
    )
    passed_checks = [
        result.check_name for result in check_results if not result.failures
    ]
    run = GoldRun(attempt, failed_checks, store.preview(*staged_results, *staged_marts))
    if run.published:
        store.commit(
            *staged_results,
            *staged_marts,
            attempt=attempt,
            passed_checks=passed_checks,
            source=source_folders,
        )
        log.info("Published the marts in %s", store.location)
    else:
        store.commit(*staged_results, attempt=attempt)
        log.warning(
            "Kept the earlier marts in %s, because these checks failed: %s",
            store.location,
            ", ".join(failed_checks),
        )
    return run


def run_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    checks: Sequence[Check] = STAGING_CHECKS,
    namespace: str | None = None,
) -> GoldRun:
    """Build the marts at ``gold`` from the tables at ``silver``, with catalog views for both in ``namespace`` if set."""
    run = build_gold(read_silver(spark, silver), gold, checks)
    if namespace:
        publish_catalog_views(spark, namespace, silver, gold)
    return run


def register_marts(spark: SparkSession, gold: str) -> None:
    """Register a consistent snapshot of the published marts and ``check_results`` as temporary views."""
    store = TableStore(spark, gold)
    for table in filter(store.has, (*MARTS, CHECK_RESULTS)):
        store.read(table).createOrReplaceTempView(table.name)


def mart_totals(mart: Table, df: DataFrame) -> DataFrame:
    """Return one row with the mart's name (``relation``), row count, total orders and total revenue."""
    orders_expr, revenue_column = (
        ("1", "revenue") if mart == FCT_ORDERS else ("total_orders", "total_revenue")
    )
    return df.agg(
        lit(mart.name).alias("relation"),
        count("*").alias("row_count"),
        sum_or_zero(orders_expr).alias("orders"),
        sum_money(revenue_column).alias("revenue"),
    )


def query_gold_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold without quality checks, and return each relation's row count, plus orders and revenue for marts."""
    gold_store = run_gold(
        spark, data_dir, new_scratch_path(spark, "gold"), checks=()
    ).built
    view_summaries = [
        spark.table(view.name).selectExpr(
            f"'{view.name}' AS relation", "'view' AS kind", "count(*) AS row_count"
        )
        for view in STAGING_VIEWS
    ]
    mart_summaries = [
        mart_totals(mart, gold_store.read(mart)).withColumn("kind", lit("table"))
        for mart in MARTS
    ]
    return union_all(view_summaries + mart_summaries)


def query_dq_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold with the twelve quality checks declared in the bundled file, and return their results."""
    checks = shop_checks()
    run = run_gold(spark, data_dir, new_scratch_path(spark, "gold"), checks)
    severity_by_check = create_map(
        *(lit(value) for check in checks for value in (check.name, check.severity))
    )
    severity = severity_by_check[col("check_name")].alias("severity")
    return run.verdicts.select(
        "check_name", severity, "failures", "should_warn", "should_error"
    )
