"""Incrementally update gold from silver changes, with exactly the same result as a full rebuild.

A full rebuild rewrites every order and shuffles all history for distinct counts and uniqueness checks. An
incremental update rewrites the changed days and scans only a few columns of the rest:

- The fact table, funnel and daily product totals are recomputed for the days whose files changed.
- Unique viewer counts are adjusted by looking up only the product-user pairs whose views changed.
- Uniqueness checks that previously passed run only on changed values, since no others can be duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, try_divide

from tillflow.functions.measures import (
    count_where,
    sum_money,
    paid_revenue,
    sum_or_zero,
)
from tillflow.functions.utc import utc_day
from tillflow.layers.marts import (
    build_marts,
    sort_by_revenue_desc,
    conversion_funnel,
    build_mart_inputs,
    with_sales_totals,
)
from tillflow.layers.staging import STAGING_VIEWS, register_staging_views
from tillflow.operators.bloom import filter_exact_matches
from tillflow.operators.keyed import union_all
from tillflow.plans.gold import GoldRun, publish_if_valid, read_staged_marts
from tillflow.plans.incremental import last_ingestion_midnight, merge_unread
from tillflow.quality.checks import STAGING_CHECKS, Check
from tillflow.schemas import (
    BRONZE_EVENTS,
    DIM_PRODUCT_PERFORMANCE,
    FCT_CONVERSION_FUNNEL,
    FCT_ORDERS,
    ORDER_EVENTS,
    PAGE_VIEWS,
    PRODUCT_COLUMNS,
    PRODUCT_DAYS,
    SILVER_TABLES,
    Table,
)
from tillflow.session import run_concurrently
from tillflow.sources.bronze import read_bronze
from tillflow.sources.scratch import materialize, new_scratch_path, temporary_folder
from tillflow.sources.store import FoldersByPeriod, StagedWrite, TableStore, period_name
from tillflow.sources.tables import (
    SilverTables,
    resolve_table_path,
    create_scratch_store,
)


class MartWrite(NamedTuple):
    """Rows that overwrite the mart partitions in ``replacing``, or the whole mart if it is None."""

    mart: Table
    rows: DataFrame
    replacing: Collection[str] | None = None


@dataclass(frozen=True)
class SilverChange:
    """Two silver snapshots to compare, and a scratch directory for intermediate results."""

    before: TableStore
    after: TableStore
    scratch: str

    def periods(self, tables: Collection[Table]) -> set[str]:
        """Return the period partitions whose files differ between the snapshots in any of ``tables``."""
        return {
            period
            for table in tables
            for diff in self._unshared(table)
            for period in diff.folders(table)
        }

    def net_rows(self, table: Table, columns: Sequence[str]) -> DataFrame:
        """Return the values of ``columns`` whose row count changed, with the difference as ``net``."""
        removed_df, added_df = (
            diff.read(table).select(*columns) for diff in self._unshared(table)
        )
        deltas_df = added_df.withColumn("net", lit(1)).union(
            removed_df.withColumn("net", lit(-1))
        )
        return materialize(
            deltas_df.groupBy(*columns)
            .agg(F.sum("net").alias("net"))
            .filter("net != 0"),
            self.scratch,
        )

    def _unshared(self, table: Table) -> tuple[TableStore, TableStore]:
        """Return two stores: one with the table's removed folders and one with its added folders."""

        def subtract_folders(
            left: FoldersByPeriod, right: FoldersByPeriod
        ) -> TableStore:
            diff = {
                period: sorted({*folders} - {*right.get(period, ())})
                for period, folders in left.items()
            }
            return self.after.preview(
                StagedWrite(
                    table.name,
                    {period: folders for period, folders in diff.items() if folders},
                )
            )

        before = self.before.folders(table)
        after = self.after.folders(table)
        return subtract_folders(before, after), subtract_folders(after, before)


def update_gold(
    silver: TableStore, gold: str, checks: Sequence[Check] = STAGING_CHECKS
) -> GoldRun:
    """Incrementally update the last published marts, with the same result as ``build_gold``.

    Falls back to a full rebuild on the first run, after a ``build_gold``, or if silver files that the
    published marts were built from have since been removed.
    """
    store = TableStore(silver.spark, gold)
    views = register_staging_views(SilverTables.stored_in(silver))
    incremental_violations = {}
    with temporary_folder(silver.spark, "gold-update") as scratch_dir:
        if previous_silver := _get_previous_silver(store, silver):
            change = SilverChange(previous_silver, silver, scratch_dir)
            writes = _plan_incremental_writes(store, change)
            passed_checks = [
                check for check in checks if check.name in store.notes["passed_checks"]
            ]
            uniqueness_checks = [
                check
                for check in passed_checks
                if check.kind == "unique" and check.view in views
            ]
            incremental_violations = {
                check: _find_new_duplicates(check, views, change)
                for check in uniqueness_checks
            }
        else:
            writes = _plan_full_writes(silver)
        staged_marts = run_concurrently(
            silver.spark, lambda write: store.stage(*write), writes
        )
        relations = views | read_staged_marts(store, staged_marts, checks)
        violations = {
            check: check.violations(relations) for check in checks
        } | incremental_violations
        source_folders = {table.name: silver.folders(table) for table in SILVER_TABLES}
        return publish_if_valid(store, staged_marts, violations, source_folders)


def _get_previous_silver(gold: TableStore, silver: TableStore) -> TableStore | None:
    """Return the silver snapshot the published marts were built from, or None if it is missing or not comparable."""
    if not (gold.notes.get("source") and gold.has(PRODUCT_DAYS)):
        return None
    previous = silver.preview(
        *(StagedWrite(*entry) for entry in gold.notes["source"].items())
    )
    is_comparable = all(
        snapshot.is_readable_by_period(table)
        for snapshot in (previous, silver)
        for table in SILVER_TABLES
    )
    return previous if is_comparable else None


def _plan_full_writes(silver: TableStore) -> list[MartWrite]:
    events = SilverTables.stored_in(silver)
    return [
        MartWrite(table, df)
        for table, df in {
            **build_marts(events),
            PRODUCT_DAYS: _aggregate_product_days(events),
        }.items()
    ]


def _plan_incremental_writes(gold: TableStore, change: SilverChange) -> list[MartWrite]:
    order_periods = change.periods([ORDER_EVENTS])
    changed_periods = change.periods(SILVER_TABLES)
    *_, changed_fact_df = build_mart_inputs(
        SilverTables.stored_in(change.after, order_periods)
    )
    events = SilverTables.stored_in(change.after, changed_periods)
    unchanged_funnel_df = gold.read(FCT_CONVERSION_FUNNEL).filter(
        ~period_name(col("event_date")).isin(changed_periods)
    )
    funnel_df = unchanged_funnel_df.unionByName(
        conversion_funnel(*build_mart_inputs(events))
    )

    changed_totals_df = materialize(_aggregate_product_days(events), change.scratch)
    totals_df = gold.read(
        PRODUCT_DAYS, gold.folders(PRODUCT_DAYS).keys() - changed_periods
    ).unionByName(changed_totals_df)
    previous_viewers_df = gold.read(DIM_PRODUCT_PERFORMANCE).select(
        *PRODUCT_COLUMNS, "unique_viewers"
    )
    traffic_df = (
        union_all([totals_df, previous_viewers_df, _compute_viewer_deltas(change)])
        .groupBy(*PRODUCT_COLUMNS)
        .agg(
            F.sum("views").alias("total_views"),
            F.sum("unique_viewers").alias("unique_viewers"),
        )
        .filter("total_views > 0")
    )
    sales_df = totals_df.groupBy("product_id").agg(
        F.sum("cart_adds").alias("total_cart_adds"),
        F.sum("orders").alias("total_orders"),
        F.sum("units").alias("total_units_sold"),
        sum_money("revenue").alias("total_revenue"),
        try_divide(sum_money("amount"), F.sum("orders")).alias("avg_order_value"),
    )
    return [
        MartWrite(FCT_ORDERS, changed_fact_df, order_periods),
        MartWrite(FCT_CONVERSION_FUNNEL, funnel_df.orderBy(desc("event_date"))),
        MartWrite(
            DIM_PRODUCT_PERFORMANCE,
            sort_by_revenue_desc(with_sales_totals(traffic_df, sales_df)),
        ),
        MartWrite(PRODUCT_DAYS, changed_totals_df, changed_periods),
    ]


def _aggregate_product_days(events: SilverTables) -> DataFrame:
    """Aggregate the product mart's additive measures by day. Unlike a running total, these can recover from a NaN."""
    return (
        events.pooled()
        .groupBy(utc_day().alias("day"), *PRODUCT_COLUMNS)
        .agg(
            count_where("kind = 'view'").alias("views"),
            count_where("kind = 'cart'").alias("cart_adds"),
            count_where("kind = 'order'").alias("orders"),
            sum_or_zero("if(kind = 'order', quantity, NULL)").alias("units"),
            paid_revenue().alias("revenue"),
            sum_money("total_amount").alias("amount"),
        )
    )


def _compute_viewer_deltas(change: SilverChange) -> DataFrame:
    """Return the viewer delta per changed product-user pair: 1 for a new viewer, -1 for a removed one, otherwise 0."""
    key_columns = [*PRODUCT_COLUMNS, "user_id"]
    changed_df = change.net_rows(PAGE_VIEWS, key_columns)
    current_df = filter_exact_matches(
        change.after.read(PAGE_VIEWS), changed_df, key_columns, changed_df.count()
    )
    return (
        union_all([changed_df, current_df.select(*key_columns, lit(1).alias("view"))])
        .groupBy(*key_columns)
        .agg(
            expr(
                "int(count(view) > 0) - int(count(view) - sum(net) > 0) AS unique_viewers"
            )
        )
    )


def _find_new_duplicates(
    check: Check, views: Mapping[str, DataFrame], change: SilverChange
) -> DataFrame:
    table = next(view.source for view in STAGING_VIEWS if view.name == check.view)
    if check.column not in table.schema.names:
        return check.violations(views)
    changed_df = change.net_rows(table, [check.column])
    return check.violations(
        {
            check.view: filter_exact_matches(
                views[check.view], changed_df, [check.column], changed_df.count()
            )
        }
    )


def query_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold without quality checks, update it with the last day of ingestion, and return the product mart."""
    bronze = read_bronze(spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS))
    silver = create_scratch_store(spark, data_dir, "silver")
    gold = new_scratch_path(spark, "gold")
    for cutoff in (last_ingestion_midnight(bronze), None):
        update_gold(merge_unread(bronze, silver, cutoff), gold, checks=())
    return TableStore(spark, gold).read(DIM_PRODUCT_PERFORMANCE)
