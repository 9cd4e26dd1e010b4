"""Silver job: clean the full bronze table and upsert it into the three typed silver tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tillflow.functions.measures import (
    count_where,
    sum_money,
    paid_revenue,
    round_to_cents,
)
from tillflow.layers.silver import (
    ORDER_ROUTE,
    ROUTES,
    EventRoute,
    clean_events,
    route_events,
)
from tillflow.operators.keyed import union_all
from tillflow.schemas import (
    BRONZE_EVENTS,
    CART_EVENTS,
    ORDER_EVENTS,
    SILVER_TABLES,
    Table,
)
from tillflow.session import run_concurrently
from tillflow.sources.bronze import read_bronze
from tillflow.sources.merging import stage_upsert
from tillflow.sources.scratch import cached
from tillflow.sources.store import StagedWrite, TableStore
from tillflow.sources.tables import (
    SilverTables,
    resolve_table_path,
    open_silver_store,
    create_scratch_store,
    stage_table_import,
    read_repaired_rows,
)

log = logging.getLogger(__name__)

OnCommit = Callable[[Table], None]

_AMOUNT_COLUMNS = {CART_EVENTS: "line_total", ORDER_EVENTS: "total_amount"}


@dataclass(frozen=True)
class SilverRun:
    """Result of a silver run: its bronze input and the table snapshots before and after the merge."""

    bronze: DataFrame
    cleaned_rows: int
    processed_at: datetime
    before: TableStore
    after: TableStore

    def summary(self) -> DataFrame:
        """Return a single-row summary of the rows dropped by cleaning and the current silver totals."""
        silver_df = SilverTables.stored_in(self.after).pooled()
        return silver_df.agg(
            lit(self.bronze.count()).cast("bigint").alias("bronze_rows"),
            lit(self.cleaned_rows).cast("bigint").alias("cleaned_rows"),
            expr("bronze_rows - cleaned_rows AS dropped_rows"),
            *(
                count_where(f"kind = '{kind}'").alias(f"{kind}_rows")
                for kind in ("view", "cart", "order")
            ),
            count_where("NOT is_failed").alias("successful_orders"),
            count_where("is_failed").alias("failed_orders"),
            round_to_cents(paid_revenue()).alias("revenue"),
        )

    def merge_report(self) -> DataFrame:
        """Return merge metrics per table: row counts before and after, and rows inserted and updated."""
        return union_all(self._merge_counts(table) for table in SILVER_TABLES)

    def rows_with_action(self, table: Table) -> DataFrame:
        """Return the merged table with a ``merge_action`` column: 'inserted', 'updated' or 'kept'."""
        existing_keys = self.before.read(table).selectExpr("event_id", "true AS known")
        action = when(col("processed_at") != self.processed_at, "kept").otherwise(
            expr("if(known, 'updated', 'inserted')")
        )
        return (
            self.after.read(table)
            .join(existing_keys, "event_id", "left")
            .withColumn("merge_action", action)
            .drop("known")
        )

    def _merge_counts(self, table: Table) -> DataFrame:
        amount = (
            sum_money(_AMOUNT_COLUMNS[table])
            if table in _AMOUNT_COLUMNS
            else expr("double(NULL)")
        )
        return (
            self.after.read(table)
            .agg(
                count("*").alias("rows_after"),
                count_if(col("processed_at") == self.processed_at).alias(
                    "rows_written"
                ),
                amount.alias("amount_after"),
            )
            .withColumn(
                "rows_before", self.before.read(table).select(count("*")).scalar()
            )
            .selectExpr(
                f"'{table.name}' AS table_name",
                "rows_before",
                "rows_written - (rows_after - rows_before) AS rows_updated",
                "rows_after - rows_before AS rows_inserted",
                "rows_after",
                "amount_after",
            )
        )


def merge_into_silver(
    events: DataFrame,
    silver: str,
    routes: Sequence[EventRoute] = ROUTES,
    on_commit: OnCommit | None = None,
    cleaned: DataFrame | None = None,
) -> SilverRun:
    """Clean bronze ``events`` and upsert them into the tables at ``silver``, creating any missing tables.

    The merge key is ``event_id``, so reruns are idempotent except for ``processed_at``. Each table is
    committed separately, and ``on_commit`` is called after each commit. A failure between commits leaves
    each table either unchanged or fully updated; rerun the job to recover.

    To reuse the cleaned events afterwards, cache them and pass them as ``cleaned``. They must be the
    result of ``clean_events`` on ``events`` and any repaired rows stored in ``silver``.
    """
    store = open_silver_store(events.sparkSession, silver)
    before = store.preview()
    processed_at = datetime.now(UTC)

    with (
        cached(clean_events(events, read_repaired_rows(store)))
        if cleaned is None
        else nullcontext(cleaned)
    ) as cleaned_df:
        route_count_exprs = (
            f"count_if({route.accepts}) AS `{route.noun}`" for route in routes
        )
        row_counts = cleaned_df.selectExpr(
            "count(*) AS cleaned", *route_count_exprs
        ).first()

        def stage_route_upsert(route: EventRoute) -> StagedWrite:
            routed_df = route_events(cleaned_df, route, processed_at)
            return stage_upsert(
                store,
                route.table,
                routed_df,
                ["event_id"],
                key_count=row_counts[route.noun],
            )

        staged_writes = run_concurrently(store.spark, stage_route_upsert, routes)

    for route, staged_write in zip(routes, staged_writes):
        store.commit(staged_write, merged_in_full=True)
        log.info(
            "%s %s in %s",
            "Merged" if before.has(route.table) else "Created",
            route.table.name,
            silver,
        )
        if on_commit:
            on_commit(route.table)
    return SilverRun(events, row_counts.cleaned, processed_at, before, store)


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver: str,
    routes: Sequence[EventRoute] = ROUTES,
    on_commit: OnCommit | None = None,
    sink_format: str = "parquet",
) -> SilverRun:
    """Merge a committed snapshot of the table at ``bronze_path`` into the tables at ``silver``."""
    return merge_into_silver(
        read_bronze(spark, bronze_path, sink_format), silver, routes, on_commit
    )


def bootstrap_silver(
    spark: SparkSession, views_path: str, carts_path: str, orders_path: str, silver: str
) -> None:
    """Initialise a new store at ``silver`` from three existing Parquet or Delta tables without modifying them."""
    store = open_silver_store(spark, silver)
    store.commit(
        *(
            stage_table_import(store, *source)
            for source in zip(SILVER_TABLES, (views_path, carts_path, orders_path))
        )
    )


def query_silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into new silver tables and summarise the run."""
    silver = create_scratch_store(spark, data_dir, "silver")
    return run_silver(
        spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS), silver
    ).summary()


def query_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into clones of the silver tables and return merge metrics for each."""
    silver = create_scratch_store(spark, data_dir, "silver", cloning=SILVER_TABLES)
    return run_silver(
        spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS), silver
    ).merge_report()


def query_silver_upsert_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze twice and return metrics for the second merge, which must not insert rows or inflate totals."""
    bronze_path = resolve_table_path(spark, data_dir, BRONZE_EVENTS)
    silver = create_scratch_store(spark, data_dir, "silver")
    run_silver(spark, bronze_path, silver)
    return run_silver(spark, bronze_path, silver).merge_report()


def query_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a clone of the order table and return each row with its merge action."""
    silver = create_scratch_store(spark, data_dir, "silver", cloning=[ORDER_EVENTS])
    run = run_silver(
        spark,
        resolve_table_path(spark, data_dir, BRONZE_EVENTS),
        silver,
        routes=[ORDER_ROUTE],
    )
    return run.rows_with_action(ORDER_EVENTS).drop("processed_at")
