"""Simulate failure recovery: inject a failure between two commits of the silver job, then retry it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.measures import count_where, paid_revenue
from tillflow.functions.utc import utc_day
from tillflow.plans.silver import SilverRun, run_silver
from tillflow.schemas import BRONZE_EVENTS, PAGE_VIEWS, SILVER_TABLES, Table
from tillflow.sources.tables import (
    SilverTables,
    resolve_table_path,
    read_silver,
    create_scratch_store,
)


class SimulatedFailure(Exception):
    """Raised to abort the first attempt of a recovery simulation."""


def interrupt_silver(
    spark: SparkSession, bronze: str, silver: str, after: Table
) -> None:
    """Run the silver job, and abort it as soon as the table ``after`` is committed."""

    def inject_failure(table: Table) -> None:
        if table == after:
            raise SimulatedFailure(table.name)

    with suppress(SimulatedFailure):
        run_silver(spark, bronze, silver, on_commit=inject_failure)


def simulate_retry(
    spark: SparkSession, bronze: str, silver: str, after: Table = PAGE_VIEWS
) -> SilverRun:
    """Interrupt the silver job and retry it without cleanup, as a scheduler would."""
    interrupt_silver(spark, bronze, silver, after)
    return run_silver(spark, bronze, silver)


def control_totals(silver: SilverTables) -> DataFrame:
    """Return per-table row counts and revenue by event date, for reconciling two silver snapshots."""
    return (
        silver.pooled()
        .groupBy(utc_day().alias("event_date"))
        .agg(
            *(
                count_where(f"kind = '{kind}'").alias(f"{kind}s")
                for kind in ("view", "cart", "order")
            ),
            paid_revenue().alias("revenue"),
        )
    )


def query_refresh_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a retry on copies of the silver tables, and return their control totals."""
    silver = create_scratch_store(spark, data_dir, "silver", cloning=SILVER_TABLES)
    simulate_retry(spark, resolve_table_path(spark, data_dir, BRONZE_EVENTS), silver)
    return control_totals(read_silver(spark, silver))
