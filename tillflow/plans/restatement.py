"""Restate the daily funnel partitions affected by late-arriving and corrected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillflow.functions.utc import utc_day
from tillflow.layers.marts import (
    conversion_funnel,
    aggregate_daily_funnel,
    build_mart_inputs,
    with_funnel_rates,
)
from tillflow.layers.silver import ORDER_ROUTE, ROUTES, clean_events
from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import upsert
from tillflow.schemas import BRONZE_EVENTS, DAILY_FUNNEL
from tillflow.sources.merging import stage_upsert
from tillflow.sources.scratch import materialize, new_scratch_path, temporary_folder
from tillflow.sources.store import TableStore
from tillflow.sources.tables import SilverTables, read_silver, read_table

_KEY_COLUMNS = ["kind", "event_id"]


def store_funnel(silver: SilverTables, location: str) -> None:
    """Build the full daily funnel and write it to ``daily_funnel``, partitioned by day."""
    store = TableStore(silver.views.sparkSession, location)
    store.commit(
        store.stage(DAILY_FUNNEL, conversion_funnel(*build_mart_inputs(silver)))
    )


def restate_funnel(silver: SilverTables, bronze: DataFrame, location: str) -> DataFrame:
    """Update a funnel built from ``silver`` to reflect the pending merge of ``bronze``.

    Only days with an incoming or replaced row are recomputed and rewritten; there is no lateness
    cutoff. Run this before the silver merge, while the rows to be replaced are still readable.
    Returns before and after metrics for the affected days that were already reported.
    """
    store = TableStore(bronze.sparkSession, location)
    existing_df = _funnel_events(silver.pooled())
    with temporary_folder(store.spark, "restatement") as scratch_dir:
        incoming_df = materialize(
            _funnel_events(_route_bronze_events(bronze)), scratch_dir
        )
        candidates_df = filter_possible_matches(
            existing_df, incoming_df, _KEY_COLUMNS, incoming_df.count()
        )
        replacements_df = materialize(
            incoming_df.join(
                candidates_df.selectExpr(*_KEY_COLUMNS, "event_date AS replaced_date"),
                _KEY_COLUMNS,
            ),
            scratch_dir,
        )
        # An incoming row counts as late unless it replaces an existing row, whose date is then also affected.
        late_row_deltas_df = incoming_df.selectExpr(
            "event_date", "1 AS late_rows"
        ).union(
            replacements_df.selectExpr("stack(2, event_date, -1, replaced_date, 0)")
        )
        affected_dates_df = materialize(
            late_row_deltas_df.groupBy("event_date").agg(
                F.sum("late_rows").alias("late_rows")
            )
        )

        previous_events_df = existing_df.join(
            affected_dates_df, "event_date", "left_semi"
        )
        updated_funnel_df = materialize(
            aggregate_daily_funnel(
                upsert(
                    previous_events_df,
                    incoming_df,
                    _KEY_COLUMNS,
                    withdrawn=replacements_df,
                )
            )
        )
    restated_df = with_funnel_rates(updated_funnel_df.filter("users_who_viewed > 0"))
    store.commit(
        stage_upsert(
            store,
            DAILY_FUNNEL,
            restated_df,
            ["event_date"],
            withdrawn=affected_dates_df,
        )
    )

    metric_columns = {
        "viewers": "users_who_viewed",
        "orders": "total_orders",
        "revenue": "total_revenue",
    }
    last_reported_date = silver.views.select(F.max(utc_day())).scalar()
    return (
        affected_dates_df.filter(col("event_date") <= last_reported_date)
        .join(
            aggregate_daily_funnel(previous_events_df).alias("before"),
            "event_date",
            "left",
        )
        .join(updated_funnel_df.alias("after"), "event_date", "left")
        .selectExpr(
            "event_date",
            "late_rows",
            *(
                f"coalesce({state}.{column}, 0) AS {name}_{state}"
                for name, column in metric_columns.items()
                for state in ("before", "after")
            ),
        )
    )


def _route_bronze_events(bronze: DataFrame) -> DataFrame:
    """Return the view, cart and order events that the silver job would merge, as a single DataFrame."""
    kind_sql = "CASE {} END".format(
        " ".join(f"WHEN {route.accepts} THEN '{route.noun}'" for route in ROUTES)
    )
    derived_columns = {
        "kind": expr(kind_sql),
        "is_failed": expr(ORDER_ROUTE.derives["is_failed"]),
    }
    return clean_events(bronze).withColumns(derived_columns).filter("kind IS NOT NULL")


def _funnel_events(events_df: DataFrame) -> DataFrame:
    revenue = expr("if(kind = 'order' AND NOT is_failed, total_amount, 0D) AS revenue")
    return events_df.select(
        *_KEY_COLUMNS, "user_id", utc_day().alias("event_date"), revenue
    )


def query_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from silver, restate it with bronze events, and return the affected days."""
    silver = read_silver(spark, data_dir)
    location = new_scratch_path(spark, "funnel")
    store_funnel(silver, location)
    return restate_funnel(silver, read_table(spark, data_dir, BRONZE_EVENTS), location)
