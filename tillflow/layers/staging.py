"""Staging views: the silver tables with business names for the event timestamp and its UTC date."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.functions.utc import utc_day
from tillflow.operators.keyed import union_all
from tillflow.schemas import CART_EVENTS, ORDER_EVENTS, PAGE_VIEWS, Table
from tillflow.sources.store import STORED_DAY
from tillflow.sources.tables import SilverTables, read_partitioned_table, read_silver

PIPELINE_TIMESTAMP_COLUMNS = ("kafka_timestamp", "ingested_at", "processed_at")


class StagingView(NamedTuple):
    """A staging view's name, source silver table, and event timestamp and date column names."""

    name: str
    source: Table
    time_column: str
    day_column: str

    @property
    def columns(self) -> list[str]:
        """The business columns, followed by the timestamp and date columns."""
        business_columns = [
            name
            for name in self.source.schema.names
            if name not in ("event_timestamp", *PIPELINE_TIMESTAMP_COLUMNS)
        ]
        return [*business_columns, self.time_column, self.day_column]

    def over(self, silver_df: DataFrame) -> DataFrame:
        """Build the view from ``silver_df``: add the date, rename the event timestamp and drop pipeline timestamps.

        The date comes from the partition column when present, so date filters benefit from partition pruning.
        """
        event_date = col(STORED_DAY) if STORED_DAY in silver_df.columns else utc_day()
        return (
            silver_df.withColumn(self.day_column, event_date)
            .drop(*PIPELINE_TIMESTAMP_COLUMNS, STORED_DAY)
            .withColumnRenamed("event_timestamp", self.time_column)
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.over(read_partitioned_table(spark, data_dir, self.source))


STG_PAGE_VIEWS = StagingView("stg_page_views", PAGE_VIEWS, "viewed_at", "view_date")
STG_CART_EVENTS = StagingView("stg_cart_events", CART_EVENTS, "added_at", "cart_date")
STG_ORDERS = StagingView("stg_orders", ORDER_EVENTS, "ordered_at", "order_date")
STAGING_VIEWS = (STG_PAGE_VIEWS, STG_CART_EVENTS, STG_ORDERS)


def build_staging_views(silver: SilverTables) -> dict[str, DataFrame]:
    """Return the three staging views keyed by name, in order: page views, cart events, orders."""
    return {view.name: view.over(df) for view, df in zip(STAGING_VIEWS, silver)}


def register_staging_views(silver: SilverTables) -> dict[str, DataFrame]:
    """Register the staging views as session-scoped temp views and return them. No data is materialized."""
    views = build_staging_views(silver)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def query_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging views and return the union of their events."""
    register_staging_views(read_silver(spark, data_dir))
    return union_all(
        spark.table(view.name).selectExpr(
            f"'{view.name}' AS view_name",
            "event_id",
            "user_id",
            "product_id",
            f"{view.time_column} AS occurred_at",
            f"{view.day_column} AS event_date",
        )
        for view in STAGING_VIEWS
    )


def query_stg_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of page views."""
    return STG_PAGE_VIEWS.read(spark, data_dir)


def query_stg_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of cart events."""
    return STG_CART_EVENTS.read(spark, data_dir)


def query_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of orders."""
    return STG_ORDERS.read(spark, data_dir)
