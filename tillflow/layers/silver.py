"""Bronze-to-silver transformations: validate, deduplicate by event id, and split by event type.

The order of these steps matters. Deduplication runs across all event types and before type-specific
validation, so an incomplete first delivery causes a complete later one to be dropped as a duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, first, lit, struct

from tillflow.functions.measures import (
    count_where,
    line_total,
    paid_revenue,
    round_to_cents,
)
from tillflow.operators.keyed import deduplicate, repeat_rows, union_all
from tillflow.schemas import (
    ADD_TO_CART,
    BRONZE_EVENTS,
    CART_EVENTS,
    DELIVERY_ORDER,
    ORDER_EVENTS,
    ORDER_PLACED,
    PAGE_VIEW,
    PAGE_VIEWS,
    POSITION_COLUMNS,
    REFUND_EVENTS,
    REFUND_ISSUED,
    Table,
)
from tillflow.sources.tables import read_table

# Fields that must be non-null for every event type. Empty strings are allowed.
REQUIRED_FIELDS = ("event_id", "user_id", "event_type", "event_timestamp")


def all_not_null_sql(columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks that all ``columns`` are non-null."""
    return "({})".format(
        " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
    )


@dataclass(frozen=True)
class EventRoute:
    """The target silver table, validation rules and derived columns for one event type."""

    event_type: str
    table: Table
    noun: str
    needs: tuple[str, ...] = ()
    derives: Mapping[str, str] = field(default_factory=dict)
    condition: str = "true"

    @property
    def accepts(self) -> str:
        """The SQL predicate that selects the cleaned events for this route's table."""
        return f"(event_type = '{self.event_type}' AND {all_not_null_sql(self.needs)} AND {self.condition})"


VIEW_ROUTE = EventRoute(PAGE_VIEW, PAGE_VIEWS, "view")
CART_ROUTE = EventRoute(
    ADD_TO_CART,
    CART_EVENTS,
    "cart",
    needs=("quantity", "price"),
    derives={"line_total": line_total()},
)
ORDER_ROUTE = EventRoute(
    ORDER_PLACED,
    ORDER_EVENTS,
    "order",
    needs=("order_id", "total_amount"),
    derives={"is_failed": "status <=> 'failed'"},
)
ROUTES = (VIEW_ROUTE, CART_ROUTE, ORDER_ROUTE)
REFUND_ROUTE = EventRoute(
    REFUND_ISSUED,
    REFUND_EVENTS,
    "refund",
    needs=("order_id", "total_amount"),
    condition="abs(total_amount) < double('Infinity')",
)

# Rejection reasons for invalid rows and for valid events that match no route. Each is null if its check passes.
MISSING_FIELD_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN {column} IS NULL THEN 'null_{column}'" for column in REQUIRED_FIELDS
    )
)
ROUTING_ERROR_SQL = "CASE event_type {} ELSE 'unknown_type' END".format(
    " ".join(
        f"WHEN '{route.event_type}' THEN if({all_not_null_sql(route.needs)}, NULL, 'incomplete_{route.noun}')"
        for route in ROUTES
    )
)


def require_fields(
    events: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return events.filter(all_not_null_sql(columns))


def clean_events(bronze: DataFrame, repairs: DataFrame | None = None) -> DataFrame:
    """Deduplicate events, keeping the earliest valid delivery regardless of how late its duplicates arrive.

    A row in ``repairs`` takes precedence over the bronze row for the same delivery.
    """
    events, order_by = bronze, list(DELIVERY_ORDER)
    if repairs is not None:
        events = union_all([bronze, repairs.withColumn("is_repaired", lit(True))])
        order_by.append(desc("is_repaired"))
    return deduplicate(
        require_fields(events).drop("timestamp", "raw_json"), ["event_id"], order_by
    ).drop("is_repaired")


def route_events(
    cleaned_events: DataFrame, route: EventRoute, processed_at: datetime | None = None
) -> DataFrame:
    """Return the cleaned events for a route's table, with a ``processed_at`` column if a timestamp is given."""
    routed = cleaned_events.filter(route.accepts).withColumns(
        {name: expr(sql) for name, sql in route.derives.items()}
    )
    timestamped = routed.withColumn("processed_at", lit(processed_at)).select(
        *route.table.schema.names
    )
    return timestamped if processed_at else timestamped.drop("processed_at")


def split_events(
    cleaned_events: DataFrame, processed_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Split cleaned events into one DataFrame per silver table, keyed by table name."""
    return {
        route.table.name: route_events(cleaned_events, route, processed_at)
        for route in ROUTES
    }


def build_event_log(bronze: DataFrame) -> DataFrame:
    """Return the earliest valid delivery of each event, of any type, with its count of valid deliveries."""
    event_columns = ("event_type", "user_id", "event_timestamp")
    return (
        require_fields(bronze)
        .groupBy("event_id")
        .agg(
            F.min(struct(*DELIVERY_ORDER, *event_columns)).alias("kept"),
            count("*").alias("copies"),
        )
        .select(
            "event_id",
            *(f"kept.{column}" for column in (*event_columns, *DELIVERY_ORDER)),
            "copies",
        )
    )


def summarize_cleaning(bronze: DataFrame) -> DataFrame:
    """Return the row counts before and after cleaning, and the number of rows dropped."""
    return bronze.selectExpr(
        "count(*) AS bronze_rows",
        f"count(DISTINCT if({all_not_null_sql(REQUIRED_FIELDS)}, event_id, NULL)) AS cleaned_rows",
    ).selectExpr("*", "bronze_rows - cleaned_rows AS dropped_rows")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def compute_revenue_snapshot(orders: DataFrame) -> DataFrame:
    """Return total revenue, excluding failed payments, rounded to cents."""
    return orders.agg(round_to_cents(paid_revenue()).alias("revenue"))


def count_order_outcomes(orders: DataFrame) -> DataFrame:
    """Count successful and failed orders. Any status other than exactly 'failed' counts as successful."""
    return orders.agg(
        count_where("NOT is_failed").alias("successful_orders"),
        count_where("is_failed").alias("failed_orders"),
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return every bronze row excluded from the silver tables, with the first ``reason`` that applies.

    The join key is the topic position rather than the event id, to avoid skew from heavily retried
    events. Rows at the same position are identical, so they are shuffled as one row with a count.
    """
    rows_by_position = bronze.groupBy(*POSITION_COLUMNS).agg(
        first(struct("*")).alias("row"), count("*").alias("stored")
    )
    retained_positions = clean_events(bronze).select(
        *POSITION_COLUMNS, lit(1).alias("won")
    )
    joined = rows_by_position.join(
        retained_positions, list(POSITION_COLUMNS), "left"
    ).select("row.*", "stored", "won")
    rejection_counts = joined.selectExpr(
        "*",
        f"""stack(2,
            coalesce({MISSING_FIELD_SQL}, 'duplicate'), stored - coalesce(won, 0),
            {ROUTING_ERROR_SQL}, bigint(won)
        ) AS (reason, times)""",
    )
    return repeat_rows(
        rejection_counts.filter("reason IS NOT NULL").drop("stored", "won"), "times"
    ).drop("copy")


def query_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows that have all required fields."""
    return require_fields(read_table(spark, data_dir, BRONZE_EVENTS))


def query_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events, each with its count of valid deliveries."""
    return build_event_log(read_table(spark, data_dir, BRONZE_EVENTS))


def query_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows retained and dropped by cleaning."""
    return summarize_cleaning(read_table(spark, data_dir, BRONZE_EVENTS))


def query_silver_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver page views from bronze."""
    return route_events(
        clean_events(read_table(spark, data_dir, BRONZE_EVENTS)), VIEW_ROUTE
    )


def query_silver_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver cart events from bronze, with line totals."""
    return route_events(
        clean_events(read_table(spark, data_dir, BRONZE_EVENTS)), CART_ROUTE
    )


def query_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver orders from bronze, with failed payments flagged."""
    return route_events(
        clean_events(read_table(spark, data_dir, BRONZE_EVENTS)), ORDER_ROUTE
    )


def query_silver_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned bronze events routed to each silver table."""
    cleaned_events = clean_events(read_table(spark, data_dir, BRONZE_EVENTS))
    counts = cleaned_events.selectExpr(
        *(f"count_if({route.accepts}) AS {route.table.name}" for route in ROUTES)
    )
    return counts.unpivot([], counts.columns, "table_name", "row_count")


def query_revenue_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preliminary revenue from bronze, before any mart is built."""
    return compute_revenue_snapshot(query_silver_orders(spark, data_dir))


def query_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the successful and failed orders in bronze."""
    return count_order_outcomes(query_silver_orders(spark, data_dir))
