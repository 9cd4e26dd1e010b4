"""Schemas for all tables shared between jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, DDL schema and optional timestamp or date column used for partitioning."""

    name: str
    ddl: str
    dated_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


# Event types emitted by producers.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
ORDER_PLACED = "order_placed"
REFUND_ISSUED = "refund_issued"

# Fields of an event's JSON payload. Each event type populates only a subset.
EVENT_FIELDS = {
    "event_type": "string",
    "event_id": "string",
    "user_id": "string",
    "timestamp": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "session_id": "string",
    "quantity": "int",
    "price": "double",
    "order_id": "string",
    "total_amount": "double",
    "payment_method": "string",
    "status": "string",
}

PRODUCT_COLUMNS = ("product_id", "product_name", "category")
POSITION_COLUMNS = ("partition", "offset")
# Sort order for deduplication: if an event is delivered more than once, the first delivery is kept.
DELIVERY_ORDER = ("kafka_timestamp", *POSITION_COLUMNS)

_EVENT_DDL = ", ".join(
    f"`{name}` {data_type}" for name, data_type in EVENT_FIELDS.items()
)
_PRODUCT_DDL = "product_id string, product_name string, category string"
_PAYMENT_DDL = "quantity int, price double, total_amount double, payment_method string, status string, is_failed boolean"
_TIMESTAMPS_DDL = "event_timestamp timestamp, kafka_timestamp timestamp, ingested_at timestamp, processed_at timestamp"

TOPIC_MESSAGES = Table(
    "topic_messages",
    "`offset` bigint, `partition` int, `timestamp` timestamp, `value` binary",
)
BRONZE_EVENTS = Table(
    "bronze_events",
    f"{_EVENT_DDL}, kafka_timestamp timestamp, `partition` int, `offset` bigint, "
    "event_timestamp timestamp, ingested_at timestamp",
)

PAGE_VIEWS = Table(
    "page_views",
    f"event_id string, user_id string, session_id string, {_PRODUCT_DDL}, {_TIMESTAMPS_DDL}",
    dated_by="event_timestamp",
)
CART_EVENTS = Table(
    "cart_events",
    f"event_id string, user_id string, {_PRODUCT_DDL}, quantity int, price double, line_total double, {_TIMESTAMPS_DDL}",
    dated_by="event_timestamp",
)
ORDER_EVENTS = Table(
    "order_events",
    f"event_id string, order_id string, user_id string, {_PRODUCT_DDL}, {_PAYMENT_DDL}, {_TIMESTAMPS_DDL}",
    dated_by="event_timestamp",
)
SILVER_TABLES = (PAGE_VIEWS, CART_EVENTS, ORDER_EVENTS)

# Optional silver tables, which exist only after refunds have been merged or messages repaired.
REFUND_EVENTS = Table(
    "refund_events",
    f"event_id string, order_id string, user_id string, {_PRODUCT_DDL}, total_amount double, status string, {_TIMESTAMPS_DDL}",
    dated_by="event_timestamp",
)
REPAIRED_EVENTS = Table(
    "repaired_events", BRONZE_EVENTS.ddl, dated_by="kafka_timestamp"
)

FCT_ORDERS = Table(
    "fct_orders",
    f"order_id string, user_id string, {_PRODUCT_DDL}, {_PAYMENT_DDL}, revenue double, "
    "successful_order_flag int, ordered_at timestamp, order_date date",
    dated_by="order_date",
)
FCT_CONVERSION_FUNNEL = Table(
    "fct_conversion_funnel",
    "event_date date, users_who_viewed bigint, users_who_carted bigint, users_who_ordered bigint, "
    "total_orders bigint, total_revenue double, view_to_cart_rate double, view_to_order_rate double",
)
DIM_PRODUCT_PERFORMANCE = Table(
    "dim_product_performance",
    f"{_PRODUCT_DDL}, total_views bigint, unique_viewers bigint, total_cart_adds bigint, total_orders bigint, "
    "total_units_sold bigint, total_revenue double, avg_order_value double, product_conversion_rate double",
)
MARTS = (FCT_ORDERS, FCT_CONVERSION_FUNNEL, DIM_PRODUCT_PERFORMANCE)

# Date-partitioned version of the funnel, for jobs that update it incrementally instead of rebuilding it.
DAILY_FUNNEL = Table("daily_funnel", FCT_CONVERSION_FUNNEL.ddl, dated_by="event_date")

# Daily aggregates stored alongside the marts, so incremental gold updates avoid re-aggregating all events.
PRODUCT_DAYS = Table(
    "product_days",
    f"day date, {_PRODUCT_DDL}, views bigint, cart_adds bigint, "
    "orders bigint, units bigint, revenue double, amount double",
    dated_by="day",
)
