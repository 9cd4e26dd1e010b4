"""Builders for small hand-written test tables. All users, products and orders are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import BRONZE_EVENTS, SILVER_TABLES, TOPIC_MESSAGES, Table
from tillflow.sources.tables import SilverTables

Record = dict[str, Any]

# A Monday.
START_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class JobPaths(NamedTuple):
    """Fresh paths for a job's inputs and outputs."""

    topic: str
    bronze: str
    progress: str
    silver: str
    gold: str
    output: str


def at(**timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(**timedelta_kwargs)


def view(event_id: str, time: datetime = START_TIME, **fields: Any) -> Record:
    timestamps = dict.fromkeys(
        ("event_timestamp", "kafka_timestamp", "ingested_at", "processed_at"), time
    )
    product = {"product_id": "P1", "product_name": "Lamp", "category": "Home"}
    return {"event_id": event_id, "user_id": "u1", **product, **timestamps, **fields}


def cart(event_id: str, time: datetime = START_TIME, **fields: Any) -> Record:
    return view(
        event_id, time, **{"quantity": 1, "price": 10.0, "line_total": 10.0, **fields}
    )


def order(
    event_id: str,
    time: datetime = START_TIME,
    status: str | None = "success",
    **fields: Any,
) -> Record:
    payment = {
        "order_id": f"order-{event_id}",
        "total_amount": 10.0,
        "payment_method": "credit_card",
    }
    return cart(
        event_id,
        time,
        **{**payment, "status": status, "is_failed": status == "failed", **fields},
    )


def make_bronze_row(
    offset: int, event_type: str | None, event: Record, **fields: Any
) -> Record:
    """Build a bronze table row from an event."""
    return {
        **event,
        "event_type": event_type,
        "partition": 0,
        "offset": offset,
        **fields,
    }


def make_message(
    offset: int,
    payload: Mapping | str | bytes | None,
    time: datetime = START_TIME,
    partition: int = 0,
) -> Record:
    if isinstance(payload, Mapping):
        payload = json.dumps(payload)
    value = payload.encode() if isinstance(payload, str) else payload
    return {"offset": offset, "partition": partition, "timestamp": time, "value": value}


def make_payload(event_type: str | None, event: Record) -> Record:
    """Build the payload that a producer would send for an event."""
    excluded_fields = ("line_total", "is_failed", "partition", "offset")
    payload = {
        key: value
        for key, value in event.items()
        if key not in excluded_fields and not isinstance(value, datetime)
    }
    time = event["event_timestamp"]
    return {
        **payload,
        "event_type": event_type,
        "timestamp": time.replace(tzinfo=None).isoformat() if time else "never",
    }


def arrow(table: Table, rows: Sequence[Record]) -> pa.Table:
    columns = [column.replace("`", "").split() for column in table.ddl.split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns),
    )


def make_table_df(
    spark: SparkSession, table: Table, rows: Sequence[Record]
) -> DataFrame:
    return spark.createDataFrame(arrow(table, rows))


def make_df_from_tuples(
    spark: SparkSession, ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    column_names = [column.split()[0] for column in ddl.split(",")]
    return make_table_df(
        spark, Table("rows", ddl), [dict(zip(column_names, row)) for row in rows]
    )


def make_silver(
    spark: SparkSession,
    views: Sequence = (),
    carts: Sequence = (),
    orders: Sequence = (),
) -> SilverTables:
    return SilverTables(
        *(
            make_table_df(spark, table, rows)
            for table, rows in zip(SILVER_TABLES, (views, carts, orders))
        )
    )


def append_parquet_file(
    location: str | Path, table: Table, rows: Sequence[Record]
) -> str:
    """Add one Parquet file to a directory and return the directory path."""
    table_dir = Path(location)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(table_dir)


def write_tables(
    data_dir: Path, rows_by_table: Mapping[Table, Sequence[Record]]
) -> str:
    """Write all five tables to a data directory. Tables with no supplied rows are written empty."""
    for table in (TOPIC_MESSAGES, BRONZE_EVENTS, *SILVER_TABLES):
        pq.write_table(
            arrow(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def data_files(location: str | Path) -> dict[Path, int]:
    """Map each Parquet file at or below a location to its modification time in nanoseconds."""
    paths = [Path(location), *Path(location).rglob("*.parquet")]
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}
