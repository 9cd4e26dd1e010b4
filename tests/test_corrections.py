"""Tests for message repair, refunds and user erasure. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import re
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_duckdb_query, to_tuples
from tests.shop import (
    append_parquet_file,
    at,
    cart,
    data_files,
    make_bronze_row,
    make_table_df,
    make_message,
    order,
    make_payload,
    make_df_from_tuples,
    view,
    write_tables,
)
from tillflow.catalog import load_sql_definition
from tillflow.layers.bronze import bronze_rows
from tillflow.plans import erasure
from tillflow.plans.erasure import Lake, erase_shoppers, query_shopper_erasure
from tillflow.plans.incremental import merge_unread
from tillflow.plans.refresh import refresh
from tillflow.plans.refunds import merge_refunds
from tillflow.plans.repair import (
    FIELD_NAME_CORRECTIONS,
    NUMERIC_FIELDS,
    query_message_repair,
    repair_messages,
    replay_repairs,
)
from tillflow.plans.silver import merge_into_silver
from tillflow.schemas import (
    BRONZE_EVENTS,
    FCT_ORDERS,
    ORDER_EVENTS,
    PAGE_VIEWS,
    REFUND_EVENTS,
    TOPIC_MESSAGES,
)
from tillflow.sources.bronze import read_bronze
from tillflow.sources.scratch import ScratchDirectory, materialize, get_scratch_root
from tillflow.sources.store import TableStore
from tillflow.sources.tables import union_event_tables, read_table
from tillflow.sources.topic import FileTopic
from tillflow.streaming.ingest import ingest_available_now

# An order wrapped in an array, an order with a quoted quantity, and a view with a misspelled key
# whose event ID is reused by a later cart event.
INPUT_PAYLOADS = [
    json.dumps([make_payload("order_placed", order("listed"))]),
    make_payload("order_placed", order("quoted", quantity="3")),
    json.dumps(make_payload("page_view", view("moved"))).replace("event_id", "eventId"),
    make_payload("add_to_cart", cart("moved")),
]


def ingest(spark, places, payloads, first_offset: int = 0) -> None:
    append_parquet_file(
        places.topic,
        TOPIC_MESSAGES,
        [make_message(*entry) for entry in enumerate(payloads, first_offset)],
    )
    ingest_available_now(spark, FileTopic(places.topic), places.bronze, places.progress)


def test_repaired_messages_parse_like_valid_messages(spark):
    repairs = {
        ' [ {"event_id": "a$1\\\\"} ]\n': '{"event_id": "a$1\\\\"}',
        '[{"eventId": 7, "User_ID": "u", "price": "1e2"}]': '{"event_id": 7, "user_id": "u", "price": 1e2}',
        '{"quantity": "-2", "total_amount": "9.50"}': '{"quantity": -2, "total_amount": 9.50}',
        '{"quantity": "2.0"}': '{"quantity": 2.0}',
        '{"eventId": null}': "{}",
    }
    unrepairable = [
        '{"eventId": "a", "event_id": null}',
        "[{}, {}]",
        "[[{}]]",
        "[]",
        '{"price": " 1"}',
        None,
    ]
    unrepairable += [
        '{"price": "01"}',
        '{"price": "NaN"}',
        '{"price": "1\\n"}',
        '{"x": {"eventId": "a"}}',
        '[{"a":',
    ]

    def parse_payloads(payloads):
        return bronze_rows(
            make_table_df(
                spark,
                TOPIC_MESSAGES,
                [make_message(*entry) for entry in enumerate(payloads)],
            )
        )

    repaired_df = repair_messages(parse_payloads([*repairs, *unrepairable])).drop(
        "ingested_at"
    )
    assert_same_rows(
        repaired_df, parse_payloads(repairs.values()).select(*repaired_df.columns)
    )


@pytest.mark.parametrize(
    "first, later",
    [(merge_into_silver, merge_unread), (merge_unread, merge_into_silver)],
)
def test_repair_replay_is_idempotent_and_preserved_by_later_merges(
    spark, places, first, later
):
    def read_silver_events():
        return union_event_tables(TableStore(spark, places.silver)).select(
            "table_name", "event_id", "quantity"
        )

    ingest(spark, places, INPUT_PAYLOADS)
    first(read_bronze(spark, places.bronze), places.silver)
    bronze_files = data_files(places.bronze)
    replay_repairs(spark, places.bronze, places.silver)
    expected = [
        ("order_events", "listed", 1),
        ("order_events", "quoted", 3),
        ("page_views", "moved", None),
    ]
    assert_same_rows(read_silver_events(), expected)

    silver_files = data_files(places.silver)
    replay_repairs(spark, places.bronze, places.silver)
    assert (data_files(places.bronze), data_files(places.silver)) == (
        bronze_files,
        silver_files,
    )
    later(read_bronze(spark, places.bronze), places.silver)
    assert_same_rows(read_silver_events(), expected)


def test_repair_report_distinguishes_recovered_from_corrected_rows(spark, tmp_path):
    append_parquet_file(
        tmp_path / "topic_messages.parquet",
        TOPIC_MESSAGES,
        [make_message(*entry) for entry in enumerate(INPUT_PAYLOADS)],
    )
    report = query_message_repair(spark, str(tmp_path)).select(
        "event_id", "offset", "recovered"
    )
    assert_same_rows(
        report, [("listed", 0, True), ("quoted", 1, False), ("moved", 2, True)]
    )


def reference_repair_payload(value: bytes | None) -> bytes | None:
    """Return the repaired payload, or None if no repair applies."""
    try:
        original = json.loads(value or b"")
    except ValueError:
        return None
    event = (
        original[0] if isinstance(original, list) and len(original) == 1 else original
    )
    if not isinstance(event, dict):
        return None
    renames = {
        alias: canonical
        for alias, canonical in FIELD_NAME_CORRECTIONS.items()
        if canonical not in event
    }
    repaired = {
        renames.get(key, key): field_value for key, field_value in event.items()
    }
    for key in NUMERIC_FIELDS:
        if isinstance(repaired.get(key), str) and re.fullmatch(
            r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", repaired[key]
        ):
            repaired[key] = json.loads(repaired[key])
    return None if repaired == original else json.dumps(repaired).encode()


def test_sample_topic_repair_matches_reference_implementation(
    spark, sample_dir, tmp_path
):
    messages = pq.read_table(f"{sample_dir}/topic_messages.parquet").to_pylist()
    repaired_offsets = {
        (msg["partition"], msg["offset"])
        for msg in messages
        if reference_repair_payload(msg["value"])
    }
    corrected_messages = [
        {**msg, "value": reference_repair_payload(msg["value"]) or msg["value"]}
        for msg in messages
    ]
    silver_sql = f"""
        WITH bronze_events AS ({load_sql_definition("ingested_events")})
        SELECT table_name, event_id, user_id, quantity, price, total_amount, event_timestamp, "partition", "offset"
        FROM ({load_sql_definition("derived_events")})
        JOIN (SELECT event_id, "partition", "offset" FROM ({load_sql_definition("clean_events")})) USING (event_id)
    """
    keys_before = {row[:2] for row in run_duckdb_query(sample_dir, silver_sql)}
    rows_after = run_duckdb_query(
        write_tables(tmp_path, {TOPIC_MESSAGES: corrected_messages}), silver_sql
    )
    expected = [
        (*row, row[:2] not in keys_before)
        for row in rows_after
        if row[-2:] in repaired_offsets
    ]
    assert expected
    assert_same_rows(query_message_repair(spark, sample_dir), expected)


def test_refunds_apply_once_to_paid_orders_and_merge_is_idempotent(spark, places):
    orders = [
        order("paid"),
        order("again", order_id="order-paid"),
        order("declined", status="failed"),
    ]
    amounts = [
        ("order-paid", 4.0),
        ("order-paid", -1.0),
        ("order-declined", 9.0),
        ("order-paid", float("inf")),
    ]
    refunds = [
        order(f"r{n}", at(days=1), order_id=order_id, total_amount=amount)
        for n, (order_id, amount) in enumerate(amounts)
    ]
    rows = [make_bronze_row(0, "order_placed", row) for row in orders] + [
        make_bronze_row(0, "refund_issued", row) for row in refunds
    ]
    append_parquet_file(places.bronze, BRONZE_EVENTS, rows)
    for _ in range(2):
        report = merge_refunds(spark, places.bronze, places.silver)

    assert_same_rows(
        report,
        [
            (at().date(), 20.0, 0, 0.0, 0, 20.0),
            (at(days=1).date(), 0.0, 2, 3.0, 1, -3.0),
        ],
    )
    assert read_table(spark, places.silver, REFUND_EVENTS).count() == 3


def test_interrupted_erasure_completes_on_retry_and_refresh_still_works(
    spark, places, monkeypatch
):
    def raise_storage_error(*_args):
        raise OSError("made-up storage failure")

    users = ["Gone", "GONE", "stays", ""]
    ingest(
        spark,
        places,
        [
            make_payload("order_placed", order(f"o{n}", user_id=user))
            for n, user in enumerate(users)
        ],
    )
    for incremental in (False, True):
        refresh(
            spark, places.bronze, places.silver, places.gold, incremental=incremental
        )
    lake = Lake(spark, places.bronze, places.silver, places.gold)
    requests_df = make_df_from_tuples(
        spark, "user_id string", [("gONe",), ("",), (None,)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage failure"
    ):
        patch.setattr(erasure, "_erase_from_silver", raise_storage_error)
        erase_shoppers(lake, requests_df)

    for path in (
        Path(uri.removeprefix("file:")) for uri in erase_shoppers(lake, requests_df)
    ):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    tables = [
        pq.ParquetFile(file).read() for file in data_files(Path(lake.gold).parent)
    ]
    assert {row.get("user_id") for table in tables for row in table.to_pylist()} == {
        "stays",
        "",
        None,
    }

    ingest(
        spark,
        places,
        [make_payload("order_placed", order("new", user_id="new"))],
        first_offset=9,
    )
    assert refresh(
        spark, places.bronze, places.silver, places.gold, incremental=True
    ).ok
    assert sorted(
        to_tuples(read_table(spark, places.gold, FCT_ORDERS).select("user_id"))
    ) == [("",), ("new",), ("stays",)]


@pytest.fixture
def user_scans(monkeypatch):
    """Record the ``user_id`` scans in the plans that an erasure materializes before modifying any data."""
    scans = []

    def materialize_spy(df, directory):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scans.extend(re.findall(r"FileScan parquet \[user_id", plan))
        return materialize(df, directory)

    monkeypatch.setattr(erasure, "materialize", materialize_spy)
    return scans


def test_retention_erasure_scans_each_table_once_to_find_inactive_users(
    spark, places, user_scans
):
    orders = [order("old", user_id="Idle"), order("new", at(days=31), user_id="stays")]
    append_parquet_file(
        places.bronze,
        BRONZE_EVENTS,
        [make_bronze_row(n, "order_placed", row) for n, row in enumerate(orders)],
    )
    merge_into_silver(read_bronze(spark, places.bronze), places.silver)
    erase_shoppers(
        Lake(spark, places.bronze, places.silver, places.gold), timedelta(days=30)
    )

    assert_same_rows(read_bronze(spark, places.bronze).select("user_id"), [("stays",)])
    assert_same_rows(
        read_table(spark, places.gold, FCT_ORDERS).select("user_id"), [("stays",)]
    )
    assert len(user_scans) == 2


def test_erasure_report_counts_edge_case_rows_and_finds_inactive_users_in_one_scan(
    spark, tmp_path, user_scans
):
    users = ["Idle", "IDLE", "Ä", "ä", "back", "", None]
    bronze = [
        make_bronze_row(n, "page_view", view(f"b{n}", user_id=user))
        for n, user in enumerate(users)
    ]
    # The latest record has a null user_id, and one user has no Kafka timestamp.
    bronze.append(make_bronze_row(7, None, view("latest", at(days=31), user_id=None)))
    bronze.append(
        make_bronze_row(
            8, None, view("timeless", user_id="timeless", kafka_timestamp=None)
        )
    )
    tables = {
        BRONZE_EVENTS: 2 * bronze,
        PAGE_VIEWS: [
            view("v", user_id="idle"),
            view("v", user_id="idle"),
            view("w", user_id=""),
        ],
        ORDER_EVENTS: [order("at the limit", at(days=1), user_id="BACK")],
    }
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    files_before = data_files(scratch_root)
    report = query_shopper_erasure(spark, write_tables(tmp_path, tables))

    expected = [
        ("bronze_events", 18, 10, 3, None),
        ("page_views", 3, 1, 1, None),
        ("cart_events", 0, 0, 0, None),
        ("order_events", 1, 1, 0, None),
        ("fct_orders", 1, 1, None, 10.0),
        ("fct_conversion_funnel", 1, 1, None, 0.0),
        ("dim_product_performance", 1, 1, None, 10.0),
    ]
    assert_same_rows(report, expected)
    scratch_tables = [
        pq.ParquetFile(file).read()
        for file in data_files(scratch_root)
        if file not in files_before
    ]
    values = {
        str(value).lower()
        for table in scratch_tables
        for row in table.to_pylist()
        for value in row.values()
    }
    assert {"back", "timeless"} <= values and "idle" not in values
    assert len(user_scans) == len(tables)


def test_scratch_directory_rejects_removing_outside_paths(spark, tmp_path):
    scratch_dir = ScratchDirectory(spark, "test")
    for outside_path in (str(tmp_path), f"{scratch_dir.location}/.."):
        with pytest.raises(ValueError, match="not inside"):
            scratch_dir.remove([outside_path])
