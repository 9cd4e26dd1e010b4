"""Micro-batch tests for streaming tables. Each batch starts a new query, so the tests also cover restarts."""

from __future__ import annotations

import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import generate_edge_case_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    to_tuples,
)
from tests.shop import (
    append_parquet_file,
    at,
    cart,
    make_bronze_row,
    make_message,
    order,
    make_payload,
    view,
)
from tillflow.catalog import load_sql_definition, discover_queries
from tillflow.schemas import (
    BRONZE_EVENTS,
    CART_EVENTS,
    DAILY_FUNNEL,
    ORDER_EVENTS,
    PAGE_VIEWS,
    TOPIC_MESSAGES,
)
from tillflow.sources.store import TableStore
from tillflow.sources.topic import stream_files
from tillflow.streaming import aggregates, carts, dedup, payments, sessions, silver
from tillflow.streaming.live import AVAILABLE_NOW_TRIGGER, get_checkpoint_path


@pytest.fixture
def feeding(spark, places):
    """Return a factory for batch runners, which run a job on one micro-batch and return its output store."""

    def make_batch_runner(job, *tables):
        def run_batch(*rows_by_table):
            inputs = zip(tables, rows_by_table, strict=True)
            paths = {
                table: append_parquet_file(Path(places.topic, table.name), table, rows)
                for table, rows in inputs
            }
            streams = [
                stream_files(spark, path, table) for table, path in paths.items()
            ]
            job(*streams, places.output, AVAILABLE_NOW_TRIGGER).awaitTermination()
            return TableStore(spark, places.output)

        return run_batch

    return make_batch_runner


def simulate_crash_before_commit(places):
    """Clear the checkpoint's commit log to simulate a crash right after the first batch is written."""
    for commit_file in Path(get_checkpoint_path(places.output), "commits").iterdir():
        commit_file.unlink()


def test_hourly_revenue_includes_late_orders_and_counts_replayed_batch_once(
    feeding, places
):
    run_batch = feeding(aggregates.start_hourly_revenue, ORDER_EVENTS)
    table = aggregates.HOURLY_REVENUE
    first = run_batch([order("a", category=None), order("b", at(days=30))])
    simulate_crash_before_commit(places)
    second = run_batch(
        [
            order("late", at(minutes=59), category=None),
            order("failed", status="failed", category=None),
        ]
    )

    assert_same_rows(
        second.read(table),
        [(at(), None, 3, 1, 20.0), (at(days=30), "Home", 1, 0, 10.0)],
    )
    assert second.folders(table)["2025-04-02"] == first.folders(table)["2025-04-02"]


def test_daily_funnel_requires_a_view_and_counts_distinct_users(feeding):
    run_batch = feeding(
        aggregates.start_daily_funnel, PAGE_VIEWS, CART_EVENTS, ORDER_EVENTS
    )
    assert run_batch([], [cart("c1")], [order("o1")]).read(DAILY_FUNNEL).isEmpty()
    store = run_batch(
        [view("v1"), view("v2", user_id="u2")], [cart("c2")], [order("o2")]
    )
    assert to_tuples(store.read(DAILY_FUNNEL)) == [
        (date(2025, 3, 3), 2, 1, 1, 2, 20.0, 50.0, 50.0)
    ]


def test_product_entering_top_ten_retains_earlier_views(feeding):
    run_batch = feeding(aggregates.start_trending_products, PAGE_VIEWS)
    run_batch([view(name, product_id=name) for name in "abcdefghijk"])
    trending_df = run_batch([view("again", product_id="k")]).read(
        aggregates.TRENDING_PRODUCTS
    )
    expected = [
        (1, "k", 2),
        *((rank, name, 1) for rank, name in enumerate("abcdefghi", 2)),
    ]
    assert_same_rows(trending_df.drop("window_start"), 4 * expected)


def test_late_view_merges_sessions_and_rewrites_only_affected_partition(
    feeding, places
):
    run_batch = feeding(sessions.start_sessions, PAGE_VIEWS)
    later_views = [view(f"day {day}", at(days=day)) for day in range(1, 9)]
    first = run_batch(
        [view("a"), view("b", at(minutes=60), product_id="P2"), *later_views]
    )
    simulate_crash_before_commit(places)
    second = run_batch([view("bridge", at(minutes=30))])

    expected = [
        ("u1", at(), at(minutes=60), 3, 2),
        *(("u1", at(days=day), at(days=day), 1, 1) for day in range(1, 9)),
    ]
    assert_same_rows(second.read(sessions.SESSIONS), expected)
    for table in (sessions.SESSIONS, sessions.SESSION_PRODUCTS):
        before, after = first.folders(table), second.folders(table)
        assert [day for day in after if after[day] != before[day]] == ["2025-03-03"]


def test_abandoned_carts_exclude_paid_carts_regardless_of_arrival_order(feeding):
    run_batch = feeding(carts.start_abandoned_carts, CART_EVENTS, ORDER_EVENTS)

    def run_and_collect(*batch):
        return to_tuples(
            run_batch(*batch)
            .read(carts.ABANDONED_CARTS)
            .select("event_id", "failed_attempts")
        )

    early_order = order("early", at(days=1, minutes=5))
    assert run_and_collect(
        [cart("first")], [order("declined", at(minutes=1), "failed"), early_order]
    ) == [("first", 1)]
    late_carts = [
        cart("paid already", at(days=1)),
        cart("too long before", at(microseconds=-1)),
    ]
    assert run_and_collect(late_carts, [order("late", at(minutes=60))]) == [
        ("too long before", 1)
    ]


def test_failure_streak_spans_restarts_and_is_split_by_late_success(feeding):
    run_batch = feeding(payments.start_payment_alerts, ORDER_EVENTS)
    failures = [order(f"f{day}", at(days=day), "failed") for day in range(5)]

    def run_and_collect(batch):
        return to_tuples(
            run_batch(batch)
            .read(payments.PAYMENT_ALERTS)
            .select("first_event_id", "failures", "resolved")
        )

    assert run_and_collect(failures[:2]) == []
    assert run_and_collect(failures[2:]) == [("f0", 5, False)]
    assert run_and_collect([order("paid", at(days=2.5))]) == [("f0", 3, True)]


def test_late_duplicate_with_earlier_timestamp_moves_event_between_tables(feeding):
    run_batch = feeding(silver.start_silver_upsert, TOPIC_MESSAGES)
    assert (
        run_batch(
            [make_message(5, make_payload("order_placed", order("e")), at(minutes=5))]
        )
        .read(ORDER_EVENTS)
        .count()
        == 1
    )
    store = run_batch(
        [make_message(0, make_payload("page_view", view("e")), at(), partition=1)]
    )
    assert (store.read(ORDER_EVENTS).count(), store.read(PAGE_VIEWS).count()) == (0, 1)


@pytest.mark.parametrize(
    "name",
    [
        "stream_sessions",
        "stream_abandoned_carts",
        "stream_payment_alerts",
        "stream_silver_upsert",
    ],
)
def test_streaming_result_matches_sql_with_out_of_order_files(spark, tmp_path, name):
    for table, rows in generate_edge_case_tables(seed=2).items():
        for part in range(3):
            append_parquet_file(
                tmp_path / f"{table.name}.parquet", table, rows[part::3]
            )
    assert_matches_sql(
        discover_queries()[name](spark, str(tmp_path)),
        load_sql_definition(name),
        str(tmp_path),
    )


def test_dedup_state_expires_after_one_hour(spark, feeding, places):
    run_batch = feeding(dedup.start_bounded_dedup, BRONZE_EVENTS)
    arrivals = [("a", 0), ("a", 59), ("b", 180), ("a", 181)]
    for offset, (event_id, minute) in enumerate(arrivals):
        run_batch(
            [
                make_bronze_row(
                    offset,
                    "page_view",
                    view(event_id, at(days=-400)),
                    kafka_timestamp=at(minutes=minute),
                )
            ]
        )

    output_df = spark.read.parquet(places.output)
    assert output_df.columns == BRONZE_EVENTS.schema.names
    assert_same_rows(output_df.select("offset"), [(0,), (2,), (3,)])


def test_dedup_keeps_events_with_extreme_timestamps_and_evicts_expired_ids(
    spark, feeding, places, monkeypatch
):
    monkeypatch.setattr(dedup, "BATCHES_PER_SWEEP", 1)
    run_batch = feeding(dedup.start_bounded_dedup, BRONZE_EVENTS)
    batches = [
        {
            "future": at(days=900),
            "epoch": datetime.fromtimestamp(0, UTC),
            "earlier": datetime.fromtimestamp(-1, UTC),
        },
        {"normal": at(hours=3)},
        {"lagging": at(hours=1)},
        {"next day": at(days=1)},
    ]
    for batch in batches:
        run_batch(
            [
                make_bronze_row(0, "page_view", view(name), kafka_timestamp=ts)
                for name, ts in batch.items()
            ]
        )

    assert_same_rows(
        spark.read.parquet(places.output).select("event_id"),
        [(name,) for batch in batches for name in batch],
    )
    state_df = TableStore(spark, dedup.get_state_path(places.output)).read(
        dedup.RECENT_IDS
    )
    assert_same_rows(state_df.select("known_id"), [("future",), ("next day",)])


def test_dedup_is_idempotent_on_batch_replay(spark, feeding, places):
    run_batch = feeding(dedup.start_bounded_dedup, BRONZE_EVENTS)
    run_batch([make_bronze_row(0, "page_view", view("a"))])
    simulate_crash_before_commit(places)
    run_batch(
        [
            make_bronze_row(1, "page_view", view("a")),
            make_bronze_row(2, "page_view", view("b")),
        ]
    )
    assert_same_rows(spark.read.parquet(places.output).select("offset"), [(0,), (2,)])


def test_every_restart_fails_after_checkpoint_is_deleted(feeding, places):
    run_batch = feeding(silver.start_silver_upsert, TOPIC_MESSAGES)
    run_batch([make_message(0, make_payload("order_placed", order("first")))])
    shutil.rmtree(get_checkpoint_path(places.output))
    for offset in (1, 2):
        with pytest.raises(StreamingQueryException, match="Restore the progress"):
            run_batch(
                [
                    make_message(
                        offset, make_payload("order_placed", order(f"later {offset}"))
                    )
                ]
            )


def test_bounded_dedup_keeps_every_event_and_drops_duplicates_within_window(
    spark, data_dir
):
    bounds_sql = """
        SELECT event_id, count(*), 1 + count(*) FILTER (kafka_timestamp >= earliest + INTERVAL 1 HOUR)
        FROM (
            SELECT *, min(kafka_timestamp) OVER (PARTITION BY event_id) AS earliest
            FROM bronze_events
            WHERE event_id NOTNULL AND user_id NOTNULL AND event_type NOTNULL AND event_timestamp NOTNULL
        )
        GROUP BY event_id
    """
    actual = sorted(to_tuples(dedup.query_stream_bounded_dedup(spark, data_dir)))
    for (*event, emitted), (*expected, max_emitted) in zip(
        actual, sorted(run_duckdb_query(data_dir, bounds_sql)), strict=True
    ):
        assert event == expected and 1 <= emitted <= max_emitted
