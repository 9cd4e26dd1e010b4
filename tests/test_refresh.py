"""Tests for batch job idempotency, failure recovery and handling of invalid data."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.shop import (
    append_parquet_file,
    at,
    cart,
    data_files,
    make_bronze_row,
    order,
    make_silver,
    view,
    write_tables,
)
from tillflow.layers.staging import build_staging_views
from tillflow.plans.gold import CHECK_RESULTS, build_gold
from tillflow.plans.incremental import merge_unread
from tillflow.plans.quarantine import dead_letter_malformed, quarantine_rejected
from tillflow.plans.recovery import interrupt_silver
from tillflow.plans.refresh import refresh, replay
from tillflow.plans.restatement import restate_funnel, store_funnel
from tillflow.plans.silver import merge_into_silver, run_silver
from tillflow.quality.checks import run_checks
from tillflow.quality.deliveries import query_bronze_readiness
from tillflow.schemas import (
    BRONZE_EVENTS,
    DAILY_FUNNEL,
    FCT_CONVERSION_FUNNEL,
    MARTS,
    PAGE_VIEWS,
    SILVER_TABLES,
)
from tillflow.sources.bronze import BronzeNotReady, read_bronze
from tillflow.sources.store import TableStore
from tillflow.sources.tables import (
    resolve_table_path,
    read_silver,
    read_table,
    create_scratch_store,
)
from tillflow.sources.topic import open_exported_topic


def make_funnel_events(day: int, **fields):
    """Build bronze rows for one page view, one cart event and one order."""
    builders = {"page_view": view, "add_to_cart": cart, "order_placed": order}
    return [
        make_bronze_row(
            3 * day + step,
            event_type,
            build(f"{build.__name__} {day}", at(days=day), **fields),
        )
        for step, (event_type, build) in enumerate(builders.items())
    ]


def sizes(spark, location, tables):
    return [read_table(spark, location, table).count() for table in tables]


def collect_silver_rows(spark, location):
    return to_tuples(read_silver(spark, location).pooled().drop("processed_at"))


def run(spark, places, **options):
    return refresh(spark, places.bronze, places.silver, places.gold, **options)


def test_readiness_reports_size_and_freshness(spark, data_dir):
    expected_sql = """
        SELECT true AS ready, 1::BIGINT AS data_files, count(*) AS row_count,
            max(event_timestamp) AS latest_event_timestamp, max(kafka_timestamp) AS latest_kafka_timestamp,
            max(ingested_at) AS latest_ingested_at
        FROM bronze_events
    """
    assert_matches_sql(query_bronze_readiness(spark, data_dir), expected_sql, data_dir)


def test_refresh_without_bronze_data_raises_and_writes_nothing(spark, places, tmp_path):
    with pytest.raises(BronzeNotReady, match="does not exist"):
        run(spark, places)
    Path(places.bronze).mkdir()
    with pytest.raises(BronzeNotReady, match="no data files"):
        run(spark, places)
    assert list(tmp_path.rglob("*")) == [Path(places.bronze)]


def test_refresh_is_idempotent_except_for_processing_time(spark, places):
    append_parquet_file(
        places.bronze, BRONZE_EVENTS, make_funnel_events(0) + make_funnel_events(1)
    )
    snapshots, timestamps = [], []
    for _ in range(2):
        assert run(spark, places).ok
        marts = [
            sorted(to_tuples(read_table(spark, places.gold, mart))) for mart in MARTS
        ]
        snapshots.append((sorted(collect_silver_rows(spark, places.silver)), marts))
        timestamps += to_tuples(
            read_silver(spark, places.silver).pooled().select("processed_at").distinct()
        )

    assert snapshots[0] == snapshots[1]
    assert len(timestamps) == 2 and timestamps[0] < timestamps[1]
    with pytest.raises(FileExistsError):
        replay(spark, places.bronze, places.silver, places.output)


def test_interrupted_run_is_atomic_per_table_and_completes_on_retry(spark, places):
    run_silver(
        spark,
        append_parquet_file(places.bronze, BRONZE_EVENTS, make_funnel_events(0)),
        places.silver,
    )
    append_parquet_file(places.bronze, BRONZE_EVENTS, make_funnel_events(1))
    interrupt_silver(spark, places.bronze, places.silver, after=PAGE_VIEWS)
    assert sizes(spark, places.silver, SILVER_TABLES) == [2, 1, 1]

    run_silver(spark, places.bronze, places.silver)
    assert sizes(spark, places.silver, SILVER_TABLES) == [2, 2, 2]


def test_silver_failure_blocks_gold_build(spark, places):
    def raise_storage_error(_table):
        raise OSError("made-up storage failure")

    append_parquet_file(places.bronze, BRONZE_EVENTS, make_funnel_events(0))
    with pytest.raises(OSError, match="storage failure"):
        run(spark, places, on_commit=raise_storage_error)
    assert not Path(places.gold).exists()


def test_rows_arriving_mid_run_are_excluded_from_all_tables(spark, places):
    bronze_df = read_bronze(
        spark, append_parquet_file(places.bronze, BRONZE_EVENTS, make_funnel_events(0))
    )
    append_parquet_file(places.bronze, BRONZE_EVENTS, make_funnel_events(1))
    merge_into_silver(bronze_df, places.silver)
    assert sizes(spark, places.silver, SILVER_TABLES) == [1, 1, 1]


def test_failed_check_preserves_published_marts_and_records_results(spark, places):
    valid_silver = make_silver(spark, [view("v")], [], [order("o1")])
    views = [view("v"), view("w", at(days=1), product_id="P2")]
    invalid_silver = make_silver(
        spark, views, [], [order("o1"), order("o2", order_id="order-o1")]
    )

    assert not build_gold(invalid_silver, places.gold).published
    assert not any(TableStore(spark, places.gold).has(mart) for mart in MARTS)
    assert build_gold(valid_silver, places.gold).published
    assert build_gold(invalid_silver, places.gold).failed_checks == (
        "unique_stg_orders_order_id",
    )

    assert sizes(spark, places.gold, MARTS) == [1, 1, 1]
    check_results_df = read_table(spark, places.gold, CHECK_RESULTS)
    assert check_results_df.count() == 3 * 8
    assert_same_rows(
        check_results_df.groupBy("attempt").sum("failures"), [(1, 1), (2, 0), (3, 1)]
    )


def test_every_check_detects_and_counts_null_rows_or_duplicate_values(spark):
    ids = [None, None, "same", "same", "same"]
    orders = [
        order("o", order_id=key, user_id=key, total_amount=key and 1.0) for key in ids
    ]
    results = run_checks(
        build_staging_views(
            make_silver(spark, [*map(view, ids)], [*map(cart, ids)], orders)
        )
    ).collect()
    assert len(results) == 8
    for result in results:
        assert result[1:] == (
            2 if result.check_name.startswith("not_null") else 1,
            True,
            True,
        )


def test_incremental_runs_match_full_refresh(spark, places):
    def make_row(offset, event_type, event, kafka_hour, ingested_day):
        timestamps = {
            "kafka_timestamp": at(hours=kafka_hour),
            "ingested_at": at(days=ingested_day),
        }
        return make_bronze_row(offset, event_type, event, **timestamps)

    batches = [
        [
            make_row(0, "order_placed", order("blocked", order_id=None), 1, 1),
            make_row(1, "page_view", view("moved"), 5, 1),
        ],
        [
            make_row(2, "order_placed", order("blocked"), 6, 2),
            make_row(3, "add_to_cart", cart("moved", at(days=3)), 2, 2),
        ],
    ]
    for rows in batches:
        merge_unread(
            read_bronze(spark, append_parquet_file(places.bronze, BRONZE_EVENTS, rows)),
            places.silver,
        )
    files_before = data_files(places.silver)
    assert run(spark, places, incremental=True).ok
    assert data_files(places.silver) == files_before

    assert sizes(spark, places.silver, SILVER_TABLES) == [0, 1, 0]
    run_silver(spark, places.bronze, places.output)
    assert_same_rows(
        collect_silver_rows(spark, places.silver),
        collect_silver_rows(spark, places.output),
    )


def test_late_rows_with_equal_or_older_ingestion_time_reach_silver_and_gold(
    spark, places
):
    for day, ingested_at in enumerate([at(days=9), at(days=9), at(days=1)]):
        append_parquet_file(
            places.bronze,
            BRONZE_EVENTS,
            make_funnel_events(day, ingested_at=ingested_at),
        )
        assert run(spark, places, incremental=True).ok
    assert sizes(spark, places.silver, SILVER_TABLES) == [3, 3, 3]
    assert sizes(spark, places.gold, MARTS) == [3, 3, 1]


def test_overwritten_bronze_file_is_reprocessed(spark, places, tmp_path):
    for rows in (make_funnel_events(0), make_funnel_events(0) + make_funnel_events(1)):
        bronze_path = resolve_table_path(
            spark, write_tables(tmp_path, {BRONZE_EVENTS: rows}), BRONZE_EVENTS
        )
        merge_unread(read_bronze(spark, bronze_path), places.silver)
    assert sizes(spark, places.silver, SILVER_TABLES) == [2, 2, 2]


def test_full_run_between_incremental_runs_creates_no_duplicates(spark, places):
    for day, merge in enumerate([merge_unread, merge_into_silver, merge_unread]):
        merge(
            read_bronze(
                spark,
                append_parquet_file(
                    places.bronze, BRONZE_EVENTS, make_funnel_events(day)
                ),
            ),
            places.silver,
        )
    assert sizes(spark, places.silver, SILVER_TABLES) == [3, 3, 3]


def test_restated_funnel_matches_full_rebuild(spark, awkward_dir, places):
    existing_silver = read_silver(spark, awkward_dir)
    store_funnel(existing_silver, places.output)
    restate_funnel(
        existing_silver, read_table(spark, awkward_dir, BRONZE_EVENTS), places.output
    )

    scratch_silver = create_scratch_store(
        spark, awkward_dir, "silver", cloning=SILVER_TABLES
    )
    rebuilt = refresh(
        spark,
        resolve_table_path(spark, awkward_dir, BRONZE_EVENTS),
        scratch_silver,
        places.gold,
    ).gold.built
    assert_same_rows(
        read_table(spark, places.output, DAILY_FUNNEL),
        rebuilt.read(FCT_CONVERSION_FUNNEL),
    )


def test_restatement_preserves_unaffected_partitions_and_drops_days_without_views(
    spark, places
):
    existing_silver = make_silver(
        spark, [view(event_id, at(days=day)) for day, event_id in enumerate("abc")]
    )
    store_funnel(existing_silver, places.output)
    before = TableStore(spark, places.output).folders(DAILY_FUNNEL)
    bronze_path = append_parquet_file(
        places.bronze,
        BRONZE_EVENTS,
        [make_bronze_row(0, "page_view", view("a", at(days=1)))],
    )
    restate_funnel(existing_silver, read_bronze(spark, bronze_path), places.output)

    after = TableStore(spark, places.output).folders(DAILY_FUNNEL)
    assert {day: after[day] == before[day] for day in after} == {
        "2025-03-04": False,
        "2025-03-05": True,
    }


def test_quarantine_preserves_full_rows_and_is_idempotent(spark, awkward_dir, places):
    bronze_df = read_table(spark, awkward_dir, BRONZE_EVENTS)
    quarantine_rejected(bronze_df, places.output)
    rejected_df = quarantine_rejected(bronze_df, places.output)
    merge_into_silver(bronze_df, places.silver)

    assert rejected_df.drop("reason").exceptAll(bronze_df).isEmpty()
    assert (
        rejected_df.count() + sum(sizes(spark, places.silver, SILVER_TABLES))
        == bronze_df.count()
    )


def test_dead_letters_preserve_original_bytes(spark, awkward_dir, places):
    messages_df = open_exported_topic(spark, awkward_dir).read(spark)
    dead_letters = to_tuples(
        dead_letter_malformed(messages_df, places.output).select(*messages_df.columns)
    )
    assert dead_letters and set(dead_letters) < set(to_tuples(messages_df))
