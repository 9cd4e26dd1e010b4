"""Tests that incremental gold updates produce the same result as a full rebuild."""

from __future__ import annotations

import shutil

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.comparing import assert_same_rows
from tests.shop import at, make_bronze_row, make_table_df, order, view
from tillflow.layers.marts import build_marts
from tillflow.operators import bloom
from tillflow.plans.gold import build_gold
from tillflow.plans.gold_update import update_gold
from tillflow.plans.silver import merge_into_silver
from tillflow.schemas import BRONZE_EVENTS, FCT_ORDERS, SILVER_TABLES
from tillflow.sources.store import TableStore
from tillflow.sources.tables import SilverTables, read_table, create_scratch_store


@pytest.fixture
def merge(spark, places):
    """Return a function that upserts views and orders into silver and returns the updated store."""

    def upsert_events(views=(), orders=()):
        events = [("page_view", row) for row in views] + [
            ("order_placed", row) for row in orders
        ]
        rows = [make_bronze_row(offset, *event) for offset, event in enumerate(events)]
        return merge_into_silver(
            make_table_df(spark, BRONZE_EVENTS, rows), places.silver
        ).after

    return upsert_events


def assert_matches_full_rebuild(silver: TableStore, gold_path: str) -> None:
    for mart, rebuilt_df in build_marts(SilverTables.stored_in(silver)).items():
        assert_same_rows(read_table(silver.spark, gold_path, mart), rebuilt_df)


def test_update_handles_inserted_updated_and_moved_events(
    spark, awkward_dir, places, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_HASHES", 0)
    silver_path = create_scratch_store(
        spark, awkward_dir, "silver", cloning=SILVER_TABLES
    )
    update_gold(TableStore(spark, silver_path), places.gold, checks=())
    for seed, batch_size in ((3, 600), (4, 40)):
        batch_df = make_table_df(
            spark,
            BRONZE_EVENTS,
            generate_edge_case_tables(seed)[BRONZE_EVENTS][:batch_size],
        )
        silver = merge_into_silver(batch_df, silver_path).after
        update_gold(silver, places.gold, checks=())
        assert_matches_full_rebuild(silver, places.gold)


def test_correction_removes_empty_day_and_product_without_rewriting_other_order_partitions(
    spark, merge, places
):
    views = [view("a"), view("b", user_id="u2"), view("c", at(days=1), product_id="P2")]
    update_gold(merge(views, [order("old"), order("moved", at(days=1))]), places.gold)
    partitions_before = TableStore(spark, places.gold).folders(FCT_ORDERS)

    silver = merge([view("b"), view("c", at(days=2))], [order("moved", at(days=2))])
    assert update_gold(silver, places.gold).published
    assert_matches_full_rebuild(silver, places.gold)
    assert (
        TableStore(spark, places.gold).folders(FCT_ORDERS)["2025-03-03"]
        == partitions_before["2025-03-03"]
    )


def test_duplicate_of_existing_order_id_blocks_updates_until_corrected(merge, places):
    assert update_gold(merge([view("v")], [order("first")]), places.gold).published
    silver_with_duplicate = merge(
        orders=[order("second", at(days=9), order_id="order-first")]
    )
    for _ in range(2):
        assert update_gold(silver_with_duplicate, places.gold).failed_checks == (
            "unique_stg_orders_order_id",
        )

    corrected_silver = merge(orders=[order("second", at(days=9))])
    assert update_gold(corrected_silver, places.gold).published
    assert_matches_full_rebuild(corrected_silver, places.gold)


def test_detects_duplicate_previously_published_without_checks(merge, places):
    silver = merge(orders=[order("first"), order("second", order_id="order-first")])
    assert update_gold(silver, places.gold, checks=()).published
    assert not update_gold(silver, places.gold).published


def test_update_rebuilds_after_retention_cleanup_or_full_build(merge, places):
    update_gold(merge([view("v")], [order("o")]), places.gold, checks=())
    silver = merge([view("v", product_id="P2")])
    for directory in silver.unused_folders():
        shutil.rmtree(directory)
    update_gold(silver, places.gold, checks=())
    assert_matches_full_rebuild(silver, places.gold)

    build_gold(SilverTables.stored_in(silver), places.gold, checks=())
    silver = merge(orders=[order("another")])
    update_gold(silver, places.gold, checks=())
    assert_matches_full_rebuild(silver, places.gold)
