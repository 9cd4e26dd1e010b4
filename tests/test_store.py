"""Tests for TableStore: snapshot isolation and partition-level rewrites."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from tests.comparing import assert_prunes_to_one_file, assert_same_rows
from tests.shop import append_parquet_file, at, data_files, make_table_df, order, view
from tillflow.layers.staging import STAGING_VIEWS, STG_PAGE_VIEWS
from tillflow.plans.gold import register_marts, run_gold
from tillflow.schemas import FCT_ORDERS, PAGE_VIEWS, SILVER_TABLES
from tillflow.sources import merging
from tillflow.sources.merging import stage_append, stage_upsert
from tillflow.sources.store import TableStore
from tillflow.sources.tables import read_table

THREE_DAYS_OF_VIEWS = [view(name, at(days=day)) for day, name in enumerate("abc")]


@pytest.fixture
def store(spark, places):
    store = TableStore(spark, places.silver)
    store.commit(
        store.stage(PAGE_VIEWS, make_table_df(spark, PAGE_VIEWS, THREE_DAYS_OF_VIEWS))
    )
    return store


def stage_page_view_upsert(store, *views):
    return stage_upsert(
        store, PAGE_VIEWS, make_table_df(store.spark, PAGE_VIEWS, views), ["event_id"]
    )


def read_committed_views(store):
    return read_table(store.spark, store.location, PAGE_VIEWS).select(
        "event_id", "category"
    )


def test_changes_are_visible_only_to_readers_opened_after_commit(store):
    snapshot_df = read_committed_views(store)
    staged = stage_page_view_upsert(store, view("a", category=None), view("d"))
    original_rows = [("a", "Home"), ("b", "Home"), ("c", "Home")]
    assert_same_rows(read_committed_views(store), original_rows)

    store.commit(staged)
    assert_same_rows(
        read_committed_views(store),
        [("a", None), ("b", "Home"), ("c", "Home"), ("d", "Home")],
    )
    assert_same_rows(snapshot_df, original_rows)


def test_moving_row_between_partitions_rewrites_only_source_partition(store):
    before = store.folders(PAGE_VIEWS)
    store.commit(stage_page_view_upsert(store, view("a", at(days=1))))
    after = store.folders(PAGE_VIEWS)

    assert "2025-03-03" not in after
    assert after["2025-03-04"][:-1] == before["2025-03-04"]
    assert after["2025-03-05"] == before["2025-03-05"]
    assert read_committed_views(store).count() == 3


@pytest.fixture
def files_counted(spark, monkeypatch):
    """Record the file count of each Parquet scan run by ``collect``, excluding scans that populate a cache."""
    file_counts = []
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = (leaves.apply(i) for i in range(leaves.size()))
        file_counts.extend(
            scan.selectedPartitions().totalNumberOfFiles()
            for scan in scans
            if "parquet" in scan.nodeName()
        )
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return file_counts


@pytest.mark.parametrize("event_id, files", [("a", [1]), ("new", [])])
def test_upsert_counts_rows_only_in_matched_partitions(
    store, files_counted, event_id, files
):
    stage_page_view_upsert(store, view(event_id))
    assert files_counted == files


def test_upsert_with_null_and_duplicate_keys_drops_only_emptied_partitions(
    spark, places
):
    existing_rows = [
        view("twice"),
        view("twice"),
        view(None, at(days=1)),
        view("stays", at(days=1)),
    ]
    existing_rows += [
        view("twice", at(days=1)),
        view("timeless", None),
        view("also timeless", None),
        view("", at(days=2)),
    ]
    store = TableStore(spark, places.silver)
    store.commit(
        store.stage(PAGE_VIEWS, make_table_df(spark, PAGE_VIEWS, existing_rows))
    )
    before = store.folders(PAGE_VIEWS)
    assert stage_page_view_upsert(store).folders == before

    updated_ids = ("twice", None, "timeless")
    store.commit(
        stage_page_view_upsert(
            store,
            *(view(event_id, at(days=3), category="Toys") for event_id in updated_ids),
        )
    )
    unchanged_rows = [(event_id, "Home") for event_id in ("stays", "also timeless", "")]
    assert_same_rows(
        read_committed_views(store),
        unchanged_rows + [(event_id, "Toys") for event_id in updated_ids],
    )
    assert store.folders(PAGE_VIEWS).keys() == {
        "2025-03-04",
        "2025-03-05",
        "2025-03-06",
        "9999-12-31",
    }
    assert store.folders(PAGE_VIEWS)["2025-03-05"] == before["2025-03-05"]


def test_superseded_and_uncommitted_folders_are_listed_but_not_deleted(store):
    initial_files = data_files(store.location)
    superseded = store.folders(PAGE_VIEWS)["2025-03-03"][0]
    uncommitted = stage_page_view_upsert(store, view("x", at(days=9))).folders[
        "2025-03-12"
    ][0]
    store.commit(stage_page_view_upsert(store, view("a")))

    assert set(store.unused_folders()) == {
        f"{store.location}/{superseded}",
        f"{store.location}/{Path(uncommitted).parent}",
    }
    assert initial_files.items() <= data_files(store.location).items()


def test_partition_is_compacted_after_max_appends(store, monkeypatch):
    monkeypatch.setattr(merging, "MAX_APPENDS", 2)
    for event_id in "xy":
        store.commit(
            stage_append(
                store,
                PAGE_VIEWS,
                make_table_df(store.spark, PAGE_VIEWS, [view(event_id)]),
            )
        )
    assert len(store.folders(PAGE_VIEWS)["2025-03-03"]) == 1
    assert read_committed_views(store).count() == 5


def test_conflicting_commit_fails_without_overwriting_first_commit(store):
    concurrent_store = TableStore(store.spark, store.location)
    store.commit(stage_page_view_upsert(store, view("first")))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(
            stage_page_view_upsert(concurrent_store, view("second"))
        )
    assert {row.event_id for row in read_committed_views(store).collect()} == {
        "a",
        "b",
        "c",
        "first",
    }


def test_upsert_into_clone_does_not_modify_source(spark, places):
    source = append_parquet_file(places.output, PAGE_VIEWS, THREE_DAYS_OF_VIEWS)
    source_files = data_files(source)
    store = TableStore(spark, places.silver)
    store.commit(store.stage_clone(PAGE_VIEWS, source))
    store.commit(stage_page_view_upsert(store, view("a", category="Toys")))

    assert_same_rows(
        read_committed_views(store), [("a", "Toys"), ("b", "Home"), ("c", "Home")]
    )
    assert data_files(source) == source_files


def test_reader_opens_latest_version(store):
    for version in range(12):
        store.commit(number=version)
    assert TableStore(store.spark, store.location).notes == {"number": 11}


def test_reading_uncommitted_table_raises(spark, places):
    TableStore(spark, places.silver).stage(
        PAGE_VIEWS, make_table_df(spark, PAGE_VIEWS, THREE_DAYS_OF_VIEWS)
    )
    with pytest.raises(FileNotFoundError, match="page_views"):
        read_table(spark, places.silver, PAGE_VIEWS)


def test_reading_missing_table_raises(spark, places):
    with pytest.raises(FileNotFoundError, match="page_views"):
        read_table(spark, places.silver, PAGE_VIEWS)


def test_reading_delta_table_does_not_bypass_transaction_log(spark, tmp_path):
    append_parquet_file(tmp_path / "page_views", PAGE_VIEWS, THREE_DAYS_OF_VIEWS)
    (tmp_path / "page_views" / "_delta_log").mkdir()
    with pytest.raises(Exception, match="(?i)delta"):
        read_table(spark, str(tmp_path), PAGE_VIEWS)


@pytest.mark.parametrize(
    "relation, day",
    [
        *(
            (staging_view.name, staging_view.day_column)
            for staging_view in STAGING_VIEWS
        ),
        (FCT_ORDERS.name, FCT_ORDERS.dated_by),
    ],
)
def test_date_filter_prunes_partitions(spark, places, relation, day):
    silver = TableStore(spark, places.silver)
    events = [order(name, at(days=day_offset)) for day_offset, name in enumerate("abc")]
    silver.commit(
        *(
            silver.stage(table, make_table_df(spark, table, events))
            for table in SILVER_TABLES
        )
    )
    run_gold(spark, places.silver, places.gold, checks=())
    register_marts(spark, places.gold)
    assert_prunes_to_one_file(
        spark.sql(f"SELECT user_id FROM {relation} WHERE {day} = DATE '2025-03-04'")
    )


def test_preserves_dates_beyond_year_9999(spark, places):
    future_df = make_table_df(spark, PAGE_VIEWS, [view("v")]).withColumn(
        "event_timestamp", timestamp_seconds(lit(253402300800))
    )
    store = TableStore(spark, places.silver)
    store.commit(store.stage(PAGE_VIEWS, future_df))
    assert_same_rows(
        STG_PAGE_VIEWS.read(spark, places.silver).selectExpr("year(view_date)"),
        [(10000,)],
    )
