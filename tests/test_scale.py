"""Scalability tests covering skew handling, column pruning, predicate pushdown and shuffle counts."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tillflow.catalog import discover_queries
from tillflow.operators import bloom
from tillflow.operators.cooccurrence import FrequentItemsets
from tillflow.operators.ordered import OrderedRows, RunningAggregate, ordered_by
from tillflow.operators.skew import SLICE, with_hot_key_slices
from tillflow.reports.funnels import ordered_funnel
from tillflow.reports.shoppers import user_sessions
from tillflow.sources.scratch import materialize, get_scratch_root
from tillflow.sources.tables import SilverTables

NUM_ROWS = 300_000
# SQL expressions that generate the hot key's event times, by distribution.
HOT_KEY_TIME_EXPRS = {
    "evenly": "id",
    "in one burst between two wrong clocks": "CASE id WHEN 0 THEN -1e15 WHEN 3 THEN 1e15 ELSE id div 100 END",
    "at one instant": "7",
}


def make_skewed_df(spark, hot_time_expr: str) -> DataFrame:
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key",
        f"bigint(if(id % 3 = 0, {hot_time_expr}, id)) AS at",
        "string(id) AS name",
    )


def get_physical_plan(spark, query_name: str, data_dir: str) -> str:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return (
        discover_queries()[query_name](session, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("when", HOT_KEY_TIME_EXPRS)
def test_hot_key_is_split_into_small_slices(spark, when):
    sliced_df = with_hot_key_slices(
        make_skewed_df(spark, HOT_KEY_TIME_EXPRS[when]), ["key"], ["at", "name"]
    )
    total_rows, max_slice_rows = (
        sliced_df.groupBy("key", SLICE)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    assert total_rows == NUM_ROWS and max_slice_rows < NUM_ROWS / 16


def test_sliced_window_matches_unsliced_window_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    df = make_skewed_df(session, "id")
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    sliced = ordered_by(df, ["key"], ["at"])
    session.conf.set("spark.sql.shuffle.partitions", 8)

    def compute_checksum(ordered: OrderedRows) -> DataFrame:
        totals_df = (
            ordered.scan(n=RunningAggregate("sum", "1"))
            .scan(total=RunningAggregate("sum", "n"))
            .result()
        )
        return totals_df.selectExpr("count(*)", "bit_xor(xxhash64(key, at, total))")

    assert sliced.rows.select(SLICE).distinct().count() > 256
    assert_same_rows(
        compute_checksum(sliced), compute_checksum(OrderedRows(df, ["key"], ["at"]))
    )


def test_slicing_is_noop_without_hot_keys(spark):
    df = make_skewed_df(spark, "id").filter("key >= 0")
    assert with_hot_key_slices(df, ["key"], ["at"]) is df


@pytest.mark.parametrize("resellers", [1, 5])
def test_full_catalogue_buyers_are_counted_without_pair_explosion(spark, resellers):
    resellers_df = spark.range(resellers * 200_000).selectExpr(
        "string(id div 200000) AS group_id", "id % 200000 AS item"
    )
    group_items_df = resellers_df.union(spark.range(2).selectExpr("'customer'", "id"))
    pairs_df = FrequentItemsets(group_items_df, resellers + 1).pairs()
    assert_same_rows(
        pairs_df.select("item_1", "item_2", "groups"), [(0, 1, resellers + 1)]
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    history_df = spark.range(2_000_000).selectExpr(
        "if(id = 0, NULL, string(id)) AS key", "id % 10 = 0 AS is_wanted"
    )
    keys_df = history_df.filter("is_wanted").select("key")
    counts = dict(
        bloom.filter_possible_matches(history_df, keys_df, ["key"], 200_000)
        .groupBy("is_wanted")
        .count()
        .collect()
    )
    assert counts[True] == 200_000 and counts[False] < 18_000
    assert (
        bloom.filter_possible_matches(history_df, keys_df, ["key"], bloom.MAX_KEYS + 1)
        is history_df
    )


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    _after_shuffle, before_shuffle = get_physical_plan(
        spark, "silver_page_views", sample_dir
    ).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(user_id)" in before_shuffle
    assert "total_amount" not in before_shuffle


def test_funnel_prunes_columns_and_avoids_joins(spark, sample_dir):
    plan = get_physical_plan(spark, "conversion_funnel", sample_dir)
    read_cols = {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert read_cols == {"user_id", "event_timestamp", "total_amount", "is_failed"}
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2


def test_product_mart_partially_aggregates_each_table_before_shuffle(spark, sample_dir):
    plans_above_scans = re.split(
        r"FileScan.*", get_physical_plan(spark, "product_performance", sample_dir)
    )[:-1]
    assert len(plans_above_scans) == 3
    assert all(
        "partial_count" in operators.rpartition("Exchange")[2]
        for operators in plans_above_scans
    )


@pytest.mark.parametrize("report", [user_sessions, ordered_funnel])
def test_ordered_reports_read_materialized_table_instead_of_silver_under_skew(
    spark, report
):
    events_df = (
        make_skewed_df(spark, "id")
        .filter("name < 30000")
        .selectExpr(
            "string(key) AS user_id",
            "name AS event_id",
            "'P1' AS product_id",
            "timestamp_seconds(at) AS event_timestamp",
        )
    )
    silver = SilverTables(
        events_df,
        events_df,
        events_df.selectExpr("*", "1D AS total_amount", "false AS is_failed"),
    )
    plan = report(silver)._jdf.queryExecution().executedPlan().toString()
    assert "Range (" not in plan and plan.count("FileScan") == 4


def test_materialize_writes_to_session_scratch_dir(spark):
    (output_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None) or get_scratch_root(spark)
    ).removeprefix("file:") in output_file


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
