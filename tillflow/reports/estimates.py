"""Approximate reports built on mergeable sketches, which shuffle a fixed-size summary instead of every id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from tillflow.functions.measures import count_where, is_finite
from tillflow.functions.utc import utc_day, utc_month
from tillflow.layers.marts import with_funnel_rates
from tillflow.operators.cooccurrence import tiled_self_join
from tillflow.schemas import BRONZE_EVENTS, ORDER_EVENTS, PAGE_VIEWS, Table
from tillflow.sources.merging import stage_upsert
from tillflow.sources.scratch import materialize
from tillflow.sources.store import TableStore
from tillflow.sources.tables import (
    SilverTables,
    read_silver,
    read_table,
    create_scratch_store,
)

DAILY_REACH = Table(
    "daily_reach",
    "product_id string, view_date date, views bigint, viewers binary",
    dated_by="view_date",
)

# A HyperLogLog sketch with 2^bits registers has a relative error of about 1.04 / 2^(bits / 2): 0.8% here.
SKETCH_BITS = 14
# Overlap combines three estimates by inclusion-exclusion, so it needs higher precision: 0.4% error.
OVERLAP_SKETCH_BITS = 16
ORDER_VALUE_PERCENTILES = (25, 50, 90, 99)
# Partial sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def user_sketch(condition: str = "true", bits: int = SKETCH_BITS) -> Column:
    """Build an HLL sketch of distinct users. Ids are hashed first because the sketch ignores empty strings."""
    return expr(f"hll_sketch_agg(if({condition}, xxhash64(user_id), NULL), {bits})")


def approx_daily_funnel(silver: SilverTables) -> DataFrame:
    """Return the daily funnel with approximate user counts, in one scan and without shuffling user ids."""
    stage_columns = {
        "view": "users_who_viewed",
        "cart": "users_who_carted",
        "order": "users_who_ordered",
    }
    daily_counts = (
        silver.pooled()
        .groupBy(utc_day().alias("event_date"))
        .agg(
            count_where("kind = 'view'").alias("views"),
            *(
                hll_sketch_estimate(user_sketch(f"kind = '{kind}'")).alias(name)
                for kind, name in stage_columns.items()
            ),
        )
    )
    return with_funnel_rates(daily_counts.filter("views > 0"))


def store_daily_reach(views: DataFrame, location: str) -> None:
    """Upsert a viewer sketch per product and day. Pass complete days: each overwrites that day's sketches."""
    daily_sketches = (
        views.filter("product_id IS NOT NULL")
        .groupBy("product_id", utc_day().alias("view_date"))
        .agg(count("*").alias("views"), user_sketch().alias("viewers"))
    )
    store = TableStore(views.sparkSession, location)
    affected_dates = views.select(utc_day().alias("view_date")).distinct()
    store.commit(
        stage_upsert(
            store, DAILY_REACH, daily_sketches, ["view_date"], withdrawn=affected_dates
        )
    )


def approx_product_reach(daily_reach: DataFrame) -> DataFrame:
    """Estimate each product's monthly and cumulative distinct viewers from the stored sketches."""
    monthly_reach = daily_reach.groupBy(
        "product_id", trunc("view_date", "month").alias("month_start")
    ).agg(F.sum("views").alias("views"), hll_union_agg("viewers").alias("sketch"))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("product_id").orderBy("month_start")
    )
    estimates = {
        "viewers": hll_sketch_estimate("sketch"),
        "viewers_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return monthly_reach.withColumns(estimates).drop("sketch")


def approx_order_value_quantiles(
    orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Return paid order value percentiles per category and month, with relative rank error up to 1/``accuracy``."""
    probabilities = [p / 100 for p in ORDER_VALUE_PERCENTILES]
    return (
        orders.filter("NOT is_failed")
        .filter(is_finite("total_amount"))
        .groupBy("category", utc_month().alias("month_start"))
        .agg(
            count("*").alias("orders"),
            percentile_approx("total_amount", probabilities, accuracy).alias("amounts"),
        )
        .withColumns(
            {
                f"p{p}": get("amounts", index)
                for index, p in enumerate(ORDER_VALUE_PERCENTILES)
            }
        )
        .drop("amounts")
    )


def approx_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 1000
) -> DataFrame:
    """Return the values that account for at least 1/``inverse_support`` of each column's non-null rows.

    The frequent-items sketch tracks ``20 * inverse_support`` values, so the count error is under 20% of the
    threshold. Filtering at 75% of the threshold keeps every value that reaches it and none below half of it.
    """
    max_items_tracked = 20 * inverse_support
    sketches = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS})"))
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"),
            count("*").alias("total_rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (key_value, estimated_rows)"
    return sketches.selectExpr("column_name", top_k_expr, "total_rows").filter(
        f"4 * {inverse_support} * estimated_rows >= 3 * total_rows"
    )


def approx_audience_overlap(views: DataFrame) -> DataFrame:
    """Estimate the audience sizes, union and intersection for each pair of categories.

    The self-join runs on one sketch per category, so its cost is independent of event volume.
    """
    audiences = materialize(
        views.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(user_sketch(bits=OVERLAP_SKETCH_BITS).alias("sketch"))
        .withColumn("viewers", hll_sketch_estimate("sketch"))
    )
    union_size_expr = "hll_sketch_estimate(hll_union(a.sketch, b.sketch))"
    return tiled_self_join(
        audiences,
        [],
        "category",
        str(max(audiences.count(), 1)),
        "a.category < b.category",
    ).selectExpr(
        "a.category AS category_a",
        "b.category AS category_b",
        "a.viewers AS viewers_a",
        "b.viewers AS viewers_b",
        f"least(greatest({union_size_expr}, a.viewers, b.viewers), a.viewers + b.viewers) AS viewers_either",
        "viewers_a + viewers_b - viewers_either AS viewers_both",
    )


def query_approx_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel with approximate user counts."""
    return approx_daily_funnel(read_silver(spark, data_dir))


def query_approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily viewer sketches per product, then estimate monthly reach using only those sketches."""
    location = create_scratch_store(spark, data_dir, DAILY_REACH.name)
    store_daily_reach(read_table(spark, data_dir, PAGE_VIEWS), location)
    return approx_product_reach(read_table(spark, location, DAILY_REACH))


def query_approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value percentiles per category and month."""
    return approx_order_value_quantiles(read_table(spark, data_dir, ORDER_EVENTS))


def query_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent product, user and event ids in bronze."""
    return approx_heavy_hitters(
        read_table(spark, data_dir, BRONZE_EVENTS),
        ["product_id", "user_id", "event_id"],
    )


def query_approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of viewers shared by each pair of categories."""
    return approx_audience_overlap(read_table(spark, data_dir, PAGE_VIEWS))
