"""Market basket analysis: products bought by the same customers or added to a cart on the same day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, count_distinct, expr

from tillflow.functions.utc import utc_day
from tillflow.operators.cooccurrence import FrequentItemsets
from tillflow.operators.graphs import connected_components
from tillflow.operators.keyed import join_on
from tillflow.schemas import CART_EVENTS, ORDER_EVENTS
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import read_table

# Require at least two shared buyers or baskets, since a single co-occurrence may be chance.
MIN_SUPPORT = 2


def purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct customer (``group_id``) and product (``item``) pairs from successful orders."""
    paid_orders = orders.filter("NOT is_failed AND product_id IS NOT NULL")
    return materialize(
        paid_orders.selectExpr("user_id AS group_id", "product_id AS item").distinct()
    )


def bought_together(orders: DataFrame) -> DataFrame:
    """Return product pairs that share buyers, with their lift and Jaccard similarity."""
    purchases_df = purchases(orders)
    return (
        FrequentItemsets(purchases_df, MIN_SUPPORT)
        .pairs()
        .withColumn(
            "customers", purchases_df.select(count_distinct("group_id")).scalar()
        )
        .selectExpr(
            "least(item_1, item_2) AS product_a",
            "greatest(item_1, item_2) AS product_b",
            "groups AS buyers_both",
            "if(item_1 < item_2, groups_1, groups_2) AS buyers_a",
            "if(item_1 < item_2, groups_2, groups_1) AS buyers_b",
            "double(groups) * customers / (double(groups_1) * groups_2) AS lift",
            "groups / (groups_1 + groups_2 - groups) AS jaccard",
        )
    )


def product_families(orders: DataFrame, inverse_min_jaccard: int = 20) -> DataFrame:
    """Group purchased products into families, the connected components of the co-purchase graph.

    Two products share an edge if the Jaccard similarity of their buyers is at least ``1 / inverse_min_jaccard``.
    That is impossible if the ratio of their buyer counts exceeds ``inverse_min_jaccard``, so such pairs are
    never generated. This prunes nearly all pairs involving a best seller.
    """
    purchases_df = purchases(orders)
    edges = materialize(
        FrequentItemsets(purchases_df, MIN_SUPPORT)
        .pairs(max_ratio=inverse_min_jaccard)
        .filter(f"{inverse_min_jaccard} * groups >= groups_1 + groups_2 - groups")
        .selectExpr("item_1 AS source", "item_2 AS target")
    )
    endpoints = edges.selectExpr("explode(array(source, target)) AS node", "1 AS links")
    products = (
        endpoints.unionByName(purchases_df.selectExpr("item AS node", "0 AS links"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    families = products.groupBy("component").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    members = join_on(products, families, ["component"])
    return members.selectExpr("node AS product_id", "family_id", "family_size", "links")


def frequent_cart_sets(
    carts: DataFrame, max_size: int = 4, inverse_min_support: int = 10_000
) -> DataFrame:
    """Return frequent product itemsets, treating each user's cart events on one day as a basket."""
    basket_id = concat_ws(" ", utc_day().cast("string"), "user_id").alias("group_id")
    basket_items = materialize(
        carts.select(basket_id, expr("product_id AS item"))
        .filter("item IS NOT NULL")
        .distinct()
    )
    (basket_count,) = basket_items.select(count_distinct("group_id")).first()
    itemsets = FrequentItemsets(
        basket_items, max(MIN_SUPPORT, math.ceil(basket_count / inverse_min_support))
    )
    return itemsets.sets(max_size).selectExpr(
        "items AS product_ids",
        "size(items) AS set_size",
        "groups AS baskets",
        f"groups / {basket_count} AS support",
    )


def query_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought by the same customers."""
    return bought_together(read_table(spark, data_dir, ORDER_EVENTS))


def query_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return families of products connected by shared buyers."""
    return product_families(read_table(spark, data_dir, ORDER_EVENTS))


def query_frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products added to a cart on the same day."""
    return frequent_cart_sets(read_table(spark, data_dir, CART_EVENTS))
