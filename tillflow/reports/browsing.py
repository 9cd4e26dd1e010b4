"""Clickstream analysis: product-to-product transitions and category paths to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count, count_distinct, desc, expr

from tillflow.functions.measures import sum_or_zero
from tillflow.functions.utc import DAY, to_epoch_micros, utc_day
from tillflow.operators.graphs import page_rank
from tillflow.operators.keyed import join_on, top_per_key, union_all
from tillflow.operators.markov import removal_effects
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.operators.sessions import SESSION_GAP
from tillflow.schemas import ORDER_EVENTS, PAGE_VIEWS
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import read_table


def product_transitions(
    views: DataFrame, max_gap_micros: int = SESSION_GAP
) -> DataFrame:
    """Return one row per product view, with the viewed product as ``target`` and the previous one as ``source``.

    ``source`` is null unless the user's previous view was of a different product and within ``max_gap_micros``.
    """
    product_views = views.filter("product_id IS NOT NULL").select(
        "user_id", to_epoch_micros().alias("at"), "event_id", "product_id"
    )
    is_transition = (
        f"at - previous.at <= {max_gap_micros} AND product_id != previous.product_id"
    )
    return (
        ordered_by(product_views, ["user_id"], ["at", "event_id"])
        .scan(previous=RunningAggregate("last", "struct(at, product_id)", before=True))
        .result()
        .selectExpr(
            "user_id",
            f"if({is_transition}, previous.product_id, NULL) AS source",
            "product_id AS target",
        )
    )


def next_viewed_products(views: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` next-viewed products for each product, with their share of its outgoing transitions."""
    transition_counts = (
        product_transitions(views)
        .filter("source IS NOT NULL")
        .groupBy("source", "target")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    # Each product's subtotal sorts before its pairs, so it passes the top-N filter and avoids a join.
    with_subtotals = transition_counts.groupingSets(
        [["source", "target"], ["source"]], "source", "target"
    ).agg(F.sum("moves").alias("moves"), F.sum("users").alias("users"))
    return (
        top_per_key(
            with_subtotals,
            ["source"],
            [desc("moves"), asc_nulls_first("target")],
            top_n + 1,
        )
        .withColumn("all_moves", F.max("moves").over(Window.partitionBy("source")))
        .filter("target IS NOT NULL")
        .selectExpr(
            "source AS product_id",
            "position - 1 AS position",
            "target AS next_product_id",
            "moves",
            "users",
            "moves / all_moves AS share",
        )
    )


def product_browse_rank(views: DataFrame) -> DataFrame:
    """Return each viewed product's PageRank in the product transition graph."""
    transition_counts = materialize(
        product_transitions(views)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    products = (
        transition_counts.selectExpr(
            "stack(2, target, nvl2(source, weight, 0L), 0L, source, 0L, weight) AS (node, came, went)"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("came").alias("moves_in"), F.sum("went").alias("moves_out"))
    )
    scores = page_rank(products, transition_counts.filter("source IS NOT NULL"))
    return products.join(scores, "node").withColumnRenamed("node", "product_id")


def category_transitions(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Count category transitions across all journeys, where a journey is one user's views on one day.

    Each transition goes from category ``source`` to ``target``. A journey's final transition has a null
    target, and ``won`` is true if the user placed a successful order that day.
    """
    day = utc_day().alias("day")
    category_views = views.filter("category IS NOT NULL").select(
        "user_id", day, to_epoch_micros().alias("at"), "event_id", "category"
    )
    # Timestamp each purchase at the end of its day so that it sorts after all of that day's views.
    end_of_day = expr(f"(unix_date(day) + 1) * {DAY}")
    purchases = (
        orders.filter("NOT is_failed")
        .select("user_id", day, "event_id")
        .withColumn("at", end_of_day)
    )
    return (
        ordered_by(
            union_all([category_views, purchases]),
            ["user_id", "day"],
            ["at", "event_id"],
            descending=True,
        )
        .scan(following=RunningAggregate("last", "struct(category)", before=True))
        .result()
        .filter("category IS NOT NULL")
        .selectExpr("category AS source", "following.category AS target", "following")
        .groupBy(
            "source", "target", expr("following IS NOT NULL AND target IS NULL AS won")
        )
        .agg(count("*").alias("steps"))
    )


def category_attribution(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each category's Markov removal effect: the share of conversions lost if it were removed."""
    transition_counts = materialize(category_transitions(views, orders))
    # Every view has one outgoing transition, and either has an incoming transition or starts a journey.
    states = materialize(
        transition_counts.selectExpr(
            "stack(2, source, steps, 0L, target, 0L, steps) AS (state, leaving, entering)",
            "won",
        )
        .filter("state IS NOT NULL")
        .groupBy("state")
        .agg(
            F.sum("leaving").alias("views"),
            expr("sum(leaving - entering) AS starts"),
            (sum_or_zero("if(won, leaving, 0)") / F.sum("leaving")).alias("wins"),
        )
    )
    transitions = join_on(
        transition_counts.filter("target IS NOT NULL"),
        states.selectExpr("state AS source", "views"),
        ["source"],
    )
    effects = removal_effects(
        states, transitions.selectExpr("source", "target", "steps / views AS chance")
    )
    return states.join(effects, "state").selectExpr(
        "state AS category", "views", "win_probability", "removal_effect"
    )


def query_next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often viewed next after each product."""
    return next_viewed_products(read_table(spark, data_dir, PAGE_VIEWS))


def query_product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products scored by PageRank over browsing transitions."""
    return product_browse_rank(read_table(spark, data_dir, PAGE_VIEWS))


def query_category_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Markov chain attribution of purchases to each browsed category."""
    return category_attribution(
        read_table(spark, data_dir, PAGE_VIEWS),
        read_table(spark, data_dir, ORDER_EVENTS),
    )
