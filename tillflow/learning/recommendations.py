"""Recommend products that a user has not viewed yet.

A product's score as the user's next view is the maximum of two signals:

- affinity: the user's share of interest in its category, times its share of that category's popularity;
- transition: the user's interest in a source product, times the share of transitions from that product to it.

Candidates are pruned before scoring without changing the top k. Within a category, the affinity score
increases with popularity, so for a user who has viewed n products, the top k unviewed ones are among the
n + k most popular. The same holds shop-wide for categories that the user never visited. The k-th affinity
score sets a threshold, and only transitions that meet it are looked up, however many a product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr

from tillflow.functions.utc import to_epoch_micros
from tillflow.learning.training import get_holdout_start
from tillflow.operators.keyed import (
    join_on,
    repeat_rows,
    salted_join,
    top_per_key,
    union_all,
)
from tillflow.operators.ranking import with_position
from tillflow.reports.browsing import product_transitions
from tillflow.schemas import Table
from tillflow.sources.scratch import materialize, new_scratch_path, temporary_folder
from tillflow.sources.store import TableStore
from tillflow.sources.tables import SilverTables, read_silver, read_table

RECOMMENDATIONS = Table(
    "recommendations", "user_id string, position int, product_id string, score double"
)

HOLDOUT_DAYS = 14
# Weight of the shop-wide popularity prior in a user's affinity, equivalent to this many viewed products.
PRIOR_INTEREST = 4.0
# Weight of the transition score relative to the affinity score.
TRANSITION_WEIGHT = 0.5
# Smoothing term added to a product's total transition count, so that a single transition is weak evidence.
PRIOR_TRANSITIONS = 20
# Transitions are bucketed for lookup into bands whose share halves each time. The last band holds all smaller shares.
_LAST_BAND = 30


def compute_product_interest(silver: SilverTables) -> DataFrame:
    """Return each user's log-scaled ``interest`` in each product. Carts and orders weigh more than views."""
    return (
        silver.pooled()
        .filter("product_id IS NOT NULL")
        .groupBy("user_id", "product_id")
        .agg(
            expr(
                "log2(1 + sum(CASE kind WHEN 'view' THEN 1 WHEN 'cart' THEN 2 ELSE 3 END)) AS interest"
            ),
            expr("bool_or(kind = 'view') AS viewed"),
        )
    )


def build_product_catalogue(views: DataFrame, interests: DataFrame) -> DataFrame:
    """Return each viewed product with its most frequent category and its ``popularity`` in distinct viewers."""
    top_category = (
        views.groupBy("product_id", expr("coalesce(category, '') AS category"))
        .count()
        .groupBy("product_id")
        .agg(expr("max(struct(count, category)).category AS category"))
    )
    return (
        interests.filter("viewed")
        .groupBy("product_id")
        .agg(count("*").alias("popularity"))
        .join(top_category, "product_id")
    )


def count_transitions(views: DataFrame) -> DataFrame:
    """Count the transitions between each ``source`` and ``target`` product, in either direction."""
    transitions = product_transitions(views).filter("source IS NOT NULL")
    bidirectional = transitions.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    return bidirectional.groupBy("source", "target").agg(count("*").alias("moves"))


def write_recommendations(
    silver: SilverTables, location: str, places: int = 10
) -> None:
    """Write the top ``places`` unviewed products for every user with a view to the ``recommendations`` table."""
    spark = silver.views.sparkSession
    with temporary_folder(spark, "recommendations") as temp_dir:
        interests = materialize(compute_product_interest(silver), temp_dir)
        products = materialize(
            build_product_catalogue(silver.views, interests), temp_dir
        )
        affinities = materialize(
            _compute_category_affinity(interests, products), temp_dir
        )
        viewed = interests.filter("viewed").select("user_id", "product_id", "viewed")

        def get_top_unviewed(candidates: DataFrame) -> DataFrame:
            grouped = union_all([candidates, viewed]).groupBy("user_id", "product_id")
            unviewed = grouped.agg(
                F.max("score").alias("score"), count("viewed").alias("views")
            ).filter("views = 0")
            return top_per_key(
                unviewed, ["user_id"], [desc("score"), "product_id"], places
            )

        popular_candidates = _get_popular_candidates(affinities, products, places)
        top_by_affinity = materialize(
            get_top_unviewed(
                _score_candidates(popular_candidates, affinities, products)
            ),
            temp_dir,
        )
        transition_candidates = _get_transition_candidates(
            interests,
            materialize(count_transitions(silver.views), temp_dir),
            top_by_affinity,
            places,
        )
        top_products = get_top_unviewed(
            union_all([top_by_affinity, transition_candidates])
        )
        user_totals = affinities.groupBy("user_id").agg(
            F.sum("interest").alias("total"), F.sum("seen").alias("seen")
        )
        normalized_score = expr(f"score / (total + {PRIOR_INTEREST}D)")
        recommendations = top_products.join(
            user_totals.filter("seen > 0"), "user_id"
        ).withColumn("score", normalized_score)
        store = TableStore(spark, location)
        store.commit(store.stage(RECOMMENDATIONS, recommendations))


def _compute_category_affinity(interests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the total interest and number of viewed products per user and category."""
    by_category = interests.join(products, "product_id").groupBy("user_id", "category")
    return by_category.agg(
        F.sum("interest").alias("interest"), count_if("viewed").alias("seen")
    )


def _get_popular_candidates(
    affinities: DataFrame, products: DataFrame, places: int
) -> DataFrame:
    """Return enough popular products, from each user's categories and shop-wide, to fill ``places`` positions."""

    def get_most_popular(group_cols: list[str]) -> DataFrame:
        depths = affinities.groupBy("user_id", *group_cols).agg(
            expr(f"sum(seen) + {places} AS depth")
        )
        lookup_keys = repeat_rows(depths, "depth").withColumnRenamed("copy", "position")
        ranked_products = with_position(
            products, group_cols, "popularity", "product_id"
        )
        return salted_join(
            lookup_keys, ranked_products, [*group_cols, "position"], "user_id"
        ).select("user_id", "product_id")

    return get_most_popular(["category"]).unionByName(get_most_popular([]))


def _get_transition_candidates(
    interests: DataFrame,
    transitions: DataFrame,
    top_by_affinity: DataFrame,
    places: int,
) -> DataFrame:
    """Return transition candidates that score at least as high as the user's last affinity recommendation.

    A list shorter than ``places`` already contains every unviewed product, so its threshold is 0.
    """

    def band_sql(share: str) -> str:
        return f"least(floor(-log2({share})), {_LAST_BAND})"

    totals = transitions.groupBy("source").agg(F.sum("moves").alias("all_moves"))
    shares = join_on(transitions, totals, ["source"]).selectExpr(
        "source AS product_id",
        "target",
        f"moves / (all_moves + {PRIOR_TRANSITIONS}) AS share",
        f"{band_sql('share')} AS band",
    )
    thresholds = top_by_affinity.groupBy("user_id").agg(
        expr(f"if(count(*) < {places}, 0, min(score)) AS bar")
    )
    lookup_keys = (
        interests.join(thresholds, "user_id")
        .withColumn("pull", TRANSITION_WEIGHT * col("interest"))
        .filter("pull >= bar")
        .withColumn("band", expr(f"explode(sequence(0L, {band_sql('bar / pull')}))"))
    )
    candidates = salted_join(
        lookup_keys, shares, ["product_id", "band"], "user_id"
    ).filter("pull * share >= bar")
    return candidates.selectExpr(
        "user_id", "target AS product_id", "pull * share AS score"
    )


def _score_candidates(
    candidates: DataFrame, affinities: DataFrame, products: DataFrame
) -> DataFrame:
    """Score candidates by category affinity. Scores are not yet normalized by the user's total interest."""
    categories = products.groupBy("category").agg(
        F.sum("popularity").alias("category_popularity")
    )
    shares = join_on(products, categories, ["category"]).select(
        "product_id",
        "category",
        expr("popularity / category_popularity AS category_share"),
        (col("popularity") / products.select(F.sum("popularity")).scalar()).alias(
            "shop_share"
        ),
    )
    affinity_sql = (
        f"coalesce(interest, 0) * category_share + {PRIOR_INTEREST}D * shop_share"
    )
    return (
        salted_join(candidates, shares, ["product_id"], "user_id")
        .join(affinities, ["user_id", "category"], "left")
        .selectExpr("user_id", "product_id", f"{affinity_sql} AS score")
    )


def backtest_recommendations(silver: SilverTables, location: str) -> DataFrame:
    """Write recommendations from events before the two-week holdout, and flag those viewed during it as ``hit``."""
    holdout_start = get_holdout_start(
        silver.views.filter("product_id IS NOT NULL"), HOLDOUT_DAYS
    )
    write_recommendations(
        SilverTables(
            *(events.filter(to_epoch_micros() < holdout_start) for events in silver)
        ),
        location,
    )
    holdout_views = (
        silver.views.filter(to_epoch_micros() >= holdout_start)
        .selectExpr("user_id", "product_id", "true AS hit")
        .distinct()
    )
    return (
        read_table(silver.views.sparkSession, location, RECOMMENDATIONS)
        .join(holdout_views, ["user_id", "product_id"], "left")
        .selectExpr(
            "user_id", "position", "product_id", "score", "hit IS NOT NULL AS hit"
        )
    )


def query_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unviewed products for each shopper, and whether they went on to view them."""
    return backtest_recommendations(
        read_silver(spark, data_dir), new_scratch_path(spark, RECOMMENDATIONS.name)
    )
