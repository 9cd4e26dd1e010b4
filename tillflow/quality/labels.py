"""Label consistency audits. The marts group on exact strings, so each spelling variant is reported separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, count, expr, trim

from tillflow.functions.measures import paid_revenue
from tillflow.operators.keyed import join_on
from tillflow.sources.tables import SilverTables, read_silver


def category_spellings(silver: SilverTables) -> DataFrame:
    """Return each category spelling with its event count, revenue and canonical spelling (``usual``).

    Spellings are grouped if they differ only in case, leading or trailing spaces, or Unicode form. The
    canonical spelling has the most events; ties go to the one that sorts first. Join the result to any
    table to normalise its categories.
    """
    spellings = (
        silver.pooled()
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(count("*").alias("events"), paid_revenue().alias("revenue"))
        .withColumn("folded", collate(trim("category"), "UNICODE_CI"))
    )
    canonical_spellings = spellings.groupBy("folded").agg(
        expr("min(struct(-events, category)).category AS usual")
    )
    return join_on(spellings, canonical_spellings, ["folded"]).selectExpr(
        "category", "usual", "category != usual AS is_stray", "events", "revenue"
    )


def query_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic and revenue per category spelling, with non-canonical variants flagged."""
    return category_spellings(read_silver(spark, data_dir))
