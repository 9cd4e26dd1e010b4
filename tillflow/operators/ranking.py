"""Exact ranks, percentiles and top-N lists without sorting an entire table or group in one task.

Values are bucketed into narrow logarithmic bands. The number of bands depends on the value range
rather than the row count, so a histogram of the bands locates any rank cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillflow.operators.keyed import join_on
from tillflow.operators.ordered import OrderedRows, RunningAggregate, ordered_by
from tillflow.operators.skew import with_slices
from tillflow.sources.scratch import materialize

# Adjacent bands differ by a factor of about 1 + 1/1024.
_BANDS_PER_E = 1024


def band(value_col: str) -> Column:
    """Return a logarithmic band number that is non-decreasing in ``value_col``. NaN still sorts highest."""
    return expr(
        f"signum({value_col}) * rint(log1p(abs({value_col})) * {_BANDS_PER_E}) + 0D"
    )


def with_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a descending rank: 1 plus the number of rows with a greater ``value_col``, which must not be null."""
    df = materialize(df)
    value_counts = df.groupBy(value_col).agg(count("*").alias("_ties"))
    ranks = (
        OrderedRows(
            with_slices(value_counts, band(value_col)), [], [value_col], descending=True
        )
        .scan(_greater=RunningAggregate("sum", "_ties", before=True))
        .result()
        .selectExpr(value_col, f"coalesce(_greater, 0) + 1 AS {rank_col}")
    )
    return join_on(df, ranks, [value_col])


def with_position(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker: str
) -> DataFrame:
    """Add a 1-based ``position`` per group, ordered by ``value_col`` descending, then by a unique ``tiebreaker``."""
    negated = df.withColumn("_shortfall", expr(f"-{value_col}"))
    ordered = ordered_by(negated, keys, ["_shortfall", tiebreaker])
    return (
        ordered.scan(position=RunningAggregate("sum", "1")).result().drop("_shortfall")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact nearest-rank percentiles of each group as ``p<percentile>`` columns.

    ``value_col`` must not be null. The first pass counts rows per band; the second sorts only the distinct
    values in the few bands that contain a percentile.
    """
    banded = df.select(*keys, value_col, band(value_col).alias("_band"))
    window = Window.partitionBy(*keys)
    histogram = (
        banded.groupBy(*keys, "_band")
        .count()
        .withColumns(
            {
                "_through": F.sum("count").over(window.orderBy("_band")),
                "_all": F.sum("count").over(window),
            }
        )
        .selectExpr(*keys, "_band", "_through - count AS _below", "_through", "_all")
    )
    has_percentile = " OR ".join(
        f"(_below * 100 < {p} * _all AND {p} * _all <= _through * 100)"
        for p in percentiles
    )
    target_bands = materialize(histogram.filter(has_percentile))

    band_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        join_on(banded, target_bands, [*keys, "_band"])
        .groupBy(*keys, "_band", "_below", "_all", value_col)
        .count()
        .withColumn("_rank", col("_below") + F.sum("count").over(band_window))
        .groupBy(*keys)
        .agg(
            *(
                expr(f"min(if(_rank * 100 >= {p} * _all, {value_col}, NULL)) AS p{p}")
                for p in percentiles
            )
        )
    )
