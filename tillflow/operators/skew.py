"""Skew handling: detect hot keys and range-partition their ordered rows into slices.

Sampling only affects how work is partitioned. Every row is processed, and results do not depend on the sample.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillflow.session import get_shuffle_partitions

# Columns holding a row's slice number within its key, and whether that key can have multiple slices.
SLICE = "_slice"
IS_SLICED = "_is_sliced"

# Fraction of rows sampled to estimate the row count per key.
PROBE_FRACTION = 0.02
# A key is hot if it fills this fraction of an average shuffle partition and has at least this many rows.
HOT_PARTITION_SHARE = 0.5
MIN_HOT_ROWS = 2000
# Approximate number of slices for a key at the hot threshold. Larger keys get proportionally more.
MIN_SLICES = 8
# Sampling this many rows per slice keeps slice sizes equal to within about a third.
DRAWS_PER_SLICE = 10

_SEED = 1


def with_slices(rows: DataFrame, number: Column) -> DataFrame:
    """Slice every key by ``number``, which must be non-decreasing in the sort order of the key's rows."""
    return rows.withColumns({SLICE: number, IS_SLICED: lit(True)})


def with_hot_key_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split hot keys into slices by ``order``. Return the input unchanged if there are no hot keys.

    Boundaries are sampled from the hot keys' own rows, so slices stay small even in a dense burst.
    The number of slices depends on the shuffle partition count, not on the data volume.
    """
    key_hash = "xxhash64({})".format(", ".join(["0", *(f"`{name}`" for name in keys)]))
    hot_keys, hot_threshold = _find_hot_keys(rows.selectExpr(f"{key_hash} AS key"))
    if not hot_keys:
        return rows
    hot_keys_sql = ", ".join(f"{hot_key}L" for hot_key in hot_keys)
    flagged = rows.withColumn(IS_SLICED, expr(f"{key_hash} IN ({hot_keys_sql})"))

    # Comparing only the first sort column is much cheaper, and is sufficient unless it has many ties.
    for sort_key in (col(order[0]), struct(*order)):
        sort_values = flagged.filter(IS_SLICED).select(sort_key.alias("place"))
        bounds = _compute_slice_boundaries(
            sort_values, rows_per_slice=hot_threshold / MIN_SLICES
        )
        if sum(lower == upper for lower, upper in pairwise(bounds)) < MIN_SLICES:
            break
    bounds_array = from_json(
        lit(json.dumps(bounds)), ArrayType(sort_values.schema["place"].dataType)
    )
    return _assign_slices(
        flagged, when(col(IS_SLICED), sort_key), sort_array(bounds_array), len(bounds)
    )


def _compute_slice_boundaries(places: DataFrame, rows_per_slice: float) -> list:
    """Return ascending boundaries of the sort key ``place``, about ``rows_per_slice`` rows apart, as JSON values."""
    sample = places.sample(
        fraction=min(1.0, DRAWS_PER_SLICE / rows_per_slice), seed=_SEED
    )
    bounds_sql = f"filter(sort_array(collect_list(place)), (value, index) -> (index + 1) % {DRAWS_PER_SLICE} = 0)"
    return json.loads(sample.selectExpr(f"to_json({bounds_sql})").first()[0])


def _find_hot_keys(rows: DataFrame) -> tuple[list[int], float]:
    """Return the hot values of ``key`` and the row count threshold used to detect them."""
    max_hot_keys = math.ceil(
        get_shuffle_partitions(rows.sparkSession) / HOT_PARTITION_SHARE
    )
    sample = rows.sample(fraction=PROBE_FRACTION, seed=_SEED)
    sizes = sample.rollup("key").agg((F.count("*") / PROBE_FRACTION).alias("size"))
    top_sizes = dict(
        sizes.orderBy(desc("size"), asc_nulls_first("key")).take(1 + max_hot_keys)
    )
    hot_threshold = max(top_sizes.pop(None, 0) / max_hot_keys, MIN_HOT_ROWS)
    return [
        key for key, size in top_sizes.items() if size >= hot_threshold
    ], hot_threshold


def _assign_slices(
    rows: DataFrame, place: Column, bounds: Column, count: int
) -> DataFrame:
    """Set each row's slice number to how many of the ``count`` sorted ``bounds`` are <= its sort key ``place``.

    The binary search is unrolled into one projection per step so that it runs in generated code.
    """
    rows = rows.withColumns({"_place": place, "_cuts": bounds, SLICE: lit(0)})
    for bit in (2**power for power in reversed(range(count.bit_length()))):
        rows = rows.withColumn(
            SLICE,
            expr(f"{SLICE} | if(_place >= get(_cuts, {SLICE} | {bit - 1}), {bit}, 0)"),
        )
    return rows.drop("_place", "_cuts")
