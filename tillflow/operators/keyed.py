"""Key-based DataFrame operators: deduplication, joins, upserts and row replication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, row_number, sequence

from tillflow.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 1000
_PARTITIONS_PER_SALT = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Also use this to join per-key aggregates back to their source rows. A plain join reuses the
    aggregate's partitioning, which prevents Spark from splitting a hot key. Here each side gets
    its own shuffle, which adaptive query execution can split or convert to a broadcast.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    max_salts: int = 64,
) -> DataFrame:
    """Inner join that mitigates skew by salting the keys of ``large`` and replicating ``small`` for each salt."""
    num_salts = min(
        get_shuffle_partitions(large.sparkSession) // _PARTITIONS_PER_SALT + 1,
        max_salts,
    )
    salted = large.withColumn("_salt", pmod(F.hash(salt_by), num_salts))
    replicated = small.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``position``.

    Spark limits each input partition to ``k`` rows per key before the shuffle, so hot keys do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {k}")


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()
) -> DataFrame:
    """Keep one complete row per key: the first by ``order``, or an arbitrary one if no order is given."""
    if not order:
        return df.dropDuplicates(list(keys))
    return top_per_key(df, keys, order, 1).drop("position")


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side combine, so every duplicate of a hot key is shuffled to one task.
    Running this first sends that task only one row per key and batch, and preserves the set of keys.
    """
    key_cols = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_cols)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_rows = indexed.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates`` into ``existing``. Matched rows are fully overwritten, including with nulls.

    ``updates`` must have unique keys. To also delete rows, pass every key to remove from ``existing``
    as ``withdrawn``, including the keys in ``updates``.
    """
    keys_to_remove = (updates if withdrawn is None else withdrawn).select(*keys)
    return join_on(existing, keys_to_remove, keys, "left_anti").unionByName(
        updates.select(*existing.columns)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``copy`` index.

    Rows are exploded in chunks so that a very large count is distributed across many tasks.
    """
    chunk_starts = expr(f"explode(sequence(1L, {count_col}, {_COPIES_PER_CHUNK}))")
    return (
        df.filter(f"{count_col} > 0")
        .withColumn("_first", chunk_starts)
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK - 1}, {count_col})))"
            ),
        )
        .drop(count_col, "_first")
    )
