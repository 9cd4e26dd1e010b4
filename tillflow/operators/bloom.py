"""Look up a batch of keys in a large table without shuffling that table.

Only key hashes are broadcast, and only when the key count is known, so the broadcast size is bounded
regardless of key length. Above that limit, both sides are shuffled as in a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from tillflow.operators.keyed import join_on

# Broadcast one hash per key up to this many keys, and a Bloom filter above it.
MAX_HASHES = 100_000
# Maximum Bloom filter size in 64-bit words. Above 16 keys per word, the filter is too saturated to be useful.
MAX_WORDS = 2**22
MAX_KEYS = 16 * MAX_WORDS

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def filter_possible_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count: int | None
) -> DataFrame:
    """Filter out, during the scan, nearly all rows whose key is not in ``lookup``, which has at most ``count`` rows.

    There are no false negatives, but the false positive rate is about 0.5%, so an exact join must follow. If
    ``count`` is None or exceeds ``MAX_KEYS``, all rows are kept.
    """
    return (
        rows
        if count is None or count > MAX_KEYS
        else _apply_bloom_filter(rows, lookup, keys, count, "left_semi")
    )


def filter_definite_misses(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count: int | None
) -> DataFrame:
    """Return the rows that ``filter_possible_matches`` drops, which can bypass the join and its shuffle."""
    return (
        rows.limit(0)
        if count is None or count > MAX_KEYS
        else _apply_bloom_filter(rows, lookup, keys, count, "left_anti")
    )


def filter_exact_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count: int | None
) -> DataFrame:
    """Keep exactly the rows whose key is in ``lookup``, which has at most ``count`` rows. Matching is null-safe."""
    return join_on(
        filter_possible_matches(rows, lookup, keys, count),
        lookup.select(*keys),
        keys,
        "left_semi",
    )


def _apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], count: int, how: str
) -> DataFrame:
    hash_expr = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    if count <= MAX_HASHES:
        hashes = lookup.selectExpr(f"{hash_expr} AS _hash")
        return rows.join(broadcast(hashes), expr(hash_expr) == hashes["_hash"], how)

    word_idx = expr(
        f"pmod({hash_expr} >> {6 * _BITS_PER_KEY}, {min(count // _KEYS_PER_WORD + 1, MAX_WORDS)})"
    )
    mask = expr(
        " | ".join(
            f"(1L << int(({hash_expr} >> {6 * bit}) & 63))"
            for bit in range(_BITS_PER_KEY)
        )
    )
    bloom = lookup.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (word_idx == bloom["_word"]) & (mask.bitwiseAND(bloom["_bits"]) == mask),
        how,
    )
