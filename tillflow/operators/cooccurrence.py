"""Exact counts of frequent itemsets across groups, such as products with common buyers.

Generating all pairs in a group is quadratic, and one reseller may buy the whole catalog. With a minimum support
of n groups, pair generation for an item therefore skips its n - 1 largest groups, called its *anchors*.
The counts are still exact:

- The smallest group containing a frequent pair has n - 1 larger groups that contain both items. It is not an
  anchor of either item, so it generates the pair.
- Each generated pair is then looked up in the anchors of both items to complete its count.

Only large groups are worth these lookups. A group's remaining items are split into tiles, which are paired in
separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, count, desc, greatest, least

from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import join_on, top_per_key, union_all
from tillflow.session import get_shuffle_partitions
from tillflow.sources.scratch import materialize

MIN_ANCHOR_ITEMS = 64
ITEMS_PER_TILE = 256

_PAIR_COLUMNS = ["item_1", "item_2"]


def tiled_self_join(
    rows: DataFrame, group_cols: list[str], item: str, size: str, condition: str
) -> DataFrame:
    """Self-join each group's rows on ``condition``, exposing the two sides as structs ``a`` and ``b``.

    ``size`` is an upper bound on the group's row count. Each task gets at most one tile of ``a`` per group.
    """
    num_tiles = f"ceil({size} / {ITEMS_PER_TILE})"
    left = rows.selectExpr(
        *group_cols, f"pmod(xxhash64({item}), {num_tiles}) AS tile", "struct(*) AS a"
    )
    right = rows.selectExpr(
        *group_cols, f"explode(sequence(0L, {num_tiles} - 1)) AS tile", "struct(*) AS b"
    )
    # The output is far larger than the input, so repartition explicitly to stop AQE from coalescing small partitions.
    repartitioned = left.repartition(
        get_shuffle_partitions(rows.sparkSession), *group_cols, "tile"
    )
    return (
        repartitioned.join(right, [*group_cols, "tile"]).filter(condition).drop("tile")
    )


class FrequentItemsets:
    """Finds itemsets that occur in at least ``min_groups`` groups. ``min_groups`` must be at least 2.

    ``members`` has one row per ``group_id`` and ``item``, and is read several times.
    """

    def __init__(self, members: DataFrame, min_groups: int) -> None:
        if min_groups < 2:
            raise ValueError("min_groups must be at least 2")
        self._members = members
        self._min_groups = min_groups
        with_size = join_on(
            members,
            members.groupBy("group_id").agg(count("*").alias("size")),
            ["group_id"],
        )
        large_groups = with_size.filter(f"size >= {MIN_ANCHOR_ITEMS}")
        anchors = top_per_key(
            large_groups, ["item"], [desc("size"), "group_id"], min_groups - 1
        )
        self._anchors = materialize(anchors.select("group_id", "item"))
        self._items = materialize(
            union_all(
                [members, self._anchors.selectExpr("item", "group_id AS anchor_id")]
            )
            .groupBy("item")
            .agg(count("group_id").alias("groups"), count("anchor_id").alias("anchors"))
            .filter(f"groups >= {min_groups}")
        )
        non_anchors = with_size.join(self._anchors, ["group_id", "item"], "left_anti")
        self._listing = materialize(
            join_on(non_anchors.filter("size > 1"), self._items, ["item"])
        )

    def pairs(self, max_ratio: int | None = None) -> DataFrame:
        """Return frequent pairs as ``item_1`` (the rarer item), ``item_2``, ``groups``, ``groups_1`` and ``groups_2``.

        If ``max_ratio`` is set, exclude pairs where one item occurs in more than ``max_ratio`` times as many
        groups as the other.
        """
        candidates = self._candidates(max_ratio)
        return self._completed(candidates, self._unlisted_pairs(candidates))

    def sets(self, max_size: int) -> DataFrame:
        """Return every frequent itemset of up to ``max_size`` items, as sorted ``items`` with its ``groups`` count.

        Candidates of three or more items are generated only when a group contains two frequent itemsets that
        differ in their last item, so the cost scales with the result size rather than the group sizes. This
        self-join is also tiled, and nearly all candidates whose last two items are not a frequent pair are
        pruned before counting.
        """
        results = [self._items.selectExpr("array(item) AS items", "groups")]
        if max_size < 2:
            return results[0]

        item_cols = _PAIR_COLUMNS
        candidates = self._candidates()
        anchor_pairs = self._unlisted_pairs(candidates)
        frequent = materialize(self._completed(candidates, anchor_pairs))
        occurrences = (
            self._listed_pairs()
            .select("group_id", *item_cols)
            .unionByName(anchor_pairs)
        )
        results.append(
            frequent.select(array_sort(array(*item_cols)).alias("items"), "groups")
        )
        pairs = frequent.select(least(*item_cols), greatest(*item_cols))
        pair_count = frequent.count()
        for size in range(3, max_size + 1):
            occurrences = materialize(
                occurrences.join(frequent, item_cols, "left_semi")
            )
            prefix_cols = ["group_id", *item_cols[:-1]]
            last_col = item_cols[-1]
            new_col = f"item_{size}"
            with_size = join_on(
                occurrences,
                occurrences.groupBy(*prefix_cols).agg(count("*").alias("size")),
                prefix_cols,
            )
            extended = tiled_self_join(
                with_size, prefix_cols, last_col, "size", f"a.{last_col} < b.{last_col}"
            )
            extended = extended.selectExpr(
                *prefix_cols,
                f"a.{last_col} AS {last_col}",
                f"b.{last_col} AS {new_col}",
            )
            occurrences = filter_possible_matches(
                extended, pairs.toDF(last_col, new_col), [last_col, new_col], pair_count
            )
            item_cols = [*item_cols, new_col]
            frequent = (
                occurrences.groupBy(*item_cols)
                .agg(count("*").alias("groups"))
                .filter(f"groups >= {self._min_groups}")
            )
            if size < max_size:
                frequent = materialize(frequent)
            results.append(
                frequent.select(array_sort(array(*item_cols)).alias("items"), "groups")
            )
        return union_all(results)

    def _listed_pairs(self, max_ratio: int | None = None) -> DataFrame:
        condition = "(a.groups < b.groups OR a.groups = b.groups AND a.item < b.item)"
        if max_ratio:
            condition += f" AND b.groups <= {max_ratio} * a.groups"
        return tiled_self_join(
            self._listing, ["group_id"], "item", "size", condition
        ).selectExpr(
            "group_id",
            "a.item AS item_1",
            "b.item AS item_2",
            "a.groups AS groups_1",
            "b.groups AS groups_2",
            # The groups that contain a pair but do not generate it are all anchors of the same item in the pair.
            "greatest(a.anchors, b.anchors) AS most_unlisted",
        )

    def _candidates(self, max_ratio: int | None = None) -> DataFrame:
        """Return the pairs that could reach minimum support, with the number of ``groups`` that generated them."""
        generated_pairs = self._listed_pairs(max_ratio).drop("group_id")
        pair_counts = generated_pairs.groupBy(*generated_pairs.columns).agg(
            count("*").alias("groups")
        )
        return materialize(
            pair_counts.filter(f"groups + most_unlisted >= {self._min_groups}")
        )

    def _unlisted_pairs(self, candidates: DataFrame) -> DataFrame:
        """Return one row per candidate pair and anchor group that contains it."""
        pair_items = candidates.selectExpr(
            *_PAIR_COLUMNS, "stack(2, item_1, item_2, item_2, item_1) AS (item, other)"
        )
        lookups = join_on(pair_items, self._anchors, ["item"]).selectExpr(
            "group_id", *_PAIR_COLUMNS, "other AS item"
        )
        return (
            lookups.join(self._members, ["group_id", "item"], "left_semi")
            .drop("item")
            .distinct()
        )

    def _completed(self, candidates: DataFrame, anchor_pairs: DataFrame) -> DataFrame:
        return (
            union_all(
                [candidates, anchor_pairs.selectExpr(*_PAIR_COLUMNS, "1L AS groups")]
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(
                F.sum("groups").alias("groups"),
                *(F.max(name).alias(name) for name in ("groups_1", "groups_2")),
            )
            .filter(f"groups >= {self._min_groups}")
        )
