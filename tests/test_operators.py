"""Tests comparing generic operators with brute-force results on random data with ties, nulls and hot keys."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, substring_index

from tests.comparing import assert_same_rows, to_tuples
from tests.shop import at, make_df_from_tuples
from tillflow.operators.asof import asof_join
from tillflow.operators.cooccurrence import FrequentItemsets
from tillflow.operators.graphs import connected_components
from tillflow.operators.keyed import deduplicate_locally, repeat_rows, upsert
from tillflow.operators.ordered import RunningAggregate, ordered_by
from tillflow.operators.ranking import exact_percentiles, with_rank

EDGE_CASE_NUMBERS = [
    -math.inf,
    -1e300,
    -2.5,
    -0.0,
    0.0,
    1e-300,
    1.0,
    1.0000001,
    7.0,
    1e300,
    math.inf,
]


@pytest.mark.usefixtures("split_small_groups")
class TestWithHotKeysSplit:
    @pytest.mark.parametrize("descending", [False, True])
    def test_running_aggregates_match_sequential_scan_per_key(self, spark, descending):
        rng = random.Random(1)
        keys = [rng.choice(["hot", "hot", "warm", f"k{i}"]) for i in range(300)]
        rows = [
            (key, rng.randrange(5), row_id, rng.choice([None, 1, 5, -3]))
            for row_id, key in enumerate(keys)
        ]
        df = make_df_from_tuples(spark, "key string, at bigint, id int, x int", rows)
        scanned = ordered_by(df, ["key"], ["at", "id"], descending=descending).scan(
            total=RunningAggregate("sum", "x"),
            peak=RunningAggregate("max", "x"),
            previous=RunningAggregate("last", "x", before=True),
        )

        expected, values_by_key = [], {}
        for key, time, row_id, x in sorted(rows, reverse=descending):
            preceding = values_by_key.get(key, [])
            values_by_key[key] = values = preceding if x is None else [*preceding, x]
            running = (
                sum(values) if values else None,
                max(values, default=None),
                preceding[-1] if preceding else None,
            )
            expected.append((key, time, row_id, x, *running))
        assert_same_rows(scanned.result(), expected)

    @pytest.mark.parametrize(
        ("looking", "span", "strictly"),
        [
            ("back", 2, False),
            ("back", None, True),
            ("ahead", 0, False),
            ("ahead", 3, True),
        ],
    )
    def test_asof_join_matches_range_join(self, spark, looking, span, strictly):
        rng = random.Random(2)
        keys = ["hot"] * 8 + [None, *"abcdef"]
        probes, events = (
            [(f"{side}{n}", rng.choice(keys), rng.randrange(9)) for n in range(90)]
            for side in "pe"
        )
        ddl = "event_id string, key string, event_timestamp timestamp"
        dfs = (
            make_df_from_tuples(
                spark, ddl, [(*row, at(microseconds=t)) for *row, t in side]
            )
            for side in (probes, events)
        )
        joined_df = asof_join(
            *dfs,
            ["key"],
            span,
            looking,
            nearest=["event_id"],
            counts={"n": "true"},
            strictly=strictly,
        )

        sign, get_nearest = {"back": (1, max), "ahead": (-1, min)}[looking]
        distances = range(int(strictly), 99 if span is None else span + 1)
        expected = []
        for probe_id, key, time in probes:
            matches = [
                (t, event_id)
                for event_id, k, t in events
                if key and k == key and sign * (time - t) in distances
            ]
            expected.append(
                (probe_id, len(matches), get_nearest(matches)[1] if matches else None)
            )
        assert_same_rows(
            joined_df.select("event_id", "n", "nearest.event_id"), expected
        )

    @pytest.mark.parametrize("min_groups", [2, 4, 6])
    def test_frequent_itemsets_match_brute_force_enumeration(self, spark, min_groups):
        rng = random.Random(3)
        groups = [
            sorted(rng.sample("abcdefghijkl", size))
            for size in (12, 9, 9, *rng.choices(range(1, 6), k=25))
        ]
        group_items = [
            (f"g{i}", item) for i, items in enumerate(groups) for item in items
        ]
        itemsets_df = FrequentItemsets(
            make_df_from_tuples(spark, "group_id string, item string", group_items),
            min_groups,
        ).sets(4)

        support = Counter(
            subset
            for items in groups
            for size in range(1, 5)
            for subset in combinations(items, size)
        )
        assert_same_rows(
            itemsets_df,
            [
                (list(subset), count)
                for subset, count in support.items()
                if count >= min_groups
            ],
        )


def test_upsert_replaces_entire_rows_and_is_idempotent(spark):
    existing_df = make_df_from_tuples(
        spark, "key string, x int", [("kept", 1), ("replaced", 2)]
    )
    updates_df = make_df_from_tuples(
        spark, "key string, x int", [("replaced", None), ("new", 3)]
    )
    merged_df = upsert(existing_df, updates_df, ["key"])
    assert_same_rows(merged_df, [("kept", 1), ("replaced", None), ("new", 3)])
    assert_same_rows(upsert(merged_df, updates_df, ["key"]), merged_df)


def test_rows_are_repeated_across_chunks(spark):
    counts = {"none": 0, "one": 1, "many": 2001}
    repeated_df = repeat_rows(
        make_df_from_tuples(spark, "name string, times bigint", list(counts.items())),
        "times",
    )
    assert_same_rows(
        repeated_df,
        [(name, i + 1) for name, count in counts.items() for i in range(count)],
    )


def test_local_dedup_keeps_every_key_and_drops_most_hot_key_duplicates(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    key_counts = Counter(key for (key,) in to_tuples(deduplicate_locally(df, ["key"])))
    assert key_counts.keys() == {-1, None, *range(1, 60_000, 3)}
    assert max(key_counts.values()) < 10


def test_ties_share_rank_and_nan_ranks_first(spark):
    values = random.Random(4).choices(EDGE_CASE_NUMBERS, k=60)
    ranked_df = with_rank(
        make_df_from_tuples(
            spark, "x double", [(x,) for x in (*values, math.nan, math.nan)]
        ),
        "x",
        "rank",
    )
    assert_same_rows(
        ranked_df,
        [(x, 3 + sum(other > x for other in values)) for x in values]
        + 2 * [(math.nan, 1)],
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    percentiles = (1, 50, 95, 100)
    groups = {
        None: rng.choices(EDGE_CASE_NUMBERS, k=40),
        "single": [3.0],
        "narrow": [1000 + rng.random() / 100 for _ in range(200)],
    }
    df = make_df_from_tuples(
        spark,
        "name string, x double",
        [(name, x) for name, values in groups.items() for x in values],
    )
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["name"], "x", percentiles), expected)


@pytest.mark.parametrize("links_per_batch", [1, 10_000])
def test_connected_components_on_chain_ring_and_star_graphs(spark, links_per_batch):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    graphs = {
        "chain": [(node, node + 1) for node in range(150)],
        "ring": [(node, (node + 1) % 7) for node in range(7)],
        "star": [(0, node) for node in range(1, 60)],
    }
    edges = [
        (f"{name} {src}", f"{name} {dst}")
        for name, pairs in graphs.items()
        for src, dst in pairs
    ]
    components_df = connected_components(
        make_df_from_tuples(spark, "source string, target string", edges)
    )
    summary_df = components_df.groupBy("component").agg(
        collect_set(substring_index("node", " ", 1)), F.count("*")
    )
    assert_same_rows(
        summary_df.drop("component"), [(["chain"], 151), (["ring"], 7), (["star"], 60)]
    )
