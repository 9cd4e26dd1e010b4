"""Tests that source mixing keeps each source within one block of its weighted share."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import assert_columns_preserved, documents, make_edge_case_rows
from tillflow.llm.mixing import (
    schedule_period,
    compute_balanced_quotas,
    mix_sources,
    select_mixed_documents,
)


def make_source_rows(
    counts: dict[str | None, int], length_fn=lambda doc_id: 10
) -> list[tuple]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, "x" * length_fn(doc_id), None, source)
        for doc_id, source in enumerate(sources)
    ]


def assert_proportional_mix(source_order: list, weights: dict) -> None:
    counts = Counter()
    for prefix_length, source in enumerate(source_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - prefix_length * weight) < 1
            for name, weight in weights.items()
        )


@pytest.mark.parametrize("seed", range(20))
def test_every_schedule_prefix_is_within_one_block_of_target_shares(seed):
    rng = random.Random(seed)
    shares = [rng.choice([1, 1, 2, 7, 90]) for _ in range(rng.randint(1, 12))]
    source_by_slot = {
        slot: source
        for source, slots in enumerate(schedule_period(shares))
        for slot in slots
    }
    weights = {
        source: Fraction(share, sum(shares)) for source, share in enumerate(shares)
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(shares))] * 2, weights
    )


def test_mix_is_proportional_and_stops_when_a_source_exhausts_its_epochs(spark):
    docs = documents(
        spark, make_source_rows({"hot": 900, "small": 30, None: 200, "unwanted": 5})
    )
    weights = {"hot": 0.5, "small": 0.2, None: 0.3, "absent": 9}
    scheduled_rows = mix_sources(
        docs, weights, size=lit(1), block_size=1, epochs=2
    ).collect()
    selected_rows = sorted(
        (row for row in scheduled_rows if row.selected), key=lambda row: row.slot
    )

    assert len(scheduled_rows) == 2 * 1135 and [
        row.slot for row in selected_rows
    ] == list(range(len(selected_rows)))
    assert all(
        row.release <= row.slot < row.deadline
        for row in scheduled_rows
        if row.source != "unwanted"
    )
    assert_proportional_mix(
        [row.source for row in selected_rows],
        {"hot": Fraction(1, 2), "small": Fraction(1, 5), None: Fraction(3, 10)},
    )
    assert Counter(
        row.doc_id for row in selected_rows if row.source == "small"
    ) == dict.fromkeys(range(900, 930), 2)


def test_offsets_are_contiguous_and_independent_of_partitioning(spark):
    rows = make_source_rows({"a": 300, "b": 100}, lambda doc_id: 1 + doc_id * 37 % 250)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    scheduled_df, single_partition_df = (
        mix_sources(documents(s, rows), {"a": 1, "b": 2}, block_size=100)
        for s in (spark, session)
    )
    assert_same_rows(scheduled_df, single_partition_df)

    layout = sorted(
        to_tuples(
            scheduled_df.filter("source = 'a'").select(
                "offset", "block", F.length("text")
            )
        )
    )
    starts = list(accumulate((length for *_, length in layout[:-1]), initial=0))
    assert [row[:2] for row in layout] == [(start, start // 100) for start in starts]


def test_balanced_quotas_keep_small_sources_and_downsample_the_largest(spark):
    docs = documents(
        spark,
        make_source_rows(
            {"hot": 70, "middle": 25, "small": 4, None: 1}, lambda doc_id: 4096
        ),
    )
    quotas = compute_balanced_quotas(docs, share=0.6)
    assert quotas == {"hot": 30, "middle": 25, "small": 4, None: 1}

    source_order = [
        row.source for row in select_mixed_documents(docs, quotas, 60).collect()
    ]
    assert Counter(source_order) == quotas
    assert_proportional_mix(
        source_order, {source: Fraction(quota, 60) for source, quota in quotas.items()}
    )


def test_large_quotas_with_a_long_tail_of_small_sources_are_met_exactly(spark):
    counts = {
        "hot": 40_000,
        "middle": 15_001,
        **{f"tail{i}": 1 + i % 4 for i in range(1500)},
    }
    counts_df = spark.createDataFrame(list(counts.items()), "source string, n int")
    docs = counts_df.selectExpr(
        "explode(sequence(1, n)) AS doc_id", "source", "'x' AS text"
    )
    quotas = compute_balanced_quotas(docs, block_size=1)
    total = sum(quotas.values())
    scheduled_rows = mix_sources(docs, quotas, total, block_size=1).collect()

    assert (
        total > 50_000
        and Counter(row.source for row in scheduled_rows if row.selected) == quotas
    )
    assert sorted(row.slot for row in scheduled_rows if row.selected) == list(
        range(total)
    )
    for row in scheduled_rows:
        quota = quotas[row.source]
        assert (row.release, row.deadline) == (
            row.block * total // quota,
            -(-(row.block + 1) * total // quota),
        )
        assert row.release <= row.slot < row.deadline and row.selected == (
            row.block < quota
        )


@pytest.mark.parametrize("tasks", [1, 5, 37])
def test_range_partitioned_schedule_matches_single_pass_schedule(spark, tasks):
    shares = {
        f"s{i:02d}": share
        for i, share in enumerate([90, 1, 7, 2, 1, 41, 3, 90, 1, 13, 2, 2])
    }
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    scheduled_df = mix_sources(
        documents(session, make_source_rows(shares)), shares, size=lit(1), block_size=1
    )
    source_slots = zip(shares, schedule_period(list(shares.values())))
    expected = [
        (source, block, slot)
        for source, slots in source_slots
        for block, slot in enumerate(slots)
    ]
    assert_same_rows(scheduled_df.select("source", "block", "slot"), expected)


def test_fractional_weights_are_not_rounded(spark):
    weights = {"a": 1 / 3, "b": 0.6, "rare": 1e-5 / 3}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    docs = documents(spark, make_source_rows({"a": 40, "b": 40, "rare": 1}))
    for row in mix_sources(docs, weights, size=lit(1), block_size=1).collect():
        weight = exact_weights[row.source] / sum(exact_weights.values())
        assert (row.release, row.deadline) == (
            row.block // weight,
            -(-(row.block + 1) // weight),
        )
        assert row.release <= row.slot < row.deadline and row.weight == float(weight)


def test_schedules_all_edge_case_rows_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    weights = {"web": 1, "books": 1, None: 1}
    assert_columns_preserved(mix_sources(docs, weights), "slot", "offset")
    mixed_df = select_mixed_documents(docs, weights, slots=10**6)
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, docs)


def test_columns_dropped_downstream_are_pruned(spark):
    docs = spark.range(5).selectExpr(
        "id AS doc_id",
        "'a' AS source",
        "'x' AS text",
        "string(raise_error('')) AS heavy",
    )
    assert len(mix_sources(docs, {"a": 1}).drop("heavy").collect()) == 5


def test_empty_input_or_weights_select_nothing_and_negative_weights_raise(spark):
    assert compute_balanced_quotas(documents(spark, [])) == {}
    assert mix_sources(documents(spark, []), {"a": 1}).isEmpty()
    assert select_mixed_documents(
        documents(spark, make_source_rows({"a": 3})), {}, slots=9
    ).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents(spark, []), {"a": -1})
