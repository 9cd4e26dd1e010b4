"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm import near_duplicates
from tillflow.llm.bags import ShingleBags, count_overlaps
from tillflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def bag(text: str | None, width: int = 5) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        zip(*(words[start:] for start in range(width)))
        if len(words) >= width
        else [tuple(words)]
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (
        left & right if len(left) < len(right) else right & left
    ).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_by_brute_force(texts: list[str]) -> list[tuple]:
    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and jaccard(bags[i], bags[j]) >= 0.8:
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, label, labels.count(label), doc_id != label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ("a b c d", "a b c e"),
        ("a " * 3, "a " * 7),
        ("a " * 1000 + "b", "a " * 600 + "b " * 90),
        ("a", "b"),
        ("a", "A"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    signatures = ShingleBags.of_texts(pa.array([one, other]), width=1).signatures(
        20_000
    )
    expected = jaccard(bag(one, 1), bag(other, 1))
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(expected, abs=0.012)


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1), "", generate_text(2, words=3000), "word " * 500]
    batch_signatures = ShingleBags.of_texts(pa.array(texts), 5).signatures(280)
    assert np.array_equal(
        batch_signatures,
        [
            ShingleBags.of_texts(pa.array([text]), 5).signatures(280)[0]
            for text in texts
        ],
    )


def test_overlaps_count_repeated_shingles():
    texts = ["a a a b", "a a c c", "c", ""]
    overlaps = count_overlaps(
        ShingleBags.of_texts(pa.array(texts), 1).elements(), np.arange(4)
    )
    assert overlaps.tolist() == [
        [(bag(left, 1) & bag(right, 1)).total() for right in texts] for left in texts
    ]


@pytest.mark.parametrize("block_texts", [1000, 6])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_texts
):
    monkeypatch.setattr(near_duplicates, "SMALL_BLOCK_TEXTS", block_texts)
    edit_chain = [generate_text(1)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 2, step))
    variants = [
        replace_words(generate_text(2), 1 + seed % 5, seed) for seed in range(80)
    ]
    shared_passage_texts = [
        f"{generate_text(3)} {generate_text(100 + seed, words=30)}"
        for seed in range(30)
    ]
    repetitive_texts = [
        " ".join([generate_text(4, words=12)] * repeats) for repeats in (5, 10, 11, 30)
    ]
    threshold_texts = [" ".join(map(str, range(length))) for length in (43, 44, 54)]
    texts = [
        *edit_chain,
        *variants,
        *shared_passage_texts,
        *repetitive_texts,
        *threshold_texts,
        *[generate_text(5)] * 40,
        generate_text(5).upper(),
    ]

    assert_same_rows(
        cluster_near_duplicates(documents(spark, enumerate(texts))),
        cluster_by_brute_force(texts),
    )


def test_keeps_one_intact_row_per_cluster_with_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (950, replace_words(generate_text(905), 1, 0)),
        (None, generate_text(951)),
        (952, replace_words(make_edge_case_rows()[9][1], 50, 0)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    expected_ids = [901, 904, 906, 907, 907, 909, 910, 950, None]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
