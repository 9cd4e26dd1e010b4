"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

from __future__ import annotations

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    make_df,
)
from tillflow.llm import decontamination
from tillflow.llm.decontamination import find_best_match, drop_contaminated, with_leaks
from tillflow.llm.tables import BENCHMARK


def reference_best_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for text_index, text_token in enumerate(text):
        prev_column, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (text_token != pattern_token),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], text_index))
    return best


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 90))
            for min_length in (1, 0)
        )
        assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_finds_all_matches_within_max_edit_distance(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    items = [rng.choices("abc", k=length) for length in range(5, 25)]
    texts = [rng.choices("abc", k=rng.randrange(70)) for _ in range(80)]
    texts += [
        [
            "a",
            *item[:3],
            "x",
            *item[3:8],
            *item[9:12],
            "y",
            *item[13:17],
            "z",
            *item[17:],
        ]
        for item in items
    ]
    expected = [
        (doc_id, distance, item_id, len(item), end_index)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for distance, end_index in [reference_best_match(item, text)]
        if distance <= len(item) // 5
    ]
    benchmark_df = make_df(spark, BENCHMARK, enumerate(map(" ".join, items)))
    leaks_df = with_leaks(
        documents(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    assert {row[1] for row in expected} == {0, 1, 2, 3, 4}
    assert_same_rows(leaks_df.selectExpr("doc_id", "inline(leaks)"), expected)


def test_ignores_case_and_punctuation_and_handles_edge_cases_in_both_inputs(spark):
    item = generate_text(1, words=40)
    items = [
        (7, item),
        (3, item),
        (None, generate_text(2, words=30)),
        (4, None),
        (5, " ... "),
        (6, "of the"),
    ]
    texts = [
        f"{generate_text(10)}\n{item.upper().replace(' ', ', ')}!",
        f"{generate_text(11, words=200_000)} {replace_words(item, 6, 0)}",
        generate_text(2, words=30),
        "Of the?",
        f"{generate_text(12)} of the {item[:100]}",
    ]
    docs = documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    benchmark_df = make_df(spark, BENCHMARK, items)
    leaks_df = with_leaks(docs, benchmark_df).selectExpr(
        "doc_id", "explode(leaks.item_id)"
    )
    assert_same_rows(leaks_df, [(0, 3), (1, 3), (2, None), (3, 6)])

    clean_df = drop_contaminated(docs, benchmark_df)
    assert_same_rows(
        clean_df.select("doc_id"), [(4,), *(row[:1] for row in make_edge_case_rows())]
    )
    assert_columns_preserved(clean_df)


@pytest.mark.parametrize("items", [[], [(1, None)]])
def test_empty_benchmark_keeps_all_rows_and_empty_input_returns_empty(spark, items):
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), make_df(spark, BENCHMARK, items)
        ).count()
        == 1
    )
    assert drop_contaminated(
        documents(spark, []), make_df(spark, BENCHMARK, [(1, generate_text(1))])
    ).isEmpty()
