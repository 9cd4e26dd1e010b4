"""Tests for the quality rules, using pure-Python reference counts and synthetic low-quality text."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    LANGUAGES,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm.divergence import (
    jensen_shannon_distance,
    fit_profiles,
    query_quality_rules,
    with_quality_metrics,
)
from tillflow.llm.tables import LABELS, read_corpus_table

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def profiles(spark):
    clean_rows = [
        (seed, generate_text(seed, 400, lang), lang)
        for lang in LANGUAGES
        for seed in range(60)
    ]
    uppercase_rows = [(seed, generate_text(seed).upper(), "aa") for seed in range(20)]
    return fit_profiles(
        documents(spark, [*clean_rows, *uppercase_rows, *make_edge_case_rows()[:4]])
    )


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = list(zip(*(words[start:] for start in range(8))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(spark, profiles):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "é ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\u00a0",
        "<#",
        " \n",
    ]
    rows = [
        *enumerate(
            "".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)
        ),
        *make_edge_case_rows(),
    ]
    metrics_df = with_quality_metrics(documents(spark, rows), profiles)
    assert_same_rows(
        metrics_df.select(*COUNT_COLUMNS),
        [compute_expected_counts(*row[:2]) for row in rows],
    )
    assert metrics_df.filter(
        "base_failed AND kept OR (n_words = 0) != (char_distance IS NULL)"
    ).isEmpty()
    assert_columns_preserved(metrics_df, "n_words", "kept")


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_assigns_rejection_reasons_and_keeps_clean_text_in_all_languages(
    spark, profiles
):
    keywords = " ".join(
        f"zq{first}{second}vvk" for first in "abcdefghij" for second in "abcdefghij"
    )
    expected_reasons = {
        **{
            generate_text(100 + n_words, n_words, lang): None
            for lang in LANGUAGES
            for n_words in (20, 45, 2000)
        },
        generate_text(200, words=19): "too_short",
        "\n".join([generate_text(201, words=12)] * 9): "repetitive",
        generate_text(202).upper(): "odd_characters",
        generate_text(203).replace(" ", "### "): "odd_characters",
        keywords: "odd_words",
        keywords[: 8 * 30]: None,
    }
    metrics_df = with_quality_metrics(
        documents(spark, enumerate(expected_reasons)), profiles
    ).select("doc_id", "reason", "kept")
    assert sorted(to_tuples(metrics_df)) == [
        (doc_id, reason, not reason)
        for doc_id, reason in enumerate(expected_reasons.values())
    ]


def test_quality_rules_agree_with_sample_labels(spark, sample_dir):
    metrics_df = query_quality_rules(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, LABELS), "doc_id"
    )
    eligible_df = metrics_df.filter("n_words >= 20").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(eligible_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_fits_one_profile_for_unlabelled_input_and_none_for_empty_input(spark):
    unlabelled_docs = documents(
        spark, [(seed, generate_text(seed)) for seed in range(3)]
    )
    assert [profile.language for profile in fit_profiles(unlabelled_docs)] == ["und"]
    assert fit_profiles(documents(spark, [])) == []
    assert set(
        to_tuples(
            with_quality_metrics(unlabelled_docs, []).select("kept", "word_distance")
        )
    ) == {(True, None)}
    assert with_quality_metrics(documents(spark, []), []).isEmpty()
