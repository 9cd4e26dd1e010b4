"""Tests for language identification on held-out texts and against a per-trigram reference implementation."""

from __future__ import annotations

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
from tillflow.llm.batches import mix64
from tillflow.llm.languages import (
    DIMENSIONS,
    filter_by_language_score,
    train_prototypes,
    query_languages,
    with_language,
)
from tillflow.llm.tables import DOCUMENTS, read_corpus_table

TRAINING_ROWS = [
    (seed, generate_text(seed, lang=lang), lang)
    for lang in LANGUAGES
    for seed in range(8)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    return train_prototypes(
        documents(
            spark,
            [
                *TRAINING_ROWS,
                (1, "123", "digits"),
                (2, None, "aa"),
                (3, generate_text(3), None),
            ],
        )
    )


def compute_trigram_vector(text: str) -> np.ndarray:
    def encode_char(char: str) -> np.ndarray:
        hashes = mix64(ord(char) * (DIMENSIONS // 64) + np.arange(DIMENSIONS // 64))
        return 1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int)

    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return sum(
        round(4 * count**0.5)
        * encode_char(a)
        * np.roll(encode_char(b), 64)
        * np.roll(encode_char(c), 128)
        for (a, b, c), count in Counter(
            zip(normalized, normalized[1:], normalized[2:])
        ).items()
    )


def test_prototypes_and_scores_match_reference(spark, prototypes):
    expected_vectors = [
        sum(
            compute_trigram_vector(text)
            for _, text, doc_lang in TRAINING_ROWS
            if doc_lang == lang
        )
        for lang in LANGUAGES
    ]
    assert prototypes.languages == tuple(LANGUAGES) and np.array_equal(
        prototypes.vectors, expected_vectors
    )

    text = generate_text(99, lang="bb")
    cosine = (compute_trigram_vector(text) * expected_vectors[1]).sum() / np.sqrt(
        (compute_trigram_vector(text) ** 2.0).sum() * (expected_vectors[1] ** 2.0).sum()
    )
    predictions_df = with_language(documents(spark, [(1, text)]), prototypes).select(
        "lang_pred", "score"
    )
    assert to_tuples(predictions_df) == [("bb", pytest.approx(cosine))]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions_df = query_languages(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, DOCUMENTS), "doc_id"
    )
    metric_exprs = (
        "avg(if(held_out, int(lang = lang_pred), NULL))",
        "avg(int(held_out))",
    )
    accuracy, held_out_fraction = predictions_df.selectExpr(*metric_exprs).first()
    assert accuracy > 0.98 and 0.2 < held_out_fraction < 0.3


def test_texts_without_letters_are_undetermined_and_all_rows_are_preserved(
    spark, prototypes
):
    predictions_df = with_language(
        documents(spark, make_edge_case_rows()[:-1]), prototypes
    )
    languages = ["und"] * 4 + ["aa"] * 4 + ["bb", "aa"]
    expected = [
        (row[0], language, language != "und")
        for row, language in zip(make_edge_case_rows(), languages)
    ]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0"), expected
    )
    assert_columns_preserved(predictions_df, "lang_pred", "score")


def test_filters_out_unknown_script_unless_prototypes_are_empty(spark, prototypes):
    docs = documents(
        spark,
        enumerate(
            [generate_text(50, words=6), "καλημέρα σε όλο τον κόσμο", "12", None]
        ),
    )
    assert_same_rows(
        filter_by_language_score(docs, prototypes).select("doc_id"), [(0,)]
    )

    empty_prototypes = train_prototypes(docs)
    assert_same_rows(
        filter_by_language_score(docs, empty_prototypes).select("doc_id"), [(0,), (1,)]
    )
    assert set(
        to_tuples(with_language(docs, empty_prototypes).select("lang_pred", "score"))
    ) == {("und", 0.0)}


def test_ties_break_alphabetically_and_empty_input_returns_empty(spark):
    same_text_docs = documents(
        spark, [(1, generate_text(1), "zz"), (2, generate_text(1), "yy")]
    )
    assert set(
        to_tuples(
            with_language(same_text_docs, train_prototypes(same_text_docs)).select(
                "lang_pred"
            )
        )
    ) == {("yy",)}
    assert with_language(
        documents(spark, []), train_prototypes(documents(spark, []))
    ).isEmpty()
