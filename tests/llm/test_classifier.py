"""Tests for the quality classifier's held-out accuracy and solver convergence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    make_df,
)
from tillflow.llm import classifier
from tillflow.llm.classifier import (
    TrainingConfig,
    run_dual_coordinate_descent,
    fit_classifier,
    extract_ngram_features,
    query_quality_scores,
    with_score,
)
from tillflow.llm.tables import LABELS, read_corpus_table


def make_document_text(doc_id: int) -> str:
    """Return clean prose, or deliberately corrupted text for every third id."""
    text = generate_text(doc_id, words=30 + doc_id % 90)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "$$$ "),
        f"{text.split()[0]} " * 40,
    ]
    return corrupted_texts[doc_id // 3 % 3] if doc_id % 3 == 0 else text


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.random((40, 6)) < 0.5
    labels = rng.choice([-1, 1], 40)
    ratios = rng.normal(size=6)
    features[:, 0] = True
    config = TrainingConfig(cost=0.5, tolerance=1e-9, max_passes=20_000)
    weights = run_dual_coordinate_descent(
        pa.array([np.flatnonzero(row) for row in features]), labels, ratios, config
    )

    def compute_loss(w: np.ndarray) -> float:
        return (
            w @ w / 2
            + config.cost * np.maximum(0, 1 - labels * ((features * ratios) @ w)).sum()
        )

    assert all(
        compute_loss(weights) <= compute_loss(weights + delta) + 1e-7
        for delta in rng.normal(scale=0.01, size=(500, 6))
    )


def test_features_are_distinct_and_independent_of_batching():
    texts = [generate_text(1), "", "a a a a a a", generate_text(1)]
    batch_features = extract_ngram_features(pa.array(texts)).to_pylist()
    assert batch_features == [
        sorted(set(extract_ngram_features(pa.array([text])).to_pylist()[0]))
        for text in texts
    ]


@pytest.mark.parametrize("shard_features", [classifier.SHARD_FEATURES, 8000])
def test_classifies_unseen_texts_with_one_or_multiple_shards(
    spark, monkeypatch, shard_features
):
    monkeypatch.setattr(classifier, "SHARD_FEATURES", shard_features)
    docs = documents(
        spark,
        [
            *((doc_id, make_document_text(doc_id)) for doc_id in range(300)),
            *make_edge_case_rows(),
        ],
    )
    edge_case_labels = [
        (None, 1),
        (901, 0),
        (902, None),
        (906, 1),
        (906, 1),
        (907, 0),
        (907, 1),
        (909, 7),
        (12345, 0),
    ]
    labels_df = make_df(
        spark,
        LABELS,
        [*((doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)), *edge_case_labels],
    )
    scored_df = with_score(
        docs,
        fit_classifier(docs, labels_df, "quality", TrainingConfig(max_examples=180)),
    )

    scores = to_tuples(scored_df.select("doc_id", "score"))
    assert len(scores) == 300 + len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == (doc_id % 3 > 0)
        for doc_id, score in scores
        if doc_id in range(200, 300)
    )
    assert_columns_preserved(scored_df, "score")


def test_recall_on_held_out_sample_documents(spark, sample_dir):
    scored_df = query_quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, LABELS), "doc_id"
    )
    held_out_df = scored_df.filter("held_out").selectExpr(
        "quality", "int(predicted = quality) AS is_right"
    )
    recall = dict(held_out_df.groupBy("quality").avg("is_right").collect())
    assert recall[1] > 0.97 and recall[0] > 0.85


def test_scores_are_neutral_without_labels_and_favor_a_single_training_class(spark):
    docs = documents(spark, [(1, generate_text(1)), (2, None)])
    untrained_model = fit_classifier(
        documents(spark, []), make_df(spark, LABELS, []), "quality"
    )
    assert to_tuples(with_score(docs, untrained_model).select("score")) == [
        (0.5,),
        (0.5,),
    ]
    assert with_score(documents(spark, []), untrained_model).isEmpty()
    single_class_model = fit_classifier(
        docs, make_df(spark, LABELS, [(1, 1)]), "quality"
    )
    assert with_score(docs, single_class_model).filter("score <= 0.5").isEmpty()
