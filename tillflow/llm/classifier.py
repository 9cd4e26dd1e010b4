"""NBSVM quality classifier: a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Features are scaled by their log-count ratio between the two
classes, and a linear hinge-loss model is trained by dual coordinate descent (Hsieh et al., 2008). Examples are
hash-partitioned into shards small enough for one task, and the per-shard models are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, pmod, xxhash64

from tillflow.llm.batches import (
    GOLDEN_GAMMA,
    Measures,
    TokenizedTexts,
    hash_strings,
    compute_text_metrics,
    mix64,
    release_memory,
    hash_windows,
)
from tillflow.llm.columns import in_fold, with_struct_fields
from tillflow.llm.tables import DOCUMENTS, LABELS, read_corpus_table
from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import deduplicate
from tillflow.sources.scratch import materialize, temporary_folder

FEATURE_BITS = 20
# Approximate number of n-grams per shard.
SHARD_FEATURES = 2**21

# This feature is set for every text, so its weight acts as the bias term.
_BIAS_INDEX = 0
# Unseen texts fall well inside the margin, so the sigmoid is steep: a decision value of 0.3 already scores 0.95.
_SCORE_SLOPE = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are used, chosen by lowest id hash.

    ``cost`` trades off hinge loss against L2 regularization. Training stops when every example is within
    ``tolerance`` of its optimum, or after ``max_passes``.
    """

    max_examples: int = 20_000
    smoothing: float = 5.0
    cost: float = 0.1
    tolerance: float = 0.05
    max_passes: int = 100


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: TrainingConfig = TrainingConfig(),
) -> np.ndarray:
    """Train on the ``text`` of ``docs`` and the ``label_col`` of ``labels``, and return one weight per hashed n-gram.

    Labels other than 0 and 1 are ignored, as are null ids and ids with conflicting labels. Duplicate ids count once,
    and null text is treated as empty. With no examples all weights are 0; with only one class, all predictions are
    biased toward that class.
    """
    with temporary_folder(docs.sparkSession, "classifier") as temp_dir:
        examples = materialize(
            _sample_examples(docs, labels, label_col, config.max_examples, temp_dir),
            temp_dir,
        )
        counts = (
            examples.select("sign", explode("features").alias("feature"))
            .groupBy("feature")
            .agg(expr("count_if(sign > 0) AS good"), expr("count_if(sign < 0) AS bad"))
            .toArrow()
        )
        pos_counts = _to_dense(counts, "good")
        neg_counts = _to_dense(counts, "bad")
        ratios = log_count_ratios(pos_counts, neg_counts, config.smoothing)
        n_shards = max(
            math.ceil((pos_counts.sum() + neg_counts.sum()) / SHARD_FEATURES), 1
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("doc_id")
            weights = ratios * run_dual_coordinate_descent(
                shard["features"].combine_chunks(),
                shard["sign"].to_numpy(),
                ratios,
                config,
            )
            release_memory()
            return pa.table(
                {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
            )

        weight_sums = (
            examples.withColumn("shard", pmod(F.hash("doc_id"), n_shards))
            .groupBy("shard")
            .applyInArrow(fit_shard, "feature bigint, weight double")
            .groupBy("feature")
            .agg(F.sum("weight").alias("weight"))
            .toArrow()
        )
    return (_to_dense(weight_sums, "weight") / n_shards).astype(np.float32)


def with_score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace ``score``, computed from ``text`` only. Scores range from 0 to 1 and are higher for label 1.

    Null or empty text is scored by the bias term alone. No rows are dropped, and duplicate rows get the same score.
    """

    def score_batch(texts: pa.Array) -> Measures:
        features = extract_ngram_features(texts)
        margins = np.add.reduceat(
            weights[features.values.to_numpy()],
            features.offsets.to_numpy()[:-1],
            dtype=float,
        )
        return {"score": (1 + np.tanh(_SCORE_SLOPE * margins / 2)) / 2}

    return with_struct_fields(
        docs, compute_text_metrics(docs.sparkSession, score_batch, "score double")
    )


def extract_ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed n-grams of each text, across several token representations.

    A token is a run of letters and digits, or a run of other symbols. The representations are its lowercase form,
    its word shape (case and approximate length), and the frequency within the text of the bigram it starts.
    """
    tokens = TokenizedTexts.split(texts).resplit(r"[^\pL\pN\pM]+", r" \0 ")
    token_hashes = hash_strings(pc.utf8_lower(tokens.vocabulary))[tokens.codes]
    shapes = np.frexp(pc.utf8_length(tokens.vocabulary).to_numpy())[1]
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_alpha,
        pc.utf8_is_alnum,
    ):
        shapes = 2 * shapes + predicate(tokens.vocabulary).to_numpy(
            zero_copy_only=False
        )
    bigrams, bigram_starts = hash_windows(
        mix64(tokens.rows) ^ token_hashes, tokens.rows, 2
    )
    bigram_codes = pd.factorize(bigrams)[0]
    freq_buckets = np.frexp(np.bincount(bigram_codes))[1]

    representations = (
        (token_hashes, tokens.rows, (1, 2)),
        (mix64(shapes)[tokens.codes], tokens.rows, (1, 3)),
        (
            mix64(-np.minimum(freq_buckets, 4))[bigram_codes],
            tokens.rows[bigram_starts],
            (3, 6),
        ),
        (
            mix64(-5 - (freq_buckets > 1))[bigram_codes],
            tokens.rows[bigram_starts],
            (16, 32, 64),
        ),
    )
    packed_keys = [np.arange(len(texts)) << FEATURE_BITS | _BIAS_INDEX]
    for hashes, rows, widths in representations:
        for width in widths:
            ngrams, starts = hash_windows(hashes, rows, width)
            packed_keys.append(
                rows[starts] << FEATURE_BITS
                | (ngrams * GOLDEN_GAMMA >> 64 - FEATURE_BITS).view(np.int64)
            )
    packed_keys = np.sort(np.concatenate(packed_keys))
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets, (packed_keys & 2**FEATURE_BITS - 1).astype(np.int32)
    )


def log_count_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each feature's log ratio of positive-class to negative-class relative frequency, and 1 for the bias.

    Smoothing pseudocounts are split in proportion to the class totals, so rare features favor neither class.
    """
    totals = pos_counts.sum() + 1, neg_counts.sum() + 1
    prior = 2 * smoothing / sum(totals)
    ratios = np.log(
        (pos_counts / totals[0] + prior) / (neg_counts / totals[1] + prior)
    ).astype(np.float32)
    ratios[_BIAS_INDEX] = 1
    return ratios


def run_dual_coordinate_descent(
    features: pa.ListArray,
    signs: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize ``0.5 * ||w||^2 + cost * sum(hinge losses)``, updating one example's dual variable at a time."""
    flat_indices = features.values.to_numpy().astype(np.intp)
    indices = [
        flat_indices[start:end] for start, end in pairwise(features.offsets.to_numpy())
    ]
    values = [
        sign * ratios[row_indices].astype(float)
        for sign, row_indices in zip(signs, indices)
    ]
    squared_norms = [row_values @ row_values for row_values in values]
    weights = np.zeros(len(ratios))
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(config.max_passes):
        max_violation = 0.0
        for i in rng.permutation(len(signs)):
            row_indices, row_values, old_alpha = indices[i], values[i], alphas[i]
            gradient = weights[row_indices] @ row_values - 1
            new_alpha = min(
                max(old_alpha - gradient / squared_norms[i], 0), config.cost
            )
            if new_alpha != old_alpha:
                weights[row_indices] += (new_alpha - old_alpha) * row_values
                alphas[i], max_violation = new_alpha, max(max_violation, abs(gradient))
        if max_violation < config.tolerance:
            break
    return weights


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, temp_dir: str
) -> DataFrame:
    """Return the ``doc_id``, ``sign`` and ``features`` of the sampled examples."""
    signed_labels = (
        labels.select(
            col("doc_id").cast(docs.schema["doc_id"].dataType),
            col(label_col).cast("double").alias("value"),
        )
        .where("value IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(min(value) + max(value) - 1) AS sign"))
        .where("sign != 0")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = materialize(
        signed_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit), temp_dir
    )
    texts = filter_possible_matches(
        docs.select("doc_id", "text"), sample, ["doc_id"], limit
    )
    texts = deduplicate(texts, ["doc_id"], ["text"])
    features = compute_text_metrics(
        docs.sparkSession,
        lambda batch: {"features": extract_ngram_features(batch)},
        "features array<int>",
    )
    return with_struct_fields(texts.join(sample, "doc_id"), features).drop("text")


def _to_dense(sparse: pa.Table, column: str) -> np.ndarray:
    values = np.zeros(2**FEATURE_BITS)
    values[sparse["feature"].to_numpy()] = sparse[column].to_numpy()
    return values


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a quality score for every document. One fifth is held out from training to measure accuracy."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in (DOCUMENTS, LABELS)
    )
    held_out = in_fold(0, of=5)
    scored = with_score(docs, fit_classifier(docs, labels.where(~held_out), "quality"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
    )
