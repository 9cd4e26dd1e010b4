"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded as the element-wise product (binding) of its
letter vectors, each rotated by its position. A text profile is the sum (bundling) of its trigram vectors, and a
language prototype is the sum of its text profiles. A text is assigned to the prototype with the highest cosine
similarity. All sums are integers, so the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.llm.batches import (
    Measures,
    limit_arrow_batch_size,
    map_characters,
    chunk_batches,
    compute_text_metrics,
    mix64,
)
from tillflow.llm.columns import (
    collect_at_most,
    in_fold,
    sanitized_text,
    with_struct_fields,
)
from tillflow.llm.tables import DOCUMENTS, read_corpus_table

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000
# Unrelated profiles have a cosine similarity of about 1 / sqrt(DIMENSIONS). Treat scores below 4x that as noise.
MIN_SCORE = 4 / DIMENSIONS**0.5

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
_NGRAMS_PER_STEP = 512


@dataclass(frozen=True)
class LanguagePrototypes:
    """Trained prototypes, with one row of ``vectors`` for each of the sorted ``languages``."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def get_language_labels(docs: DataFrame) -> list[str]:
    """Return the distinct non-null ``lang`` values, sorted. At most ``MAX_LANGUAGES`` are allowed."""
    labels_df = docs.select(col("lang").cast("string")).dropna().distinct()
    return sorted(
        row.lang for row in collect_at_most(labels_df, MAX_LANGUAGES, "languages")
    )


def train_prototypes(docs: DataFrame) -> LanguagePrototypes:
    """Train one prototype per ``lang`` from ``text``. Rows with a null language or no letters are ignored."""
    labelled_df = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    languages = get_language_labels(docs)
    limit_arrow_batch_size(docs.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(languages), DIMENSIONS), np.int64)
        for chunk in chunk_batches(batches):
            language_ids = pd.Index(languages).get_indexer(chunk["lang"].to_pylist())
            row_ids, codes, weights, trigrams = _extract_weighted_trigrams(
                chunk["text"]
            )
            sums += _sum_trigram_vectors(
                language_ids[row_ids], codes, weights, trigrams, len(languages)
            ).astype(np.int64)
        language, dimension = np.nonzero(sums)
        yield pa.record_batch(
            {
                "language": language,
                "dimension": dimension,
                "sum": sums[language, dimension],
            }
        )

    sums = (
        labelled_df.mapInArrow(
            aggregate_partition, "language bigint, dimension bigint, sum bigint"
        )
        .groupBy("language", "dimension")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
    )
    vectors = np.zeros((len(languages), DIMENSIONS), np.int64)
    vectors[sums["language"].to_numpy(), sums["dimension"].to_numpy()] = sums[
        "sum"
    ].to_numpy()
    is_trained = vectors.any(axis=1)
    return LanguagePrototypes(
        tuple(compress(languages, is_trained)), vectors[is_trained]
    )


def with_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Predict the language from ``text`` alone, adding or replacing ``lang_pred`` and ``score``.

    The score is the cosine similarity, from 0 to 1. Null texts and texts without letters get ``und`` and 0, as do
    all texts if there are no prototypes. Ties resolve to the language that sorts first. All rows are preserved, and
    duplicate rows get the same result.
    """
    return with_struct_fields(docs, _prediction_column(docs.sparkSession, prototypes))


def filter_by_language_score(
    docs: DataFrame, prototypes: LanguagePrototypes, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for some language.

    Texts without letters are always dropped. If there are no prototypes to score against, all other rows are kept.
    """
    if not prototypes.languages:
        return docs.where(sanitized_text().rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, prototypes)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _prediction_column(spark: SparkSession, prototypes: LanguagePrototypes) -> Column:
    labels = np.array([*prototypes.languages, UNDETERMINED], dtype=object)
    unit_vectors = _l2_normalize(prototypes.vectors.astype(np.float64))

    def predict(texts: pa.Array) -> Measures:
        profiles = _sum_trigram_vectors(*_extract_weighted_trigrams(texts), len(texts))
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
        scores = np.column_stack(
            [(_l2_normalize(profiles) @ unit_vectors.T).round(9), undetermined_scores]
        )
        best = scores.argmax(axis=1)
        return {
            "lang_pred": labels[best],
            "score": np.where(
                best < len(unit_vectors), scores.max(axis=1).clip(0, 1), 0
            ),
        }

    return compute_text_metrics(spark, predict, "lang_pred string, score double")


def _extract_weighted_trigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, code and weight of each text's distinct trigrams, and the packed trigram for each code.

    Consecutive word separators collapse to one space. Weights scale with the square root of the trigram count, so
    a repeated word does not dominate the profile.
    """
    padded_texts = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else ""
        for text in texts.to_pylist()
    ]
    chars, row_ids = map_characters(
        padded_texts,
        lambda c: ord(c) if unicodedata.category(c)[0] in "LM" else _SPACE_CODE_POINT,
    )
    keep_mask = np.ones(len(chars), bool)
    keep_mask[1:] = (
        (chars[1:] != _SPACE_CODE_POINT)
        | (chars[:-1] != _SPACE_CODE_POINT)
        | (row_ids[1:] != row_ids[:-1])
    )
    chars, row_ids = chars[keep_mask], row_ids[keep_mask]

    n_trigrams = max(len(chars) - _NGRAM_SIZE + 1, 0)
    packed = sum(
        chars[pos : pos + n_trigrams] << _CODE_POINT_BITS * pos
        for pos in range(_NGRAM_SIZE)
    )
    in_same_row = row_ids[:n_trigrams] == row_ids[_NGRAM_SIZE - 1 :]
    codes, trigrams = pd.factorize(packed[in_same_row])
    pair_keys, counts = np.unique(
        codes * len(texts) + row_ids[:n_trigrams][in_same_row], return_counts=True
    )
    return (
        pair_keys % len(texts),
        pair_keys // len(texts),
        np.rint(4 * np.sqrt(counts)),
        trigrams,
    )


def _sum_trigram_vectors(
    groups: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    trigrams: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors for each of ``n_groups`` groups. ``codes`` must be sorted ascending."""
    sums = np.zeros((n_groups, DIMENSIONS))
    for start in range(0, len(trigrams), _NGRAMS_PER_STEP):
        vectors = encode_trigrams(trigrams[start : start + _NGRAMS_PER_STEP])
        batch = slice(*np.searchsorted(codes, [start, start + len(vectors)]))
        matrix = np.bincount(
            groups[batch] * len(vectors) + codes[batch] - start,
            weights[batch],
            n_groups * len(vectors),
        )
        sums += matrix.reshape(n_groups, -1).astype(np.float32) @ vectors
    return sums


def encode_trigrams(trigrams: np.ndarray) -> np.ndarray:
    """Encode packed trigrams by multiplying their rotated letter vectors. With one bit per sign, this is an XOR."""
    lanes = np.arange(DIMENSIONS // 64)
    sign_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for pos in range(_NGRAM_SIZE):
        code_points = trigrams >> _CODE_POINT_BITS * pos & 2**_CODE_POINT_BITS - 1
        sign_bits ^= np.roll(
            mix64(code_points[:, None] * len(lanes) + lanes), pos, axis=1
        )
    return (
        1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)), 1
    )


def query_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter are held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", in_fold(2, of=4)
    )
    prototypes = train_prototypes(docs.where("NOT held_out"))
    return with_language(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
