"""Quality rules based on word counts, repetition, and divergence from per-language reference distributions.

Prose in a given language has a stable distribution of letters, digits and punctuation, and of its most frequent
words. Menus, tables, all-caps text and keyword lists do not. Both histograms are compared by Jensen-Shannon distance
with reference profiles learned from the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, floor, log2

from tillflow.llm.batches import (
    BATCH_BYTES,
    Measures,
    TokenizedTexts,
    limit_arrow_batch_size,
    map_characters,
    chunk_batches,
    compute_text_metrics,
    mix64,
    hash_windows,
)
from tillflow.llm.columns import sanitized_text, with_struct_fields
from tillflow.llm.languages import UNDETERMINED, get_language_labels
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.operators.keyed import top_per_key
from tillflow.sources.scratch import materialize, temporary_folder

# Upper bin edges for word frequency ranks. All other words go into one overflow bin.
RANK_BINS = (4, 16, 64, 256, 500)
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

_COUNTED_SYMBOLS = "#*$%&|<>"
_CLASS_OF_CATEGORY = {
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
}
_EDGE_PUNCTUATION = ".,;:?\"'()"
_REPEAT_WINDOW = 8
# Per-document character class shares are quantized to this many steps, so medians can be read from summed counts.
_SHARE_STEPS = 500

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, reason string, char_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's distributions: ``class_shares`` by character class, ``word_shares`` by rank bin of its ``words``."""

    language: str
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Quality rule thresholds. Word histograms are too noisy to check for texts under ``min_histogram_words``.

    The distance thresholds apply to long texts. For shorter ones they are widened by the divergence expected from
    sampling noise.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_histogram_words: int = 40
    max_char_distance: float = 0.2
    max_word_distance: float = 0.3


def fit_profiles(docs: DataFrame) -> list[LanguageProfile]:
    """Fit a reference profile for each ``lang`` from all rows. Unlabelled rows are used only if no row has a ``lang``.

    Character shares are medians across documents, so low-quality outliers do not skew the profile.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("lang").cast("string"), sanitized_text().alias("text"))
    counts = (
        (
            texts.dropna(subset="lang")
            if get_language_labels(docs)
            else texts.fillna(UNDETERMINED, "lang")
        )
        .mapInArrow(
            _count_language_stats, "lang string, kind string, item string, count bigint"
        )
        .groupBy("lang", "kind", "item")
        .agg(F.sum("count").alias("count"))
    )
    with temporary_folder(docs.sparkSession, "profiles") as temp_dir:
        ranked = _rank_top_items(materialize(counts, temp_dir), _SHARE_STEPS + 1)
        all_stats = (
            ranked.where(f"kind != 'word' OR position <= {RANK_BINS[-1]}")
            .toArrow()
            .to_pandas()
        )
    return [
        _build_profile(language, stats) for language, stats in all_stats.groupby("lang")
    ]


def with_quality_metrics(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances and a pass/fail result for each ``text``, replacing any columns with the same names.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by a repeated 8-gram. ``base_failed`` flags texts that are too short or too repetitive. ``char_distance``
    and ``word_distance`` are measured to the nearest profile, so a wrong or null ``lang`` has no effect; they are null
    if there are no words or no profiles. ``kept`` is true when there is no rejection ``reason``. Null text is treated
    as empty. No rows are dropped, and duplicate rows get the same result.
    """

    def evaluate_batch(texts: pa.Array) -> Measures:
        words = TokenizedTexts.split(texts)
        class_counts = _count_character_classes(texts)
        counts = _compute_base_counts(texts, words)
        n_words = counts["n_words"]
        char_distance, word_distance = _nearest_profile_distances(
            words, class_counts, profiles
        )
        char_threshold = _adjust_for_sampling_noise(
            thresholds.max_char_distance, len(CHARACTER_CLASSES), n_words
        )
        word_threshold = _adjust_for_sampling_noise(
            thresholds.max_word_distance, len(RANK_BINS) + 1, n_words
        )
        violations = {
            "too_short": n_words < thresholds.min_words,
            "repetitive": 100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * n_words,
            "odd_characters": char_distance > char_threshold,
            "odd_words": (n_words >= thresholds.min_histogram_words)
            & (word_distance > word_threshold),
        }
        return {
            **counts,
            "base_failed": violations["too_short"] | violations["repetitive"],
            "kept": ~np.any(list(violations.values()), axis=0),
            "reason": np.select(list(violations.values()), list(violations), None),
            "char_distance": pa.array(char_distance, from_pandas=True),
            "word_distance": pa.array(word_distance, from_pandas=True),
        }

    return with_struct_fields(
        docs, compute_text_metrics(docs.sparkSession, evaluate_batch, _METRICS_SCHEMA)
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance, from 0 to 1, between each row of ``counts`` and ``reference``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        (
            entropy((observed + reference) / 2)
            - (entropy(observed) + entropy(reference)) / 2
        ).clip(0, 1)
    )


def _adjust_for_sampling_noise(
    threshold: float, n_bins: int, n_words: np.ndarray
) -> np.ndarray:
    """Widen a distance threshold by the expected divergence of ``n_words`` draws from the reference itself."""
    return np.sqrt(
        threshold**2 + (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
    )


def _nearest_profile_distances(
    words: TokenizedTexts, class_counts: np.ndarray, profiles: list[LanguageProfile]
) -> np.ndarray:
    """Return the minimum character distances and minimum word distances as two rows, with NaN where undefined."""
    min_distances = np.full((2, words.n_texts), np.nan)
    normalized_vocab = _normalize_vocabulary(words)
    for profile in profiles:
        ranks = pc.index_in(
            normalized_vocab, pa.array(profile.words, pa.string())
        ).fill_null(RANK_BINS[-1])
        histograms = _crosstab(
            words.rows,
            _bin_ranks(ranks.to_numpy())[words.codes],
            words.n_texts,
            len(RANK_BINS) + 1,
        )
        word_distance = jensen_shannon_distance(histograms, profile.word_shares)
        min_distances = np.fmin(
            min_distances,
            [
                jensen_shannon_distance(class_counts, profile.class_shares),
                word_distance,
            ],
        )
    return np.where(words.per_text() > 0, min_distances, np.nan)


def _bin_ranks(ranks: np.ndarray) -> np.ndarray:
    return np.searchsorted(RANK_BINS, ranks, side="right")


def _compute_base_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    lines = TokenizedTexts.of_lists(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    is_duplicate_line = pd.Index(
        lines.rows * len(lines.vocabulary) + lines.codes
    ).duplicated()

    ngrams, starts = hash_windows(
        mix64(words.rows * len(words.vocabulary) + words.codes),
        words.rows,
        _REPEAT_WINDOW,
    )
    repeat_starts = starts[pd.Index(ngrams).duplicated(keep=False)]
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + offset] = True

    symbol_counts = pc.count_substring_regex(
        words.vocabulary, f"[{_COUNTED_SYMBOLS}]"
    ).to_numpy()
    return {
        "n_words": words.per_text(),
        "word_chars": words.per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": words.per_text(symbol_counts[words.codes]),
        "n_dup_lines": lines.per_text(is_duplicate_line & has_word[lines.codes]),
        "n_repeat_words": words.per_text(in_repeated_ngram),
    }


def _classify_character(character: str) -> int:
    if character.isspace():
        name = "space"
    elif character.isupper():
        name = "upper"
    elif character in _COUNTED_SYMBOLS + "@/\\_[]{}":
        name = "symbol"
    else:
        name = _CLASS_OF_CATEGORY.get(unicodedata.category(character)[0], "other")
    return CHARACTER_CLASSES.index(name)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    classes, rows = map_characters(texts.to_pylist(), _classify_character)
    return _crosstab(rows, classes, len(texts), len(CHARACTER_CLASSES))


def _crosstab(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    return np.bincount(
        rows * n_columns + columns, minlength=n_rows * n_columns
    ).reshape(n_rows, n_columns)


def _normalize_vocabulary(words: TokenizedTexts) -> pa.Array:
    """Lowercase the vocabulary and strip leading and trailing punctuation from each word."""
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), _EDGE_PUNCTUATION)


def _count_language_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-language word frequencies, word totals, and document counts by quantized character class share."""
    for chunk in chunk_batches(batches, BATCH_BYTES):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            words = TokenizedTexts.split(texts)
            if not len(words.codes):
                continue
            word_counts = pa.table(
                {
                    "item": _normalize_vocabulary(words),
                    "count": np.bincount(words.codes),
                }
            )
            grouped = word_counts.filter(
                pc.utf8_is_alpha(word_counts["item"])
            ).group_by("item", use_threads=False)
            stats = {
                "word": [
                    column.combine_chunks()
                    for column in grouped.aggregate([("count", "sum")]).columns
                ],
                "total": ([""], [len(words.codes)]),
            }
            class_counts = _count_character_classes(texts)[words.per_text() > 0]
            quantized = np.rint(
                _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
            ).astype(np.int64)
            stats |= {
                name: np.unique(row, return_counts=True)
                for name, row in zip(CHARACTER_CLASSES, quantized.T)
            }
            for kind, (items, counts) in stats.items():
                key_columns = {
                    "lang": pa.repeat(language, len(items)),
                    "kind": pa.repeat(kind, len(items)),
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "item": pa.array(items).cast(pa.string()),
                        "count": counts,
                    }
                )


def _rank_top_items(counts: DataFrame, top_n: int) -> DataFrame:
    """Rank the ``top_n`` most frequent items for each language and kind.

    A log2 histogram of the counts gives a minimum count, which prunes most other items before they reach one task.
    """
    group_cols = ["lang", "kind"]
    descending_window = Window.partitionBy(*group_cols).orderBy(desc("least"))
    min_counts = (
        counts.groupBy(*group_cols, floor(log2("count")))
        .agg(count("*").alias("items"), F.min("count").alias("least"))
        .withColumn("above", F.sum("items").over(descending_window) - col("items"))
        .where(f"above < {top_n}")
        .groupBy(*group_cols)
        .agg(F.min("least").alias("least"))
    )
    # Safe to broadcast: one row per kind for each of at most MAX_LANGUAGES languages.
    candidates = counts.join(broadcast(min_counts), group_cols).where("count >= least")
    return top_per_key(candidates, group_cols, [desc("count"), "item"], top_n)


def _build_profile(language: str, stats: pd.DataFrame) -> LanguageProfile:
    def median(name: str) -> int:
        doc_counts = (
            stats[stats["kind"] == name]
            .astype({"item": int})
            .set_index("item")["count"]
            .sort_index()
        )
        return (2 * doc_counts.cumsum() >= doc_counts.sum()).idxmax()

    # Smooth by half a step so that a class absent from most documents does not get zero probability.
    shares = np.array([median(name) for name in CHARACTER_CLASSES]) + 0.5
    top_words = stats[stats["kind"] == "word"].sort_values("position")
    total_words = stats.loc[stats["kind"] == "total", "count"].sum()
    bin_counts = np.bincount(
        _bin_ranks(np.arange(len(top_words))), top_words["count"], len(RANK_BINS) + 1
    )
    bin_counts[-1] = total_words - bin_counts.sum()
    return LanguageProfile(
        language,
        shares / shares.sum(),
        tuple(top_words["item"]),
        bin_counts / total_words,
    )


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances to the corpus language profiles, and whether it passes the rules."""
    docs = read_corpus_table(spark, data_dir, DOCUMENTS)
    return with_quality_metrics(docs.select("doc_id", "text"), fit_profiles(docs)).drop(
        "text"
    )
