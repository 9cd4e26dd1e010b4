"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 segments. At least one must appear unchanged, so exact segment lookup
misses no match. The words around each hit are then verified with the bit-parallel edit distance of Myers (1999).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillflow.llm.batches import (
    Measures,
    TokenizedTexts,
    compute_text_metrics,
    hash_windows,
)
from tillflow.llm.columns import (
    document_key,
    get_unused_column_name,
    sanitized_text,
    join_findings,
)
from tillflow.llm.tables import BENCHMARK, DOCUMENTS, read_corpus_table
from tillflow.operators.keyed import union_all
from tillflow.sources.scratch import materialize

# Approximate size of the benchmark items matched per corpus scan. This bounds the data sent to each task.
BLOCK_BYTES = 2**24

_LEAKS_SCHEMA = (
    "array<struct<distance: int, item_id: bigint, item_words: int, last_word: bigint>>"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match settings. A match allows ``edit_percent`` word edits per 100 words of the item, rounded down.

    Items shorter than ``min_words`` occur in clean text by chance, so they only match a whole document.
    """

    edit_percent: int = 20
    min_words: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.edit_percent < 100:
            raise ValueError("edit_percent must be at least 0 and below 100")


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    name: str = "leaks",
) -> DataFrame:
    """Add a column ``name`` of the ``benchmark`` items (``item_id``, ``text``) found in each ``text``, closest first.

    Each leak has the ``distance`` in word edits, the ``item_id``, the ``item_words`` count, and the 0-based
    ``last_word`` of its first best match. Words are lowercased runs of letters and digits. Null texts and texts with
    no words never match, in either input. Items with identical text are deduplicated to the lowest id. No rows are
    dropped, duplicate rows get the same result, and an existing column called ``name`` is replaced.

    The first block of items is matched inline. Each additional block costs a scan that materializes only its matches.
    """
    items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)

    def find_leaks(block: int) -> Column:
        index = SegmentIndex.of(
            items.where(pmod(xxhash64("text"), n_blocks) == block).toArrow(), tolerance
        )
        return compute_text_metrics(
            docs.sparkSession, index.search, f"leaks {_LEAKS_SCHEMA}"
        )["leaks"]

    no_leaks = array().cast(_LEAKS_SCHEMA)
    extra_block_dfs = [
        materialize(
            docs.select(
                document_key().alias("key"), explode(find_leaks(block)).alias("leak")
            )
        )
        for block in range(1, n_blocks)
    ]
    if extra_block_dfs:
        findings = materialize(
            union_all(extra_block_dfs)
            .groupBy("key")
            .agg(collect_set("leak").alias("leaks"))
        )
        docs = join_findings(docs.drop(name), findings, name)
    extra_leaks = coalesce(name, no_leaks) if extra_block_dfs else no_leaks
    return docs.withColumn(
        name, sort_array(concat(extra_leaks, find_leaks(0) if n_blocks else no_leaks))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a benchmark item, leaving the rest unchanged."""
    name = get_unused_column_name(docs, "leaks")
    return (
        with_leaks(docs, benchmark, tolerance, name).where(size(name) == 0).drop(name)
    )


@dataclass(frozen=True)
class SegmentIndex:
    """Inverted index over the segments of a block of benchmark items.

    ``hashes`` holds the word hashes of all items, delimited by the offsets in ``bounds``. ``pieces`` maps a segment's
    width and hash to its start offsets.
    """

    item_ids: list[int | None]
    hashes: np.ndarray
    bounds: np.ndarray
    edits: np.ndarray
    pieces: dict[int, tuple[pd.Index, pa.ListArray]]
    min_words: int

    @classmethod
    def of(cls, items: pa.Table, tolerance: MatchTolerance) -> SegmentIndex:
        words = _tokenize(items["text"].combine_chunks())
        hashes = words.hashes()
        bounds = words.bounds()
        lengths = words.per_text()
        max_edits = lengths * tolerance.edit_percent // 100

        positions = np.arange(len(hashes)) - bounds[words.rows]
        segment_ids = positions * (max_edits + 1)[words.rows] // lengths[words.rows]
        starts = np.flatnonzero(
            (positions == 0) | (np.diff(segment_ids, prepend=0) > 0)
        )
        widths = np.diff(starts, append=len(hashes))
        segments = {}
        for width in np.unique(widths).tolist():
            window_hashes, window_starts = hash_windows(hashes, words.rows, width)
            segment_starts = starts[widths == width]
            codes, unique_hashes = pd.factorize(
                window_hashes[np.searchsorted(window_starts, segment_starts)]
            )
            postings = pa.ListArray.from_arrays(
                np.cumsum([0, *np.bincount(codes)]), segment_starts[np.argsort(codes)]
            )
            segments[width] = pd.Index(unique_hashes), postings
        return cls(
            items["item_id"].to_pylist(),
            hashes,
            bounds,
            max_edits,
            segments,
            tolerance.min_words,
        )

    def search(self, texts: pa.Array) -> Measures:
        words = _tokenize(texts)
        hashes, bounds = words.hashes(), words.bounds()
        best_matches: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
        for row, item, start, end in self._regions(hashes, words.rows, bounds):
            pattern = self.hashes[self.bounds[item] : self.bounds[item + 1]]
            distance, last_word = find_best_match(
                pattern.tolist(), hashes[start:end].tolist()
            )
            if distance <= self.edits[item]:
                match = distance, start + last_word - bounds[row]
                best_matches[row][item] = min(match, best_matches[row].get(item, match))

        lengths = np.diff(self.bounds)
        leaks = [
            [
                (edits, self.item_ids[i], lengths[i], last_word)
                for i, (edits, last_word) in matches.items()
            ]
            for matches in best_matches
        ]
        return {"leaks": leaks}

    def _regions(
        self, hashes: np.ndarray, rows: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the (row, item, start, end) candidate word ranges around segment hits, merging overlapping ranges."""
        hits = [np.empty((2, 0), np.int64)]
        for width, (segment_hashes, postings) in self.pieces.items():
            window_hashes, window_starts = hash_windows(hashes, rows, width)
            codes = segment_hashes.get_indexer(window_hashes)
            matched = postings.take(codes[codes >= 0])
            hits.append(
                np.stack(
                    [
                        np.repeat(window_starts[codes >= 0], matched.value_lengths()),
                        matched.flatten(),
                    ]
                )
            )
        text_offsets, item_offsets = np.concatenate(hits, axis=1)

        row = rows[text_offsets]
        item = np.searchsorted(self.bounds, item_offsets, side="right") - 1
        length = np.diff(self.bounds)[item]
        aligned_start = text_offsets - item_offsets + self.bounds[item]
        start = np.maximum(aligned_start - self.edits[item], bounds[row])
        end = np.minimum(aligned_start + length + self.edits[item], bounds[row + 1])
        is_eligible = (length >= self.min_words) | (length == np.diff(bounds)[row])
        row, item, start, end = np.unique(
            np.stack([row, item, start, end])[:, is_eligible], axis=1
        )

        is_new_region = np.ones(len(row), bool)
        is_new_region[1:] = (
            (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] >= end[:-1])
        )
        for first_index, next_index in pairwise(
            [*np.flatnonzero(is_new_region), len(row)]
        ):
            yield row[first_index], item[first_index], start[first_index], end[
                next_index - 1
            ]


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and where that match ends.

    Ties go to the earliest match. One column of the dynamic programming matrix is stored as two bit vectors, which
    mark its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best_match = distance, -1
    for index, symbol in enumerate(text):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best_match[0]:
            best_match = distance, index
    return best_match


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.utf8_lower(texts)).resplit(r"[^\pL\pN\pM]+", " ")


def query_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and closest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table) for table in (DOCUMENTS, BENCHMARK)
    )
    return with_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "get(leaks, 0).distance AS distance",
        "get(leaks, 0).last_word AS last_word",
    )
