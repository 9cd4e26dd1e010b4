"""Corpus-wide deduplication of line sequences using content-defined chunking.

A chunk ends wherever a rolling hash of the last few lines has a given remainder, so a passage gets the same
boundaries regardless of what precedes it. Each remainder defines a separate chunking, and each chunk overlaps the
previous one. Any ``window + mean_lines`` consecutive lines therefore contain a complete chunk, because two of their
hashes must share a remainder. A chunk below the minimum size is expanded, once forwards and once backwards, to the
nearest boundary of any chunking that makes it large enough, so short lines are detected as reliably as long ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillflow.llm.columns import (
    document_sort_key,
    document_key,
    get_unused_column_name,
    let,
    with_struct_fields,
    join_findings,
)
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.operators.bloom import filter_possible_matches
from tillflow.operators.keyed import join_on
from tillflow.sources.scratch import materialize, temporary_folder

# Copies of a chunk are compared in salted buckets of about this size, so very common chunks do not cause task skew.
LOT_CHUNKS = 256

_SPANS_TYPE = "array<struct<first: int, end: int>>"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Boundaries are chosen by a rolling hash over ``window`` lines and are ``mean_lines`` lines apart on average.
    Each chunk starts with the last ``overlap`` lines of the previous one, so close boundaries leave no gap.
    A chunk is expanded to at least ``min_bytes`` and two non-blank lines, since smaller chunks repeat by chance. A
    line of at least ``paragraph_bytes`` is equivalent to several wrapped lines and also forms a chunk on its own.
    """

    mean_lines: int = 2
    window: int = 2
    min_bytes: int = 100
    paragraph_bytes: int = 250
    overlap: int = 1


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove chunks from ``text`` that exactly duplicate an earlier chunk, ordered by ``doc_id`` and then line.

    All rows and columns are preserved. Adds or replaces ``removed_spans`` (zero-based ``first`` and exclusive
    ``end`` line), ``removed_lines`` and ``removed_chars``. Lines are split on line feeds. Null text stays null, and
    text with every line removed becomes empty. Null ids sort last. Rows with the same id and text count as one
    document and get the same result. Empty input returns an empty DataFrame.
    """
    texts = docs.select(document_key().alias("key"), "text")
    with temporary_folder(docs.sparkSession, "line-chunks") as temp_dir:
        candidates = materialize(
            _find_candidate_spans(texts, config, temp_dir), temp_dir
        )
        duplicates = materialize(_verify_duplicate_spans(texts, candidates, temp_dir))

    spans_col = get_unused_column_name(docs, "spans")
    result = _remove_spans(coalesce(spans_col, array().cast(_SPANS_TYPE)))
    return with_struct_fields(join_findings(docs, duplicates, spans_col), result).drop(
        spans_col
    )


def chunk_spans(lines: Column, config: ChunkingConfig) -> Column:
    """Return the ``first`` and exclusive ``end`` line of every chunk in an array of lines, across all chunkings."""

    def compute_remainders(hashes: Column) -> Column:
        def compute_remainder(_: Column, index: Column) -> Column:
            previous_hashes = (
                coalesce(get(hashes, index - lag), lit(0))
                for lag in range(1, config.window)
            )
            rotated = (
                shiftleft(h, lag) + shiftrightunsigned(h, 64 - lag)
                for lag, h in enumerate(previous_hashes, 1)
            )
            return pmod(
                reduce(
                    lambda left, right: left.bitwiseXOR(right), rotated, hashes[index]
                ),
                config.mean_lines,
            )

        return transform(hashes, compute_remainder)

    def get_start(boundary: Column) -> Column:
        return greatest(boundary - config.overlap, lit(0))

    def build_spans(line_remainders: Column, remainder: int) -> Column:
        ends = F.filter(
            line_numbers,
            lambda end: (end == F.size(lines))
            | (line_remainders[end - 1] == remainder),
        )
        return let(
            ends,
            lambda bounds: transform(
                bounds, lambda end, i: _make_span(get_start(get(bounds, i - 1)), end)
            ),
        )

    line_numbers = sequence(lit(1), F.size(lines))
    remainders = let(transform(lines, lambda line: xxhash64(line)), compute_remainders)
    raw_spans = let(
        remainders,
        lambda values: concat(
            *(build_spans(values, remainder) for remainder in range(config.mean_lines))
        ),
    )
    multiline_spans = let(
        _compute_line_layout(lines),
        lambda layout: _expand_small_spans(raw_spans, layout, config.min_bytes),
    )
    paragraph_bytes = max(config.paragraph_bytes, config.min_bytes)
    paragraph_ends = F.filter(
        line_numbers, lambda end: octet_length(lines[end - 1]) >= paragraph_bytes
    )
    return concat(
        multiline_spans, transform(paragraph_ends, lambda end: _make_span(end - 1, end))
    )


def _compute_line_layout(lines: Column) -> Column:
    """Return a struct of line sizes and non-blank line positions.

    ``sizes`` holds byte lengths including line feeds, ``filled`` holds the indices of non-blank lines, and
    ``filled_before`` holds the number of non-blank lines before each index.
    """

    def build_layout(nonblank: Column) -> Column:
        def repeat_rank(index: Column, rank: Column) -> Column:
            return array_repeat(
                rank, index - coalesce(get(nonblank, rank - 1), lit(-1))
            )

        return struct(
            transform(lines, lambda line: octet_length(line) + 1).alias("sizes"),
            nonblank.alias("filled"),
            flatten(
                transform(concat(nonblank, array(F.size(lines))), repeat_rank)
            ).alias("filled_before"),
        )

    return let(
        F.filter(sequence(lit(0), F.size(lines) - 1), lambda i: trim(lines[i]) != ""),
        build_layout,
    )


def _expand_small_spans(spans: Column, layout: Column, min_bytes: int) -> Column:
    """Return ``spans`` with every undersized span expanded in each direction that has enough text remaining."""
    sizes = layout["sizes"]
    nonblank = layout["filled"]
    nonblank_before = layout["filled_before"]
    # Add 1 because a chunk excludes its trailing line feed. This many lines always suffice, even if all are empty.
    min_size = min_bytes + 1

    def consume_line(remaining: Column, size: Column) -> Column:
        """Update the accumulator: positive values are bytes still needed, negative values count surplus lines."""
        return when(remaining > 0, greatest(remaining - size, lit(0))).otherwise(
            remaining - 1
        )

    def count_lines_needed(line_sizes: Column) -> Column:
        """Return the number of lines needed to reach ``min_size``, or the line count plus one if unreachable."""
        return F.size(line_sizes) + least(
            aggregate(line_sizes, lit(min_size), consume_line), lit(1)
        )

    def expand_span(span: Column) -> Column:
        first, end = span["first"], span["end"]
        n_nonblank = nonblank_before[end] - nonblank_before[first]
        n_bytes = aggregate(
            _slice_lines(sizes, span), lit(0), lambda total, size: total + size
        )
        reversed_sizes = reverse(
            _slice_lines(sizes, _make_span(greatest(end - min_size, lit(0)), end))
        )
        second_last_nonblank = coalesce(
            get(nonblank, nonblank_before[end] - 2), lit(-1)
        )
        second_nonblank = coalesce(
            get(nonblank, nonblank_before[first] + 1), F.size(sizes)
        )
        backward_span = _make_span(
            least(end - count_lines_needed(reversed_sizes), second_last_nonblank), end
        )
        forward_span = _make_span(
            first,
            greatest(
                first + count_lines_needed(F.slice(sizes, first + 1, min_size)),
                second_nonblank + 1,
            ),
        )

        def is_valid_span(expanded: Column) -> Column:
            # Chunks at the edges of a long blank gap already cross it, so skip expansions from within the gap.
            is_needed = (n_nonblank > 0) | (
                expanded["end"] - expanded["first"] <= end - first + min_size
            )
            return (
                (expanded["first"] >= 0)
                & (expanded["end"] <= F.size(sizes))
                & is_needed
            )

        is_small = (n_nonblank < 2) | (n_bytes < min_size)
        return when(
            is_small, F.filter(array(backward_span, forward_span), is_valid_span)
        ).otherwise(array(span))

    return _deduplicate_spans(flatten(transform(spans, expand_span)))


def _deduplicate_spans(spans: Column) -> Column:
    """Deduplicate spans by packing them into bigints, which Spark hashes. Structs would be compared pairwise."""
    packed = array_distinct(
        transform(
            spans, lambda span: span["first"].cast("bigint") * 2**32 + span["end"]
        )
    )
    return transform(
        packed,
        lambda value: _make_span(
            shiftright(value, 32).cast("int"), (value % 2**32).cast("int")
        ),
    )


def _find_candidate_spans(
    texts: DataFrame, config: ChunkingConfig, temp_dir: str
) -> DataFrame:
    """Return the ``spans`` with duplicate hashes per ``key``, with bucket counts in ``lots``. No text is shuffled."""
    chunks = let(
        _split_lines(), lambda lines: _with_contents(lines, chunk_spans(lines, config))
    )
    hashed = texts.select("key", inline(chunks)).select(
        "key", "span", _content_hash().alias("hash")
    )
    hashed = materialize(hashed, temp_dir)
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    candidate = col("span").withField("lots", ceil(col("count") / LOT_CHUNKS))
    return (
        join_on(hashed, duplicate_hashes, ["hash"])
        .groupBy("key")
        .agg(collect_set(candidate).alias("spans"))
    )


def _verify_duplicate_spans(
    texts: DataFrame, candidates: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the candidate ``spans`` per ``key`` that are byte-identical to an earlier span.

    Each chunk is shuffled once, to its salted bucket. For chunks spread over several buckets, only the first
    occurrence in each bucket is compared a second time.
    """
    position = struct(
        document_sort_key("key").alias("document"),
        col("span").dropFields("lots").alias("span"),
    )
    bucket_window = Window.partitionBy("content", pmod(xxhash64("place"), col("lots")))
    compared = materialize(
        filter_possible_matches(texts, candidates, ["key"], candidates.count())
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .select(
            "key",
            inline(
                let(_split_lines(), lambda lines: _with_contents(lines, col("spans")))
            ),
        )
        .select("content", "span.lots", position.alias("place"))
        .withColumn("leads", col("place") == F.min("place").over(bucket_window))
        .filter("lots > 1 OR NOT leads")
        .selectExpr("place", "leads", "if(leads, content, NULL) AS content"),
        temp_dir,
    )
    first_per_bucket = compared.filter("leads")
    first_occurrences = first_per_bucket.groupBy("content").agg(
        F.min("place").alias("earliest")
    )
    return (
        join_on(first_per_bucket, first_occurrences, ["content"])
        .filter("place != earliest")
        .select("place")
        .union(compared.filter("NOT leads").select("place"))
        .groupBy(col("place.document.key").alias("key"))
        .agg(collect_set("place.span").alias("spans"))
    )


def _remove_spans(spans: Column) -> Column:
    """Return a struct of ``text`` with the lines in ``spans`` removed, plus removal details. Spans may overlap."""
    line_indices = flatten(
        transform(spans, lambda span: sequence(span["first"], span["end"] - 1))
    )

    def drop_lines(lines: Column, removed: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    def merge_into_spans(removed: Column) -> Column:
        first_lines = F.filter(
            removed, lambda line, i: ~get(removed, i - 1).eqNullSafe(line - 1)
        )
        last_lines = F.filter(
            removed, lambda line, i: ~get(removed, i + 1).eqNullSafe(line + 1)
        )
        return zip_with(
            first_lines, last_lines, lambda first, last: _make_span(first, last + 1)
        )

    def build_result(removed: Column) -> Column:
        text = when(
            F.size(removed) > 0,
            let(_split_lines(), lambda lines: drop_lines(lines, removed)),
        ).otherwise(col("text"))
        return let(
            text,
            lambda cleaned: struct(
                cleaned.alias("text"),
                merge_into_spans(removed).alias("removed_spans"),
                F.size(removed).alias("removed_lines"),
                when(F.size(removed) > 0, length("text") - length(cleaned))
                .otherwise(0)
                .alias("removed_chars"),
            ),
        )

    return let(sort_array(array_distinct(line_indices)), build_result)


def _split_lines() -> Column:
    return split("text", "\n")


def _content_hash() -> Column:
    return xxhash64("content")


def _make_span(first: Column, end: Column) -> Column:
    return struct(first.alias("first"), end.alias("end"))


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first"] + 1, span["end"] - span["first"])


def _with_contents(lines: Column, spans: Column) -> Column:
    return transform(
        spans,
        lambda span: struct(
            span.alias("span"),
            array_join(_slice_lines(lines, span), "\n").alias("content"),
        ),
    )


def query_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the chunks that already appear earlier in the corpus."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
