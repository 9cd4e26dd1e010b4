"""Tests for repeated chunk removal, checked against a single-pass, set-based reference."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, split

from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm import line_chunks
from tillflow.llm.columns import let
from tillflow.llm.line_chunks import ChunkingConfig, chunk_spans, remove_repeated_chunks
from tillflow.operators import bloom

PASSAGE = generate_text(1, words=12 * 40)
PARAGRAPH = generate_text(2, words=60).replace("\n", " ")
TEXTS = [
    f"{generate_text(3)}\n{PASSAGE}\n{PARAGRAPH}",
    f"{generate_text(4, words=36)}\n{PASSAGE}\n{generate_text(5)}",
    f"{generate_text(6)}\n{PARAGRAPH}\n{generate_text(7)}",
    f"{generate_text(8, words=360)}\n{generate_text(9)}\n{generate_text(8, words=360)}",
    f"{generate_text(10)}\nHome\nContact\n{PASSAGE.splitlines()[0]}\n\n",
    f"{generate_text(11)}\nHome\nContact\n{PASSAGE.splitlines()[0]}\n\n",
    PASSAGE.replace(".", "!"),
]


def collect_spans(spark, texts: list[str]) -> list[list[tuple[int, int]]]:
    spans_col = let(
        split("text", "\n"), lambda lines: chunk_spans(lines, ChunkingConfig())
    )
    rows = sorted(
        documents(spark, enumerate(texts)).select("doc_id", spans_col).collect()
    )
    return [[tuple(span) for span in doc_spans] for _, doc_spans in rows]


def reference_clean_texts(spark, texts: list[str]) -> list[tuple]:
    seen, cleaned_rows = set(), []
    for doc_id, (text, spans) in enumerate(zip(texts, collect_spans(spark, texts))):
        lines, removed_indices = text.split("\n"), set()
        for start, end in sorted(spans):
            chunk = "\n".join(lines[start:end]).encode()
            if chunk in seen and len(chunk) >= ChunkingConfig().min_bytes:
                removed_indices.update(range(start, end))
            seen.add(chunk)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        cleaned_rows.append(
            (doc_id, cleaned_text, len(removed_indices), len(text) - len(cleaned_text))
        )
    return cleaned_rows


def outcome(spark, texts: list[str]) -> list[tuple]:
    cleaned_df = remove_repeated_chunks(documents(spark, enumerate(texts)))
    return sorted(
        to_tuples(cleaned_df.select("doc_id", "text", "removed_lines", "removed_chars"))
    )


def test_chunk_boundaries_are_content_defined(spark):
    original_spans, shifted_spans = collect_spans(
        spark, [PASSAGE, f"one\ntwo\nthree\n{PASSAGE}"]
    )
    inner_spans = {(start, end) for start, end in original_spans if start >= 2}
    assert len(inner_spans) > 10 and inner_spans == {
        (start - 3, end - 3) for start, end in shifted_spans if start >= 5
    }


def test_removes_later_duplicates_and_keeps_short_or_similar_passages(spark):
    actual = outcome(spark, TEXTS)
    assert actual == reference_clean_texts(spark, TEXTS)
    removed = [count for _, _, count, _ in actual]
    assert (
        removed[0] == 0
        and removed[1] >= 34
        and removed[2] == 1
        and removed[3] >= 24
        and removed[4:] == [0, 0, 0]
    )


def test_detects_duplicate_four_line_blocks_regardless_of_chunk_boundaries(spark):
    blocks = [generate_text(100 + seed, words=12 * 4) for seed in range(40)]
    texts = [
        f"{generate_text(200 + seed)}\n{block}\n{generate_text(300 + seed)}"
        for seed, block in enumerate(blocks * 2)
    ]
    removed = [count for _, _, count, _ in outcome(spark, texts)]
    assert not any(removed[: len(blocks)]) and all(
        2 <= count <= 4 for count in removed[len(blocks) :]
    )


def embed_duplicate_blocks(blocks: list[str]) -> list[str]:
    return [
        f"{generate_text(1000 + seed)}\n{block}\n{generate_text(2000 + seed)}"
        for seed, block in enumerate(blocks * 2)
    ]


@pytest.mark.parametrize("gap", ["\n", "\n\n\n\n"])
def test_removes_entire_duplicate_block_of_short_lines(spark, gap):
    # Synthetic menus, each with thirty two-word lines.
    menus = [
        gap.join(f"menu{menu} item{line}" for line in range(30)) for menu in range(20)
    ]
    texts = embed_duplicate_blocks(menus)
    expected = texts[:20] + [
        text.replace(f"{menu}\n", "") for text, menu in zip(texts[20:], menus)
    ]
    assert [text for _, text, _, _ in outcome(spark, texts)] == expected


def test_detects_variable_width_duplicates_iff_they_meet_minimum_size(spark):
    rng = random.Random(0)
    line_widths = [
        rng.choices([0, 0, 8, 20, 33, 49, 200], k=rng.randint(4, 7)) for _ in range(400)
    ]
    block_lines = [
        [f"{block_id}.{i}".ljust(200, "x")[:width] for i, width in enumerate(widths)]
        for block_id, widths in enumerate(line_widths)
    ]
    blocks = ["\n".join(lines) for lines in block_lines]
    meets_min_size = [
        len(block) >= ChunkingConfig().min_bytes and len(block.split()) > 1
        for block in blocks
    ]
    assert [
        count > 0 for _, _, count, _ in outcome(spark, embed_duplicate_blocks(blocks))
    ] == [False] * len(block_lines) + meets_min_size


def test_few_chunks_span_a_long_run_of_blank_lines(spark):
    text = "a" * 60 + "\n" * 5000 + "b" * 60
    assert [cleaned_text for _, cleaned_text, _, _ in outcome(spark, [text, text])] == [
        text,
        "",
    ]
    (spans,) = collect_spans(
        spark, [f"{generate_text(12)}\n{text}\n{generate_text(13)}"]
    )
    assert sum(end - start for start, end in spans) < 10 * 5000


def test_matches_reference_with_hash_collisions_and_no_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_content_hash", lambda: lit(0))
    monkeypatch.setattr(bloom, "MAX_KEYS", 0)
    assert outcome(spark, TEXTS) == reference_clean_texts(spark, TEXTS)


def test_keeps_only_first_occurrence_across_comparison_batches(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "LOT_CHUNKS", 2)
    texts = [
        *TEXTS,
        *(f"{generate_text(400 + seed)}\n{PARAGRAPH}\n{PASSAGE}" for seed in range(20)),
    ]
    assert outcome(spark, texts) == reference_clean_texts(spark, texts)


def test_preserves_edge_case_rows_and_ranks_null_ids_last(spark):
    rows = [*make_edge_case_rows(), (None, PARAGRAPH), (999, PARAGRAPH)]
    cleaned_df = remove_repeated_chunks(documents(spark, rows))
    expected = [(*row[:2], []) for row in make_edge_case_rows()] + [
        (None, "", [{"first": 0, "end": 1}]),
        (999, PARAGRAPH, []),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "removed_spans"), expected)
    assert_columns_preserved(cleaned_df, "removed_lines")


def test_empty_input_returns_no_rows(spark):
    assert outcome(spark, []) == []
