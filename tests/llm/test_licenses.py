"""Tests for license scanning against a brute-force search of every position in every text."""

from __future__ import annotations

import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tillflow.llm import licenses
from tillflow.llm.licenses import (
    LICENSE_NAME_NOTICES,
    NOTICES,
    LicenseNotice,
    license_report,
    scan_licenses,
)

BSD_NOTICE = next(notice.text for notice in NOTICES if notice.label == "bsd")


def compute_expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(notice.label, notice.text.split()) for notice in LICENSE_NAME_NOTICES]
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(0)
    fragments = [
        "under the",
        "MIT license",
        "cc by",
        "nc",
        "cc-by-NC",
        "Apache License,",
        "version",
        "2.0",
        "é",
        "the_mit",
    ]
    texts = [
        rng.choice(" \n-").join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, "cc by nc " * 20_000, "cc by ncé", "under the mit"]),
        *make_edge_case_rows(),
    ]
    report_df = license_report(documents(spark, rows))
    assert_native_plan(report_df)
    assert_same_rows(
        report_df.drop("labels", "score"),
        [compute_expected_base_columns(*row) for row in {row[:2] for row in rows}],
    )


@pytest.mark.parametrize("broadcast_words", [licenses.MAX_BROADCAST_WORDS, 0])
def test_matches_edited_notice_once_and_ignores_fragments_and_reordered_text(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", broadcast_words)
    words = BSD_NOTICE.split()
    texts = [
        f"{generate_text(1, words=24)} {BSD_NOTICE.replace('binary forms', 'binary or other forms').replace('provided ', '')} and so",
        f"{BSD_NOTICE}: {BSD_NOTICE}",
        " ".join(words[2:]),
        " ".join(words[:12]),
        " ".join(words[10:] + words[:10]),
    ]
    actual = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    spans = [
        [
            (m.label, m.first_word, m.n_words, round(21 * m.similarity))
            for m in row.matches
        ]
        for row in actual
    ]
    assert spans == [
        [("bsd", 24, 22, 18)],
        [("bsd", 0, 21, 21), ("bsd", 21, 21, 21)],
        [("bsd", 0, 19, 19)],
        [],
        [],
    ]


def test_report_extends_base_labels_and_ignores_only_ascii_case(spark):
    # The second text contains the Kelvin sign, which lowercases to ASCII "k".
    texts = [
        "All Rights Reserved. Not under the MIT License!",
        "creative commons attribution shareali\u212ae",
    ]
    report_df = license_report(documents(spark, enumerate(texts))).select(
        "doc_id", "base_labels", "labels", "score"
    )
    assert_same_rows(
        report_df, [(0, "mit", "all-rights-reserved,mit", 1.0), (1, "", "", 0.0)]
    )


def test_empty_input_returns_empty_and_short_notice_raises(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="fewer than"):
        scan_licenses(documents(spark, []), [LicenseNotice("short", "public domain")])
