"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to its positions in the notices. A hit votes for its diagonal:
its position in the document minus its position in the notice. A verbatim notice puts all its votes on one diagonal,
while inserted or deleted words shift later votes to a nearby one. Spans with enough votes are verified by word-level
edit distance.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lag,
    levenshtein,
    lit,
    lower,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    size,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from tillflow.llm.columns import document_key, let, create_literal_df, sanitized_text
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.operators.bloom import filter_possible_matches
from tillflow.sources.scratch import materialize

NGRAM_SIZE = 3
# Broadcast the notice tables up to this total word count. Larger collections use a shuffle join.
MAX_BROADCAST_WORDS = 1_000_000

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# For word-level edit distance, each distinct word of a notice is encoded as one character, starting at this code point.
_BASE_CODE_POINT = 0x10000
_MATCHES_TYPE = "array<struct<first_word: bigint, n_words: bigint, label: string, notice: int, similarity: double>>"


@dataclass(frozen=True)
class LicenseNotice:
    """Text that identifies a license. ``tolerance`` is the maximum word edit distance as a fraction of its length."""

    label: str
    text: str
    tolerance: float = 0.0

    @property
    def words(self) -> list[str]:
        return [
            word.encode().lower().decode()
            for word in re.findall(_WORD_PATTERN, self.text)
        ]


LICENSE_NAME_NOTICES = (
    LicenseNotice("mit", "under the mit license"),
    LicenseNotice("apache-2", "apache license version 2"),
    LicenseNotice("cc-by-nc", "cc by nc"),
)
# Adds the names of other common licenses and the opening sentences of standard license notices.
NOTICES = (
    *LICENSE_NAME_NOTICES,
    LicenseNotice("gpl", "gnu general public license"),
    LicenseNotice("lgpl", "gnu lesser general public license"),
    LicenseNotice("agpl", "gnu affero general public license"),
    LicenseNotice("mpl", "mozilla public license"),
    LicenseNotice("cc-by", "cc by 4.0"),
    LicenseNotice("cc-by", "creative commons attribution 4.0"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseNotice("cc0", "cc0 1.0 universal"),
    LicenseNotice("mit", "spdx license identifier mit"),
    LicenseNotice("apache-2", "spdx license identifier apache 2.0"),
    LicenseNotice("all-rights-reserved", "all rights reserved"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        0.2,
    ),
    LicenseNotice(
        "apache-2",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        0.2,
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        0.2,
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.2,
    ),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.2,
    ),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted license ``matches`` for each document.

    Each match has a zero-based ``first_word``, ``n_words``, ``label``, ``notice`` index and ``similarity``
    (1 - word edit distance / notice length). Only A-Z are lowercased. Matches of an exact notice may overlap.
    Null text has zero words. Rows are deduplicated by id and text, null ids are treated like any other id, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    ngrams, rules = _build_notice_tables(docs.sparkSession, notices)
    texts = docs.select(document_key().alias("key"), "text")
    votes = materialize(_count_ngram_hits(texts, ngrams))
    candidates = votes.filter("notice IS NOT NULL")
    spans = _find_candidate_spans(candidates, rules)
    matches = _verify_spans(
        filter_possible_matches(texts, candidates, ["key"], candidates.count()),
        spans,
        rules,
    )
    return (
        votes.groupBy("key")
        .agg(F.max("n_words").cast("bigint").alias("n_words"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            nvl("matches", array().cast(_MATCHES_TYPE)).alias("matches"),
        )
    )


def _build_notice_tables(
    spark: SparkSession, notices: Sequence[LicenseNotice]
) -> tuple[DataFrame, DataFrame]:
    """Build the n-gram lookup table (``hash``, ``notice``, ``place``) and the table of match rules per notice.

    N-grams repeated within a notice would vote for false diagonals, so they are used only if none are unique. One
    edit invalidates at most ``NGRAM_SIZE`` n-grams, which gives the minimum vote count for a match.
    """
    ngram_rows, rule_rows = [], []
    for notice_id, notice in enumerate(notices):
        words = notice.words
        if len(words) < NGRAM_SIZE:
            raise ValueError(
                f"The notice {notice.text!r} has fewer than {NGRAM_SIZE} words"
            )
        ngrams = [
            " ".join(words[pos : pos + NGRAM_SIZE])
            for pos in range(len(words) - NGRAM_SIZE + 1)
        ]
        counts = Counter(ngrams)
        positions = [
            pos for pos, ngram in enumerate(ngrams) if counts[ngram] == 1
        ] or range(len(ngrams))
        ngram_rows += [(ngrams[pos], notice_id, pos) for pos in positions]

        max_edits = int(len(words) * notice.tolerance)
        word_to_char = {
            word: chr(_BASE_CODE_POINT + index)
            for index, word in enumerate(dict.fromkeys(words))
        }
        encoded = "".join(word_to_char[word] for word in words)
        rule_rows.append(
            (
                notice_id,
                notice.label,
                len(words),
                max_edits,
                len(positions) - NGRAM_SIZE * max_edits,
                word_to_char,
                encoded,
            )
        )

    rule_schema = "notice int, label string, length int, edits int, least_votes int, letters map<string, string>, spelled string"
    ngrams_df = create_literal_df(
        spark, ngram_rows, "gram string, notice int, place int"
    )
    tables = (
        ngrams_df.select(_hash_ngrams(col("gram"))[0].alias("hash"), "notice", "place"),
        create_literal_df(spark, rule_rows, rule_schema),
    )
    should_broadcast = (
        sum(len(notice.words) for notice in notices) <= MAX_BROADCAST_WORDS
    )
    return tuple(map(broadcast, tables)) if should_broadcast else tables


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _hash_ngrams(text: Column) -> Column:
    """Hash the n-gram starting at each word. Hashing is fully case-insensitive; verification is stricter."""

    def combine_hashes(hashes: Column) -> Column:
        return transform(
            hashes,
            lambda _, i: xxhash64(
                *(get(hashes, i + offset) for offset in range(NGRAM_SIZE))
            ),
        )

    return let(
        transform(_extract_words(text), lambda word: xxhash64(lower(word))),
        combine_hashes,
    )


def _count_ngram_hits(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Count hits per ``key``, ``notice`` and ``diagonal``. Every document keeps a row to preserve ``n_words``."""
    hashed = texts.select(
        "key", explode(array(_hash_ngrams(sanitized_text()))).alias("hashes")
    )
    return (
        hashed.select("key", size("hashes").alias("n_words"), "hashes")
        .select("key", "n_words", posexplode_outer("hashes").alias("word", "hash"))
        .join(ngrams, "hash", "left")
        .filter("notice IS NOT NULL OR coalesce(word, 0) = 0")
        .groupBy("key", "n_words", "notice", expr("word - place AS diagonal"))
        .agg(
            count("*").alias("votes"),
            F.min("word").alias("first_hit"),
            F.max("word").alias("last_hit"),
        )
    )


def _find_candidate_spans(votes: DataFrame, rules: DataFrame) -> DataFrame:
    """Merge adjacent diagonals within a notice's edit limit and return the ``spans`` with enough votes per ``key``."""
    diagonal_window = Window.partitionBy("key", "notice").orderBy("diagonal")
    starts_new_group = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "edits"
    )
    return (
        votes.join(rules.select("notice", "length", "edits", "least_votes"), "notice")
        .repartition("key")
        .withColumn("bundle", count_if(starts_new_group).over(diagonal_window))
        .groupBy("key", "notice", "bundle", "least_votes")
        .agg(
            expr("sum(votes) AS votes"),
            expr("greatest(min(struct(first_hit, diagonal)).diagonal, 0) AS first"),
            expr("max(struct(last_hit, diagonal + length AS end)).end AS end"),
        )
        .filter("votes >= least_votes")
        .groupBy("key")
        .agg(expr("collect_list(struct(notice, first, end)) AS spans"))
    )


def _verify_spans(texts: DataFrame, spans: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``matches`` per ``key``: spans whose word edit distance is within the notice's limit."""

    def extract_span_words(words: Column) -> Column:
        def with_words(span: Column) -> Column:
            return span.withField(
                "words", F.slice(words, span["first"] + 1, span["end"] - span["first"])
            )

        return transform("spans", with_words)

    def encode_word(word: Column) -> Column:
        lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return coalesce(try_element_at("letters", lowercased), lit("?"))

    match_expr = "struct(first, size(words), label, notice, 1 - distance / length)"
    return (
        texts.dropDuplicates(["key"])
        .join(spans, "key")
        .select(
            "key", inline(let(_extract_words(sanitized_text()), extract_span_words))
        )
        .join(rules, "notice")
        .withColumn(
            "distance",
            levenshtein(array_join(transform("words", encode_word), ""), "spelled"),
        )
        .filter("distance <= edits")
        .groupBy("key")
        .agg(
            expr(f"sort_array(collect_list({match_expr}))")
            .cast(_MATCHES_TYPE)
            .alias("matches")
        )
    )


def license_report(docs: DataFrame) -> DataFrame:
    """Summarise ``scan_licenses`` per document. The base columns cover only ``LICENSE_NAME_NOTICES``."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(LICENSE_NAME_NOTICES)
    )
    scanned = scan_licenses(docs).withColumn("base", base_matches)
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{build_labels_expr('base')} AS base_labels",
        f"{build_labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def query_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses named or quoted in each document, with their positions."""
    return license_report(read_corpus_table(spark, data_dir, DOCUMENTS))
