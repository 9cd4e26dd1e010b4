"""Tests for token records: lossless round trips, on-disk format and corruption detection."""

from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tillflow.llm import records, tokenizing
from tillflow.llm.records import (
    CorruptRecordError,
    frame,
    read_index,
    read_records,
    unframe,
    write_records,
)
from tillflow.llm.tokenizing import (
    TextEncoder,
    WordEncoder,
    default_tokenizer_file,
    load_tokenizer,
)

ROWS = [
    *((doc_id * 7 % 100, generate_text(doc_id, words=doc_id)) for doc_id in range(100)),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(default_tokenizer_file())


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("records") / "a set")
    write_records(documents(spark, ROWS), output_dir, WordEncoder(tokenizer), shards=3)
    return output_dir


def test_records_round_trip_in_doc_id_order(spark, tokenizer, folder):
    actual = sorted(read_records(spark, folder).collect(), key=lambda row: row.start)
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1])
        for row in ROWS
    ]

    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in actual
    )


def test_shuffled_read_preserves_records_and_is_deterministic_per_seed(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(records, "READ_BYTES", 1000)
    unshuffled, shuffled, same_seed, other_seed = (
        read_records(spark, folder, seed, with_ids=False).collect()
        for seed in (None, 1, 1, 2)
    )
    assert unshuffled != shuffled == same_seed != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == unshuffled


def test_scanning_shards_by_length_prefix_matches_index(spark, folder):
    scanned_entries = []
    for shard_path in sorted(Path(folder, "shards").iterdir()):
        data, offset = shard_path.read_bytes(), 0
        while offset < len(data):
            length, masked_crc = struct.unpack_from("<QI", data, offset)
            rotated_crc = (masked_crc - 0xA282EAD8) % 2**32
            assert (rotated_crc >> 17 | rotated_crc << 15) % 2**32 == zlib.crc32(
                data[offset : offset + 8]
            )
            scanned_entries.append((int(shard_path.stem), offset, length + 16))
            offset += length + 16
    assert scanned_entries == sorted(
        map(
            tuple,
            read_index(spark, folder).select("shard", "offset", "length").collect(),
        )
    )


def test_detects_bit_flip_or_truncation_at_any_offset():
    record = frame(-5, np.array([70_000, 1], "<u4"))
    doc_id, token_ids = unframe(memoryview(record))
    assert (doc_id, token_ids.tolist()) == (-5, [70_000, 1])
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe(memoryview(corrupted))


def test_word_encoder_matches_text_encoder_with_small_cache(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    word_encoder = WordEncoder(tokenizer)
    text_encoder = TextEncoder(tokenizer)
    for seed in range(5):
        texts = pa.array(
            [
                generate_text(seed),
                "\x7f " * (seed // 3),
                make_edge_case_rows()[-1][1],
                "a\u0301 \u0301b\u2003c\x85d 's",
            ]
        )
        texts = pa.concat_arrays([texts, pa.array([generate_text(seed, lang="cc")])])
        assert [ids.tolist() for ids in word_encoder.encode(texts)] == [
            ids.tolist() for ids in text_encoder.encode(texts)
        ]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            load_tokenizer(
                str(Path(default_tokenizer_file()).with_name("byte_bpe_50k.json"))
            )
        )


def test_empty_input_writes_empty_dataset_and_overwrite_is_rejected(
    spark, tokenizer, tmp_path
):
    write_records(documents(spark, []), str(tmp_path), TextEncoder(tokenizer))
    assert read_records(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_records(documents(spark, ROWS[:1]), str(tmp_path), TextEncoder(tokenizer))
