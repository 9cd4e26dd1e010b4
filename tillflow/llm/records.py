"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A record dataset is a folder with three parts. Each ``shards/*.rec`` file is written by one task. ``index`` is a
Parquet table with the ``shard``, byte ``offset`` and ``length`` of every record. ``manifest`` has one row per shard
and is written last, so a dataset without it is incomplete. Record layout (all numbers little-endian):

    uint64  payload length
    uint32  masked CRC-32 of the eight length bytes
    payload: int64 doc_id, uint8 has-id flag, uint8 bytes per token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillflow.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    chunk_batches,
    cache_per_worker,
)
from tillflow.llm.columns import sanitized_text
from tillflow.llm.tables import DOCUMENTS, read_corpus_table
from tillflow.llm.tokenizing import (
    TextEncoder,
    WordEncoder,
    default_tokenizer_file,
    load_tokenizer,
)
from tillflow.session import get_shuffle_partitions
from tillflow.sources import files
from tillflow.sources.scratch import new_scratch_path

END_ID = 1
# Reads of adjacent records are coalesced, up to about this many bytes.
READ_BYTES = 2**22

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<q?B"
_CHECKSUM_BYTES = struct.calcsize(_CHECKSUM)
# Standard CRC masking constant in record formats, added after rotating the checksum.
_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id bigint, shard int, offset bigint, length bigint, tokens_before bigint, n_tokens bigint"
_MANIFEST_SCHEMA = (
    "shard int, records bigint, bytes bigint, tokens bigint, first_token bigint"
)


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


def masked_crc(data: bytes | memoryview) -> int:
    """Return a masked (rotated and offset) CRC-32, since the plain CRC of data that includes its own CRC is constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document's token ids as a record."""
    payload = (
        struct.pack(_HEAD, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        segment + struct.pack(_CHECKSUM, masked_crc(segment))
        for segment in (length, payload)
    )


def unframe(record: memoryview) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize one record, returning its document id and token ids."""
    header_size = struct.calcsize(_LENGTH) + _CHECKSUM_BYTES
    length = _verify_checksum(record[:header_size])
    payload = _verify_checksum(record[header_size:])
    if struct.unpack(_LENGTH, length)[0] != len(payload):
        raise CorruptRecordError("A record is not as long as it says")
    doc_id, has_id, bytes_per_token = struct.unpack_from(_HEAD, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload[struct.calcsize(_HEAD) :], f"<u{bytes_per_token}"
    )


def _verify_checksum(segment: memoryview) -> memoryview:
    data = segment[:-_CHECKSUM_BYTES]
    checksum = segment[-_CHECKSUM_BYTES:]
    if checksum != struct.pack(_CHECKSUM, masked_crc(data)):
        raise CorruptRecordError("A record does not match its checksum")
    return data


def write_records(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    order: Sequence[Column] | None = None,
    end_id: int = END_ID,
    shards: int | None = None,
) -> None:
    """Write one record per row to a new ``folder``: the token ids of its ``text``, followed by ``end_id``.

    Records are sorted ascending by ``order`` (default: ``doc_id``) across at most ``shards`` files (default: one per
    shuffle partition). Nulls sort first, and ties are broken by a hash of the text. Null or empty text produces only
    ``end_id``. Null ids and duplicate rows are preserved, and other columns are ignored. Empty input produces an
    empty dataset. Each shard is written to a temporary file and renamed on completion, so task retries are safe.
    """
    spark = docs.sparkSession
    if files.list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_directory(spark, f"{folder}/shards")
    uri = _shards_uri(spark, folder)
    token_dtype = (
        "<u2" if max(end_id, *encoder.tokenizer.get_vocab().values()) < 2**16 else "<u4"
    )
    get_encoder = cache_per_worker(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chunk_batches(batches, BATCH_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        fs, path = _shard_file(uri, shard)
        temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
        byte_offset = 0
        token_offset = 0
        with fs.open_output_stream(temp_path) as stream:
            for chunk in chain([first_chunk], chunks):
                sequences = [
                    np.append(ids, end_id).astype(token_dtype)
                    for ids in get_encoder().encode(chunk["text"])
                ]
                records = list(map(frame, chunk["doc_id"].to_pylist(), sequences))
                stream.write(b"".join(records))
                lengths, token_counts = (
                    np.array([len(item) for item in items])
                    for items in (records, sequences)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shard": np.full(len(records), shard, np.int32),
                        "offset": byte_offset + np.cumsum(lengths) - lengths,
                        "length": lengths,
                        "tokens_before": token_offset
                        + np.cumsum(token_counts)
                        - token_counts,
                        "n_tokens": token_counts,
                    }
                )
                byte_offset, token_offset = (
                    byte_offset + lengths.sum(),
                    token_offset + token_counts.sum(),
                )
        fs.move(temp_path, path)

    sort_key = F.struct(*(order or [col("doc_id")]), xxhash64("text"))
    limit_arrow_batch_size(spark)
    (
        docs.select(
            col("doc_id").cast("bigint"),
            sanitized_text().alias("text"),
            sort_key.alias("place"),
        )
        .repartitionByRange(shards or get_shuffle_partitions(spark), "place")
        .sortWithinPartitions("place")
        .drop("place")
        .mapInArrow(write_shard, _INDEX_SCHEMA)
        .write.parquet(f"{folder}/index")
    )
    (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("shard")
        .agg(
            F.count("*").alias("records"),
            F.sum("length").alias("bytes"),
            F.sum("n_tokens").alias("tokens"),
        )
        .withColumn(
            "first_token", F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
        )
        .write.parquet(f"{folder}/manifest")
    )


def stored_order() -> list[Column]:
    """Return an ``order`` that preserves the row order of numbered input files."""
    file_name = input_file_name()
    return [
        F.length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``doc_id``, ``shard``, ``offset``, ``length``, ``n_tokens`` and ``start`` (token offset)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .join(manifest, "shard")
    )
    return index.selectExpr(
        "doc_id",
        "shard",
        "offset",
        "length",
        "n_tokens",
        "first_token + tokens_before AS start",
    )


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read and validate all records, in shard order or in a pseudorandom order seeded by ``shuffle_seed``.

    Returns ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` (over the ids as little-endian uint32) and, if
    ``with_ids`` is set, ``ids``. Only the index is shuffled. A corrupt record fails the job with ``CorruptRecordError``.
    """
    index = read_index(spark, folder)
    uri = _shards_uri(spark, folder)
    num_partitions = get_shuffle_partitions(spark)
    order = (
        [col("start")]
        if shuffle_seed is None
        else [xxhash64("start", lit(shuffle_seed)), col("start")]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, records in _fetch_records(uri, batches):
            doc_ids, sequences = zip(*map(unframe, records))
            columns = {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": entries["start"],
                "n_tokens": [len(ids) for ids in sequences],
                "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in sequences],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": [ids.astype(np.int64) for ids in sequences]}
                    if with_ids
                    else {}
                )
            )

    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<bigint>" * with_ids
    )
    return (
        index.repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(read_partition, schema)
    )


def _fetch_records(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[memoryview]]]:
    """Yield index entries with their records, a few megabytes at a time, coalescing reads of adjacent records."""
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        shards, offsets, lengths = (
            batch[name].to_numpy() for name in ("shard", "offset", "length")
        )
        end_offsets, chunk_ids = (
            offsets + lengths,
            (np.cumsum(lengths) - lengths) // READ_BYTES,
        )
        for start, end in _split_ranges(chunk_ids[1:] != chunk_ids[:-1], len(batch)):
            is_gap = (np.diff(shards[start:end]) != 0) | (
                offsets[start + 1 : end] != end_offsets[start : end - 1]
            )
            records = []
            for low, high in (
                (start + low, start + high)
                for low, high in _split_ranges(is_gap, end - start)
            ):
                with fs.open_input_file(f"{folder}/{_shard_name(shards[low])}") as file:
                    data = memoryview(
                        file.read_at(end_offsets[high - 1] - offsets[low], offsets[low])
                    )
                records += [
                    data[offsets[i] - offsets[low] : end_offsets[i] - offsets[low]]
                    for i in range(low, high)
                ]
            yield batch[start:end], records


def _split_ranges(is_boundary: np.ndarray, count: int) -> Iterator[tuple[int, int]]:
    """Split ``count`` items into half-open ranges. ``is_boundary[i]`` marks a split between items i and i + 1."""
    return pairwise(
        [0, *(np.flatnonzero(is_boundary) + 1).tolist(), count] if count else []
    )


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the shards folder, for Arrow to open on the executors.

    Arrow only recognizes the ``s3`` scheme for S3, so ``s3a`` and ``s3n`` are rewritten.
    """
    fs, path = files.resolve_hadoop_path(spark, f"{folder}/shards")
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _shard_file(uri: str, shard: int) -> tuple[FileSystem, str]:
    fs, folder = FileSystem.from_uri(uri)
    return fs, f"{folder}/{_shard_name(shard)}"


def _shard_name(shard: int) -> str:
    return f"{shard:06d}.rec"


def write_and_verify_records(
    docs: DataFrame, order: Sequence[Column] | None = None
) -> DataFrame:
    """Write records to a new shared ``folder`` with the default tokenizer, then read back and return their metadata."""
    spark = docs.sparkSession
    folder = new_scratch_path(spark, "records")
    write_records(
        docs, folder, WordEncoder(load_tokenizer(default_tokenizer_file())), order
    )
    return read_records(spark, folder, with_ids=False).withColumn("folder", lit(folder))


def query_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records by ascending id, then read back each record's token offset and checksum."""
    return write_and_verify_records(read_corpus_table(spark, data_dir, DOCUMENTS)).drop(
        "folder"
    )
