"""Vectorized text processing over Arrow batches, in chunks of about 512 KiB."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillflow.llm.columns import sanitized_text

CHUNK_BYTES = 2**19
BATCH_BYTES = 2**21
# Every text counts as at least this many bytes, which also caps the number of rows per chunk.
_MIN_TEXT_BYTES = 512

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

T = TypeVar("T")
Measures = Mapping[str, np.ndarray | pa.Array | list]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    bits = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in _SPLITMIX_ROUNDS:
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group consecutive texts into chunks of about ``chunk_bytes``, never splitting a text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column, which must not contain nulls."""
    # Free objects from this worker's earlier tasks, which are kept alive by reference cycles.
    gc.collect()
    for batch in batches:
        for chunk in pieces(batch["text"], chunk_bytes):
            yield batch[chunk]
        release_memory()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches that the session sends to Python, unless a limit is already configured.

    Larger batches would be split into chunks anyway, and use memory in both the executor and its Python worker.
    The setting is not restored afterwards, because Spark reads it when a DataFrame is executed.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def compute_text_metrics(
    spark: SparkSession, metrics_fn: Callable[[pa.Array], Measures], schema_ddl: str
) -> Column:
    """Apply ``metrics_fn`` to each chunk of the ``text`` column, returning a struct column of ``schema_ddl``."""
    limit_arrow_batch_size(spark)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def to_struct_array(metrics: Measures) -> pa.Array:
        columns = [pa.array(metrics[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def measure_texts(texts: pa.Array) -> pa.Array:
        results = [to_struct_array(metrics_fn(texts[chunk])) for chunk in pieces(texts)]
        release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(measure_texts, schema)(sanitized_text())


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast ``value`` and return a getter that caches one copy per Python worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_cached_value() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_cached_value


def map_characters(
    texts: list[str], char_fn: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's mapped value and row index, calling ``char_fn`` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        char_fn(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], np.repeat(
        np.arange(len(texts)), [len(text) for text in texts]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_windows(
    hashes: np.ndarray, rows: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of ``width`` hashes within a single row."""
    n_windows = max(len(hashes) - width + 1, 0)
    starts = np.flatnonzero(rows[:n_windows] == rows[width - 1 :])
    return _rolling_hash(hashes, width)[starts], starts


def _rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window by recursively combining windows of half the width."""
    if width == 1:
        return hashes
    prefix_hashes = _rolling_hash(hashes, width - 1 if width % 2 else width // 2)
    suffix_hashes, suffix_width = (
        (hashes, 1) if width % 2 else (prefix_hashes, width // 2)
    )
    return (
        prefix_hashes[:-suffix_width]
        * np.uint64(pow(int(GOLDEN_GAMMA), suffix_width, 2**64))
        + suffix_hashes[width - suffix_width :]
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words in order, dictionary-encoded: ``codes`` index the ``vocabulary`` and ``rows`` the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split on ASCII whitespace: spaces and the control characters from tab to carriage return."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        rows = np.repeat(np.arange(len(word_lists)), word_lists.value_lengths())
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows[non_empty],
            len(word_lists),
        )

    def resplit(self, pattern: str, replacement: str) -> TokenizedTexts:
        """Replace a pattern within the words and split them again. Each distinct word is searched only once."""
        parts = TokenizedTexts.split(
            pc.replace_substring_regex(self.vocabulary, pattern, replacement)
        )
        expanded = pa.LargeListArray.from_arrays(parts.bounds(), parts.codes).take(
            self.codes
        )
        rows = np.repeat(self.rows, expanded.value_lengths())
        return TokenizedTexts(
            parts.vocabulary, expanded.flatten().to_numpy(), rows, self.n_texts
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def bounds(self) -> np.ndarray:
        """Return the offset of each text's first word, followed by the total word count."""
        return np.searchsorted(self.rows, np.arange(self.n_texts + 1))

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-word integer ``values`` for each text, or count its words if ``values`` is None."""
        return np.bincount(self.rows, values, self.n_texts).astype(np.int64)
