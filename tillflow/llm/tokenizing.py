"""Encoding batches of texts with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.batches import TokenizedTexts, pieces

# Remembered words and their ids take about this much memory at most.
MAX_REMEMBERED_BYTES = 48 * 2**20

_SPACING_PROBE = " It's  a probe,\nof\tspacing: 12 Été.\r\n"
_ENCODE_BATCH_BYTES = 2**17
# A character that texts hardly ever hold, and that is usually one token.
_SEPARATOR = "\x7f"


def default_tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def load_tokenizer(file: str) -> Tokenizer:
    """Load a tokenizer that neither cuts texts short nor pads them."""
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TextEncoder:
    """Encodes whole texts, without special tokens around them."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster, by encoding each distinct word once.

    That is right only for a tokenizer that drops white space and joins nothing across it.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))
        self.separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        probe = pa.array([_SPACING_PROBE])
        if not np.array_equal(self.encode(probe)[0], super().encode(probe)[0]):
            raise ValueError(
                "This tokenizer encodes white space, so its texts cannot be encoded word by word"
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.split(texts)
        places = self._places(words.vocabulary.cast(pa.string()))
        ids = self.ids.take(places[words.codes])
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds()[1:-1]]
        )

    def _places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return where each word is remembered. When memory is full, the later and so mostly rarer half goes."""
        if self.words.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES:
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        # Looking the many up among the few keeps the hash table small.
        codes = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        places = np.full(len(vocabulary), -1)
        places[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        new = vocabulary.filter(places < 0)
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays(
            [
                self.ids,
                *(
                    self._spell(new[piece])
                    for piece in pieces(new, _ENCODE_BATCH_BYTES)
                ),
            ]
        )
        return places

    def _spell(self, words: pa.Array) -> pa.Array:
        """Encode words as one text with separators. Only if those are ambiguous is each token traced to its word."""
        # A task has one core, so the tokenizer must not start threads of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = words.to_numpy(zero_copy_only=False).tolist()
        text = f" {_SEPARATOR} ".join([*strings, ""])
        ids = np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        ends = np.flatnonzero(np.isin(ids, self.separator_ids))
        if len(ends) == len(words):
            return pa.LargeListArray.from_arrays(
                np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
            )

        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(
            bounds, pa.array(encoding.ids, pa.uint32())
        )
