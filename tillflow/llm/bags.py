"""BagMinHash signatures and exact overlap counts for texts represented as multisets of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.batches import GOLDEN_GAMMA, TokenizedTexts, mix64, hash_windows

# A signature slot packs a point's float32 arrival time into the high 32 bits and its ID into the low 32 bits.
_EMPTY_SLOT = np.uint64(2**64 - 1)
_LOW_BITS = np.uint64(2**32 - 1)
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class ShingleBags:
    """The distinct ``shingles`` of each text in a batch and their ``counts``, sorted by text index (``rows``)."""

    shingles: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Hash every window of ``width`` lower-cased words. A shorter or empty text is padded to a single shingle."""
        words = TokenizedTexts.split(pc.utf8_lower(texts))
        padding = np.maximum(width - words.per_text(), 0)
        pad_indices = np.repeat(words.bounds()[1:], padding)
        rows = np.insert(
            words.rows, pad_indices, np.repeat(np.arange(len(texts)), padding)
        )
        shingles, starts = hash_windows(
            np.insert(words.hashes(), pad_indices, 0), rows, width
        )
        rows = rows[starts]

        salts = mix64(np.arange(len(texts)))
        codes, salted_shingles = pd.factorize(shingles ^ salts[rows])
        shingle_rows = np.empty(len(salted_shingles), np.int64)
        shingle_rows[codes] = rows
        return cls(
            salted_shingles ^ salts[shingle_rows],
            np.bincount(codes),
            shingle_rows,
            len(texts),
        )

    def sizes(self) -> np.ndarray:
        return self._per_text(self.counts)

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest per text for comparing shingle multisets for equality."""
        halves = [
            self._per_text(mix64(self.shingles + seed) * self.counts.astype(np.uint64))
            for seed in (0, 1)
        ]
        return [digest.tobytes() for digest in np.column_stack(halves)]

    def elements(self) -> pa.ListArray:
        """Expand each multiset into a set with one distinct element per shingle occurrence."""
        occurrences = np.arange(self.counts.sum()) - np.repeat(
            np.cumsum(self.counts) - self.counts, self.counts
        )
        elements = np.repeat(self.shingles, self.counts) + mix64(occurrences)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *self.sizes()]), elements.view(np.int64)
        )

    def signatures(self, length: int) -> np.ndarray:
        """Return ``length`` hashes per text. Their collision probability is two texts' weighted Jaccard similarity.

        Implements BagMinHash (Ertl, 2018). Each weight level 1, 2, 3, ... of a shingle has a Poisson process whose
        points are assigned to random slots. A slot keeps the earliest point from any level up to a shingle's count.
        The levels form a tree whose top-level tiers are 1, 2, 3-4, 5-8, ... Each tier is simulated by one process
        with the summed rate, and random bits assign each point to a level, so the cost is logarithmic in the
        count. A process stops once its arrival time exceeds that of every slot of its text.
        """
        tier_counts = np.frexp(self.counts - 1)[1] + 1
        shingle_indices = np.repeat(np.arange(len(tier_counts)), tier_counts)
        tiers = (
            np.arange(len(shingle_indices))
            - np.repeat(np.cumsum(tier_counts) - tier_counts, tier_counts)
        ).astype(np.uint64)
        levels_below = (np.uint64(1) << tiers) >> 1
        rates = np.maximum(levels_below, 1)
        remaining_counts = self.counts[shingle_indices].astype(np.uint64) - levels_below
        seeds, rows = (
            mix64(self.shingles[shingle_indices] + tiers),
            self.rows[shingle_indices],
        )
        last_arrivals = np.zeros(len(shingle_indices), np.float32)

        slots = np.full((self.n_texts, length), _EMPTY_SLOT)
        n_draws = 1
        while len(seeds):
            bits = mix64(
                seeds
                + GOLDEN_GAMMA
                * np.arange(n_draws, 2 * n_draws, dtype=np.uint64)[:, None]
            )
            point_ids = bits * GOLDEN_GAMMA >> 32
            interarrival_times = np.log(
                ((bits >> 40).astype(np.int32) + 1).astype(np.float32) / 2**24
            ) / -rates.astype(np.float32)
            arrival_times = last_arrivals + np.cumsum(interarrival_times, axis=0)
            points = arrival_times.view(np.uint32).astype(np.uint64) << 32 | point_ids
            slot_indices = rows * length + ((bits & _LOW_BITS) * length >> 32).view(
                np.int64
            )
            masked_points = points.copy()
            partial_tiers = np.flatnonzero(remaining_counts < rates)
            masked_points[:, partial_tiers] |= (
                point_ids[:, partial_tiers] % rates[partial_tiers]
                >= remaining_counts[partial_tiers]
            ) * _EMPTY_SLOT
            np.minimum.at(
                slots.reshape(-1), slot_indices.reshape(-1), masked_points.reshape(-1)
            )

            active = np.flatnonzero(points[-1] <= (slots.max(axis=1) | _LOW_BITS)[rows])
            seeds, rows, rates, remaining_counts, last_arrivals = (
                array[active]
                for array in (seeds, rows, rates, remaining_counts, arrival_times[-1])
            )
            n_draws *= 2
        return slots & _LOW_BITS

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, np.searchsorted(self.rows, np.arange(self.n_texts))
        )


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands, and hash each band together with its index."""
    keys = np.tile(mix64(np.arange(n_bands)), (len(signatures), 1))
    for values in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix64(keys ^ values)
    return keys.view(np.int64)


def count_overlaps(sets: pa.ListArray, probe_indices: np.ndarray) -> np.ndarray:
    """Return the intersection size of each set in ``probe_indices`` with every set.

    Elements that occur in exactly the same sets, such as those of one passage, share one weighted matrix column.
    """
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths())
    element_codes, distinct_elements = pd.factorize(sets.flatten().to_numpy())
    membership_hashes = np.zeros(len(distinct_elements), np.uint64)
    np.add.at(membership_hashes, element_codes, mix64(np.arange(len(sets)))[rows])
    group_codes = pd.factorize(membership_hashes)[0]
    columns = group_codes[element_codes]
    weights = np.bincount(group_codes)

    overlaps = np.zeros((len(probe_indices), len(sets)))
    block_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, len(weights), block_size):
        block_weights = weights[start : start + block_size]
        in_block = (start <= columns) & (columns < start + block_size)
        matrix = np.zeros((len(sets), len(block_weights)))
        matrix[rows[in_block], columns[in_block] - start] = 1
        overlaps += (matrix[probe_indices] * block_weights) @ matrix.T
    return overlaps
