"""Task-local helpers for computing MinHash keys over word shingles and comparing shingles exactly."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sensemill.llm.batches import (
    counts_to_offsets,
    iter_passages,
    concat_ranges,
    sliding_minimum,
)

_MAX_BATCH_SHINGLES = 2048


class Banding(NamedTuple):
    """LSH banding parameters. Two texts collide if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two texts with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at the similarity threshold."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


class Shingles(NamedTuple):
    """Flattened shingle hashes for a batch of texts, with the shingle count of each text."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, word_counts: np.ndarray, shingle_words: int
    ) -> Shingles:
        """Build shingles from flattened words and per-text word counts. Each text must contain a full shingle."""
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]
        shingle_counts = word_counts - shingle_words + 1
        starts = concat_ranges(counts_to_offsets(word_counts)[:-1], shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(shingle_words):
            hashes = _mix64(hashes ^ word_hashes[starts + position])
        return cls(hashes, shingle_counts)

    def band_keys(self, banding: Banding) -> np.ndarray:
        """Return a matrix of LSH band keys with one row per text."""
        offsets = counts_to_offsets(self.counts)[:-1]
        keys = np.zeros((len(self.counts), banding.bands), np.uint64)
        # Multiplying by an odd number permutes the hashes.
        multipliers = (
            _mix64(
                _mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64))
            ).reshape(banding)
            | 1
        )
        for (band, _), multiplier in np.ndenumerate(multipliers):
            keys[:, band] = _mix64(
                keys[:, band] ^ np.minimum.reduceat(self.hashes * multiplier, offsets)
            )
        return keys.view(np.int64)

    def local_runs(self, width: int) -> np.ndarray:
        """Return the start index of each syncmer: a window of ``width`` shingles whose minimum hash is first or last.

        Selection depends only on the window, and any ``2 * width - 2`` consecutive shingles contain a syncmer (Edgar,
        "Syncmers Are More Sensitive than Minimizers", 2021). Each text must contain a full window.
        """
        minima = sliding_minimum(self.hashes, width)
        window_counts = self.counts - width + 1
        starts = concat_ranges(counts_to_offsets(self.counts)[:-1], window_counts)
        return starts[
            (
                (minima == self.hashes[: len(minima)])
                | (minima == self.hashes[width - 1 :])
            )[starts]
        ]

    def local_keys(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a key for each syncmer from :meth:`local_runs`, and the number of keys per text."""
        starts = self.local_runs(width)
        prefix_sums = np.cumsum(np.insert(self.hashes, 0, 0))
        keys = prefix_sums[starts + width] - prefix_sums[starts]
        return keys.view(np.int64), np.diff(
            starts.searchsorted(counts_to_offsets(self.counts))
        )


def hash_passages(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return the 128-bit digest of each passage of ``lengths[i]`` words beginning at ``starts[i]``."""
    return pa.array(
        map(xxhash.xxh3_128_digest, iter_passages(words, starts, lengths)), pa.binary()
    )


def find_shared_spans(
    text: bytes, other: bytes, shingle_words: int, min_words: int
) -> np.ndarray:
    """Return the word offset and length of maximal spans of at least ``min_words`` whose shingles are in ``other``."""
    other_shingles = set(_iter_shingles(other, shingle_words))
    is_shared = np.fromiter(
        map(other_shingles.__contains__, _iter_shingles(text, shingle_words)), bool
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_shared, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = stops - starts + shingle_words - 1
    return np.column_stack([starts, lengths])[lengths >= min_words]


def are_similar(
    some: pa.Array, others: pa.Array, shingle_words: int, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking text pairs whose exact shingle Jaccard similarity is at least ``threshold``."""
    shingle_ids: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)

    def encode_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, shingles = [], []
        for text in texts.to_pylist():
            unique_ids = set(
                map(shingle_ids.__getitem__, _iter_shingles(text, shingle_words))
            )
            sizes.append(len(unique_ids))
            shingles.extend(unique_ids)
        return np.array(sizes), np.array(shingles)

    def build_incidence(
        sizes: np.ndarray, shingles: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        col_indices = np.minimum(columns.searchsorted(shingles), len(columns) - 1)
        in_columns = columns[col_indices] == shingles
        matrix = np.zeros((len(sizes), len(columns)), np.float32)
        matrix[
            np.arange(len(sizes)).repeat(sizes)[in_columns], col_indices[in_columns]
        ] = 1
        return matrix

    sizes, shingles = encode_shingles(some)
    vocab_size = len(shingle_ids)
    other_sizes, other_shingles = (
        (sizes, shingles) if others.equals(some) else encode_shingles(others)
    )
    shared_ids = np.flatnonzero(np.bincount(other_shingles)[:vocab_size])
    n_shared = np.zeros((len(some), len(others)))
    for start in range(0, len(shared_ids), _MAX_BATCH_SHINGLES):
        columns = shared_ids[start : start + _MAX_BATCH_SHINGLES]
        n_shared += (
            build_incidence(sizes, shingles, columns)
            @ build_incidence(other_sizes, other_shingles, columns).T
        )
    return n_shared / (sizes[:, None] + other_sizes - n_shared) >= threshold


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[tuple[bytes, ...]]:
    words = text.lower().split()
    return zip(*(words[position:] for position in range(shingle_words)))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function. The multiplier is 2**64 divided by the golden ratio."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> 29
