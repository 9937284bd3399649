"""Blockwise suffix sorting with a difference cover, within a single task.

This follows Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting" (2007). A sample of the suffixes is
ranked once. The rest are sorted one bucket at a time by a short prefix. Any two suffixes reach sampled positions at
a common small offset, so longer ties are broken by comparing two ranks instead of scanning more bytes. Suffixes are
sorted only to a fixed depth, since callers only need to know which ones share a prefix of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

BUCKET_SUFFIXES = 1 << 16


def difference_cover(period: int) -> np.ndarray:
    """Return residues whose pairwise differences cover every residue modulo ``period``."""
    stride = math.ceil(math.sqrt(period / 2))
    return np.unique(
        np.concatenate(
            [np.arange(stride), np.arange(stride - 1, period // 2 + stride, stride)]
        )
        % period
    )


class SuffixSorter:
    """Sorts suffixes of a text by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int, period: int = 16) -> None:
        self._depth = depth
        self._period = period = min(period, (depth + 1) // 2)
        # Ranked prefixes must not extend past the sort depth, even after the largest step.
        self._ranked_depth = (depth - period + 1) // period * period
        padded = np.concatenate([text, np.zeros(period + 8, np.uint8)])
        self._words = np.ndarray(
            len(text) + period, ">u8", padded, strides=(1,)
        ).astype(np.uint64)

        is_covered = np.isin(np.arange(period), difference_cover(period))
        is_covered_after_step = is_covered[
            np.add.outer(np.arange(period), np.arange(period)) % period
        ]
        self._steps = (is_covered_after_step[:, None] & is_covered_after_step).argmax(
            axis=2
        )
        self._ranks = self._rank_sample(
            np.flatnonzero(np.tile(is_covered, len(text) // period + 1)[: len(text)])
        )

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in consecutive buckets, each with a mask of suffixes that differ from the previous one.

        All ``suffixes`` must start at least ``depth`` bytes before the end of the text.
        """
        prefixes = self._read(suffixes, self._period)
        stride = max(1, bucket_suffixes // 64)
        splitters = np.unique(
            np.sort(prefixes[::stride])[:: bucket_suffixes // stride]
        )[1:]
        buckets = splitters.searchsorted(prefixes, side="right")
        for bucket in np.flatnonzero(np.bincount(buckets)):
            order, is_group_start = self._sort_by_period(suffixes[buckets == bucket])
            self._resolve_ties(order, is_group_start)
            yield order, is_group_start

    def _read(self, positions: np.ndarray, n_bytes: int) -> np.ndarray:
        """Read up to eight bytes at each position as big-endian integers, which preserve lexicographic order."""
        words = self._words[positions]
        return words if n_bytes >= 8 else words >> (64 - 8 * n_bytes)

    def _sort_by_period(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_group_start = np.arange(len(order)) == 0
        for offset in range(0, self._period, 8):
            _split_ties(
                order, is_group_start, self._read(order + offset, self._period - offset)
            )
        return order, is_group_start

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sample by prefix doubling. Steps are multiples of the period, so they land on sampled positions."""
        order, is_group_start = self._sort_by_period(sample)
        ranks = np.zeros(len(self._words) + self._depth, np.int32)
        sorted_depth = self._period
        while True:
            ranks[order] = np.cumsum(is_group_start, dtype=np.int32)
            step = min(sorted_depth, self._ranked_depth - sorted_depth)
            if not step:
                return ranks
            _split_ties(order, is_group_start, ranks[order + step])
            sorted_depth += step

    def _resolve_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Run a vectorized three-way quicksort on all groups tied on their first ``period`` bytes."""
        rng = np.random.default_rng(0)
        tied_indices = np.flatnonzero(_is_tied(is_group_start))
        while len(tied_indices):
            suffixes = order[tied_indices]
            start_mask = is_group_start[tied_indices]
            starts = np.flatnonzero(start_mask)
            sizes = np.diff(starts, append=len(tied_indices))
            signs = self._compare(
                suffixes, np.repeat(suffixes[starts + rng.integers(sizes)], sizes)
            )
            _split_ties(suffixes, start_mask, signs)
            order[tied_indices], is_group_start[tied_indices] = suffixes, start_mask
            tied_indices = tied_indices[(signs != 0) & _is_tied(start_mask)]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes tied on their first period by sample rank, then by remaining bytes; return -1, 0 or 1."""
        steps = self._steps[left % self._period, right % self._period]
        signs = np.sign(self._ranks[left + steps] - self._ranks[right + steps])
        for offset in range(self._ranked_depth, self._depth, 8):
            left_words, right_words = (
                self._read(suffixes + offset, self._depth - offset)
                for suffixes in (left, right)
            )
            resolved = np.flatnonzero((left_words != right_words) & (signs == 0))
            signs[resolved] = np.where(
                left_words[resolved] < right_words[resolved], -1, 1
            )
        return signs


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _split_ties(
    order: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each group by key and split it where keys differ, in place. Groups with one distinct key are skipped."""
    key_changes = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:])
    if not len(key_changes):
        return
    group_ids = np.cumsum(is_group_start)
    needs_sort = np.zeros(group_ids[-1] + 1, bool)
    needs_sort[group_ids[key_changes]] = True
    indices = np.flatnonzero(needs_sort[group_ids])
    by_key = indices[np.argsort(keys[indices])]
    # Sorting group id and rank packed into one integer is several times faster than a two-key sort.
    by_group = by_key[
        np.sort(group_ids[by_key] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
    ]
    order[indices], keys[indices] = order[by_group], keys[by_group]
    is_group_start[1:] |= keys[1:] != keys[:-1]
