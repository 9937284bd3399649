"""Task-local minimizer bucketing, which assigns suffixes with a common prefix to the same bucket.

A byte window is bucketed by its anchor, or minimizer: the fixed-length substring with the smallest hash (Roberts et
al., "Reducing Storage Requirements for Biological Sequence Comparison", 2004). Identical windows share an anchor, as do
most adjacent windows, which can therefore be shuffled together as a single piece of text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from sensemill.llm.batches import (
    get_bytes_and_offsets,
    sliding_minimum,
    iter_text_slices,
)

PIECE_SCHEMA = "id long, start int, size int, bucket long, anchors int, digest binary"

_MAX_BATCH_WINDOWS = 1 << 16
# Polynomial hash base: 2**64 divided by the golden ratio. It is odd, and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def cut_pieces(
    batches: Iterable[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Split rows of ``id`` and ``text`` into overlapping pieces, so that each window belongs to exactly one piece.

    All windows in a piece share a bucket. ``anchors`` is greater than one if the anchor repeats within the piece.
    """
    span = _MAX_BATCH_WINDOWS + window
    powers, inverses = (
        np.cumprod(np.full(span + 1, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    positions = np.arange(span, dtype=np.uint64)
    position_mask = np.uint64((1 << span.bit_length()) - 1)

    def split_chunk(
        chunk_start: int, data: np.ndarray, offsets: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        chunk = data[chunk_start : chunk_start + span - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[1 : len(chunk) + 1], out=prefix_sums[1:])
        hashes = (prefix_sums[anchor:] - prefix_sums[:-anchor]) * inverses[
            : len(prefix_sums) - anchor
        ]
        # Pack the position into the low bits so that each minimum also carries its index.
        minima = sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], window - anchor + 1
        )

        bounds = np.concatenate(
            [
                [chunk_start],
                offsets,
                ends,
                chunk_start + 1 + np.flatnonzero(minima[1:] != minima[:-1]),
            ]
        )
        starts = np.unique(
            bounds[(bounds >= chunk_start) & (bounds < chunk_start + len(minima))]
        )
        stops, rows = (
            np.append(starts[1:], chunk_start + len(minima)),
            offsets.searchsorted(starts, side="right") - 1,
        )
        starts, stops, rows = (
            values[starts < ends[rows]] for values in (starts, stops, rows)
        )
        buckets = hashes[minima[starts - chunk_start] & position_mask].view(np.int64)

        # In periodic text the anchor moves with every window. Merge these runs, up to about one window in length.
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (
            (np.diff(rows) != 0)
            | (np.diff(buckets) != 0)
            | (np.diff(starts // window) != 0)
        )
        run_idx = np.flatnonzero(is_run_start)
        n_anchors = np.diff(run_idx, append=len(starts))
        return (
            rows[run_idx],
            starts[run_idx],
            stops[run_idx + n_anchors - 1] + window - 1,
            buckets[run_idx],
            n_anchors,
        )

    for batch in iter_text_slices(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        if len(data) < window:
            continue
        chunk_starts = range(0, len(data) - window + 1, _MAX_BATCH_WINDOWS)
        chunk_pieces = (
            split_chunk(chunk_start, data, offsets, ends)
            for chunk_start in chunk_starts
        )
        rows, starts, stops, buckets, n_anchors = map(
            np.concatenate, zip(*chunk_pieces)
        )
        contents = map(
            memoryview(data).__getitem__, map(slice, starts.tolist(), stops.tolist())
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "bucket": buckets,
                "anchors": n_anchors.astype(np.int32),
                "digest": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
            }
        )
