"""Executor-side helpers for processing Arrow batches of text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices. A slice's total size can exceed ``limit``, but by less than its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        for chunk in _slice_texts_by_size(batch["text"], limit):
            yield batch[chunk]


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
) -> Callable[..., Column]:
    """Create an Arrow UDF over text. Each task calls ``make_transform`` once and applies the result to every slice."""

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    transform(texts[chunk])
                    for chunk in _slice_texts_by_size(texts, SLICE_BYTES)
                ]
            )

    return F.arrow_udf(transform_batches, from_arrow_type(return_type))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of ASCII-lowercased words and the word count per text. Nulls are treated as empty."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts.fill_null("")))
    )
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, counts
    # A blank text splits into one empty string.
    return words.filter(is_word), counts * is_word[counts_to_offsets(counts)[:-1]]


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize each line with :func:`split_words`. Return the words, word count per line and line count per text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return *split_words(lines.flatten()), pc.list_value_length(lines).to_numpy()


def iter_passages(
    words: pa.Array, start_indices: np.ndarray, counts: np.ndarray
) -> Iterator[bytes]:
    """Iterate over passages of ``counts[i]`` words starting at ``start_indices[i]``, joined by spaces."""
    # Join all words once so that every passage is a slice of the same byte string.
    joined = get_bytes_and_offsets(
        pc.binary_join(to_list_array(words, [len(words)]), pa.scalar(" ", words.type))
    )[0].tobytes()
    word_starts = counts_to_offsets(pc.binary_length(words).to_numpy() + 1)
    starts = word_starts[start_indices]
    stops = word_starts[start_indices + counts] - 1
    return map(joined.__getitem__, map(slice, memoryview(starts), memoryview(stops)))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their zero-based offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _slice_texts_by_size(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
