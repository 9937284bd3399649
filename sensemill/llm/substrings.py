"""Exact deduplication of long substrings using a blockwise suffix array.

Two suffixes share a repeat if their first ``min_bytes`` bytes match, so suffixes only need to be sorted within each
:mod:`~sensemill.llm.minimizers` bucket. They are shuffled as pieces of text rather than individually. Identical pieces
are shuffled once with their count, and buckets whose anchor occurs only once in the corpus are filtered out.
Buckets are hash-partitioned into blocks of bounded size, which :mod:`~sensemill.llm.suffix_array` sorts. A bucket that
is too large for a block is split again with longer anchors, so frequent passages do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    iter_text_slices,
)
from sensemill.llm.minimizers import PIECE_SCHEMA, cut_pieces
from sensemill.llm.suffix_array import SuffixSorter
from sensemill.llm.tables import stored, select_doc_texts


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are treated as UTF-8, and null as empty. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never span two documents. Rows with a null ``doc_id`` are dropped; for duplicate
    ids, the text that sorts last is used.

    Args:
        docs: Input documents.
        min_bytes: Minimum repeat length in bytes.
        block_bytes: Approximate maximum number of bytes that a task sorts at a time. Does not affect the result.

    Returns:
        Per document: ``doc_id``; ``n_bytes``; ``spans``, the merged removed ranges as byte offsets ``start`` and
        ``stop`` (exclusive); and ``kept``, the remaining bytes, as binary because a removal may split a character.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = select_doc_texts(docs).selectExpr("doc_id AS id", "binary(text) AS text")
    anchor_sizes = sorted(
        {
            -(-min_bytes // 4),
            min_bytes - min_bytes // 6,
            min_bytes - min_bytes // 50,
            min_bytes,
        }
    )
    repeats = _find_repeated_ranges(texts, min_bytes, anchor_sizes, block_bytes)
    doc_repeats = stored(
        repeats.groupBy("id").agg(
            F.collect_list(F.struct("start", "stop")).alias("repeats")
        ),
        "repeats",
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return texts.join(doc_repeats, "id", "left").mapInArrow(_remove_ranges, schema)


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, anchor_sizes: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return possibly overlapping (``id``, ``start``, ``stop``) ranges that cover exactly the repeated bytes."""
    anchor_size, *larger_anchor_sizes = anchor_sizes
    pieces = stored(
        texts.mapInArrow(
            partial(cut_pieces, window=min_bytes, anchor=anchor_size), PIECE_SCHEMA
        ),
        "pieces",
    )
    repeated_buckets = (
        pieces.groupBy("bucket")
        .agg(F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
        .select("bucket")
    )
    pieces = stored(
        pieces.join(stored(repeated_buckets, "buckets"), "bucket", "left_semi"),
        "recurring-pieces",
    )

    first_occurrences = pieces.groupBy("bucket", "digest").agg(
        F.min(F.struct("id", "start", "size")).alias("first"),
        F.count("*").alias("copies"),
    )
    distinct_pieces = first_occurrences.select(
        F.monotonically_increasing_id().alias("piece"),
        "digest",
        "bucket",
        "copies",
        "first.*",
    )
    distinct_pieces = stored(distinct_pieces, "distinct-pieces")
    bucket_sizes = distinct_pieces.groupBy("bucket").agg(F.sum("size").alias("load"))
    is_skewed = (F.col("load") > block_bytes) & F.lit(bool(larger_anchor_sizes))
    skewed_buckets = stored(
        bucket_sizes.filter(is_skewed).select(
            "bucket", F.lit(True).alias("is_crowded")
        ),
        "crowded",
    )
    flagged_pieces = distinct_pieces.join(skewed_buckets, "bucket", "left")

    # Spread a skewed bucket's pieces across blocks. Identical pieces are still detected; longer anchors find the rest.
    n_blocks = (distinct_pieces.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    block_id = F.pmod(
        F.xxhash64(F.expr("if(is_crowded, piece, bucket)")), F.lit(n_blocks)
    )

    def find_block_repeats(table: pa.Table) -> pa.Table:
        return _find_repeats_in_block(table, min_bytes)

    by_block = _with_contents(
        flagged_pieces.withColumn("block", block_id), texts, "piece", "copies", "block"
    ).groupBy("block")
    repeats = stored(
        by_block.applyInArrow(find_block_repeats, "id long, start int, stop int"),
        "repeats-in-pieces",
    )
    if not skewed_buckets.isEmpty():
        skewed_texts = _with_contents(
            flagged_pieces.filter("is_crowded"), texts, "piece"
        ).toDF("id", "text")
        extra_repeats = _find_repeated_ranges(
            stored(skewed_texts, "crowded-pieces"),
            min_bytes,
            larger_anchor_sizes,
            block_bytes,
        )
        repeats = repeats.unionByName(stored(extra_repeats, "repeats-in-pieces"))
    digest_repeats = repeats.toDF("piece", "low", "high").join(
        distinct_pieces.select("piece", "digest"), "piece"
    )
    return pieces.join(digest_repeats, "digest").selectExpr(
        "id", "start + low AS start", "start + high AS stop"
    )


def _with_contents(pieces: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """Return each piece's ``columns`` and its bytes as ``text``, shuffling each source text only once."""
    pieces_by_id = pieces.groupBy("id").agg(
        F.collect_list(F.struct("start", "size", *columns)).alias("wanted")
    )
    fields = ", ".join(f"w.{column}" for column in columns)
    return texts.join(stored(pieces_by_id, "wanted"), "id").selectExpr(
        f"inline(transform(wanted, w -> struct({fields}, substring(text, w.start + 1, w.size) AS text)))"
    )


def _find_repeats_in_block(pieces: pa.Table, min_bytes: int) -> pa.Table:
    """Sort the pieces' suffixes and return the repeated byte ranges, accounting for each piece's duplicate count."""
    data, offsets = get_bytes_and_offsets(pieces["text"].combine_chunks())
    sizes = np.diff(offsets)
    has_duplicates = np.repeat(pieces["copies"].to_numpy() > 1, sizes)
    is_repeat_start = np.zeros(len(data), bool)
    for order, is_group_start in SuffixSorter(data, min_bytes).sorted_buckets(
        concat_ranges(offsets[:-1], sizes - min_bytes + 1)
    ):
        is_repeat_start[order] = (
            has_duplicates[order]
            | ~is_group_start
            | ~np.append(is_group_start[1:], True)
        )
    starts, stops = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = offsets.searchsorted(starts, side="right") - 1
    return pa.table(
        {
            "id": pieces["piece"].take(rows),
            "start": (starts - offsets[rows]).astype(np.int32),
            "stop": (stops - offsets[rows] + min_bytes - 1).astype(np.int32),
        }
    )


def _remove_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent repeated ranges and remove them."""
    for batch in iter_text_slices(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        rows = np.arange(len(batch)).repeat(
            pc.list_value_length(batch["repeats"]).fill_null(0).to_numpy()
        )
        starts, stops = (
            np.sort(bound.to_numpy() + offsets[rows])
            for bound in batch["repeats"].flatten().flatten()
        )
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
        rows, starts, stops = (
            rows[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            stops[is_boundary[1:]],
        )

        run_lengths = np.diff(
            np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
        )
        output_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        spans_per_text = np.bincount(rows, minlength=len(batch))
        output_offsets = (
            offsets
            - counts_to_offsets(stops - starts)[counts_to_offsets(spans_per_text)]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(output_bytes)]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, spans_per_text),
                "kept": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            }
        )
