"""Benchmark decontamination with word-level approximate matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, at least one of which must appear unchanged in any
match. A single Aho-Corasick automaton finds all exact segment hits, and the surrounding text is verified with Myers'
bit-parallel edit distance ("A Fast Bit-Vector Algorithm for Approximate String Matching", 1999). The search does not
shuffle document text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensemill.llm.batches import iter_text_slices
from sensemill.llm.tables import (
    WORD_PATTERN,
    deduplicate_by_id,
    bind_lines,
    stored,
    select_doc_texts,
)

_MATCH_COLUMNS = ("doc_id", "item_id", "distance", "item_words", "stop_word")
_ALPHANUMERIC_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Find all (document, item) pairs where a passage of the document matches the item within the allowed edits.

    An edit inserts, deletes or substitutes a word. Words are case-insensitive runs of letters and digits, and each
    Chinese, Japanese or Thai character counts as one word. Null texts never match. Items with the same id are reported
    once, using the best match. Documents with a null id are dropped, and duplicate ids keep the maximum text.

    Args:
        docs: Documents to search.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        error_rate: Edits allowed per word of an item. The total for each item is rounded down.
        min_words: Minimum item length. Shorter items are skipped because they occur in clean text by chance.
        shard_bytes: Approximate limit on the item text collected and broadcast at a time. A larger benchmark takes
            one pass over the corpus per shard, with the same result.

    Returns:
        ``doc_id``, ``item_id``, the minimum ``distance``, ``item_words``, and ``stop_word``, the exclusive end offset
        in words of the document's first passage with that distance.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must lie in [0, 1)")
    texts = select_doc_texts(docs)
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).dropna(subset="text")
    items = stored(items.distinct(), "items")
    num_shards = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // shard_bytes + 1
    utf8_texts = texts.withColumn("text", F.make_valid_utf8("text"))
    matches = None
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        items_bc = docs.sparkSession.sparkContext.broadcast(shard_items.toArrow())
        search = partial(
            _search_batches,
            items=items_bc,
            error_rate=error_rate,
            min_words=max(min_words, 1),
        )
        shard_matches = stored(
            utf8_texts.mapInArrow(
                search, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
            ),
            "matches",
        )
        items_bc.destroy()
        matches = shard_matches if matches is None else matches.union(shard_matches)
    best_matches = matches.groupBy("doc_id", "item_id").agg(
        F.min(F.struct(*_MATCH_COLUMNS[2:])).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matched item count (``n_items``) and ``matches``.

    ``options`` are passed to :func:`find_benchmark_items`.
    """
    texts = select_doc_texts(docs)
    per_doc = find_benchmark_items(texts, benchmark, **options).groupBy("doc_id")
    matches = per_doc.agg(
        F.sort_array(F.collect_list(F.struct(*_MATCH_COLUMNS[1:]))).alias("matches")
    )
    return texts.join(matches, "doc_id", "left").selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "bigint(coalesce(array_size(matches), 0)) AS n_items",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_items`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    contaminated_ids = stored(
        find_benchmark_items(docs, benchmark, **options).select("doc_id").distinct(),
        "leaks",
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def add_dedup_variants(benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Add the fragments of multi-line items that may remain after line deduplication, under the same item ids.

    An item's inner lines are identical in every copy and get removed as duplicates, while its first and last lines
    merge with the surrounding text and are retained. The variants are each individual line and the first and last
    lines concatenated, provided they have at least ``min_words`` words.
    """
    outer_lines_expr = "concat_ws(' ', lines[0], element_at(lines, -1))"
    variants_expr = bind_lines(
        "text", f"if(size(lines) > 1, array_append(lines, {outer_lines_expr}), NULL)"
    )
    variants = benchmark.selectExpr("item_id", f"explode({variants_expr}) AS text")
    return benchmark.select("item_id", "text").union(
        variants.filter(F.regexp_count("text", F.lit(WORD_PATTERN)) >= min_words)
    )


def find_closest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any passage, and the first such passage's end offset."""
    token_masks: dict = {}
    for position, token in enumerate(pattern):
        token_masks[token] = token_masks.get(token, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # One column of the distance matrix, encoded as bit vectors of its positive and negative vertical deltas.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for stop, token in enumerate(text, start=1):
        match_mask = token_masks.get(token, 0)
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
        if distance < best[0]:
            best = distance, stop
    return best


def _words(texts: pa.Array | pa.ChunkedArray) -> Iterator[list[bytes]]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    normalized = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    return (
        text.translate(_ALPHANUMERIC_ONLY).split()
        for text in normalized.cast(pa.large_binary()).to_pylist()
    )


def _join_padded(words: Sequence[bytes]) -> str:
    """Join words with spaces and pad both ends, so that matches align with word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _search_batches(
    batches: Iterable[pa.RecordBatch],
    items: Broadcast,
    error_rate: float,
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    ids_by_pattern: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
    for item_id, words in zip(
        items.value["item_id"].to_pylist(), _words(items.value["text"])
    ):
        if len(words) >= min_words:
            ids_by_pattern[tuple(words)].append(item_id)
    patterns = list(ids_by_pattern)
    edit_limits = [
        min(math.floor(error_rate * len(pattern) + 1e-9), len(pattern) - 1)
        for pattern in patterns
    ]
    automaton = _build_automaton(patterns, edit_limits)
    for batch in iter_text_slices(batches if patterns else ()):
        rows = []
        for doc_id, words in zip(batch["doc_id"].to_pylist(), _words(batch["text"])):
            for pattern_idx, windows in _find_candidate_windows(
                automaton, _join_padded(words)
            ).items():
                pattern, candidates = patterns[pattern_idx], []
                for start, stop in _merge_windows(windows):
                    distance, end_offset = find_closest_passage(
                        pattern, words[start:stop]
                    )
                    candidates.append((distance, start + end_offset))
                distance, match_end = min(candidates)
                if distance <= edit_limits[pattern_idx]:
                    rows += [
                        (doc_id, item_id, distance, len(pattern), match_end)
                        for item_id in ids_by_pattern[pattern]
                    ]
        if rows:
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                list(_MATCH_COLUMNS),
            )


def _build_automaton(
    patterns: Sequence[Sequence[bytes]], edit_limits: Sequence[int]
) -> ahocorasick.Automaton:
    """Map each segment to its patterns and the number of words a match can span before and after the segment's end."""
    postings_by_segment = defaultdict(list)
    for pattern_idx, (pattern, max_edits) in enumerate(zip(patterns, edit_limits)):
        for start, stop in pairwise(
            len(pattern) * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            postings_by_segment[_join_padded(pattern[start:stop])].append(
                (pattern_idx, stop + max_edits, len(pattern) - stop + max_edits)
            )
    automaton = ahocorasick.Automaton()
    for segment, postings in postings_by_segment.items():
        automaton.add_word(segment, postings)
    automaton.make_automaton()
    return automaton


def _find_candidate_windows(
    automaton: ahocorasick.Automaton, text: str
) -> dict[int, list[tuple[int, int]]]:
    """Return the word ranges that could contain a match, keyed by pattern index."""
    windows = defaultdict(list)
    prev_end = 0
    word_offset = 0
    for end, postings in automaton.iter(text):
        word_offset += text.count(" ", prev_end, end)
        prev_end = end
        for pattern_idx, words_before, words_after in postings:
            windows[pattern_idx].append(
                (max(word_offset - words_before, 0), word_offset + words_after)
            )
    return windows


def _merge_windows(windows: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping ranges so that no word is verified twice against the same pattern."""
    merged: list[list[int]] = []
    for start, stop in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged
