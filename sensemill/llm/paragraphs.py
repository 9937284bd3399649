"""Remove exact and near-duplicate passages using MinHash LSH on paragraphs.

Identical paragraphs are deduplicated first. Paragraphs that share a band key form a bucket, and each is verified
against the bucket's earliest member, which resolves a group of near-duplicates in linear time. A bucket that still
spans several connected components is split into packs (batches of members) and compared in tiles (pairs of packs),
skipping only the pairs within its largest component. The clusters are therefore identical to those produced by
verifying every colliding pair.

A passage pasted into the middle of a long paragraph barely changes that paragraph's MinHash signature. Paragraphs are
therefore also bucketed by local minima; for these pairs, only the span of shared shingles is removed.
Duplicates that cross paragraph boundaries are detected by :mod:`~sensemill.llm.bridges`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sensemill.llm.batches import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    split_lines,
    iter_text_slices,
)
from sensemill.llm.bridges import select_bridges, find_duplicate_bridges
from sensemill.llm.links import (
    Comparison,
    find_verified_links,
    with_connected_components,
)
from sensemill.llm.minhash import (
    Banding,
    Shingles,
    are_similar,
    hash_passages,
    find_shared_spans,
    tune_bands,
)
from sensemill.llm.tables import (
    materialize_for_merge_join,
    bind_lines,
    stored,
    select_doc_texts,
)
from sensemill.operators.combine import join_lookup

_PASSAGE_COLUMNS = (
    "paragraph",
    "first_word",
    "n_words",
    "earlier_doc_id",
    "earlier_paragraph",
)
# Paragraphs and bridges are sketched in one pass. Only bridges set first_word; only paragraphs set bands and minima.
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["paragraph", "first_word", "n_lines", "n_words"], pa.int32()),
        "digest": pa.binary(),
        **dict.fromkeys(["bands", "minima"], pa.list_(pa.int64())),
    }
)
# The lowest bit of a bucket key distinguishes local-minimum keys (1) from band keys (0).
_IS_LOCAL = "bucket & 1 = 1"
# Each paragraph counts as at least this many words in a pack, which bounds both member count and text size.
_MIN_WEIGHT = 128
_WORD_WITH_WHITESPACE = re.compile(rb"(?:^\s+)?\S+\s*")


def remove_repeated_passages(docs: DataFrame, **options: float) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, forwarding ``options`` to it.

    If all words of a line are removed, so is its line break. A text with nothing to remove, including null, is
    returned unchanged. A text with all its words removed becomes an empty string.

    Returns:
        Per document: ``doc_id``, the remaining ``text``, ``n_words_removed`` and the list of ``removed`` passages.
    """
    texts = select_doc_texts(docs)
    passages_by_doc = find_repeated_passages(texts, **options).groupBy("doc_id")
    removals = passages_by_doc.agg(
        F.sort_array(F.collect_list(F.struct(*_PASSAGE_COLUMNS))).alias("removed")
    )
    annotated = texts.join(
        materialize_for_merge_join(removals, "removals"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "make_valid_utf8(text) AS text",
        "0L AS n_words_removed",
        "coalesce(removed, array()) AS removed",
    )
    return annotated.mapInArrow(_remove_passages_from_batches, annotated.schema)


def find_repeated_passages(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 20,
    recall: float = 0.999,
    max_hashes: int = 64,
    pack_words: int = 131_072,
) -> DataFrame:
    """Find passages that duplicate an earlier passage, within or across documents.

    The result includes all but the earliest paragraph of each near-duplicate cluster, spans of retained paragraphs
    shared with an earlier paragraph, and repeated windows of ``min_words`` words that cross a line break.
    A repeat of ``2 * min_words - shingle_words - 1`` words is always found if it lies within a paragraph or keeps its
    line breaks; shorter repeats are often found. For repeats that cross paragraphs, a few words at either end may be
    missed. Passages may overlap.

    A paragraph is a line of at least ``min_words`` words, or a run of shorter non-blank lines, as in wrapped text or a
    list. Matching ignores whitespace and ASCII case. Passages are ordered by ``doc_id``, then by position. A null
    text has no paragraphs. Rows with a null id are dropped; for duplicate ids, the text that sorts last is used.

    Args:
        docs: Input documents.
        threshold: Minimum Jaccard similarity between two paragraphs' shingles to link them.
        shingle_words: Number of words per shingle.
        min_words: Minimum passage length in words. Shorter passages, such as headings, repeat by chance and are kept.
        recall: Minimum collision probability for a pair at the threshold. More similar pairs collide more often.
        max_hashes: Maximum number of MinHash values per paragraph.
        pack_words: Approximate maximum number of words per pack. Does not affect the result.

    Returns:
        ``doc_id``; ``paragraph``, a line index, and ``first_word``, a word offset from the start of that line (both
        zero-based); ``n_words``; and the earlier occurrence's location: ``earlier_doc_id`` and ``earlier_paragraph``.
    """
    if not 1 <= shingle_words <= min_words:
        raise ValueError("shingle_words must lie between 1 and min_words")
    texts = select_doc_texts(docs)
    banding = tune_bands(threshold, recall, max_hashes)
    sketch = partial(
        _sketch_paragraphs,
        shingle_words=shingle_words,
        min_words=min_words,
        banding=banding,
    )
    sketches = stored(
        texts.mapInArrow(sketch, from_arrow_schema(_SKETCH_SCHEMA)), "sketches"
    )
    paragraphs = sketches.where("first_word IS NULL")
    nodes = stored(_build_ordered_nodes(paragraphs), "nodes")
    members = stored(_find_bucket_collisions(nodes), "collisions")
    candidates = stored(
        _with_paragraph_texts(
            nodes.join(members.select("node").distinct(), "node"), texts
        ),
        "candidates",
    )

    compare = partial(are_similar, shingle_words=shingle_words, threshold=threshold)
    band_members = members.where(f"NOT ({_IS_LOCAL}) AND node != leader")
    links = _link_to_leaders(band_members, candidates, compare)
    links = links.unionByName(
        _link_across_components(band_members, candidates, links, compare, pack_words)
    )
    clustered = stored(
        with_connected_components(nodes.drop("buckets"), links), "clusters"
    )

    retained = members.where(f"{_IS_LOCAL} AND node != leader").join(
        clustered.where("node = component"), "node"
    )
    spans = _find_duplicate_spans(
        retained.select("node", "leader").distinct(),
        candidates,
        shingle_words,
        min_words,
    )
    bridges = find_duplicate_bridges(
        sketches.where("first_word IS NOT NULL"), min_words
    )
    return (
        _find_duplicate_paragraphs(paragraphs, clustered)
        .unionByName(spans)
        .unionByName(bridges)
    )


def _build_ordered_nodes(paragraphs: DataFrame) -> DataFrame:
    """Deduplicate paragraphs to their first occurrence and assign increasing ``node`` ids in corpus order."""
    buckets = F.concat("bands", F.array_distinct("minima")).alias("buckets")
    first_occurrence = F.min(
        F.struct("doc_id", "paragraph", "n_lines", "n_words", buckets)
    )
    deduplicated = paragraphs.groupBy("digest").agg(
        first_occurrence.alias("first"), F.count("*").alias("copies")
    )
    ordered = deduplicated.select("digest", "copies", "first.*").orderBy(
        "doc_id", "paragraph"
    )
    return ordered.withColumn("node", F.monotonically_increasing_id())


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket``, with its ``size`` and its earliest node as ``leader``."""
    entries = nodes.select(F.explode("buckets").alias("bucket"), "node")
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    return entries.join(
        materialize_for_merge_join(buckets.where("size > 1"), "buckets"), "bucket"
    )


def _with_paragraph_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each node's paragraph text from its document into a ``value`` column."""
    extent = F.struct("node", "n_words", "paragraph", "n_lines")
    doc_extents = nodes.groupBy("doc_id").agg(F.collect_list(extent).alias("wanted"))
    value_expr = "binary(array_join(transform(sequence(0, w.n_lines - 1), n -> lines[w.paragraph + n]), ' '))"
    extract_expr = f"transform(wanted, w -> struct(w.node, w.n_words, w.paragraph, {value_expr} AS value))"
    return texts.join(
        materialize_for_merge_join(doc_extents, "wanted"), "doc_id"
    ).selectExpr("doc_id", f"inline({bind_lines('text', extract_expr)})")


def _link_to_leaders(
    members: DataFrame, candidates: DataFrame, compare: Comparison
) -> DataFrame:
    tiles = members.selectExpr("leader AS one", "node AS other").distinct()
    singleton_packs = candidates.selectExpr(
        "node AS pack", "array(struct(node, value)) AS members"
    )
    return find_verified_links(singleton_packs, tiles, compare)


def _link_across_components(
    members: DataFrame,
    candidates: DataFrame,
    links: DataFrame,
    compare: Comparison,
    pack_words: int,
) -> DataFrame:
    """Compare members outside each bucket's largest component (based on ``links``) with all members of the bucket."""
    weights = with_connected_components(
        candidates.selectExpr("node", f"greatest(n_words, {_MIN_WEIGHT}) AS weight"),
        links,
    )
    members = stored(members.where("size > 2").join(weights, "node"), "followers")
    components = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = components.groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("total"),
    )
    side_weight = F.expr("if(is_inside, largest.weight, total - largest.weight)")
    packs = (
        join_lookup(members, buckets.where("largest.weight < total"), ["bucket"])
        .withColumn("is_inside", F.expr("component = largest.component"))
        .join(candidates.select("node", "value"), "node")
        .groupBy(
            "bucket",
            "is_inside",
            F.pmod(F.xxhash64("node"), F.ceil(side_weight / pack_words)).alias("salt"),
        )
        .agg(F.collect_list(F.struct("node", "value")).alias("members"))
    )
    packs = stored(packs.withColumn("pack", F.monotonically_increasing_id()), "packs")
    tiles = packs.alias("a").join(packs.alias("b"), "bucket").where("a.pack <= b.pack")
    tiles = tiles.where("NOT (a.is_inside AND b.is_inside)").selectExpr(
        "a.pack AS one", "b.pack AS other"
    )
    return find_verified_links(packs, tiles, compare)


def _find_duplicate_paragraphs(
    paragraphs: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Return every paragraph occurrence except the earliest in each cluster."""
    earliest = clustered.selectExpr(
        "node AS component",
        "doc_id AS earlier_doc_id",
        "paragraph AS earlier_paragraph",
    )
    duplicates = clustered.where("copies > 1 OR node != component").select(
        "digest", "component"
    )
    return (
        paragraphs.join(duplicates.join(earliest.hint("merge"), "component"), "digest")
        .where("doc_id != earlier_doc_id OR paragraph != earlier_paragraph")
        .withColumn("first_word", F.lit(0))
        .select("doc_id", *_PASSAGE_COLUMNS)
    )


def _find_duplicate_spans(
    pairs: DataFrame, candidates: DataFrame, shingle_words: int, min_words: int
) -> DataFrame:
    """Return the spans that each ``node`` paragraph shares with its ``leader`` paragraph."""
    location_cols = ["doc_id", "paragraph", "earlier_doc_id", "earlier_paragraph"]

    def find_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["value"], batch["earlier_value"])
            spans = [
                find_shared_spans(
                    text.as_py(), earlier.as_py(), shingle_words, min_words
                )
                for text, earlier in texts
            ]
            starts, word_counts = np.concatenate(spans).astype(np.int32).T
            rows = batch.select(location_cols).take(
                np.arange(len(batch)).repeat(list(map(len, spans)))
            )
            yield rows.append_column("first_word", pa.array(starts)).append_column(
                "n_words", pa.array(word_counts)
            )

    node_texts = candidates.select("node", "doc_id", "paragraph", "value")
    leader_texts = node_texts.toDF(
        "leader", "earlier_doc_id", "earlier_paragraph", "earlier_value"
    )
    schema = "doc_id long, paragraph int, earlier_doc_id long, earlier_paragraph int, first_word int, n_words int"
    return (
        pairs.join(node_texts, "node")
        .join(leader_texts, "leader")
        .mapInArrow(find_spans, schema)
    )


def _sketch_paragraphs(
    batches: Iterable[pa.RecordBatch],
    shingle_words: int,
    min_words: int,
    banding: Banding,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words, words_per_line, lines_per_text = split_lines(batch["text"])
        if len(words) < min_words:
            continue
        doc_ids, line_numbers = batch["doc_id"].to_numpy().repeat(
            lines_per_text
        ), concat_ranges(np.zeros_like(lines_per_text), lines_per_text)
        line_offsets = counts_to_offsets(words_per_line)
        run_width = min_words - shingle_words + 1
        all_shingles = Shingles.of(words, np.array([len(words)]), shingle_words)

        def build_batch(
            lines: np.ndarray,
            starts: np.ndarray,
            word_counts: np.ndarray,
            **extra_cols: object,
        ) -> pa.RecordBatch:
            digests = hash_passages(words, starts, word_counts)
            base_cols = {
                "doc_id": doc_ids[lines],
                "paragraph": line_numbers[lines],
                "n_words": word_counts,
                "digest": digests,
            }
            null_cols = {
                field.name: pa.nulls(len(lines), field.type) for field in _SKETCH_SCHEMA
            }
            return pa.record_batch(
                null_cols | base_cols | extra_cols, schema=_SKETCH_SCHEMA
            )

        lines, starts = select_bridges(
            words_per_line,
            lines_per_text,
            all_shingles.local_runs(run_width),
            min_words,
        )
        yield build_batch(
            lines,
            starts,
            np.full(len(lines), min_words),
            first_word=starts - line_offsets[lines],
        )

        lines, n_lines, word_counts = _select_paragraphs(
            words_per_line, line_numbers == 0, min_words
        )
        if len(lines):
            starts, n_shingles = line_offsets[lines], word_counts - shingle_words + 1
            shingles = Shingles(
                all_shingles.hashes[concat_ranges(starts, n_shingles)], n_shingles
            )
            bands = to_list_array(
                shingles.band_keys(banding).ravel() & ~1,
                np.full(len(lines), banding.bands),
            )
            minima, n_minima = shingles.local_keys(run_width)
            yield build_batch(
                lines,
                starts,
                word_counts,
                n_lines=n_lines,
                bands=bands,
                minima=to_list_array(minima | 1, n_minima),
            )


def _select_paragraphs(
    words_per_line: np.ndarray, is_first_line: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Group lines into paragraphs and return each paragraph's first line index, line count and word count."""
    is_standalone = (words_per_line >= min_words) | (words_per_line == 0)
    first_lines = np.flatnonzero(
        is_first_line | is_standalone | np.roll(is_standalone, 1)
    )
    n_lines = np.diff(first_lines, append=len(words_per_line))
    word_counts = np.add.reduceat(words_per_line, first_lines)
    return tuple(
        array[word_counts >= min_words] for array in (first_lines, n_lines, word_counts)
    )


def _remove_passages_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        passage_counts = pc.list_value_length(batch["removed"]).to_numpy()
        passages = np.column_stack(
            [batch["removed"].flatten().field(name) for name in _PASSAGE_COLUMNS[:3]]
        )
        offsets = counts_to_offsets(passage_counts)
        cleaned_texts = []
        n_removed = np.zeros(len(batch), np.int64)
        for row in np.flatnonzero(passage_counts):
            text, n_removed[row] = _remove_passages_from_text(
                batch["text"][row].as_py(), passages[offsets[row] : offsets[row + 1]]
            )
            cleaned_texts.append(text)
        texts = pc.replace_with_mask(
            batch["text"],
            passage_counts > 0,
            pa.array(cleaned_texts, batch["text"].type),
        )
        yield pa.record_batch(
            [batch["doc_id"], texts, n_removed, batch["removed"]], schema=batch.schema
        )


def _remove_passages_from_text(text: str, passages: np.ndarray) -> tuple[str, int]:
    """Remove passages given as (line, word offset, length), and return the text and the number of words removed."""
    lines = text.encode().split(b"\n")
    offsets = counts_to_offsets([len(line.split()) for line in lines]).tolist()
    keep_mask = np.ones(offsets[-1], bool)
    for line_number, first_word, n_words in passages.tolist():
        passage_start = offsets[line_number] + first_word
        keep_mask[passage_start : passage_start + n_words] = False
    keep_flags, output_lines = keep_mask.tolist(), []
    for line, (start, stop) in zip(lines, pairwise(offsets)):
        line_flags = keep_flags[start:stop]
        if all(line_flags):
            output_lines.append(line)
        elif any(line_flags):
            output_lines.append(
                b"".join(compress(_WORD_WITH_WHITESPACE.findall(line), line_flags))
            )
    return (
        b"\n".join(output_lines).decode() if any(keep_flags) else ""
    ), keep_flags.count(False)
