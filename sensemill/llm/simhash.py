"""Near-duplicate document detection using SimHash and deletion variants of fingerprint segments.

Fingerprints within Hamming distance ``d`` differ by at most one bit in one of ``d // 2 + 1`` segments. Such segments
are equal, or become equal when one position is made a wildcard (Zhang et al., "HmSearch", 2013). Variants are
generated per pack (a batch of fingerprints that share a segment) rather than per document, so duplicates add no cost
and equal segments are compared once instead of once per wildcard.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensemill.llm.batches import (
    counts_to_offsets,
    iter_passages,
    concat_ranges,
    split_words,
    make_text_udf,
)
from sensemill.llm.links import find_verified_links, with_connected_components
from sensemill.llm.tables import deduplicate_by_id, stored, select_doc_texts

HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long, setting each bit that is set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined, ASCII-lowercased and weighted by frequency. A text with fewer than ``shingle_words``
    words is treated as a single shingle. The fingerprint of a null or blank text is zero.
    """
    return make_text_udf(
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words), pa.int64()
    )(text)


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts without words are linked like any other. Rows with a null ``doc_id`` are dropped; for duplicate ids, the
    text that sorts last is used.

    Returns:
        ``doc_id``, its ``fingerprint`` as a long, and ``component_id``, the smallest id in its group.
    """
    fingerprints = select_doc_texts(docs).select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(stored(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_simhash_groups` group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = (
        find_simhash_groups(docs, shingle_words, max_distance)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    duplicates = stored(duplicates, "copies")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, pack_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to rows with a unique ``doc_id`` and a ``fingerprint``.

    Each task compares two packs of about ``pack_size`` fingerprints at a time. The size does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    packs = stored(_build_packs(nodes, max_distance // 2 + 1, pack_size), "packs")
    links = find_verified_links(
        packs,
        _build_tiles(packs, max_distance),
        partial(_is_within_hamming_distance, max_distance=max_distance),
    )
    groups = stored(
        with_connected_components(nodes, links).selectExpr(
            "fingerprint", "component AS component_id"
        ),
        "groups",
    )
    return fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _build_packs(nodes: DataFrame, n_segments: int, pack_size: int) -> DataFrame:
    """Group fingerprints into packs by segment value, salting skewed keys, and add each pack's bitwise AND and OR."""
    bounds = pairwise(64 * segment // n_segments for segment in range(n_segments + 1))
    segment_structs = ", ".join(
        f"struct({low} AS low, {high - low} AS width)" for low, high in bounds
    )
    segment_bits = F.expr(
        "shiftrightunsigned(fingerprint, low) & shiftrightunsigned(-1L, 64 - width)"
    )
    members = nodes.selectExpr("*", f"inline(array({segment_structs}))").withColumn(
        "bits", segment_bits
    )
    skewed_keys = stored(
        members.groupBy("low", "bits").count().filter(F.col("count") > pack_size),
        "crowded",
    )
    return (
        members.join(skewed_keys, ["low", "bits"], "left")
        .groupBy(
            "low",
            "width",
            "bits",
            F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / pack_size)).alias(
                "salt"
            ),
        )
        .agg(
            F.collect_list(F.struct("node", F.col("fingerprint").alias("value"))).alias(
                "members"
            ),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
        .withColumn("pack", F.monotonically_increasing_id())
    )


def _build_tiles(packs: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate pairs of packs whose segments are equal or differ by one bit."""

    def build_variants(masked_bit_value: int) -> DataFrame:
        return (
            packs.withColumn("wildcard", F.expr("explode(sequence(0, width - 1))"))
            .filter(f"getbit(bits, wildcard) = {masked_bit_value}")
            .withColumn(
                "variant",
                F.expr("xxhash64(low, wildcard, bits & ~shiftleft(1L, wildcard))"),
            )
        )

    # Bits that are always set in one pack and never in the other give a lower bound on all pairwise distances.
    distance_filter = (
        f"bit_count(a.in_all & ~b.in_any | b.in_all & ~a.in_any) <= {max_distance}"
    )
    equal_pairs = packs.alias("a").join(packs.alias("b"), ["low", "bits"])
    equal_pairs = equal_pairs.filter(
        "a.pack < b.pack OR a.pack = b.pack AND a.in_all != a.in_any"
    )
    variant_pairs = (
        build_variants(0).alias("a").join(build_variants(1).alias("b"), "variant")
    )
    equal_pairs, variant_pairs = (
        pairs.filter(distance_filter).selectExpr("a.pack AS one", "b.pack AS other")
        for pairs in (equal_pairs, variant_pairs)
    )
    return equal_pairs.unionByName(variant_pairs)


def _is_within_hamming_distance(
    some: pa.Array, others: pa.Array, max_distance: int
) -> np.ndarray:
    return (
        np.bitwise_count((some.to_numpy()[:, None] ^ others.to_numpy()).view(np.uint64))
        <= max_distance
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(texts)
    widths = np.minimum(word_counts, shingle_words)
    n_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(counts_to_offsets(word_counts)[:-1], n_shingles)
    shingles = iter_passages(words, starts, np.repeat(widths, n_shingles))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    nonempty_rows = np.flatnonzero(n_shingles)
    offsets = counts_to_offsets(n_shingles)[nonempty_rows]
    majority = (n_shingles[nonempty_rows] // 2).astype(np.uint64)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat(hashes >> bit & 1, offsets)
        fingerprints[nonempty_rows] |= (votes > majority).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
