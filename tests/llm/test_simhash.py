from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from sensemill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_simhash_groups,
)
from tests.llm.corpus import (
    components,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows


def fingerprint(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_simhash_groups(
    fingerprints: list[int], max_distance: int
) -> list[tuple]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    groups = components(range(len(fingerprints)), edges)
    return [
        (doc_id, signed(value), groups[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(5)
    originals = [
        generate_text(rng, num_words) for num_words in (2, 3, 4, 5, 6, 400, 900)
    ]
    texts = (
        originals
        + [apply_random_edits(rng, text, 1) for text in originals * 4]
        + [originals[-1].replace(" ", "\n\t")]
    )
    texts += make_edge_case_texts() + ["a b c d " * 50, "A B C D " * 51]
    expected = brute_force_simhash_groups([fingerprint(text) for text in texts], 4)
    assert any(row[1] != expected[row[2]][1] for row in expected)
    assert collect_sorted_rows(find_simhash_groups(documents(spark, texts))) == expected


@pytest.mark.parametrize("distance, pack_size", [(4, 8), (1, 1024), (7, 50)])
def test_groups_by_hamming_distance_regardless_of_bit_positions(
    spark, distance, pack_size
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(value, rng.choice([distance, distance, distance + 1]))
        for value in fingerprints
    ]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(0, distance + 2))
        for _ in range(300)
    ] + [0, 2**64 - 1, 2**63]
    for _ in range(30):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    rng.shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    assert collect_sorted_rows(
        group_fingerprints(fingerprints_df, distance, pack_size)
    ) == brute_force_simhash_groups(fingerprints, distance)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ["a b c", "d e f", "A  b C", None, ""])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df, "doc_id", "text"
    ) == [(0, "a b c"), (1, "d e f"), (3, None)]


def test_empty_corpus(spark):
    assert find_simhash_groups(documents(spark, [])).isEmpty()
