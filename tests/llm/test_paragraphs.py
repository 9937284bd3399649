from __future__ import annotations

import random
import textwrap
from itertools import combinations, groupby

import pyarrow as pa
import pytest

from sensemill.llm.batches import split_words
from sensemill.llm.minhash import Banding, Shingles, are_similar, tune_bands
from sensemill.llm.paragraphs import remove_repeated_passages, find_repeated_passages
from tests.llm.corpus import (
    components,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows


def build_shingles(text: str, size: int = 5) -> set[tuple]:
    words = tokenize_words(text)
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def split_paragraphs(text: str | None) -> dict[int, str]:
    """Split the text into paragraphs (long lines or runs of short lines), keyed by starting line number."""
    paragraphs = {}
    for is_short, run in groupby(
        enumerate((text or "").split("\n")),
        lambda pair: 0 < len(tokenize_words(pair[1])) < 20,
    ):
        lines = dict(run)
        paragraphs |= {min(lines): "\n".join(lines.values())} if is_short else lines
    return paragraphs


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(6)
    base_text = generate_text(rng, 100)
    edit_chain = [generate_text(rng, 70)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    pool = (
        [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)]
        + edit_chain
        + [generate_text(rng, 30) for _ in range(30)]
    )
    pool += [apply_random_edits(rng, line, 1) for line in pool[:40]] + [
        "",
        "Short heading",
        generate_text(rng, 19),
        generate_text(rng, 20),
    ] * 3
    rng.shuffle(pool)
    texts = [
        "\n".join(pool[start : start + 3]) for start in range(0, len(pool), 3)
    ] + make_edge_case_texts(5000)
    texts += [
        apply_random_edits(rng, texts[-1], 20),
        base_text.replace("k", "K").replace(" ", " \t") + "\r\n",
    ]
    texts += [
        textwrap.fill(apply_random_edits(rng, base_text, num_edits), 60)
        for num_edits in range(4)
    ] + texts[:3]
    matches = collect_sorted_rows(
        find_repeated_passages(documents(spark, texts), pack_words=1000)
    )

    paragraphs = {
        (doc_id, n): content
        for doc_id, text in enumerate(texts)
        for n, content in split_paragraphs(text).items()
    }
    shingles = {
        key: build_shingles(content)
        for key, content in paragraphs.items()
        if len(tokenize_words(content)) >= 20
    }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    duplicates = {
        key: canonical_key
        for key, canonical_key in components(shingles, edges).items()
        if key != canonical_key
    }
    expected_full_matches = [
        (*key, 0, len(tokenize_words(paragraphs[key])), *canonical_key)
        for key, canonical_key in duplicates.items()
    ]

    def tokenize_from_line(doc_id: int, line_number: int) -> list[list[str]]:
        return [
            tokenize_words(line) for line in texts[doc_id].split("\n")[line_number:]
        ]

    cross_line_matches = [
        row
        for row in matches
        if row not in expected_full_matches
        and row[3] == 20 > len(tokenize_from_line(*row[:2])[0]) - row[2] > 0
    ]
    for doc_id, paragraph, offset, _, *source_key in cross_line_matches:
        window = tuple(
            sum(tokenize_from_line(doc_id, paragraph), [])[offset : offset + 20]
        )
        assert source_key < [doc_id, paragraph] and window in build_shingles(
            " ".join(sum(tokenize_from_line(*source_key), [])), 20
        )
    matches = [row for row in matches if row not in cross_line_matches]
    assert (
        cross_line_matches
        and [row for row in matches if row[:2] in duplicates] == expected_full_matches
    )

    partial_matches = [row for row in matches if row[:2] not in duplicates]
    for doc_id, paragraph, offset, num_words, *source_key in partial_matches:
        span = " ".join(
            tokenize_words(paragraphs[doc_id, paragraph])[offset : offset + num_words]
        )
        assert (
            num_words >= 20
            and source_key < [doc_id, paragraph]
            and build_shingles(span) <= shingles[tuple(source_key)]
        )
    long_shingles = {key: build_shingles(paragraphs[key], 34) for key in shingles}
    overlapping_keys = {
        b
        for a, b in combinations(shingles, 2)
        if b not in duplicates and long_shingles[a] & long_shingles[b]
    }
    assert overlapping_keys and overlapping_keys <= {row[:2] for row in partial_matches}


def test_removes_duplicate_passage_and_preserves_surrounding_text(spark):
    rng = random.Random(21)
    passage = generate_text(rng, 34)
    paragraph = generate_text(rng, 80)
    filler = [generate_text(rng, 150) for _ in range(4)]
    original = f"{filler[0]} a {passage} b {filler[1]}\n{paragraph}"
    expected_by_text = {
        f" {filler[2]}\tc {passage} d  {filler[3]}\r\n\nend": (
            f" {filler[2]}\tc d  {filler[3]}\r\n\nend",
            34,
        ),
        f"title\n{paragraph} more\n{passage}\nend": ("title\nend", 81 + 34),
        paragraph: ("", 80),
    }
    texts = [original, *expected_by_text, *make_edge_case_texts()]
    result = collect_sorted_rows(remove_repeated_passages(documents(spark, texts)))
    assert [row[:3] for row in result] == [
        (n, *expected_by_text.get(text, (text, 0))) for n, text in enumerate(texts)
    ]
    assert [tuple(removed.values()) for removed in result[1][3]] == [(0, 151, 34, 0, 0)]


def test_removes_duplicates_spanning_short_lines(spark):
    rng = random.Random(24)

    def generate_lines(*word_counts: int) -> str:
        return "\n".join(generate_text(rng, num_words) for num_words in word_counts)

    paragraph = generate_text(rng, 90)
    article = generate_lines(3, 40, 0, 7, 25, 25, 2)
    listing = generate_lines(*[2] * 60)
    passages = [
        generate_lines(first, inner, 34 - first - inner)
        for first in range(1, 20)
        for inner in (0, 5, 14)
    ]
    originals = [
        paragraph,
        article,
        listing,
        *(
            f"{generate_text(rng, 30)} a {text} b {generate_text(rng, 30)}"
            for text in passages
        ),
    ]
    expected_by_text = {
        article: "",
        listing: "",
        f"title\n\n{textwrap.fill(apply_random_edits(rng, paragraph, 1), 50)}": "title\n",
    }
    contexts = [
        (f"{generate_text(rng, n % 30)} c", f"d {generate_text(rng, n % 25)}")
        for n in range(len(passages))
    ]
    embedded_copies = [
        f"{prefix} {text} {suffix}"
        for text, (prefix, suffix) in zip(passages, contexts)
    ]
    result = collect_sorted_rows(
        remove_repeated_passages(
            documents(spark, [*originals, *expected_by_text, *embedded_copies])
        )
    )
    assert [row[1] for row in result[: -len(embedded_copies)]] == [
        *originals,
        *expected_by_text.values(),
    ]
    for (_, text, n_removed, _), (prefix, suffix) in zip(
        result[-len(embedded_copies) :], contexts
    ):
        assert (
            20 <= n_removed <= 34 and text.startswith(prefix) and text.endswith(suffix)
        )


def test_tuned_lsh_bands_reach_target_recall():
    banding = tune_bands(0.8, 0.999, 64)
    assert banding == Banding(bands=14, rows=4) and banding.recall(0.3) < 0.11
    rng = random.Random(7)
    # Each pair has 45 shingles per side and shares 40, so its Jaccard similarity is exactly the 0.8 threshold.
    passages = [generate_text(rng, 54).split() for _ in range(3000)]
    left_keys, right_keys = (
        Shingles.of(
            *split_words(pa.array([" ".join(words[window]) for words in passages])), 5
        ).band_keys(banding)
        for window in (slice(0, 49), slice(5, 54))
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**4, abs=0.015)
    assert (left_keys == right_keys).any(axis=1).mean() >= 0.997
    with pytest.raises(ValueError):
        tune_bands(0.1, 0.999, 8)


def test_similarity_threshold_is_inclusive():
    def make_texts(*shingle_counts: int) -> pa.Array:
        return pa.array(
            [" ".join(map(str, range(count + 4))).encode() for count in shingle_counts]
        )

    assert are_similar(
        make_texts(15, 5000), make_texts(12, 11, 4000, 3999), 5, 0.8
    ).tolist() == [
        [True, False, False, False],
        [False, False, True, False],
    ]


def test_empty_corpus(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
