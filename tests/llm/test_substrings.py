from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from sensemill.llm.substrings import remove_repeated_substrings
from sensemill.llm.suffix_array import SuffixSorter, difference_cover
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_text,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(texts: list[str | None], min_bytes: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_bytes]
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    rows = []
    for doc_id, data in enumerate(encoded):
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if counts[data[start : start + min_bytes]] > 1:
                is_removed[start : start + min_bytes] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        rows.append(
            (
                doc_id,
                len(data),
                spans,
                np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
            )
        )
    return rows


def test_difference_cover_is_complete_and_small():
    for period in range(1, 130):
        cover = difference_cover(period)
        assert len(np.unique(np.subtract.outer(cover, cover) % period)) == period
        assert len(cover) <= 1.5 * period**0.5 + 1


@pytest.mark.parametrize(
    "depth, period",
    [(2, 16), (7, 3), (31, 16), (50, 16), (100, 13), (400, 16), (400, 64)],
)
def test_sorted_buckets_form_suffix_array(depth, period):
    rng = random.Random(depth)
    pattern = bytes(rng.choices(b"\x00a\xff", k=450))
    text = bytearray(pattern * 8 + b"ab" * 400 + bytes(700))
    for offset in rng.sample(range(len(text)), 8):
        text[offset] = 98
    starts = np.arange(len(text) - depth + 1)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8), depth, period).sorted_buckets(
            starts, 500
        )
    )
    suffix_array, is_first = map(np.concatenate, zip(*buckets))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert (
        len(buckets) > 3
        and sorted(suffix_array) == list(starts)
        and prefixes == sorted(prefixes)
    )
    assert is_first.tolist() == [
        previous != prefix for previous, prefix in zip([None, *prefixes], prefixes)
    ]


def test_removes_repeated_substrings_at_default_min_bytes(spark):
    rng = random.Random(8)
    long_text = generate_text(rng, 900)
    digits = "".join(rng.choices("0123456789", k=1200))
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 6),
        "<" + digits[:400] + ">",
        "[" + digits[:400],
        "é" + digits[400:799] + "é",
    ]
    texts += [
        "a" + digits[400:799] + "a",
        digits[800:1000],
        digits[1000:],
        digits[800:],
        "x" * 400,
        "y" * 401,
    ]
    texts += [
        "abc" * 30_000,
        *make_edge_case_texts(),
        *[generate_text(rng, 100)] * 30,
        "-".join([generate_text(rng, 90)] * 2),
    ]
    assert collect_sorted_rows(
        remove_repeated_substrings(documents(spark, texts))
    ) == brute_force_substring_dedup(texts, 400)


def test_splitting_oversized_buckets_preserves_result(spark):
    rng = random.Random(9)
    passages = [generate_text(rng, 30), generate_text(rng, 30)[:45], "z" * 70]
    texts = [
        generate_text(rng, 12)
        + rng.choice(passages)
        + generate_text(rng, rng.randint(0, 12))
        for _ in range(300)
    ]
    texts += texts[:20]
    result_df = remove_repeated_substrings(
        documents(spark, texts, spoiled=False), min_bytes=50, block_bytes=1000
    )
    assert collect_sorted_rows(result_df) == brute_force_substring_dedup(texts, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
