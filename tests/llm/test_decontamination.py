from __future__ import annotations

import random

import pytest

from sensemill.llm.decontamination import (
    find_closest_passage,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
    add_dedup_variants,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    compute_prefix_edit_distances,
    make_edge_case_texts,
    generate_text,
)
from tests.support import collect_sorted_rows

ITEM_SCHEMA = "item_id long, text string"


def brute_force_best_match(pattern: list, text: list) -> tuple[int, int]:
    return min(
        (distance, stop)
        for stop, distance in enumerate(
            compute_prefix_edit_distances(pattern, text, anywhere=True)
        )
    )


def test_bit_parallel_edit_distance_matches_brute_force():
    rng = random.Random(15)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.choice([1, 2, 7, 64, 65]))
        text = rng.choices("abcd", k=rng.randint(0, 90))
        assert find_closest_passage(pattern, text) == brute_force_best_match(
            pattern, text
        )


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_find_benchmark_items_matches_brute_force(spark, shard_bytes):
    rng = random.Random(16)
    items = [generate_text(rng, num_words) for num_words in (9, 10, 14, 20, 31, 70)] + [
        "la la la la la lo la la la la"
    ]
    edited_items = [
        apply_random_edits(rng, item, rng.randint(0, len(item.split()) // 3))
        for item in items * 12
    ]
    texts = [
        " ".join(
            [
                generate_text(rng, rng.randint(0, 6)),
                *rng.sample(edited_items, 2),
                generate_text(rng, n % 3),
            ]
        )
        for n in range(60)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, words in enumerate(item.split() for item in items):
            distance, stop = brute_force_best_match(words, text.split())
            expected += [(doc_id, item_id, distance, len(words), stop)] * (
                distance <= len(words) // 5
            )
    assert 40 < len(expected) < 110 and any(row[2] == row[3] // 5 for row in expected)
    benchmark_df = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    assert (
        collect_sorted_rows(
            find_benchmark_items(
                documents(spark, texts), benchmark_df, shard_bytes=shard_bytes
            )
        )
        == expected
    )


def test_normalizes_text_and_handles_edge_case_rows(spark):
    # The benchmark items are synthetic.
    question = "Which river's mouth lies near the Öresund, and why?"
    items = [
        (1, question),
        (1, question),
        (None, "五只蓝色的猫在唱歌"),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    texts = [
        "WHICH river’s\nmouth — lies near “the” öresund and why",
        "他说五只蓝色的狗在唱歌了",
        *make_edge_case_texts(),
    ]
    texts.append(f"{texts[-1]} {question}")
    docs_df = documents(spark, texts)
    contaminated_ids = {0, 1, len(texts) - 1}
    report = collect_sorted_rows(contamination_report(docs_df, benchmark_df))
    assert [row[:3] for row in report] == [
        (n, n in contaminated_ids, n in contaminated_ids) for n in range(len(texts))
    ]
    assert report[1][3] == [
        {"item_id": None, "distance": 1, "item_words": 9, "stop_word": 11}
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        pair for pair in enumerate(texts) if pair[0] not in contaminated_ids
    ]


def test_detects_item_after_line_dedup_removes_inner_lines(spark):
    rng = random.Random(23)
    first, inner, last = (generate_text(rng, num_words) for num_words in (6, 30, 5))
    benchmark_df = spark.createDataFrame(
        [(1, f"{first}\n{inner}\n{last}"), (2, None)], ITEM_SCHEMA
    )
    docs_df = documents(
        spark,
        [f"before {first}\n{last} after", inner, f"before {first} after"],
        spoiled=False,
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, add_dedup_variants(benchmark_df)), "doc_id"
    ) == [(2,)]


def test_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(1, "a b c d e")], ITEM_SCHEMA)
    assert contamination_report(documents(spark, []), benchmark_df).isEmpty()
    assert collect_sorted_rows(
        contamination_report(documents(spark, ["a b c d e"]), benchmark_df.limit(0))
    ) == [(0, False, 0, [])]
