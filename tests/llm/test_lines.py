from __future__ import annotations

import random
import re

import pytest

from sensemill.llm import lines
from sensemill.llm.lines import deduplicate_lines, drop_repeated_lines
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    compute_prefix_edit_distances,
    make_edge_case_texts,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force_line_dedup(
    texts: list[str | None], unit: str, max_edits: int
) -> list[tuple]:
    def is_near_duplicate(left: list[str] | str, right: list[str] | str) -> bool:
        is_comparable = (
            min(len(left), len(right)) >= 5 and abs(len(left) - len(right)) <= max_edits
        )
        return (
            left == right
            or is_comparable
            and compute_prefix_edit_distances(left, right, False)[-1] <= max_edits
        )

    seen, rows = [], []
    for doc_id, text in enumerate(texts):
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in doc_lines:
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            tokens = words if unit == "word" else " ".join(words)
            if not words or not any(is_near_duplicate(tokens, other) for other in seen):
                retained_lines.append(line)
            seen.append(tokens)
        rows.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return rows


@pytest.mark.parametrize(
    "unit, max_edits",
    [("word", 1), ("character", 1), ("word", 0), ("word", 2), ("word", 3)],
)
def test_line_dedup_matches_brute_force(spark, unit, max_edits):
    rng = random.Random(10)
    originals = [generate_text(rng, num_words) for num_words in (4, 5, 6, 7, 8, 9, 12)]
    pool = [
        apply_random_edits(rng, line, rng.randint(0, max_edits + 1))
        for line in originals * 15
    ]
    vocabulary = ["a", "b", "\U0001f600", "ab"]
    pool += [
        " ".join(rng.choices(vocabulary, [6, 2, 1, 1], k=rng.randint(1, 9)))
        for _ in range(150)
    ]
    pool += ["", "  ", " " + originals[-1].replace(" ", "\t ") + "\r"] * 3
    rng.shuffle(pool)
    texts = [
        "\n".join(pool[start : start + 4]) for start in range(0, len(pool), 4)
    ] + make_edge_case_texts(50)
    assert collect_sorted_rows(
        deduplicate_lines(documents(spark, texts), unit, max_edits)
    ) == brute_force_line_dedup(texts, unit, max_edits)


@pytest.mark.parametrize("max_edits", [1, 3])
def test_edit_distance_filter_matches_levenshtein(spark, max_edits):
    rng = random.Random(22)
    pairs = [
        tuple(rng.choices("aab", k=rng.randint(1, 8)) for _ in range(2))
        for _ in range(2000)
    ]
    pairs_df = spark.createDataFrame(
        pairs, "tokens array<string>, others array<string>"
    )
    expected = [
        pair
        for pair in pairs
        if compute_prefix_edit_distances(*pair, anywhere=False)[-1] <= max_edits
    ]
    assert collect_sorted_rows(
        pairs_df.where(lines._is_within_edit_distance(max_edits))
    ) == sort_rows(expected)


def test_deduplicates_long_inputs_without_udfs_or_cross_joins(spark, monkeypatch):
    plans, original_stored = [], lines.stored

    def record_plan_and_store(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df, purpose)

    monkeypatch.setattr(lines, "stored", record_plan_and_store)
    long_line = generate_text(random.Random(11), 60_000)
    spam = "buy " * 20_000
    many_lines = "\n".join(map(str, range(40_000)))
    texts = [
        long_line,
        f"new {long_line}\nstays",
        f"x {long_line} y z",
        spam,
        f"{spam}now",
        f"{many_lines}\n7",
        None,
        " ",
    ]
    docs_df = documents(spark, texts)
    deduped_df = record_plan_and_store(drop_repeated_lines(docs_df), "result")
    assert deduped_df.columns == docs_df.columns
    expected = [
        (0, long_line),
        (1, "stays"),
        (2, texts[2]),
        (3, spam),
        (5, many_lines),
        (6, None),
        (7, " "),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == expected
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_empty_corpus(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
