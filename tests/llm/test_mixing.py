from __future__ import annotations

import math
import random
import struct
from collections import Counter
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from sensemill.llm import mixing
from sensemill.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_quality_score,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_text,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def allocate_word_budgets(sizes: dict, weights: dict) -> dict:
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    capped: dict = {}
    while True:
        remaining_words, remaining_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: Fraction(remaining_words * weights[source], remaining_weight)
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def hash_to_exponential(doc_id: int) -> float:
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 0), 42)
    return -math.log(
        ((xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed) >> 12) + 0.5) / 2**52
    )


@pytest.mark.parametrize("strata", [1, 1024])
def test_samples_full_epochs_then_remainder_in_key_order(spark, monkeypatch, strata):
    monkeypatch.setattr(mixing, "STRATA_PER_UNIT", strata)
    rng = random.Random(3)
    texts = (
        [generate_text(rng, rng.randint(0, 40)) for _ in range(400)]
        + make_edge_case_texts(4000)
        + [None]
    )
    names = ["Z", "a", "b", "é", "￿", "\U0001f600", None]
    sources = rng.choices(names, [1, 30, 10, 6, 8, 3, 5], k=len(texts) - 1) + [
        "wordless"
    ]
    sorted_sources = sorted(set(sources) - {None}) + [None]
    sizes = [len(tokenize_words(text)) for text in texts]
    totals = {
        name: sum(size for size, source in zip(sizes, sources) if source == name)
        for name in sorted_sources
    }
    targets = allocate_word_budgets(
        totals, {name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted_sources)}
    )
    assert (
        2
        < sum(targets[name] == 3 * totals[name] for name in sorted_sources)
        < len(sorted_sources)
    )

    expected_allocation = []
    for name in sorted_sources:
        epochs, remainder = divmod(targets[name], totals[name] or 1)
        source_doc_ids = [
            doc_id for doc_id, source in enumerate(sources) if source == name
        ]
        for doc_id in sorted(
            source_doc_ids,
            key=lambda doc_id: hash_to_exponential(doc_id) / (1 + doc_id % 3),
        ):
            copies = epochs + (remainder > 0 and 2 * remainder >= sizes[doc_id])
            remainder -= sizes[doc_id]
            expected_allocation.append(
                (
                    doc_id,
                    sizes[doc_id],
                    totals[name],
                    float(targets[name]),
                    sizes[doc_id] * copies,
                    copies,
                )
            )

    docs_df = documents(spark, texts, sources=sources).withColumn(
        "epoch", F.lit("replaced")
    )
    mixture = mix_sources(
        docs_df,
        assign_round_robin_weights(docs_df, (5, 2, 1)),
        quality=1 + F.col("doc_id") % 3,
    )
    assert_same_rows(
        collect_sorted_rows(mixture.allocation().drop("source")), expected_allocation
    )
    assert mixture.documents().columns == docs_df.columns
    expected_docs = [
        (row[0], texts[row[0]], epoch + 1)
        for row in expected_allocation
        for epoch in range(row[-1])
    ]
    assert_same_rows(
        collect_sorted_rows(mixture.documents(), "doc_id", "text", "epoch"),
        expected_docs,
    )


def test_sampling_is_quality_weighted_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark, ["one word"] * 4100, sources=["a"] * 4000 + ["b"] * 100, spoiled=False
    )
    quality = F.expr(
        "element_at(array(9D, 1D, NULL, double('NaN')), int(doc_id % 4 + 1))"
    )
    mixture = mix_sources(
        docs_df, spark.sql("SELECT 'a' AS source, 1 AS weight"), quality, budget=0.1
    )
    sampled_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(mixture.documents(), "doc_id")
    ]
    counts_by_quality = Counter(doc_id % 4 for doc_id in sampled_ids)
    assert len(sampled_ids) == len(set(sampled_ids)) == 410 and max(sampled_ids) < 4000
    assert (
        counts_by_quality.keys() == {0, 1}
        and 5 < counts_by_quality[0] / counts_by_quality[1] < 12
    )


def test_prose_quality_score_penalizes_symbols(spark):
    docs_df = documents(
        spark, ["Schöne Worte, klar.", "buy$$$ now!!!", "", None], spoiled=False
    )
    (_, clean_score), (_, spam_score), *unscored_rows = collect_sorted_rows(
        docs_df.select("doc_id", prose_quality_score(F.col("text")))
    )
    assert (
        clean_score == 1
        and spam_score < 0.1
        and unscored_rows == [(2, None), (3, None)]
    )


def test_empty_corpus(spark):
    docs_df = documents(spark, [])
    assert (
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (1,)))
        .allocation()
        .isEmpty()
    )
