"""Test the built-in jobs on the sample tables against pure-Python reference implementations."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sensemill.llm import jobs, jobs_sql
from tests.llm import test_simhash, test_substrings, test_top_k
from tests.llm.corpus import tokenize_words
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(sample_dumps) -> str:
    return str(sample_dumps / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder) -> dict[str, list]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()
    assert table["doc_id"] == list(range(len(table["doc_id"])))
    return table


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, folder, docs):
    scores = jobs.hidden_markov_scores(spark, folder).orderBy("doc_id").collect()
    expected = [
        (n, assign_fold(n, 10) == 0, len(tokenize_words(text)) + 1)
        for n, text in enumerate(docs["text"])
    ]
    assert [row[:3] for row in scores] == expected
    assert {row.train_tokens for row in scores} == {
        sum(row[2] for row in expected if not row[1])
    }
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )


def test_source_mixture_is_within_half_a_document_of_targets(spark, folder):
    rows = jobs.source_mixture(spark, folder).collect()
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )


def test_exact_top_k_matches_brute_force_and_sql(spark, folder):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in embeddings
    }
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0}
    result_df = jobs.exact_top_k(spark, folder)
    assert collect_sorted_rows(result_df) == test_top_k.brute_force_top_k(
        queries, vectors, 5
    )
    assert assert_matches_sql(result_df, jobs_sql.EXACT_TOP_K, folder)


def test_simhash_near_duplicates_match_brute_force(spark, folder, docs):
    groups = test_simhash.brute_force_simhash_groups(
        [test_simhash.fingerprint(text) for text in docs["text"]], 4
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert collect_sorted_rows(jobs.simhash_near_duplicates(spark, folder)) == expected


def test_suffix_array_dedup_matches_brute_force(spark, folder, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in test_substrings.brute_force_substring_dedup(
            docs["text"], 400
        )
    ]
    assert collect_sorted_rows(jobs.suffix_array_dedup(spark, folder)) == expected


def test_language_id_accuracy_on_held_out_documents(spark, folder, docs):
    predictions = collect_sorted_rows(
        jobs.language_id(spark, folder).filter("held_out"), "doc_id", "lang_pred"
    )
    assert [doc_id for doc_id, _ in predictions] == [
        n for n in docs["doc_id"] if assign_fold(n, 5) == 0
    ]
    assert sum(
        lang == docs["lang"][doc_id] for doc_id, lang in predictions
    ) >= 0.95 * len(predictions)


def test_license_scan_flags_documents_with_notices(spark, folder, docs):
    expected_ids = [
        n
        for n, text in enumerate(docs["text"])
        if "icense" in text or "All rights reserved" in text
    ]
    flagged = collect_sorted_rows(
        jobs.license_scan(spark, folder).filter("size(licenses) > 0"), "doc_id"
    )
    assert expected_ids and [doc_id for (doc_id,) in flagged] == expected_ids


def test_decontamination_flags_verbatim_benchmark_items(spark, folder, docs):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    exact_matches = {
        (n,)
        for n, text in enumerate(docs["text"])
        if any(item in text for item in items)
    }
    flagged = set(
        collect_sorted_rows(
            jobs.benchmark_decontamination(spark, folder).filter("contaminated"),
            "doc_id",
        )
    )
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 2 * len(exact_matches)
    )
