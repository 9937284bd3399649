from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product
from string import ascii_lowercase, digits

import numpy as np
import pytest

from sensemill.llm.baum_welch import HmmParameters, log10_likelihoods
from sensemill.llm.language_model import (
    NUM_SUFFIX_CLASSES,
    compute_expected_counts,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    generate_text,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

SEQUENCES = [[0], [3, 1, 1, 2, 0], [2, 2], [1, 0, 3], [2, 2]]


def make_random_model(num_states: int = 3, num_symbols: int = 4) -> HmmParameters:
    return HmmParameters.unstack(
        np.random.default_rng(1).random((num_states, 1 + num_states + num_symbols))
    ).normalized(0)


def compute_path_probabilities(
    model: HmmParameters, sequence: list[int]
) -> dict[tuple[int, ...], float]:
    """Return the joint probability of the sequence and each possible hidden state path."""
    return {
        path: model.start[path[0]]
        * math.prod(model.transitions[transition] for transition in pairwise(path))
        * math.prod(model.emissions[pair] for pair in zip(path, sequence))
        for path in product(range(len(model.start)), repeat=len(sequence))
    }


def test_forward_algorithm_matches_sum_over_all_paths():
    model = make_random_model()
    scores = log10_likelihoods(
        model,
        np.concatenate(SEQUENCES),
        np.array([len(sequence) for sequence in SEQUENCES]),
    )
    assert scores == pytest.approx(
        [
            math.log10(sum(compute_path_probabilities(model, sequence).values()))
            for sequence in SEQUENCES
        ],
        rel=1e-12,
    )


def test_long_sequence_does_not_underflow():
    model = make_random_model()._replace(emissions=np.full((3, 4), 0.25))
    assert log10_likelihoods(
        model, np.zeros(20_000, int), np.array([20_000])
    ) == pytest.approx(20_000 * np.log10(0.25))


def test_expected_counts_across_partitions_match_brute_force(spark):
    model = make_random_model()
    expected = HmmParameters.unstack(np.zeros((3, 8)))
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(model, sequence)
        for path, probability in path_probabilities.items():
            weight = probability / sum(path_probabilities.values())
            expected.start[path[0]] += weight
            np.add.at(expected.transitions, (list(path[:-1]), list(path[1:])), weight)
            np.add.at(expected.emissions, (path, sequence), weight)
    sequences_df = spark.createDataFrame(
        [(sequence,) for sequence in SEQUENCES], "symbols array<int>"
    ).repartition(3)
    assert compute_expected_counts(sequences_df, model).stacked() == pytest.approx(
        expected.stacked(), rel=1e-4
    )


@pytest.fixture(scope="module")
def training_texts() -> list[str | None]:
    rng = random.Random(1)
    topics = [
        ("ka", "lo", "mi", "ne", "su", "ra"),
        ("ub", "eg", "ox", "if", "ad", "um"),
    ]
    return [
        generate_text(rng, 60, topics[n % 2]) for n in range(200)
    ] + make_edge_case_texts(3000)


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return train_language_model(
        documents(spark, training_texts), states=4, iterations=4, common_count=12
    )


def test_base_scores_match_unigram_model_and_hmm_scores_higher_on_unseen_texts(
    spark, training_texts, model
):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 80, ("ka", "lo", "mi", "ne", "su", "ra")) + " unseen"
        for _ in range(10)
    ] + make_edge_case_texts()
    counts = Counter(
        token for text in training_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total()

    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        token_counts = [counts[token] for token in [*tokenize_words(text), None]]
        base_score = sum(
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            base_score,
        )

    scored_rows = collect_sorted_rows(model.score(documents(spark, texts)))
    assert_same_rows(
        [row[:5] for row in scored_rows],
        [build_expected_row(*pair) for pair in enumerate(texts)],
    )
    assert all(score > base_score + 10 for *_, base_score, score in scored_rows[:10])
    assert all(-math.inf < score < 0 for *_, score in scored_rows)


def test_single_word_probabilities_sum_to_expected_mass(spark, training_texts, model):
    vocabulary = {word for text in training_texts for word in tokenize_words(text)}
    suffixes = {
        (ord(a) * 37 + ord(b)) % NUM_SUFFIX_CLASSES: a + b
        for a, b in product(ascii_lowercase + digits, repeat=2)
    }
    assert len(suffixes) == NUM_SUFFIX_CLASSES and model.rare_words.count() > 100
    texts = sorted(vocabulary) + [f"unseen-{suffix}" for suffix in suffixes.values()]
    start, transitions, emissions = model.parameters
    eos_probs = emissions[:, NUM_SUFFIX_CLASSES]
    scores = collect_sorted_rows(
        model.score(documents(spark, texts, spoiled=False)), "score"
    )
    assert sum(10**score for (score,) in scores) == pytest.approx(
        start * (1 - eos_probs) @ transitions @ eos_probs, rel=1e-9
    )


def test_empty_training_set_yields_zero_counts(spark):
    model = train_language_model(documents(spark, []), iterations=1)
    assert collect_sorted_rows(
        model.score(documents(spark, ["a b"])).drop("score")
    ) == [(0, 3, 0, 0, 0.0)]
    assert model.score(documents(spark, [])).isEmpty()
