from __future__ import annotations

import random

import pytest

from sensemill.llm import language_id
from sensemill.llm.language_id import train_language_identifier
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows

# Synthetic languages with real language codes. Languages in the same family share all but two syllables.
_NORTH = ("sch", "en", "ge", "ung", "ver", "ich")
_SOUTH = ("la", "o", "re", "ti", "que", "mé")
SYLLABLES = {
    "de": (*_NORTH, "ß", "tz"),
    "nl": (*_NORTH, "ij", "oo"),
    "sv": (*_NORTH, "å", "tt"),
    "es": (*_SOUTH, "ñ", "ll"),
    "pt": (*_SOUTH, "ão", "lh"),
    "zz": ("да", "не", "ко", "ми"),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(12)
    langs = [*SYLLABLES] * 40 + ["de"] * 600
    texts = [generate_text(rng, rng.randint(10, 80), SYLLABLES[lang]) for lang in langs]
    train_df = documents(
        spark,
        [*texts, None, "123", "unlabelled"],
        [*langs, "no-text", "no-letters", None],
    )
    return train_language_identifier(train_df, sample_per_language=60)


def test_families_include_only_languages_with_training_examples(identifier):
    assert identifier.families == {
        "germanic": ["de", "nl", "sv"],
        "romance": ["es", "pt"],
        "other": ["zz"],
    }
    assert len(identifier.machines) == 3 + 3 + 1


def test_distinguishes_related_languages_in_unseen_texts(spark, identifier):
    rng = random.Random(13)
    langs = [*SYLLABLES] * 30
    texts = [generate_text(rng, 60, SYLLABLES[lang]) for lang in langs]
    predictions = collect_sorted_rows(
        identifier.identify(
            documents(spark, texts, ["misleading"] * len(texts), spoiled=False)
        )
    )
    assert sum(row[1] == lang for row, lang in zip(predictions, langs)) >= 0.97 * len(
        langs
    )
    assert all(
        0 < score <= 1 and lang in identifier.families[family]
        for _, lang, score, family in predictions
    )


def test_handles_edge_case_rows_and_classifies_full_text(spark, identifier):
    rng = random.Random(14)
    mixed_language_text = (
        generate_text(rng, 2000, SYLLABLES["de"])
        + " "
        + generate_text(rng, 100_000, SYLLABLES["pt"]).upper()
    )
    docs_df = documents(
        spark, ["ДАНЕ КОМИ", mixed_language_text, None, "", " 12 + 3 … \U0001f600"]
    )
    predictions = collect_sorted_rows(identifier.identify(docs_df))
    expected = [
        (None, "zz"),
        (0, "zz"),
        (0, "zz"),
        (1, "pt"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
    ]
    assert [row[:2] for row in predictions] == expected and {
        row[2:] for row in predictions[4:]
    } == {(0.0, None)}
    identified_df = identifier.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns and collect_sorted_rows(
        identified_df, "doc_id"
    ) == [(None,), (0,), (0,), (1,)]


def test_filters_out_text_in_unknown_language(spark, identifier):
    assert identifier.keep_identified(
        documents(spark, ["".join(map(chr, range(0x4E00, 0x4F00)))]), 0.6
    ).isEmpty()


def test_single_language_or_empty_training_set(spark):
    docs_df = documents(spark, ["word", "1"], ["en", None], spoiled=False)
    english_only = train_language_identifier(docs_df)
    assert collect_sorted_rows(english_only.identify(docs_df)) == [
        (0, "en", 1.0, "germanic"),
        (1, "und", 0.0, None),
    ]
    untrained = train_language_identifier(documents(spark, []))
    assert collect_sorted_rows(untrained.identify(docs_df), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert collect_sorted_rows(untrained.keep_identified(docs_df), "doc_id") == [(0,)]
    assert untrained.identify(documents(spark, [])).isEmpty()


def test_raises_if_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MACHINES", 2)
    with pytest.raises(ValueError, match="machines"):
        train_language_identifier(documents(spark, ["a", "b", "c"], ["x", "y", "z"]))
