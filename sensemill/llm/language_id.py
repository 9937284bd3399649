"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear SVMs over hashed byte n-grams. A classifier that only separates two
closely related languages can focus its weights on the features that distinguish them. Each classifier is fitted in its
own task on a bounded sample. Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensemill.llm.batches import to_list_array, make_text_udf
from sensemill.llm.tables import stored

UNDETERMINED = "und"

# Language families, by ISO 639-1 code. Unlisted languages are grouped under "other".
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
        "yi",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "ku", "mr", "ne", "pa", "ps", "si", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "austronesian": ("id", "jv", "mg", "ms", "su", "tl"),
}

FEATURE_BITS = 14
# At 64 kB per classifier, this keeps the broadcast model under 128 MB.
MAX_MACHINES = 2000

_PREDICTION = pa.struct(
    [("lang", pa.string()), ("family", pa.string()), ("score", pa.float64())]
)
_ENTRY = np.dtype([("index", "<u2"), ("value", "<f4")])
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_ONE_TO_FOUR_BYTES = np.uint32([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]])
_WINDOWS_AT_ONCE = 1 << 18
# Steepness of the sigmoid that maps a margin to a confidence. The target training margin of 1 maps to 0.98.
_STEEPNESS = 4.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained identifier; see :func:`train_language_identifier`.

    Attributes:
        families: Languages seen in training, grouped by family.
        machines: SVM weights, with one row per family pair followed by one per language pair within each family.
    """

    families: dict[str, list[str]]
    machines: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from its text alone. Duplicate rows and null ids are preserved.

        Returns:
            ``doc_id``, ``lang_pred``, a confidence ``score`` from 0 to 1, and ``family``. Texts that are null or have
            no letters get ``und``, 0 and null, as do all texts if the model was not trained on any language.
        """
        predictions = docs.select(
            "doc_id", self._prediction(docs.sparkSession).alias("prediction")
        )
        return predictions.selectExpr(
            "doc_id",
            "prediction.lang AS lang_pred",
            "prediction.score",
            "prediction.family",
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows assigned a language with a confidence of at least ``min_score``, preserving all columns.

        A model that was not trained on any language cannot score texts, so it only drops those without letters.
        """
        if not self.families:
            return docs.filter(_text_if_has_letters().isNotNull())
        prediction = self._prediction(docs.sparkSession)
        return docs.filter(
            prediction["family"].isNotNull() & (prediction["score"] >= min_score)
        )

    def _prediction(self, spark: SparkSession) -> Column:
        model_bc = spark.sparkContext.broadcast((self.families, self.machines))
        return make_text_udf(lambda: _make_predictor(*model_bc.value), _PREDICTION)(
            _text_if_has_letters()
        )


def train_language_identifier(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = 1000,
    cost: float = 1.0,
    epochs: int = 10,
) -> LanguageIdentifier:
    """Train on the rows that have a ``lang`` and a ``text`` containing a letter. Duplicate examples count once.

    Args:
        labelled_docs: Training examples.
        families: Mapping from each family to its languages.
        sample_per_language: Maximum number of texts per language, or per family for the family-level classifiers.
            Sampling is hash-based, so the model does not depend on ids, row order or partitioning.
        cost: SVM penalty parameter C, which trades off training errors against the norm of the weights.
        epochs: Number of coordinate descent passes over each classifier's examples.

    Raises:
        ValueError: If the languages require more than ``MAX_MACHINES`` classifiers.
    """
    sample = stored(
        _sample_per_language(labelled_docs, sample_per_language), "language-sample"
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    # n languages need at least n - 1 classifiers, so any input truncated by this limit fails the size check below.
    for (language,) in sorted(
        sample.select("lang").distinct().limit(MAX_MACHINES + 2).collect()
    ):
        languages_by_family.setdefault(
            family_by_language.get(language, "other"), []
        ).append(language)
    class_groups = [
        languages_by_family.values(),
        *(
            [[language] for language in languages]
            for languages in languages_by_family.values()
        ),
    ]
    if sum(map(_count_pairs, class_groups)) > MAX_MACHINES:
        raise ValueError(
            f"The languages need over {MAX_MACHINES} machines; group them into smaller families"
        )
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes, 2)
    ]
    assignments = [
        (
            language,
            classifier_id,
            label,
            -(-sample_per_language // len(class_languages)),
        )
        for classifier_id, pair in enumerate(class_pairs)
        for class_languages, label in zip(pair, (1, -1))
        for language in class_languages
    ]

    def fit(examples: pa.Table) -> pa.Table:
        weights = _fit_svm(
            examples.sort_by([("rank", "ascending"), ("lang", "ascending")]),
            cost,
            epochs,
        )
        return pa.table(
            {
                "machine": examples["machine"][:1],
                "weights": to_list_array(weights, [len(weights)]),
            }
        )

    assignments_df = labelled_docs.sparkSession.createDataFrame(
        assignments, "lang string, machine int, side int, quota int"
    )
    per_classifier = (
        sample.join(F.broadcast(assignments_df), "lang")
        .filter("rank <= quota")
        .groupBy("machine")
    )
    fitted = (
        per_classifier.applyInArrow(fit, "machine int, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    svm_weights = (
        fitted["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, 1 << FEATURE_BITS)
    )
    return LanguageIdentifier(languages_by_family, svm_weights)


def _text_if_has_letters() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))


def _sample_per_language(labelled_docs: DataFrame, size: int) -> DataFrame:
    """Return the ``features`` and ``rank`` of up to ``size`` distinct texts with the lowest hashes per ``lang``."""
    examples = labelled_docs.select(
        F.col("lang").cast("string"), _text_if_has_letters().alias("text")
    ).dropna()
    examples = examples.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    )
    # Downsample to about twice the sample size first to avoid shuffling the remaining texts.
    fractions = examples.groupBy("lang").agg(
        ((2 * size + 50) / F.approx_count_distinct("draw")).alias("share")
    )
    candidates = (
        examples.join(stored(fractions, "language-shares"), "lang")
        .filter("draw <= share")
        .distinct()
    )
    featurized = candidates.withColumn(
        "features", make_text_udf(lambda: _extract_sparse_features, pa.binary())("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "features"))
    return featurized.select("lang", "features", rank.alias("rank")).filter(
        F.col("rank") <= size
    )


def _extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, a unit vector for any text length."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY).split()
    )
    padded_text = b" ".join([b"", *words, b"\0\0\0"])
    windows = np.ndarray(len(padded_text) - 3, "<u4", padded_text, strides=(1,))
    counts = np.float32(0)
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        ngrams = (
            windows[start : start + _WINDOWS_AT_ONCE].astype(np.uint32)
            & _ONE_TO_FOUR_BYTES
        )
        # Multiplicative hashing; the factor is 2**32 divided by the golden ratio.
        feature_indices = (ngrams * np.uint32(0x9E3779B9) >> 32 - FEATURE_BITS).ravel()
        counts = counts + np.bincount(
            feature_indices, minlength=1 << FEATURE_BITS
        ).astype(np.float32)
    return np.sqrt(counts / (len(windows) * len(_ONE_TO_FOUR_BYTES)))


def _extract_sparse_features(texts: pa.Array) -> pa.Array:
    """Return each text's nonzero features as packed (index, value) entries."""
    rows = []
    for features in map(_extract_features, texts.to_pylist()):
        indices = np.flatnonzero(features)
        rows.append(np.rec.fromarrays([indices, features[indices]], _ENTRY).tobytes())
    return pa.array(rows, pa.binary())


def _fit_svm(examples: pa.Table, cost: float, epochs: int) -> np.ndarray:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008). Assumes unit-norm feature vectors."""
    entries = [
        np.frombuffer(packed, _ENTRY) for packed in examples["features"].to_pylist()
    ]
    labels = examples["side"].to_pylist()
    rng = np.random.default_rng(0)
    weights = np.zeros(1 << FEATURE_BITS)
    duals = [0.0] * len(labels)
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            indices = entries[row]["index"].astype(np.intp)
            values = entries[row]["value"].astype(float)
            dual = min(
                max(duals[row] + 1 - labels[row] * (weights[indices] @ values), 0.0),
                cost,
            )
            weights[indices] += (dual - duals[row]) * labels[row] * values
            duals[row] = dual
    return weights.astype(np.float32)


def _count_pairs(rivals: Sequence) -> int:
    return len(rivals) * (len(rivals) - 1) // 2


def _vote_one_vs_one(margins: np.ndarray, rivals: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted class and confidence from one-vs-one voting among ``rivals`` classes.

    Ties are broken by total margin. The confidence is based on the predicted class's smallest pairwise margin.
    """
    signs = np.zeros((margins.shape[1], rivals))
    for pair_idx, pair in enumerate(combinations(range(rivals), 2)):
        signs[pair_idx, pair] = 1, -1
    predictions = (
        np.sign(margins) @ signs + np.tanh(margins @ signs / rivals) / 2
    ).argmax(axis=1)
    predicted_signs = signs.T[predictions]
    min_margins = np.min(
        margins * predicted_signs, axis=1, where=predicted_signs != 0, initial=np.inf
    )
    return predictions, (1 + np.tanh(_STEEPNESS * min_margins / 2)) / 2


def _make_predictor(
    families: dict[str, list[str]], svm_weights: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    offsets = np.cumsum(
        [_count_pairs(classes) for classes in (families, *families.values())]
    )

    def predict(texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        family_names = np.full(len(texts), None)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(texts.is_valid())
        if families and len(valid_rows):
            margins = np.stack(
                [
                    svm_weights @ _extract_features(text)
                    for text in texts.drop_null().to_pylist()
                ]
            )
            family_margins, *language_margins = np.hsplit(margins, offsets[:-1])
            family_preds, scores[valid_rows] = _vote_one_vs_one(
                family_margins, len(families)
            )
            for i, (family, members) in enumerate(families.items()):
                family_rows = valid_rows[family_preds == i]
                language_preds, confidences = _vote_one_vs_one(
                    language_margins[i][family_preds == i], len(members)
                )
                languages[family_rows], family_names[family_rows] = (
                    np.array(members, object)[language_preds],
                    family,
                )
                scores[family_rows] *= confidences
        columns = [
            pa.array(column, field.type)
            for column, field in zip((languages, family_names, scores), _PREDICTION)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION))

    return predict
