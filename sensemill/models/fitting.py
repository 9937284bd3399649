"""Train/test split, fitting logic and result types shared by the supervised models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from sensemill.functions.expressions import literal

# Partial sums reach the optimizer in nondeterministic order. Round off the floating-point noise to keep predictions reproducible.
PREDICTION_DIGITS = 6

# Whether a participant is in the test set. Splitting by participant prevents leakage between the train and test sets.
IS_HELD_OUT = "right(part_code_harm, 1) IN ('0', '1', '2')"


@dataclass(frozen=True)
class LinearScore:
    """A weighted sum of feature columns."""

    intercept: float
    weights: Mapping[str, float]

    def expression(self) -> str:
        """Return the score as a SQL expression that can be applied to any DataFrame with the feature columns."""
        terms = [f"{literal(weight)} * {name}" for name, weight in self.weights.items()]
        return f"({' + '.join([literal(self.intercept), *terms])})"


@dataclass(frozen=True)
class FittedModel:
    """A fitted model, its predictions for all rows, and its evaluation metrics on the held-out set."""

    score: LinearScore
    predictions: DataFrame
    quality: Mapping[str, float | None]


def fit_linear(
    estimator: Predictor, df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearScore:
    """Fit an MLlib linear estimator on the rows that are not ``held_out``."""
    features_sql = ", ".join(f"double({name})" for name in feature_cols)
    train_df = df.filter("NOT held_out").selectExpr(
        f"array({features_sql}) AS features", f"double({label_col}) AS label"
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    return LinearScore(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
