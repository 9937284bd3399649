"""Dropout prediction: use the first two study weeks to predict which accounts send no data in the last week."""

from __future__ import annotations

import logging
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import to_named_columns
from sensemill.models.fitting import (
    IS_HELD_OUT,
    PREDICTION_DIGITS,
    FittedModel,
    LinearScore,
    fit_linear,
)
from sensemill.operators.coverage import sensed_days
from sensemill.operators.identity import build_study_calendar
from sensemill.operators.surveys import survey_days
from sensemill.session import materialize

logger = logging.getLogger(__name__)

DAYS_PER_WEEK = 7
OBSERVED_WEEKS = 2

_OUTPUT_COLUMNS = ("user_id", "part_code", "held_out", "dropped")


def build_dropout_features(
    dated_records: DataFrame,
    surveys: DataFrame,
    overview: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build sensor and survey features for the observed weeks and the ``dropped`` label, per participant enrolment."""
    if config.study_days < (OBSERVED_WEEKS + 1) * DAYS_PER_WEEK:
        raise ValueError("The study's last week must come after the observed ones")
    agg_exprs = {
        "sensed_days": "count(n_rows)",
        "sensor_days": "sum(n_sensors)",
        "survey_days": "count(n_surveys)",
    }
    feature_exprs = {
        f"{name}_week_{week + 1}": f"coalesce({expr} FILTER (WHERE (day_index - 1) DIV {DAYS_PER_WEEK} = {week}), 0)"
        for name, expr in agg_exprs.items()
        for week in range(OBSERVED_WEEKS)
    }
    observed_days = OBSERVED_WEEKS * DAYS_PER_WEEK
    feature_exprs["days_silent"] = (
        f"{observed_days} - max(if(n_rows > 0 AND day_index <= {observed_days}, day_index, 0))"
    )
    label_expr = f"count(n_rows) FILTER (WHERE day_index > {config.study_days - DAYS_PER_WEEK}) = 0"
    survey_counts = survey_days(surveys).selectExpr(
        "participantcode AS part_code", "day", "n AS n_surveys"
    )
    return (
        build_study_calendar(overview.filter("is_participant"))
        .join(survey_counts, ["part_code", "day"], "left")
        .join(sensed_days(dated_records, config), ["user_id", "day"], "left")
        .groupBy("user_id", "part_code", *to_named_columns(held_out=IS_HELD_OUT))
        .agg(*to_named_columns(dropped=label_expr, **feature_exprs))
    )


def fit_dropout_model(features: DataFrame) -> FittedModel:
    """Fit a logistic regression, predict each enrolment's dropout ``risk``, and evaluate ROC AUC on the held-out set."""
    df = materialize(features)
    class_count_exprs = (
        f"count_if({split} held_out AND {outcome} dropped)"
        for split in ("NOT", "")
        for outcome in ("", "NOT")
    )
    n_train_dropped, n_train_retained, n_test_dropped, n_test_retained = df.selectExpr(
        *class_count_exprs
    ).first()
    if n_train_dropped and n_train_retained:
        feature_cols = [name for name in df.columns if name not in _OUTPUT_COLUMNS]
        # With so few features, Newton's method needs far fewer passes than the gradient steps of LogisticRegression.
        score = fit_linear(
            GeneralizedLinearRegression(family="binomial", regParam=0.5),
            df,
            feature_cols,
            "dropped",
        )
    else:
        score = LinearScore(
            math.log((n_train_dropped + 1) / (n_train_retained + 1)), {}
        )
    predictions = df.selectExpr(
        *_OUTPUT_COLUMNS,
        f"round(1 / (1 + exp(-{score.expression()})), {PREDICTION_DIGITS}) AS risk",
    )
    auc = None
    if n_test_dropped and n_test_retained:
        test_df = predictions.filter("held_out").selectExpr(
            "risk", "double(dropped) AS label"
        )
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(test_df)
    metrics = {"n_held_out": n_test_dropped + n_test_retained, "auc": auc}
    logger.info("Drop-out model on held-out participants: %s", metrics)
    return FittedModel(score, predictions, metrics)
