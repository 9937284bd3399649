"""Prediction of daily self-reported mood from the same day's phone sensor data."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import to_named_columns, is_in
from sensemill.functions.times import local_day
from sensemill.models.fitting import (
    IS_HELD_OUT,
    PREDICTION_DIGITS,
    FittedModel,
    LinearScore,
    fit_linear,
)
from sensemill.operators.identity import attach_participant
from sensemill.session import materialize

logger = logging.getLogger(__name__)

_SENSORS = ("STEPS", "STEPS_IOS", "ACTIVITY", "SCREEN", "CALL_LOG", "BLUETOOTH")
_HAS_STEPS = "sensor IN ('STEPS', 'STEPS_IOS') AND steps >= 0"

# Additive aggregates per account and day, so they can be rolled up across accounts that share a participant code.
_DAILY_TOTALS = {
    "steps": f"sum(steps) FILTER (WHERE {_HAS_STEPS})",
    "step_intervals": f"count_if({_HAS_STEPS})",
    "activities": "count_if(sensor = 'ACTIVITY' AND activity IS NOT NULL)",
    "moving": "count_if(sensor = 'ACTIVITY' AND activity IN ('walking', 'running', 'cycling'))",
    "unlocks": "count_if(sensor = 'SCREEN' AND NOT lockstate)",
    "calls": "count_if(sensor = 'CALL_LOG')",
    "sightings": "count_if(sensor = 'BLUETOOTH' AND bt_address IS NOT NULL)",
}

# Data volume varies widely between phones, so rates are more informative than totals.
_FEATURES = {
    "has_steps": "int(step_intervals > 0)",
    "log_pace": "log1p(try_divide(steps, step_intervals))",
    "log_pace_squared": "pow(log1p(try_divide(steps, step_intervals)), 2)",
    "moving_share": "try_divide(moving, activities)",
    **{
        f"log_{name}": f"log1p({name})"
        for name in ("steps", "unlocks", "calls", "sightings")
    },
}

# Midpoint of the response scale, used as the prediction when there is no training data.
NEUTRAL_MOOD = 4.0

_OUTPUT_COLUMNS = ("participantcode", "day", "held_out", "mood")


def build_mood_features(
    records: DataFrame,
    surveys: DataFrame,
    enrolments: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the mean mood and the sensor features for each participant code and day with a mood response."""
    daily_mood = (
        surveys.filter("datestamp IS NOT NULL AND mood IS NOT NULL")
        .groupBy("participantcode", *to_named_columns(day="date(datestamp)"))
        .agg(*to_named_columns(mood="avg(mood)"))
    )
    sensor_totals = (
        records.filter(is_in("sensor", _SENSORS))
        .groupBy("user_id", *to_named_columns(day=local_day("ts", config.zone)))
        .agg(*to_named_columns(**_DAILY_TOTALS))
        .join(
            enrolments.selectExpr("user_id", "part_code AS participantcode"), "user_id"
        )
        .groupBy("participantcode", "day")
        .agg(*to_named_columns(**{name: f"sum({name})" for name in _DAILY_TOTALS}))
    )
    return (
        attach_participant(daily_mood, enrolments, "participantcode", "inner")
        .join(sensor_totals, ["participantcode", "day"], "left")
        .selectExpr("*", f"{IS_HELD_OUT} AS held_out")
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"coalesce({expr}, 0) AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def fit_mood_model(features: DataFrame) -> FittedModel:
    """Fit a ridge regression, predict every row, and compare the held-out RMSE with a baseline that predicts the mean."""
    df = materialize(features)
    mean_mood, has_variance = (
        df.filter("NOT held_out")
        .selectExpr("avg(mood)", "min(mood) < max(mood)")
        .first()
    )
    baseline = LinearScore(NEUTRAL_MOOD if mean_mood is None else mean_mood, {})
    feature_cols = [name for name in df.columns if name not in _OUTPUT_COLUMNS]
    score = (
        fit_linear(
            LinearRegression(regParam=0.001, solver="normal"), df, feature_cols, "mood"
        )
        if has_variance
        else baseline
    )
    predictions = df.selectExpr(
        *_OUTPUT_COLUMNS,
        f"round({score.expression()}, {PREDICTION_DIGITS}) AS predicted",
    )
    metric_exprs = to_named_columns(
        n_held_out="count(*)",
        rmse="sqrt(avg(pow(mood - predicted, 2)))",
        baseline_rmse=f"sqrt(avg(pow(mood - {baseline.expression()}, 2)))",
    )
    metrics = predictions.filter("held_out").agg(*metric_exprs).first().asDict()
    logger.info("Mood model on held-out participants: %s", metrics)
    return FittedModel(score, predictions, metrics)
