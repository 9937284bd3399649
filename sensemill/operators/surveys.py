"""Aggregate survey response times per participant code.

A *survey* has a ``participantcode`` and a ``datestamp``, which is in local time and null if the exported value was
not a valid timestamp. Ranks and runs are derived from :func:`survey_days` to avoid sorting individual surveys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, literal, to_named_columns
from sensemill.functions.times import parse_datestamp
from sensemill.operators.combine import union_by_name
from sensemill.operators.sequences import find_consecutive_day_runs

REQUIRED_COLUMNS = ("participantcode", "datestamp")

# Aggregations that roll up the output of survey_days, or any DataFrame with the same metric columns.
DAY_ROLLUP_AGGS = {
    "n": "sum(n)",
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
}

_SPAN_AGGS = {"first_time": "min(datestamp)", "last_time": "max(datestamp)"}


def union_survey_versions(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the exports of all questionnaire versions by column name and parse their datestamps."""
    for version, df in exports.items():
        if missing := [name for name in REQUIRED_COLUMNS if name not in df.columns]:
            raise ValueError(
                f"The survey export {version!r} lacks the columns {missing}"
            )
    surveys = union_by_name(
        df.selectExpr(f"{literal(version)} AS version", "*")
        for version, df in exports.items()
    )
    return surveys.withColumns(columns(datestamp=parse_datestamp("datestamp")))


def survey_days(surveys: DataFrame) -> DataFrame:
    """Aggregate surveys per code and day into ``n``, ``first_time`` and ``last_time``.

    Surveys without a timestamp are grouped under a null day.
    """
    return (
        surveys.filter("participantcode IS NOT NULL")
        .groupBy("participantcode", *to_named_columns(day="date(datestamp)"))
        .agg(*to_named_columns(n="count(*)", **_SPAN_AGGS))
    )


def with_start_date(
    daily_surveys: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``start_date``, the date of each code's first survey after the tutorial.

    Surveys without a timestamp sort first, so they can leave a code with a null ``start_date``.
    """
    is_start_day = f"so_far > {config.tutorial_surveys} AND so_far - n <= {config.tutorial_surveys}"
    return (
        daily_surveys.selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY participantcode ORDER BY day NULLS FIRST) AS so_far",
        )
        .selectExpr(
            "*",
            f"min(if({is_start_day}, day, NULL)) OVER (PARTITION BY participantcode) AS start_date",
        )
        .drop("so_far")
    )


def compute_study_start_dates(
    daily_surveys: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ``start_date`` of each code that has one."""
    return (
        with_start_date(daily_surveys, config)
        .filter("day = start_date")
        .select("participantcode", "start_date")
    )


def compute_survey_span(surveys: DataFrame) -> DataFrame:
    """Return each code's ``first_time`` and ``last_time``, including tutorial surveys."""
    return surveys.groupBy("participantcode").agg(*to_named_columns(**_SPAN_AGGS))


def compute_survey_windows(daily_surveys: DataFrame) -> DataFrame:
    """Return each code's runs of consecutive days with a survey."""
    return find_consecutive_day_runs(
        daily_surveys.filter("day IS NOT NULL"), ["participantcode"]
    )


def survey_progress(
    daily_surveys: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each code's timestamped survey count, latest survey time, start date and count in the study window."""
    aggregates = to_named_columns(
        n_surveys="sum(if(day IS NULL, 0, n))",
        last_time="max(last_time)",
        start_date="min(start_date)",
        n_in_window=f"sum(if(datediff(day, start_date) BETWEEN 0 AND {config.study_days - 1}, n, 0))",
    )
    return (
        with_start_date(daily_surveys, config)
        .groupBy("participantcode")
        .agg(*aggregates)
    )
