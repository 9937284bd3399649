"""Jobs that measure data coverage over time for each account and participant code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensemill.operators import coverage, surveys
from sensemill.operators.decoding import extract_sensor_timestamps
from sensemill.sources.study_data import open_study


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count records per account, sensor and local day, with each day's first and last timestamp."""
    return open_study(spark, folder).daily_counts()


def stream_span(
    spark: SparkSession, folder: str, sensor: str | None = None
) -> DataFrame:
    """Return the first and last timestamp per account and sensor, optionally filtered to one sensor."""
    return coverage.stream_span(
        coverage.filter_by_sensor(open_study(spark, folder).records(), sensor)
    )


def overall_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's first and last timestamp across all timestamped sensors."""
    return coverage.compute_overall_span(open_study(spark, folder).records())


def survey_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last survey time per participant code."""
    return surveys.compute_survey_span(open_study(spark, folder).surveys())


def sensed_day_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days on which each account sent core sensor data, ordered by account."""
    study = open_study(spark, folder)
    return coverage.sensed_day_count(study.dated_records(), study.config).orderBy(
        "user_id"
    )


def sensing_windows(
    spark: SparkSession, folder: str, sensor: str | None = None
) -> DataFrame:
    """Find runs of consecutive days with data per account and sensor, optionally filtered to one sensor."""
    return coverage.sensing_windows(
        coverage.filter_by_sensor(open_study(spark, folder).daily_counts(), sensor)
    )


def survey_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days with a survey per participant code."""
    return surveys.compute_survey_windows(
        surveys.survey_days(open_study(spark, folder).surveys())
    )


def all_stream_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive days for every sensor and for surveys, labelled by participant."""
    study = open_study(spark, folder)
    return coverage.compute_all_stream_windows(
        study.daily_counts(), study.surveys(), study.enrolments()
    )


def missing_sensing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the study days on which an account sent no core sensor data, ordered by account and date."""
    study = open_study(spark, folder)
    return (
        coverage.find_missing_days(
            study.dated_records(), study.overview(), study.config
        )
        .selectExpr(
            "user_id", "part_code", "day AS missing_date", "day_index AS day_position"
        )
        .orderBy("user_id", "missing_date", "part_code")
    )


def hourly_sensing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the daytime hours in each enrolment's study window when its account sent no core sensor data."""
    study = open_study(spark, folder)
    return coverage.compute_hourly_gaps(study.records(), study.overview(), study.config)


def days_recovered_by_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find the missing study days that decoding the event log would backfill."""
    study = open_study(spark, folder)
    config = study.config
    new_records = coverage.dated_records(
        extract_sensor_timestamps(study.events(), config.core_sensors, config), config
    )
    return coverage.find_recovered_days(
        study.dated_records(), new_records, study.overview(), config
    )
