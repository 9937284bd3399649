"""Jobs that derive behavioural features, data quality metrics and models from sensor records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensemill.models import dropout, mood, profiles
from sensemill.operators import behavior, context, estimates, places
from sensemill.sources.study_data import open_study


def daily_behavior_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute steps, screen use and distance travelled per account and day."""
    study = open_study(spark, folder)
    return behavior.daily_behavior_features(study.records(), study.config)


def daily_communication(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls, messages and contacts per Android account and day, deduplicating overlapping dumps."""
    study = open_study(spark, folder)
    return behavior.daily_communication(study.events(), study.config)


def harmonize_call_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the call log with iOS and Android call types mapped to a common set of values."""
    return behavior.harmonize_call_types(
        open_study(spark, folder).table("call_log").drop("loaded_on")
    )


def survey_context_features(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each survey with sensor features from the preceding three hours."""
    study = open_study(spark, folder)
    return context.build_survey_context_features(
        study.records(), study.surveys(), study.enrolments(), study.config
    )


def missed_location_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Count daytime location pings not followed by a fix within one minute, per account and day."""
    study = open_study(spark, folder)
    return context.count_missed_location_pings(study.records(), study.config)


def frequent_places(spark: SparkSession, folder: str) -> DataFrame:
    """Find each account's frequently visited places."""
    study = open_study(spark, folder)
    return places.find_frequent_places(study.records(), study.config)


def approx_nearby_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct Bluetooth device counts per account and study-wide, both monthly and overall."""
    study = open_study(spark, folder)
    return estimates.estimate_nearby_devices(study.records(), study.config)


def approx_sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the typical and worst-case gap between consecutive records of each sensor."""
    return estimates.estimate_sampling_gaps(open_study(spark, folder).records())


def approx_upload_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate event upload latency per platform and month."""
    study = open_study(spark, folder)
    return estimates.estimate_upload_delay(study.events(), study.config)


def dropout_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each enrolment's risk of sending no data in its last week. Holdout metrics are logged."""
    study = open_study(spark, folder)
    features = dropout.build_dropout_features(
        study.dated_records(), study.surveys(), study.overview(), study.config
    )
    return dropout.fit_dropout_model(features).predictions


def mood_from_sensing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported mood and the sensor-based prediction for each survey day. Holdout metrics are logged."""
    study = open_study(spark, folder)
    features = mood.build_mood_features(
        study.records(), study.surveys(), study.enrolments(), study.config
    )
    return mood.fit_mood_model(features).predictions


def coverage_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrolment's daily coverage pattern and its cluster assignment."""
    study = open_study(spark, folder)
    return profiles.cluster_patterns(
        profiles.build_coverage_patterns(
            study.dated_records(), study.overview(), study.config
        )
    )
