"""Jobs that resolve accounts and codes to participants and compute their study windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensemill.functions.times import local_time
from sensemill.operators import accounts, coaching, identity, surveys
from sensemill.schemas import OVERVIEW, SURVEY_STREAM, VARIABLES
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import StoredStudy, open_study


def harmonize_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (code, account) pairs with their harmonized participant code."""
    return open_study(spark, folder).enrolments()


def study_start(spark: SparkSession, folder: str) -> DataFrame:
    """Return each code's study start date, defined as the date of its first survey after the tutorial."""
    study = open_study(spark, folder)
    return surveys.compute_study_start_dates(
        surveys.survey_days(study.surveys()), study.config
    )


def participant_overview(
    spark: SparkSession, folder: str, store_root: str | None = None
) -> DataFrame:
    """Overwrite the ``overview`` table of enrolments, participants and study windows, and return it.

    By default, the table is written to the study's own store, or to a new store if the study is a dump.
    """
    study = open_study(spark, folder)
    store = (
        study.store
        if isinstance(study, StoredStudy) and not store_root
        else StudyStore.at(spark, store_root)
    )
    store.replace(OVERVIEW, study.overview())
    return store.read(OVERVIEW)


def participant_study_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's first and last study day across all their codes."""
    return identity.compute_participant_study_windows(
        open_study(spark, folder).overview()
    )


def study_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and index of each study day for every enrolment that has a study window."""
    return identity.build_study_calendar(open_study(spark, folder).overview()).drop(
        "part_code_harm"
    )


def attach_participant(spark: SparkSession, folder: str) -> DataFrame:
    """Return every sensor record and survey with its account or code, local time and participant, if any."""
    study = open_study(spark, folder)
    enrolments_df = study.enrolments()
    local_time_expr = local_time("ts", study.config.zone)
    records_df = identity.attach_participant(study.records(), enrolments_df, "user_id")
    surveys_df = identity.attach_participant(
        study.surveys(), enrolments_df, "participantcode"
    )
    return records_df.selectExpr(
        "sensor",
        "user_id AS owner",
        f"{local_time_expr} AS local_time",
        "part_code_harm",
    ).union(
        surveys_df.selectExpr(
            f"'{SURVEY_STREAM}'", "participantcode", "datestamp", "part_code_harm"
        )
    )


def discharge_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hospital discharge dates entered in the coaching app for each account."""
    study = open_study(spark, folder)
    return coaching.extract_discharge_dates(study.table(VARIABLES), study.config)


def study_start_vs_discharge(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each enrolment's study start and hospital discharge dates to find windows shifted by skipped surveys."""
    return coaching.compute_discharge_lag(
        open_study(spark, folder).overview(), discharge_dates(spark, folder)
    )


def trim_variable_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coaching variables with each history truncated to its most recent characters."""
    study = open_study(spark, folder)
    return coaching.trim_variable_history(study.table(VARIABLES), study.config)


def multi_device_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find iOS accounts that used multiple devices and flag concurrent use."""
    return accounts.find_multi_device_accounts(open_study(spark, folder).events())


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that share a device or participant and would otherwise be double-counted."""
    study = open_study(spark, folder)
    return accounts.find_linked_accounts(study.enrolments(), study.events())


def mistyped_code_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match survey codes that belong to no account to the most likely enrolled code."""
    study = open_study(spark, folder)
    return accounts.match_mistyped_codes(study.surveys(), study.accounts())
