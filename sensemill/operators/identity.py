"""Participant identity resolution and study windows.

Sensor rows are keyed by *account* (``user_id``) and surveys by *code* (``participantcode``). An *enrolment* pairs an
account with a code (``part_code``). A *participant* (``part_code_harm``) is the prefix of a well-formed code, so
``MC_1001_a`` and ``MC_1001_b`` are the same person. Accounts and codes have a many-to-many relationship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import identifier, matches, to_named_columns
from sensemill.functions.identifiers import extract_participant_code, unwrap_object_id
from sensemill.operators.combine import join_lookup
from sensemill.operators.surveys import compute_study_start_dates, survey_days


def enrolments(accounts: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return the distinct (code, account) pairs in the coaching app's export, with their participant.

    ``is_participant`` is true if the code matches the participant pattern, and null for an account without a code.
    """
    return accounts.selectExpr(
        "nickname AS part_code",
        f"{extract_participant_code('nickname', config.participant_pattern)} AS part_code_harm",
        f"{unwrap_object_id('object_id')} AS user_id",
        f"{matches('nickname', config.participant_pattern)} AS is_participant",
    ).distinct()


def build_participant_overview(
    enrolled: DataFrame, surveys: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each enrolment to its code's study window. ``start_date`` and ``end_date`` are null if it has none."""
    windows = compute_study_start_dates(survey_days(surveys), config).selectExpr(
        "participantcode AS part_code",
        "start_date",
        f"date_add(start_date, {config.study_days - 1}) AS end_date",
    )
    return join_lookup(enrolled, windows, ["part_code"], "left")


def build_study_calendar(overview: DataFrame) -> DataFrame:
    """Return one row per enrolment and study day, with ``day`` and a 1-based ``day_index``."""
    days = overview.selectExpr(
        "*", "posexplode(sequence(start_date, end_date)) AS (position, day)"
    )
    return days.selectExpr(
        "user_id", "part_code", "part_code_harm", "day", "position + 1 AS day_index"
    )


def compute_participant_study_windows(overview: DataFrame) -> DataFrame:
    """Return each participant's earliest start date and latest end date.

    For a participant with several codes, the range can span more than one study window.
    """
    bounds = to_named_columns(start_date="min(start_date)", end_date="max(end_date)")
    return overview.filter("is_participant").groupBy("part_code_harm").agg(*bounds)


def attach_participant(
    df: DataFrame, enrolled: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Add ``part_code_harm`` by joining on ``user_id`` or ``participantcode``, once per matching participant.

    The lookup is deduplicated, so shared codes and participants with several codes do not cause join fan-out. If
    the lookup is too large to broadcast, adaptive query execution splits skewed keys across several tasks.
    """
    enrolment_key = {"user_id": "user_id", "participantcode": "part_code"}[join_key]
    lookup = (
        enrolled.filter("is_participant")
        .selectExpr(f"{enrolment_key} AS {join_key}", "part_code_harm")
        .distinct()
    )
    return df.join(lookup, join_key, how)


def join_study_windows(
    df: DataFrame, windows: DataFrame, join_key: str, day_expr: str
) -> DataFrame:
    """Join each row to every study window that matches on ``join_key`` and contains ``day_expr``.

    Adds ``part_code``, ``part_code_harm`` and ``day_index``. Unmatched rows are dropped.
    """
    matched = df.join(windows, join_key).filter(
        f"{day_expr} BETWEEN start_date AND end_date"
    )
    study_cols = (
        "part_code",
        "part_code_harm",
        f"datediff({day_expr}, start_date) + 1 AS day_index",
    )
    return matched.selectExpr(*map(identifier, df.columns), *study_cols)
