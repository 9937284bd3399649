"""End-to-end incremental refresh of an ongoing study, from its raw folder to its stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.functions.expressions import to_named_columns
from sensemill.ingest.daily_summary import refresh_daily_summary
from sensemill.ingest.study_folder import ingest_study_folder
from sensemill.operators.identity import attach_participant
from sensemill.operators.report import participant_report
from sensemill.schemas import OVERVIEW, REPORT
from sensemill.session import run_concurrently
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import (
    StoredStudy,
    read_incremental_records,
    encode_sensor_versions,
)
from sensemill.sources.uploads import Uploads


def refresh_study(
    store: StudyStore, raw_folder: str, finished: Uploads | None = None
) -> DataFrame:
    """Ingest new data, rewrite the overview and report, and return the changes for each reported participant.

    The before and after metrics both use the daily summary and the current study windows, so sensor rows from
    previous refreshes are not rescanned.

    Args:
        finished: Uploads to exclude because their rows were loaded into the store by other means.

    Returns:
        ``ema_count``, ``n_new_rows`` for the timestamped sensors, and ``days_no_ps`` and ``tot_days_ps``, both with
        their previous values in ``_before`` columns.
    """
    study = StoredStudy(store)
    refresh_daily_summary(store)
    prev_versions = encode_sensor_versions(store)
    prev_counts = study.daily_counts()
    ingest_study_folder(store, raw_folder, finished=finished)
    refresh_daily_summary(store)
    write_report(store)

    new_counts = (
        read_incremental_records(store, prev_versions, encode_sensor_versions(store))
        .groupBy("user_id")
        .count()
    )
    participant_counts = attach_participant(
        new_counts, study.enrolments(), "user_id", "inner"
    )
    prev_report = participant_report(
        prev_counts, study.surveys(), study.enrolments(), study.config
    )
    return (
        store.read(REPORT)
        .join(
            prev_report.selectExpr(
                "part_code_harm", "days_no_ps AS missed", "tot_days_ps AS sensed"
            ),
            "part_code_harm",
        )
        .join(
            participant_counts.groupBy("part_code_harm").agg(
                *to_named_columns(gained="sum(count)")
            ),
            "part_code_harm",
            "left",
        )
        .selectExpr(
            "part_code_harm",
            "ema_count",
            "coalesce(gained, 0) AS n_new_rows",
            "missed AS days_no_ps_before",
            "days_no_ps",
            "coalesce(sensed, 0) AS tot_days_ps_before",
            "coalesce(tot_days_ps, 0) AS tot_days_ps",
        )
    )


def write_report(store: StudyStore, batch: str = "") -> None:
    """Recompute and overwrite ``overview`` and ``participant_report`` from the store's current tables."""
    study = StoredStudy(store)
    report = participant_report(
        study.daily_counts(), study.surveys(), study.enrolments(), study.config
    )
    tables = {OVERVIEW: study.overview(), REPORT: report}
    run_concurrently(
        store.spark, lambda table: store.replace(table, tables[table], batch), tables
    )
