"""Jobs for the participant report, its sections and derived cohort charts. Arrays are output as comma-separated strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensemill.operators import cohort, report
from sensemill.operators.coverage import is_core, count_missing_per_participant
from sensemill.operators.report import format_list_columns
from sensemill.sources.outputs import write_output
from sensemill.sources.study_data import StudyData, open_study


def participant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's survey compliance, sensing spans, runs of consecutive days with data and missing study days."""
    return format_list_columns(nested_participant_report(spark, folder))


def nested_participant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the participant report with array columns and ``all_windows`` as a map from sensor to run start and end dates."""
    study = open_study(spark, folder)
    return report.participant_report(
        study.daily_counts(), study.surveys(), study.enrolments(), study.config
    )


def survey_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Count each participant's completed and missed surveys."""
    study = open_study(spark, folder)
    return report.compute_survey_compliance(
        study.surveys(), study.enrolments(), study.config
    )


def participant_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the local times of the first and last survey and sensor record for each participant in the report."""
    study = open_study(spark, folder)
    return report.compute_participant_spans(
        study.records(), study.surveys(), study.enrolments(), study.config
    )


def coverage_windows_map(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the report's ``all_windows`` map into one row per participant and sensor, listing run start and end dates."""
    exploded_df = nested_participant_report(spark, folder).selectExpr(
        "*", "explode(all_windows) AS (sensor, runs)"
    )
    bounds_df = exploded_df.selectExpr(
        "part_code_harm", "sensor", "runs.min AS first_days", "runs.max AS last_days"
    )
    return format_list_columns(bounds_df)


def participant_sensed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count each participant's days with core sensor data, summed over their accounts; null if there are none."""
    study = open_study(spark, folder)
    return report.count_participant_sensed_days(
        study.dated_records(), study.enrolments(), study.config
    )


def missing_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant's study days without core sensor data and the indices of the covered days."""
    summary_df = report.with_present_days(
        _build_core_summary(open_study(spark, folder))
    )
    return format_list_columns(
        summary_df.select("part_code_harm", *report.MISSING_DAY_COLUMNS, "dates_ps_idx")
    )


def present_day_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the indices of the study days on which none of a participant's enrolments is missing core sensor data."""
    return missing_day_summary(spark, folder).select("part_code_harm", "dates_ps_idx")


def study_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drop-out curve: counts of participants with core sensor data and enrolments without, per study day."""
    study = open_study(spark, folder)
    missing_counts_df = count_missing_per_participant(
        study.dated_records(), study.overview(), study.config
    )
    return cohort.compute_study_day_coverage(missing_counts_df, study.config)


def study_day_coverage_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the drop-out curve to one row per study day and category (present or missing)."""
    return cohort.unpivot_coverage(study_day_coverage(spark, folder))


def sensed_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a five-bin histogram of sensed days per participant."""
    return cohort.build_sensed_days_histogram(_compute_cohort_totals(spark, folder))


def missed_pct_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build ten-bin and four-bin histograms of the percentage of surveys missed per participant."""
    return cohort.build_missed_pct_histogram(survey_compliance(spark, folder))


def coverage_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box-plot statistics for the cohort's sensed days and missed surveys."""
    return cohort.compute_box_plot_stats(_compute_cohort_totals(spark, folder))


def cohort_yield_charts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the bar values of all cohort charts, partitioned by chart, and return them."""
    study = open_study(spark, folder)
    cohort_report_df = _build_core_summary(study).filter("has_survey")
    return write_output(
        cohort.build_yield_charts(cohort_report_df, study.config),
        output,
        partition_by="chart",
    )


def _build_core_summary(study: StudyData) -> DataFrame:
    """Build the participant summary from core sensors only, since sensed and missing days do not depend on the others."""
    core_counts_df = study.daily_counts().filter(is_core(study.config))
    return report.build_participant_summary(
        core_counts_df, study.surveys(), study.enrolments(), study.config
    )


def _compute_cohort_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute only the report's per-participant counts, without building runs or array columns."""
    return survey_compliance(spark, folder).join(
        participant_sensed_days(spark, folder), "part_code_harm"
    )
