"""Build the participant report, which measures survey compliance and sensor data completeness.

Each input table is read once. Daily counts are aggregated per account and surveys per participant code, then both are
joined to the enrolments and aggregated per participant. Per-account and per-code arrays are bounded by the number of
calendar days, and per-participant arrays hold only what the report outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, let, to_named_columns
from sensemill.functions.times import local_time
from sensemill.operators.coverage import (
    COUNT_ROLLUP_AGGS,
    is_core,
    compute_overall_span,
    sensed_day_count,
)
from sensemill.operators.identity import attach_participant
from sensemill.operators.sequences import find_consecutive_day_runs
from sensemill.operators.surveys import (
    DAY_ROLLUP_AGGS,
    survey_days,
    compute_survey_span,
    with_start_date,
)
from sensemill.schemas import SURVEY_STREAM

MISSING_DAY_COLUMNS = ("dates_no_ps", "days_no_ps", "dates_no_ps_idx")


def participant_report(
    daily_counts: DataFrame,
    surveys: DataFrame,
    enrolments: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return :func:`build_participant_summary` filtered to participants with at least one survey.

    Use :func:`format_list_columns` to prepare the result for spreadsheet export.
    """
    summary = build_participant_summary(daily_counts, surveys, enrolments, config)
    return summary.filter("has_survey").drop("has_survey", "misses_per_day")


def build_participant_summary(
    daily_counts: DataFrame,
    surveys: DataFrame,
    enrolments: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build one summary row per participant. See the README for column definitions.

    Accounts are evaluated independently: ``tot_days_ps`` counts a day twice if two accounts have data for it, and
    ``dates_no_ps`` lists a day that one account missed even if another covers it. ``misses_per_day`` counts the
    enrolments that missed each study day. An array is only collected if its column is selected.
    """
    code_filter = "FILTER (WHERE leads_code)"
    account_filter = "FILTER (WHERE leads_account)"
    miss_counts = (
        f"count_if(array_contains(missed.day_index, {day}))"
        for day in range(1, config.study_days + 1)
    )
    aggregates = to_named_columns(
        n_timed=f"sum(n_timed) {code_filter}",
        survey_runs=f"flatten(collect_list(survey_runs) {code_filter})",
        sensor_runs=f"flatten(collect_list(sensor_runs) {account_filter})",
        oldest_ema_rec="min(first_time)",
        latest_ema_rec="max(last_time)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        missed="flatten(sort_array(collect_list(struct(user_id, part_code, missed))).missed)",
        misses_per_day=f"array({', '.join(miss_counts)})",
        tot_days_ps=f"nullif(sum(array_size(core_days)) {account_filter}, 0)",
        start_date="min(start_date)",
        end_date=f"date_add(max(start_date), {config.study_days - 1})",
    )
    # A code or account can appear in several of a participant's enrolments. Flag the first to avoid double counting.
    previous_participant = "lag(part_code_harm) OVER (PARTITION BY user_id ORDER BY part_code_harm, part_code)"
    participants = (
        enrolments.filter("is_participant")
        .withColumns(
            columns(
                leads_code="row_number() OVER (PARTITION BY part_code ORDER BY user_id) = 1"
            )
        )
        .join(_summarize_codes(surveys, config), "part_code", "left")
        .withColumns(
            columns(
                leads_account=f"{previous_participant} IS DISTINCT FROM part_code_harm"
            )
        )
        .join(_summarize_accounts(daily_counts, config), "user_id", "left")
        .withColumns(columns(missed=_missing_days_expr(config)))
        .groupBy("part_code_harm")
        .agg(*aggregates)
    )
    return participants.select(
        "part_code_harm",
        *to_named_columns(
            has_survey="n_timed IS NOT NULL",
            misses_per_day="if(start_date IS NULL, NULL, misses_per_day)",
            **_compliance_exprs("coalesce(n_timed, 0)", config),
            all_windows=_group_runs_by_sensor(
                "sort_array(concat(survey_runs, sensor_runs))"
            ),
            oldest_ema_rec="oldest_ema_rec",
            latest_ema_rec="latest_ema_rec",
            oldest_ps_rec=local_time("first_ts", config.zone),
            latest_ps_rec=local_time("last_ts", config.zone),
            dates_no_ps="if(start_date IS NULL, NULL, missed.day)",
            days_no_ps="bigint(size(missed))",
            dates_no_ps_idx="if(start_date IS NULL, NULL, missed.day_index)",
        ),
        "tot_days_ps",
        "start_date",
        "end_date",
    )


def compute_survey_compliance(
    surveys: DataFrame, enrolments: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the report's three compliance metrics for each participant with a survey, timestamped or not."""
    code_counts = surveys.groupBy("participantcode").agg(
        *to_named_columns(n_timed="count(datestamp)")
    )
    joined = attach_participant(code_counts, enrolments, "participantcode", "inner")
    return joined.groupBy("part_code_harm").agg(
        *to_named_columns(**_compliance_exprs("sum(n_timed)", config))
    )


def count_participant_sensed_days(
    dated_records: DataFrame,
    enrolments: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the report's ``tot_days_ps`` for every participant. It is null for those without core sensor data."""
    joined = attach_participant(
        sensed_day_count(dated_records, config), enrolments, "user_id", "right"
    )
    return joined.groupBy("part_code_harm").agg(
        *to_named_columns(tot_days_ps="sum(recorded_days)")
    )


def compute_participant_spans(
    records: DataFrame,
    surveys: DataFrame,
    enrolments: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the report's first and last survey and sensor timestamps for each participant with a survey."""
    survey_spans = (
        attach_participant(
            compute_survey_span(surveys), enrolments, "participantcode", "inner"
        )
        .groupBy("part_code_harm")
        .agg(
            *to_named_columns(
                oldest_ema_rec="min(first_time)", latest_ema_rec="max(last_time)"
            )
        )
    )
    first, last = (
        local_time(ts_expr, config.zone)
        for ts_expr in ("min(first_ts)", "max(last_ts)")
    )
    sensor_spans = (
        attach_participant(
            compute_overall_span(records), enrolments, "user_id", "inner"
        )
        .groupBy("part_code_harm")
        .agg(*to_named_columns(oldest_ps_rec=first, latest_ps_rec=last))
    )
    return survey_spans.join(sensor_spans, "part_code_harm", "left")


def with_present_days(summary: DataFrame) -> DataFrame:
    """Add ``dates_ps_idx``, the 1-based indexes of the study days that none of a participant's enrolments missed."""
    present_days = "transform(misses_per_day, (misses, position) -> if(misses = 0, position + 1, NULL))"
    return summary.withColumns(columns(dates_ps_idx=f"array_compact({present_days})"))


def format_list_columns(report: DataFrame) -> DataFrame:
    """Format array columns as comma-separated strings, and ``all_windows`` as sorted ``SENSOR:first/last`` items."""
    arrays = {
        name: f"cast({name} AS array<string>)"
        for name, dtype in report.dtypes
        if dtype.startswith("array")
    }
    if "all_windows" in report.columns:
        run_labels = "zip_with(own.value.min, own.value.max, (a, b) -> concat(own.key, ':', string(a), '/', string(b)))"
        arrays["all_windows"] = (
            f"sort_array(flatten(transform(map_entries(all_windows), own -> {run_labels})))"
        )
    return report.withColumns(
        columns(**{name: f"array_join({items}, ',')" for name, items in arrays.items()})
    )


def _compliance_exprs(survey_count: str, config: StudyConfig) -> dict[str, str]:
    """Build the SQL expressions for the survey compliance columns.

    Tutorial surveys are subtracted once per participant, not per code. Extra surveys make ``ema_missed`` negative.
    """
    answered = f"({survey_count} - {config.tutorial_surveys})"
    missed = f"({config.expected_surveys} - {answered})"
    missed_pct = f"round({missed} * 100 / {config.expected_surveys}, 2)"
    return {"ema_count": answered, "ema_missed": missed, "ema_missed_pct": missed_pct}


def _summarize_codes(surveys: DataFrame, config: StudyConfig) -> DataFrame:
    """Aggregate surveys per ``part_code`` into a start date, count, time span and runs of consecutive days."""
    daily_surveys = with_start_date(survey_days(surveys), config)
    run_struct = f"struct('{SURVEY_STREAM}' AS sensor, first_day, last_day)"
    aggregates = to_named_columns(
        start_date="min(start_date)",
        n_timed="sum(if(first_day IS NULL, 0, n))",
        first_time="min(first_time)",
        last_time="max(last_time)",
        survey_runs=f"collect_list({run_struct}) FILTER (WHERE first_day IS NOT NULL)",
    )
    runs = find_consecutive_day_runs(
        daily_surveys,
        ["participantcode"],
        start_date="min(start_date)",
        **DAY_ROLLUP_AGGS,
    )
    return (
        runs.groupBy("participantcode")
        .agg(*aggregates)
        .withColumnRenamed("participantcode", "part_code")
    )


def _summarize_accounts(daily_counts: DataFrame, config: StudyConfig) -> DataFrame:
    """Compute each account's time span, runs of consecutive days and days with core data in a single shuffle."""
    core_days = (
        f"collect_list(sequence(first_day, last_day)) FILTER (WHERE {is_core(config)})"
    )
    aggregates = to_named_columns(
        sensor_runs="collect_list(struct(sensor, first_day, last_day))",
        core_days=f"array_distinct(flatten({core_days}))",
        **COUNT_ROLLUP_AGGS,
    )
    runs = find_consecutive_day_runs(
        daily_counts.repartition("user_id"), ["user_id", "sensor"], **COUNT_ROLLUP_AGGS
    )
    return runs.groupBy("user_id").agg(*aggregates)


def _missing_days_expr(config: StudyConfig) -> str:
    """Build the SQL expression for an enrolment's study days that are not in its account's ``core_days``."""
    study_days = f"sequence(start_date, date_add(start_date, {config.study_days - 1}))"
    missing_days = (
        f"array_except(coalesce({study_days}, array()), coalesce(core_days, array()))"
    )
    return f"transform({missing_days}, day -> named_struct('day', day, 'day_index', datediff(day, start_date) + 1))"


def _group_runs_by_sensor(sorted_runs: str) -> str:
    bounds = let(
        "own",
        "filter(runs, run -> run.sensor = name)",
        "struct(own.first_day AS min, own.last_day AS max)",
    )
    entries = f"transform(array_distinct(runs.sensor), name -> struct(name, {bounds}))"
    return let(
        "runs", sorted_runs, f"if(size(runs) = 0, NULL, map_from_entries({entries}))"
    )
