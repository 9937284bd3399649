"""Daily and hourly sensor data coverage.

*Records* are sensor rows with ``user_id``, ``sensor`` and the timestamp ``ts``. They are pre-aggregated to
:func:`daily_counts` before the shuffle, so even a heavily skewed account contributes rows only in proportion to its
days. Parameters named ``daily`` take those counts, either freshly computed or read from the stored summary.
Parameters named ``dated`` also accept the output of :func:`dated_records`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, literal, to_named_columns, is_in
from sensemill.functions.times import local_day, local_hour
from sensemill.operators.identity import attach_participant, build_study_calendar
from sensemill.operators.sequences import find_consecutive_day_runs
from sensemill.operators.surveys import survey_days, compute_survey_windows
from sensemill.schemas import SURVEY_STREAM, TIMED_SENSORS

# Aggregations that roll up daily_counts, or any DataFrame with the same measure columns.
COUNT_ROLLUP_AGGS = {
    "n": "sum(n)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
}

_SPAN_AGGS = {"first_ts": "min(ts)", "last_ts": "max(ts)"}


def is_core(config: StudyConfig) -> str:
    """Return a SQL predicate matching the core sensors, whose data makes a day count as sensed."""
    return is_in("sensor", config.core_sensors)


def is_daytime(config: StudyConfig) -> str:
    """Return a SQL predicate matching records in the local daytime hours, when phones are expected to report."""
    return is_in(local_hour("ts", config.zone), range(*config.daytime_hours))


def filter_by_sensor(df: DataFrame, sensor: str | None) -> DataFrame:
    """Filter to one timestamped sensor (case-insensitive), or return all rows if ``sensor`` is ``None``.

    Raises:
        ValueError: If ``sensor`` is not in ``TIMED_SENSORS``.
    """
    if sensor is None:
        return df
    if sensor.upper() not in TIMED_SENSORS:
        raise ValueError(
            f"Unknown sensor {sensor!r}; choose from {list(TIMED_SENSORS)}"
        )
    return df.filter(f"sensor = '{sensor.upper()}'")


def select_core_records(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``user_id, sensor, ts`` of the timed rows of the core sensors."""
    return records.filter(f"{is_core(config)} AND ts IS NOT NULL").select(
        "user_id", "sensor", "ts"
    )


def dated_records(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Project each timestamped record to the :func:`daily_counts` schema with ``n = 1``.

    Callers that already group by day can use this instead of the aggregated counts to save a shuffle.
    """
    day_expr = f"{local_day('ts', config.zone)} AS day"
    timed_records = records.filter("ts IS NOT NULL")
    return timed_records.selectExpr(
        "user_id", "sensor", day_expr, "1L AS n", "ts AS first_ts", "ts AS last_ts"
    )


def daily_counts(records: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return the row count ``n``, ``first_ts`` and ``last_ts`` per account, sensor and local day."""
    return (
        dated_records(records, config)
        .groupBy("user_id", "sensor", "day")
        .agg(*to_named_columns(**COUNT_ROLLUP_AGGS))
    )


def stream_span(records: DataFrame) -> DataFrame:
    """Return the first and last timestamp per account and sensor, ignoring gaps."""
    return records.groupBy("user_id", "sensor").agg(*to_named_columns(**_SPAN_AGGS))


def compute_overall_span(records: DataFrame) -> DataFrame:
    """Return the first and last timestamp per account across all sensors."""
    return records.groupBy("user_id").agg(*to_named_columns(**_SPAN_AGGS))


def sensed_days(dated: DataFrame, config: StudyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Return ``n_rows`` and ``n_sensors`` for each account and day with core sensor data."""
    n_sensors = " + ".join(
        f"max(int(sensor = {literal(sensor)}))" for sensor in config.core_sensors
    )
    aggs = to_named_columns(n_rows="sum(n)", n_sensors=n_sensors)
    return dated.filter(is_core(config)).groupBy("user_id", "day").agg(*aggs)


def sensed_day_count(
    dated: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count each account's sensed days as ``recorded_days``, including days outside its study window."""
    return (
        sensed_days(dated, config)
        .groupBy("user_id")
        .agg(*to_named_columns(recorded_days="count(*)"))
    )


def sensing_windows(daily: DataFrame) -> DataFrame:
    """Find runs of consecutive days with data, per account and sensor."""
    return find_consecutive_day_runs(daily, ["user_id", "sensor"])


def compute_all_stream_windows(
    daily: DataFrame, surveys: DataFrame, enrolled: DataFrame
) -> DataFrame:
    """Return each participant's consecutive-day runs for every sensor and for surveys.

    Runs from different owners (accounts or codes) are never merged.
    """

    def label_runs(runs: DataFrame, owner_col: str) -> DataFrame:
        runs = attach_participant(runs, enrolled, owner_col, "inner")
        return runs.selectExpr(
            "part_code_harm", "sensor", f"{owner_col} AS owner", "first_day", "last_day"
        )

    survey_runs = compute_survey_windows(survey_days(surveys)).selectExpr(
        "*", f"'{SURVEY_STREAM}' AS sensor"
    )
    return label_runs(sensing_windows(daily), "user_id").union(
        label_runs(survey_runs, "participantcode")
    )


def find_missing_days(
    dated: DataFrame, overview: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the study calendar rows for which the enrolment's own account has no core sensor data."""
    return build_study_calendar(overview).join(
        sensed_days(dated, config), ["user_id", "day"], "left_anti"
    )


def count_missing_per_participant(
    dated: DataFrame, overview: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count enrolments without core sensor data (``n_missing``) per participant and ``day_index``.

    Participants without a study window are excluded.
    """
    return (
        build_study_calendar(overview.filter("is_participant"))
        .join(sensed_days(dated, config), ["user_id", "day"], "left")
        .groupBy("part_code_harm", "day_index")
        .agg(*to_named_columns(n_missing="count_if(n_rows IS NULL)"))
    )


def find_recovered_days(
    dated: DataFrame,
    new_dated: DataFrame,
    overview: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the missing study days that ``new_dated`` would backfill, with their row and sensor counts."""
    return (
        find_missing_days(dated, overview, config)
        .join(sensed_days(new_dated, config), ["user_id", "day"])
        .select("user_id", "part_code", "day", "day_index", "n_rows", "n_sensors")
    )


def compute_hourly_gaps(
    records: DataFrame, overview: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the hourly coverage gaps in each enrolment's study window.

    Returns the count and percentage of daytime hours without core sensor data, and the number of days with no gap.
    """
    hours_per_day = len(range(*config.daytime_hours))
    # Encode each day's covered hours as a bitmask so they can be partially aggregated before the shuffle.
    covered_hours = (
        select_core_records(records, config)
        .filter(is_daytime(config))
        .groupBy("user_id", *to_named_columns(day=local_day("ts", config.zone)))
        .agg(
            *to_named_columns(
                n_hours=f"bit_count(bit_or(shiftleft(1, {local_hour('ts', config.zone)})))"
            )
        )
    )
    aggs = to_named_columns(
        hr_no_ps="int(sum(n_empty))",
        hr_no_ps_pct=f"round(sum(n_empty) * 100 / {hours_per_day * config.study_days}, 2)",
        n_full_days="int(count_if(n_empty = 0))",
    )
    return (
        build_study_calendar(overview)
        .join(covered_hours, ["user_id", "day"], "left")
        .withColumns(columns(n_empty=f"{hours_per_day} - coalesce(n_hours, 0)"))
        .groupBy("user_id", "part_code", "part_code_harm")
        .agg(*aggs)
    )
