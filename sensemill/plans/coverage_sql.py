"""DuckDB SQL equivalents of the coverage jobs."""

from __future__ import annotations

from sensemill.plans.terms_sql import (
    CALENDAR_CTE,
    CORE_SENSORS_SQL,
    DECODED_CTE,
    ENROLMENTS_CTE,
    MISSING_DAYS_CTE,
    RECORDS_CTE,
    SENSOR_RUNS_CTE,
    SURVEY_RUNS_CTE,
    SURVEYS_CTE,
    day,
    local,
    statement,
)

_SPAN_AGGS = "min(ts) AS first_ts, max(ts) AS last_ts"

DAILY_COUNTS = statement(
    RECORDS_CTE,
    f"SELECT user_id, sensor, day, count(*) AS n, {_SPAN_AGGS} FROM records GROUP BY ALL",
)

STREAM_SPAN = f"SELECT user_id, sensor, {_SPAN_AGGS} FROM sensor_records GROUP BY ALL"

OVERALL_SPAN = f"SELECT user_id, {_SPAN_AGGS} FROM sensor_records GROUP BY ALL"

SURVEY_SPAN = statement(
    SURVEYS_CTE,
    "SELECT code AS participantcode, min(answered) AS first_time, max(answered) AS last_time FROM surveys GROUP BY ALL",
)

SENSED_DAY_COUNT = statement(
    RECORDS_CTE,
    "SELECT user_id, count(*) AS recorded_days FROM core_days GROUP BY 1 ORDER BY 1",
)

SENSING_WINDOWS = statement(RECORDS_CTE, SENSOR_RUNS_CTE, "SELECT * FROM sensor_runs")

SURVEY_WINDOWS = statement(
    SURVEYS_CTE,
    SURVEY_RUNS_CTE,
    "SELECT * RENAME (code AS participantcode) FROM survey_runs",
)

ALL_STREAM_WINDOWS = statement(
    SURVEYS_CTE,
    ENROLMENTS_CTE,
    RECORDS_CTE,
    SENSOR_RUNS_CTE,
    SURVEY_RUNS_CTE,
    """
    SELECT part_code_harm, sensor, user_id AS owner, first_day, last_day
    FROM sensor_runs JOIN member_accounts USING (user_id)
    UNION ALL
    SELECT part_code_harm, 'EMA', code, first_day, last_day FROM survey_runs JOIN member_codes USING (code)
    """,
)

MISSING_SENSING_DAYS = statement(
    MISSING_DAYS_CTE,
    "SELECT user_id, part_code, day AS missing_date, day_index AS day_position FROM missing ORDER BY 1, 3, 2",
)

HOURLY_SENSING_GAPS = statement(
    CALENDAR_CTE,
    RECORDS_CTE,
    f"""
    covered AS (
        SELECT user_id, day, count(DISTINCT hour({local("ts")})) AS hours
        FROM records WHERE sensor IN {CORE_SENSORS_SQL} AND hour({local("ts")}) BETWEEN 8 AND 17 GROUP BY ALL
    )
    """,
    """
    SELECT user_id, part_code, part_code_harm, CAST(280 - coalesce(sum(hours), 0) AS INTEGER) AS hr_no_ps,
           round(hr_no_ps * 100 / 280, 2) AS hr_no_ps_pct, CAST(count(*) FILTER (hours = 10) AS INTEGER) AS n_full_days
    FROM calendar LEFT JOIN covered USING (user_id, day) GROUP BY user_id, part_code, part_code_harm
    """,
)

DAYS_RECOVERED_BY_NEW_EVENTS = statement(
    MISSING_DAYS_CTE,
    DECODED_CTE,
    f"""
    SELECT missing.user_id, part_code, day, day_index, count(*) AS n_rows,
           CAST(count(DISTINCT sensor) AS INTEGER) AS n_sensors
    FROM missing JOIN decoded ON missing.user_id = decoded.user_id AND day = {day("ts")}
    WHERE sensor IN {CORE_SENSORS_SQL} GROUP BY ALL
    """,
)
