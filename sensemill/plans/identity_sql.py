"""DuckDB SQL equivalents of the account, code and participant jobs."""

from __future__ import annotations

from sensemill.plans.terms_sql import (
    CALENDAR_CTE,
    ENROLMENTS_CTE,
    EVENTS_CTE,
    SURVEYS_CTE,
    local,
    statement,
)

_IS_PARTICIPANT = "CASE WHEN part_code IS NOT NULL THEN part_code_harm IS NOT NULL END AS is_participant"

HARMONIZE_PARTICIPANTS = statement(
    ENROLMENTS_CTE, f"SELECT *, {_IS_PARTICIPANT} FROM enrolments"
)

STUDY_START = statement(
    CALENDAR_CTE, "SELECT part_code AS participantcode, start_date FROM starts"
)

PARTICIPANT_OVERVIEW = statement(
    CALENDAR_CTE,
    f"""
    SELECT enrolments.*, {_IS_PARTICIPANT}, start_date, start_date + 27 AS end_date
    FROM enrolments LEFT JOIN starts USING (part_code)
    """,
)

PARTICIPANT_STUDY_WINDOW = statement(
    CALENDAR_CTE,
    """
    SELECT part_code_harm, min(day) AS start_date, max(day) AS end_date
    FROM member_accounts LEFT JOIN calendar USING (part_code_harm, user_id) GROUP BY ALL
    """,
)

STUDY_CALENDAR = statement(
    CALENDAR_CTE, "SELECT user_id, part_code, day, day_index FROM calendar"
)

ATTACH_PARTICIPANT = statement(
    SURVEYS_CTE,
    ENROLMENTS_CTE,
    f"""
    SELECT sensor, user_id AS owner, {local("ts")} AS local_time, part_code_harm
    FROM sensor_records LEFT JOIN member_accounts USING (user_id)
    UNION ALL
    SELECT 'EMA', code, answered, part_code_harm FROM surveys LEFT JOIN member_codes USING (code)
    """,
)

DISCHARGE_DATES = """
SELECT regexp_replace(participant, 'ObjectId[(]|[)]', '', 'g') AS user_id,
       CASE WHEN regexp_full_match(var_value, '([0-9]{1,2}[.]){2}[0-9]{4}')
            THEN CAST(try_strptime(var_value, '%d.%m.%Y') AS DATE) END AS ema_start
FROM coach_variables WHERE var_name = '$endOfRehaDay'
"""

STUDY_START_VS_DISCHARGE = statement(
    CALENDAR_CTE,
    f"""
    SELECT user_id, part_code, part_code_harm, start_date, count(DISTINCT ema_start) AS n_dates,
           CASE WHEN n_dates = 1 THEN max(ema_start) END AS discharge_date,
           CAST(start_date - discharge_date AS INTEGER) AS lag_days
    FROM enrolments LEFT JOIN starts USING (part_code) LEFT JOIN ({DISCHARGE_DATES}) USING (user_id)
    WHERE part_code_harm IS NOT NULL GROUP BY user_id, part_code, part_code_harm, start_date
    """,
)

TRIM_VARIABLE_HISTORY = "SELECT * REPLACE (right(former_values, 10000) AS former_values) FROM coach_variables"

MULTI_DEVICE_ACCOUNTS = statement(
    EVENTS_CTE,
    """
    phones AS (
        SELECT user_id, device_id, count(*) OVER (PARTITION BY user_id) AS n_devices, count(*) AS n_events,
               min(sent) AS first_time, max(sent) AS last_time
        FROM event_log WHERE user_id IS NOT NULL AND device_id <> '' GROUP BY user_id, device_id
    )
    """,
    """
    SELECT *, EXISTS (
        SELECT 1 FROM phones AS other
        WHERE other.user_id = phone.user_id AND other.device_id <> phone.device_id
          AND other.first_time <= phone.last_time AND phone.first_time <= other.last_time
    ) AS concurrent
    FROM phones AS phone WHERE n_devices > 1
    """,
)

LINKED_ACCOUNTS = statement(
    ENROLMENTS_CTE,
    """
    ties AS (
        SELECT user_id, 'p' || part_code_harm AS tie FROM enrolments WHERE user_id <> ''
        UNION SELECT user_id, 'd' || nullif(device_id, '') FROM ios_events WHERE user_id <> ''
    ),
    links AS (SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM ties AS a JOIN ties AS b USING (tie)),
    reach AS (
        SELECT DISTINCT user_id, user_id AS reached FROM ties
        UNION SELECT user_id, other FROM reach JOIN links ON reached = one
    )
    """,
    """
    SELECT reach.user_id, min(reached) AS group_id, count(DISTINCT reached) AS n_accounts,
           count(DISTINCT part_code_harm) AS n_participants
    FROM reach LEFT JOIN member_accounts ON reached = member_accounts.user_id GROUP BY ALL
    """,
)


def _code_points(text_expr: str) -> str:
    normalized_expr = f"translate(trim({text_expr}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"regexp_extract_all({normalized_expr}, '(?s).')"


# DuckDB's edit distance counts bytes, so compare code points instead. Two strings are one edit apart
# if they match before and after a single position.
MISTYPED_CODE_MATCHES = statement(
    SURVEYS_CTE,
    f"""
    known AS (SELECT DISTINCT nickname, {_code_points("nickname")} AS b FROM coach_accounts WHERE nickname IS NOT NULL),
    typed AS (
        SELECT code, {_code_points("code")} AS a, count(*) AS n_surveys
        FROM surveys ANTI JOIN known ON code = nickname WHERE code IS NOT NULL GROUP BY ALL
    ),
    nearest AS (
        SELECT code, nickname, CAST(a <> b AS INTEGER) AS distance
        FROM typed JOIN known ON abs(len(a) - len(b)) <= 1
        WHERE a = b OR list_bool_or([
            a[:i] = b[:i] AND a[i + 1 + CAST(len(a) >= len(b) AS INTEGER):]
                            = b[i + 1 + CAST(len(b) >= len(a) AS INTEGER):]
            FOR i IN range(greatest(len(a), len(b)))
        ])
        QUALIFY distance = min(distance) OVER (PARTITION BY code)
    )
    """,
    """
    SELECT code AS participantcode, n_surveys, min(distance) AS distance, count(nickname) AS n_candidates,
           CASE WHEN count(nickname) = 1 THEN min(nickname) END AS suggestion
    FROM typed LEFT JOIN nearest USING (code) GROUP BY ALL
    """,
)
