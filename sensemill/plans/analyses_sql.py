"""DuckDB reference queries for the analysis jobs that have exact results."""

from __future__ import annotations

from sensemill.plans.terms_sql import (
    CORE_SENSORS_SQL,
    DECODED_CTE,
    ENROLMENTS_CTE,
    RECORDS_CTE,
    SURVEYS_CTE,
    day,
    double,
    local,
    number,
    statement,
    value,
)

_IS_VALID_FIX = "sensor = 'LOCATION' AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) <> (0, 0)"

DAILY_BEHAVIOR_FEATURES = statement(
    RECORDS_CTE,
    f"""
    walked AS (
        SELECT user_id, day, sum(most) AS steps
        FROM (SELECT user_id, day, ts, end_ts, max(steps) AS most FROM records WHERE sensor = 'STEPS' GROUP BY ALL)
        GROUP BY ALL
    ),
    screen AS (
        SELECT user_id, day, count(*) FILTER (was_locked) AS n_unlocks, sum(micros) / 1e6 AS unlocked_s
        FROM (
            SELECT *, lag(locked, 1, true) OVER w AS was_locked, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS micros
            FROM (
                SELECT user_id, day, ts, bool_or(lockstate) AS locked
                FROM records WHERE sensor = 'SCREEN' AND lockstate IS NOT NULL GROUP BY ALL
            ) WINDOW w AS (PARTITION BY user_id, day ORDER BY ts)
        ) WHERE NOT locked GROUP BY ALL
    ),
    travelled AS (
        SELECT user_id, day,
               sum(2 * 6371 * asin(least(1, sqrt(
                   sin((y - last_y) / 2) ** 2 + cos(y) * cos(last_y) * sin((x - last_x) / 2) ** 2
               )))) AS distance_km
        FROM (
            SELECT user_id, day, radians(latitude) AS y, radians(longitude) AS x,
                   lag(y) OVER w AS last_y, lag(x) OVER w AS last_x
            FROM records WHERE {_IS_VALID_FIX} AND accuracy BETWEEN 0 AND 100
            WINDOW w AS (PARTITION BY user_id, day ORDER BY ts, latitude, longitude)
        ) WHERE last_y IS NOT NULL GROUP BY ALL
    )
    """,
    """
    SELECT user_id, day, CAST(coalesce(steps, 0) AS BIGINT) AS steps, coalesce(n_unlocks, 0) AS n_unlocks,
           coalesce(unlocked_s, 0) AS unlocked_s, coalesce(distance_km, 0) AS distance_km
    FROM (SELECT DISTINCT user_id, day FROM records)
    NATURAL LEFT JOIN walked NATURAL LEFT JOIN screen NATURAL LEFT JOIN travelled
    """,
)

DAILY_COMMUNICATION = statement(
    DECODED_CTE,
    f"""
    contacts AS (
        SELECT user_id, ts, sensor = 'CALL_LOG' AS is_call, {number(value("type"))} AS kind,
               if(sensor = 'CALL_LOG', {value("number")}, {value("address")}) AS contact,
               max({double(value("duration"))}) AS seconds
        FROM decoded WHERE feed IN ('android 210', 'android 211') AND ts IS NOT NULL GROUP BY ALL
    )
    """,
    f"""
    SELECT user_id, {day("ts")} AS day, count(*) FILTER (is_call) AS n_calls,
           count(*) FILTER (is_call AND kind = 3) AS n_missed_calls,
           coalesce(sum(seconds) FILTER (is_call), 0) AS call_seconds,
           count(*) FILTER (NOT is_call) AS n_messages, count(DISTINCT contact) AS n_contacts
    FROM contacts GROUP BY ALL
    """,
)

HARMONIZE_CALL_TYPES = """
SELECT user_id, ts AS "timestamp", calltype, duration,
       CASE WHEN word IN ('incoming', 'outgoing', 'missed', 'voicemail', 'rejected', 'blocked', 'answered_externally',
                          'connected') THEN word
            WHEN word = 'dialing' THEN 'outgoing' WHEN word = 'disconnected' THEN 'ended' ELSE 'unknown'
       END AS call_kind,
       CASE WHEN call_kind = 'outgoing' THEN 'out' WHEN call_kind NOT IN ('connected', 'ended', 'unknown') THEN 'in'
       END AS direction
FROM (SELECT *, lower(trim(calltype)) AS word FROM sensor_records WHERE sensor = 'CALL_LOG')
"""

SURVEY_CONTEXT_FEATURES = statement(
    SURVEYS_CTE,
    ENROLMENTS_CTE,
    f"sensed AS MATERIALIZED (SELECT *, {local('ts')} AS clock FROM sensor_records JOIN enrolments USING (user_id))",
    f"""
    SELECT version, response_id, code AS participantcode, answered AS survey_time, mood,
           count(*) FILTER (sensor IN {CORE_SENSORS_SQL}) AS n_core_rows,
           CAST(coalesce(sum(steps) FILTER (sensor = 'STEPS'), 0) AS BIGINT) AS steps,
           count(DISTINCT bt_address) FILTER (sensor = 'BLUETOOTH') AS n_nearby,
           first(activity ORDER BY clock DESC, activity) FILTER (sensor = 'ACTIVITY' AND activity IS NOT NULL)
               AS last_activity
    FROM surveys LEFT JOIN sensed ON code = part_code AND clock <= answered AND clock > answered - INTERVAL 3 HOUR
    WHERE answered IS NOT NULL AND code IN (SELECT part_code FROM enrolments)
    GROUP BY version, response_id, code, answered, mood
    """,
)

MISSED_LOCATION_PINGS = statement(
    RECORDS_CTE,
    f"""
    pings AS (
        SELECT DISTINCT user_id, day, ts FROM records
        WHERE sensor = 'LOCATION_PING' AND hour({local("ts")}) BETWEEN 8 AND 17
    ),
    fixes AS (SELECT user_id, ts FROM records WHERE sensor = 'LOCATION' AND latitude + longitude IS NOT NULL),
    waits AS (
        SELECT pings.user_id, day, (epoch_us(fixes.ts) - epoch_us(pings.ts)) / 1e6 AS wait
        FROM pings ASOF LEFT JOIN fixes ON pings.user_id = fixes.user_id AND pings.ts <= fixes.ts
    )
    """,
    """
    SELECT user_id, day, count(*) AS n_pings, count(*) - count(*) FILTER (wait <= 60) AS n_missed,
           avg(wait) FILTER (wait <= 60) AS mean_wait_s
    FROM waits GROUP BY ALL
    """,
)

FREQUENT_PLACES = statement(
    RECORDS_CTE,
    f"""
    fixes AS (
        SELECT DISTINCT user_id, ts, day, latitude, longitude,
               [CAST(floor(latitude * 1000) AS INTEGER), CAST(floor(longitude * 1000) AS INTEGER)] AS cell
        FROM records WHERE {_IS_VALID_FIX}
    ),
    dense AS MATERIALIZED (SELECT user_id, cell FROM fixes GROUP BY ALL HAVING count(*) >= 3),
    touching AS MATERIALIZED (
        SELECT user_id, a.cell AS reached, b.cell AS next FROM dense AS a JOIN dense AS b USING (user_id)
        WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
    ),
    reach AS (
        SELECT user_id, cell, cell AS reached FROM dense
        UNION SELECT user_id, cell, next FROM reach JOIN touching USING (user_id, reached)
    ),
    places AS (SELECT user_id, cell, min(reached) AS place FROM reach GROUP BY ALL)
    """,
    """
    SELECT user_id, place[1] AS cell_lat, place[2] AS cell_lon, count(DISTINCT cell) AS n_cells, count(*) AS n_fixes,
           count(DISTINCT day) AS n_days, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM fixes JOIN places USING (user_id, cell) GROUP BY user_id, place
    """,
)
