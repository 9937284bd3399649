"""DuckDB SQL equivalents of the study table jobs."""

from __future__ import annotations

from sensemill.plans.identity_sql import DISCHARGE_DATES
from sensemill.plans.sensors_sql import (
    SENSOR_DEVICE_INFO,
    SENSOR_HEART_BEAT,
    SENSOR_NOTIFICATIONS,
)
from sensemill.plans.terms_sql import (
    CALENDAR_CTE,
    ENROLMENTS_CTE,
    RECORDS_CTE,
    SURVEYS_CTE,
    local,
    statement,
)

_TIMED_SENSORS_CTE = """
timed_sensors AS (
    SELECT unnest([
        'LOCATION', 'LOCATION_MORE', 'LOCATION_PING', 'WIFI_CONNECTED', 'WIFI_STATE', 'WIFI_SCANNED', 'BLUETOOTH',
        'STEPS_IOS', 'STEPS', 'CALL_LOG', 'ACTIVITY', 'BRIGHTNESS', 'SCREEN', 'BATTERY_STATE', 'BATTERY_LEVEL',
        'SMS', 'APP_USAGE'
    ]) AS sensor
)
"""

STORED_RECORDS_CTE = f"""
{_TIMED_SENSORS_CTE},
stored_records AS (
    FROM sensor_records JOIN timed_sensors USING (sensor)
    WHERE sensor IN ('SMS', 'APP_USAGE')
       OR ts IS NOT NULL AND (end_ts IS NOT NULL OR sensor NOT IN ('STEPS', 'STEPS_IOS'))
)
"""

RUN_SQL = statement(
    ENROLMENTS_CTE,
    """
    SELECT part_code_harm, count(*) FILTER (sensor = 'LOCATION') AS n_fixes,
           avg(accuracy) FILTER (sensor = 'LOCATION') AS mean_accuracy,
           count(DISTINCT bssid) FILTER (sensor = 'WIFI_CONNECTED') AS n_networks
    FROM member_accounts LEFT JOIN sensor_records USING (user_id) GROUP BY ALL
    """,
)

SCAN_TABLE = """
SELECT unnest(['table', 'csv']) AS origin, user_id, ts AS "timestamp", latitude, longitude, accuracy
FROM sensor_records WHERE sensor = 'LOCATION'
"""

MANAGE_TABLES = statement(
    STORED_RECORDS_CTE,
    """
    loaded AS (
        SELECT lower(sensor) AS table_name, count(user_id) AS n
        FROM timed_sensors LEFT JOIN stored_records USING (sensor) GROUP BY ALL
        UNION ALL SELECT unnest(['device_info', 'heart_beat', 'notifications']), 0
    )
    """,
    """
    SELECT 'loaded' AS stage, table_name, n AS n_rows FROM loaded
    UNION ALL SELECT 'created', table_name, 0 FROM loaded
    UNION ALL SELECT 'dropped_one', table_name, n FROM loaded WHERE table_name <> 'sms'
    UNION ALL SELECT 'recreated', table_name, if(table_name = 'sms', 0, n) FROM loaded
    """,
)

EXPORT_STUDY_DATASET = statement(
    _TIMED_SENSORS_CTE,
    CALENDAR_CTE,
    RECORDS_CTE,
    f"""
    SELECT part_code_harm, part_code, sensor, day_index, count(*) AS n_rows,
           {local("min(ts)")} AS first_time, {local("max(ts)")} AS last_time
    FROM records JOIN timed_sensors USING (sensor) JOIN calendar USING (user_id, day)
    WHERE part_code_harm IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT part_code_harm, part_code, 'EMA', day_index, count(*), min(answered), max(answered)
    FROM surveys JOIN (SELECT DISTINCT * EXCLUDE (user_id) FROM calendar)
      ON code = part_code AND CAST(answered AS DATE) = day
    WHERE part_code_harm IS NOT NULL GROUP BY ALL
    """,
)

PUBLISH_TO_SQL_DATABASE = statement(
    _TIMED_SENSORS_CTE,
    SURVEYS_CTE,
    ENROLMENTS_CTE,
    f"""
    SELECT table_name, count(*) AS n_sent, count(*) AS n_rows, count(DISTINCT owner) AS n_owners
    FROM (
        SELECT lower(sensor) AS table_name, user_id AS owner FROM sensor_records JOIN timed_sensors USING (sensor)
        UNION ALL SELECT 'device_info', user_id FROM ({SENSOR_DEVICE_INFO})
        UNION ALL SELECT 'heart_beat', user_id FROM ({SENSOR_HEART_BEAT})
        UNION ALL SELECT 'notifications', user_id FROM ({SENSOR_NOTIFICATIONS})
        UNION ALL SELECT 'ema', code FROM surveys
        UNION ALL SELECT 'overview', user_id FROM enrolments
        UNION ALL SELECT 'start_times', user_id FROM ({DISCHARGE_DATES})
        UNION ALL SELECT name, regexp_replace(wrapped, 'ObjectId[(]|[)]', '', 'g') FROM (
            SELECT 'coach_accounts' AS name, object_id AS wrapped FROM coach_accounts
            UNION ALL SELECT 'coach_variables', participant FROM coach_variables
            UNION ALL SELECT 'coach_messages', participant FROM coach_messages
        )
    ) GROUP BY ALL
    """,
)
