"""DuckDB SQL equivalents of the event log jobs."""

from __future__ import annotations

from sensemill.plans.terms_sql import (
    CORE_SENSORS_SQL,
    DECODED_CTE,
    DEVICES_CTE,
    EVENTS_CTE,
    FIELDS_AS_TEXT,
    OBJECTS_CTE,
    PARSED_CTE,
    day,
    instant,
    local,
    number,
    statement,
    value,
)


def _upload_name_time(token_index: int, units_per_second: int) -> str:
    return local(
        instant(
            number(f"split_part(split_part(upload, '/', -1), '_', {token_index})"),
            units_per_second,
        )
    )


NORMALIZE_ENVELOPE = statement(
    EVENTS_CTE,
    'SELECT platform, upload, row_no, user_id, device_id, event_id, sent AS "timestamp", payload FROM event_log',
)

LOCALIZE_EVENTS = statement(
    EVENTS_CTE,
    f"""
    SELECT platform, upload, row_no, sent AS instant, {local("sent")} AS local_time, {day("sent")} AS local_day,
           if(platform = 'ios', {_upload_name_time(2, 1)}, {_upload_name_time(1, 1000)}) AS sent_local_time
    FROM event_log
    """,
)

EXPAND_JSON_PAYLOADS = statement(
    OBJECTS_CTE,
    f"""
    SELECT upload, row_no, account AS user_id, sent AS envelope_time,
           {instant(number(value("timestamp")))} AS "timestamp",
           {value("bt_address")} AS bt_address, {value("bt_rssi")} AS bt_rssi, {value("bt_name")} AS bt_name
    FROM objects WHERE feed = 'ios 19' AND entry IS NOT NULL
    """,
)

REPAIR_PAYLOADS = statement(
    OBJECTS_CTE,
    """
    SELECT platform, upload, row_no, event_id,
           CASE WHEN entry IS NULL THEN 'malformed' WHEN entry = objects.payload THEN 'valid' ELSE 'repaired' END
               AS state,
           entry AS payload
    FROM objects
    WHERE platform = 'ios' AND event_id IN (11, 13, 14, 18, 19, 22, 23, 111, 151, 152, 181)
       OR platform = 'android' AND event_id IN (2, 9, 10, 22, 91, 136, 171, 202, 301)
    """,
)

EXPLODE_LIST_PAYLOADS = statement(
    PARSED_CTE,
    """
    numbered AS (
        SELECT *, unnest(range(least(1, len(entries)), len(entries) + 1)) AS entry_no
        FROM parsed WHERE feed IN ('android 9', 'android 10', 'android 22')
    ),
    own_fields AS (
        SELECT *, to_json(map_from_entries([
            pair FOR pair IN list_zip(json_keys(entries[entry_no]), json_extract(entries[entry_no], '$.*'))
            IF pair[1] NOT IN ('user_id', 'timestamp')
        ])) AS entry
        FROM numbered
    )
    """,
    f"""
    SELECT upload, row_no, CAST(entry_no AS INTEGER) AS entry_no, event_id, json_keys(payload)[1] AS list_key,
           user_id, sent AS "timestamp", CASE WHEN entry_no > 0 THEN {FIELDS_AS_TEXT} END AS fields
    FROM own_fields
    """,
)

PAYLOAD_KEY_PROFILE = statement(
    OBJECTS_CTE,
    """
    taken AS (
        SELECT platform, event_id, sent, list_distinct(json_keys(entry)) AS keys,
               count(*) OVER (PARTITION BY feed) AS n_objects
        FROM objects WHERE entry = payload AND event_id IS NOT NULL
    )
    """,
    f"""
    SELECT platform, event_id, payload_key, count(*) AS n_events, count(*) / min(n_objects) AS share,
           min({day("sent")}) AS first_day, max({day("sent")}) AS last_day
    FROM (SELECT *, unnest(keys) AS payload_key FROM taken) GROUP BY ALL
    """,
)

REJECTED_EVENTS = statement(
    DECODED_CTE,
    "untimed AS (SELECT DISTINCT platform, upload, row_no, true AS lacks_time FROM timed WHERE NOT usable)",
    """
    SELECT platform, upload, row_no, event_id,
           CASE WHEN user_id IS NULL THEN 'no_account'
                WHEN coalesce(octet_length(event_data), 0) = 0 THEN 'no_payload'
                WHEN payload IS NULL THEN 'bad_encoding'
                WHEN parsed.entries IS NULL THEN 'bad_shape'
                WHEN lacks_time THEN 'no_time' END AS reason,
           hex(event_data) AS payload_hex
    FROM parsed LEFT JOIN untimed USING (platform, upload, row_no)
    WHERE reason IS NOT NULL
    """,
)

ROUTE_STREAMS = statement(
    DECODED_CTE,
    DEVICES_CTE,
    """
    SELECT sensor, count(user_id) AS n_rows, count(DISTINCT user_id) AS n_accounts,
           min(ts) AS first_time, max(ts) AS last_time
    FROM (SELECT DISTINCT sensor FROM feeds) LEFT JOIN decoded USING (sensor) GROUP BY sensor
    UNION ALL
    SELECT 'DEVICE_INFO', count(*), count(DISTINCT user_id), NULL, NULL FROM devices
    """,
)

CORE_SENSING_EVENTS = statement(
    DECODED_CTE,
    f"""
    SELECT 'stored' AS origin, user_id, sensor, ts AS "timestamp"
    FROM sensor_records WHERE sensor IN {CORE_SENSORS_SQL} AND ts IS NOT NULL
    UNION ALL
    SELECT 'new', user_id, sensor, ts FROM decoded WHERE sensor IN {CORE_SENSORS_SQL}
    """,
)
