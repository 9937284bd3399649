"""Shared DuckDB SQL expressions and CTEs that the other ``*_sql`` modules use to build their queries.

The queries reference the tables of a study dump by name. They favour readability over performance and share no code
with the Spark jobs, so that the tests can compare two independent implementations of each result.
"""

from __future__ import annotations


def statement(*parts: str) -> str:
    """Build a query from CTEs, given in dependency order, followed by a final SELECT."""
    return (
        "WITH RECURSIVE "
        + ",\n".join(part.strip() for part in parts[:-1])
        + "\n"
        + parts[-1].strip()
    )


def local(timestamp: str) -> str:
    """Convert a timestamp to local time in the study's time zone."""
    return f"timezone('Europe/Zurich', {timestamp})"


def day(timestamp: str) -> str:
    """Convert a timestamp to a date in the study's time zone."""
    return f"CAST({local(timestamp)} AS DATE)"


def number(expr: str, sql_type: str = "DECIMAL(38, 15)") -> str:
    """Parse a numeric string, yielding null if it is invalid."""
    pattern = "' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"(CASE WHEN regexp_full_match({expr}, {pattern}) THEN TRY_CAST(trim({expr}) AS {sql_type}) END)"


def double(expr: str) -> str:
    """Parse a numeric string as a double."""
    return number(expr, "DOUBLE")


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    """Parse a numeric string as an integer, rounding half away from zero."""
    return f"TRY_CAST(round({number(expr)}) AS {sql_type})"


def parse_boolean(expr: str) -> str:
    """Parse ``true``, ``false`` or a numeric string as a boolean. Any non-zero number is true."""
    return f"(CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false ELSE {double(expr)} <> 0 END)"


def instant(epoch: str, units_per_second: int = 1) -> str:
    """Convert an epoch value to a timestamp, yielding null if it is out of range."""
    micros = f"CAST(round({epoch} * {1_000_000 // units_per_second}) AS BIGINT)"
    return f"(CASE WHEN {epoch} BETWEEN {units_per_second} AND {2147483647 * units_per_second} THEN make_timestamptz({micros}) END)"


def value(key: str) -> str:
    """Extract a field as a string from the JSON object in the ``entry`` column."""
    return f"json_extract_string(entry, '$.{key}')"


def strict_json_type(expr: str) -> str:
    """Return the JSON type of strictly valid JSON, else null. DuckDB alone accepts trailing commas, NaN and Infinity."""
    strings_masked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict_json = rf"json_valid({expr}) AND NOT regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
    return f"(CASE WHEN {is_strict_json} THEN json_type({expr}) END)"


FIELDS_AS_TEXT = """coalesce(array_to_string([
    pair[1] || '=' || coalesce(pair[2], '')
    FOR pair IN list_sort(list_zip(json_keys(entry), json_extract_string(entry, '$.*')))
], ';'), '')"""

CORE_SENSORS_SQL = "('LOCATION', 'ACTIVITY', 'WIFI_CONNECTED', 'BLUETOOTH', 'SCREEN')"

SURVEYS_CTE = """
surveys AS (
    SELECT version, response_id, participantcode AS code, mood,
           CASE WHEN regexp_full_match(datestamp, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}')
                THEN try_strptime(datestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM (SELECT 'old' AS version, * FROM ema_old UNION ALL BY NAME SELECT 'new' AS version, * FROM ema_new)
)
"""

ENROLMENTS_CTE = """
enrolments AS (
    SELECT DISTINCT nickname AS part_code,
           nullif(regexp_extract(nickname, '^B?MC_[0-9]{4}'), '') AS part_code_harm,
           regexp_replace(object_id, 'ObjectId[(]|[)]', '', 'g') AS user_id
    FROM coach_accounts
),
member_accounts AS (SELECT DISTINCT part_code_harm, user_id FROM enrolments WHERE part_code_harm IS NOT NULL),
member_codes AS (SELECT DISTINCT part_code_harm, part_code AS code FROM enrolments WHERE part_code_harm IS NOT NULL)
"""

CALENDAR_CTE = f"""
{SURVEYS_CTE},
{ENROLMENTS_CTE},
starts AS (
    SELECT code AS part_code, CAST(list(answered ORDER BY answered NULLS FIRST)[2] AS DATE) AS start_date
    FROM surveys WHERE code IS NOT NULL GROUP BY code HAVING start_date IS NOT NULL
),
calendar AS (
    SELECT user_id, part_code, part_code_harm, start_date + CAST(n AS INTEGER) AS day,
           CAST(n + 1 AS INTEGER) AS day_index
    FROM (SELECT *, unnest(range(28)) AS n FROM enrolments JOIN starts USING (part_code))
)
"""

RECORDS_CTE = f"""
records AS (SELECT *, {day("ts")} AS day FROM sensor_records WHERE ts IS NOT NULL),
core_days AS (SELECT user_id, day, count(*) AS n FROM records WHERE sensor IN {CORE_SENSORS_SQL} GROUP BY ALL)
"""

MISSING_DAYS_CTE = f"""
{CALENDAR_CTE},
{RECORDS_CTE},
missing AS (SELECT * FROM calendar ANTI JOIN core_days USING (user_id, day))
"""


def runs(days_query: str, partition_keys: str) -> str:
    """Find runs of consecutive days per key (gaps and islands). The input must have one row per key and day."""
    return f"""
    SELECT {partition_keys}, day AS first_day, last_day, CAST(last_day - day + 1 AS INTEGER) AS n_days
    FROM (
        SELECT *, min(day) FILTER (closes) OVER (PARTITION BY {partition_keys} ORDER BY day DESC) AS last_day
        FROM (
            SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 AS opens,
                   lead(day) OVER w IS DISTINCT FROM day + 1 AS closes
            FROM ({days_query}) WINDOW w AS (PARTITION BY {partition_keys} ORDER BY day)
        )
    ) WHERE opens"""


_SURVEY_DAYS_QUERY = "SELECT DISTINCT code, CAST(answered AS DATE) AS day FROM surveys WHERE code || answered IS NOT NULL"

SENSOR_RUNS_CTE = f"sensor_runs AS ({runs('SELECT DISTINCT user_id, sensor, day FROM records', 'user_id, sensor')})"

SURVEY_RUNS_CTE = f"survey_runs AS ({runs(_SURVEY_DAYS_QUERY, 'code')})"

EVENTS_CTE = f"""
event_log AS (
    SELECT platform, upload, row_no, arrived_at, nullif(account, '') AS user_id, account, device_id, event_id,
           {instant("event_time")} AS sent, try(decode(event_data)) AS payload, event_data,
           platform || ' ' || event_id AS feed
    FROM (
        SELECT 'ios' AS platform, user_id AS account, * EXCLUDE (user_id) FROM ios_events
        UNION ALL BY NAME
        SELECT 'android' AS platform, data_type AS event_id, *,
               split_part(split_part(split_part(upload, '/', -1), '_', 2), '.', 1) AS account
        FROM android_events
    )
)
"""

_PAYLOAD_WITH_BRACE = "(payload || '}')"
_PAYLOAD_WITH_QUOTE_AND_BRACE = """(payload || '"}')"""
_LITERAL_AS_JSON = r"""regexp_replace(regexp_replace(regexp_replace(replace(payload, '''', '"'),
    ': None\b', ': null', 'g'), ': True\b', ': true', 'g'), ': False\b', ': false', 'g')"""

OBJECTS_CTE = f"""
{EVENTS_CTE},
objects AS (
    SELECT *, CASE WHEN {strict_json_type("payload")} = 'OBJECT' THEN payload
                   WHEN platform = 'android' THEN NULL
                   WHEN {strict_json_type(_PAYLOAD_WITH_BRACE)} = 'OBJECT' THEN {_PAYLOAD_WITH_BRACE}
                   WHEN {strict_json_type(_PAYLOAD_WITH_QUOTE_AND_BRACE)} = 'OBJECT' THEN {_PAYLOAD_WITH_QUOTE_AND_BRACE} END AS entry
    FROM event_log
)
"""

# Every event with a supported event ID, with its payload parsed into a list of JSON objects (null if malformed).
PARSED_CTE = f"""
{OBJECTS_CTE},
listed AS (
    SELECT * EXCLUDE (entry), CASE
        WHEN feed IN ('ios 16', 'ios 21') THEN
            CASE WHEN payload <> '' THEN json_array(json_object('field', string_split(payload, ','))) END
        WHEN feed IN ('ios 987', 'android 902') THEN
            CASE WHEN {strict_json_type("payload")} NOT IN ('OBJECT', 'ARRAY', 'NULL')
                 THEN json('[{{"value":' || payload || '}}]') END
        WHEN feed IN ('android 210', 'android 211') THEN
            CASE WHEN json_valid({_LITERAL_AS_JSON}) THEN json({_LITERAL_AS_JSON}) END
        WHEN feed IN ('android 9', 'android 10', 'android 22') THEN json_extract(entry, '$.*')[1]
        ELSE json('[' || entry || ']') END AS items
    FROM objects
    WHERE platform = 'ios' AND event_id IN (11, 13, 14, 16, 18, 19, 21, 22, 23, 111, 151, 152, 181, 987)
       OR platform = 'android' AND event_id IN (2, 9, 10, 22, 91, 136, 171, 202, 210, 211, 301, 902)
),
parsed AS MATERIALIZED (
    SELECT * EXCLUDE (items),
           CASE WHEN json_type(items) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(items, '$[*]'))
                THEN json_extract(items, '$[*]') END AS entries
    FROM listed
)
"""


def _parse_health_date(key: str) -> str:
    normalized = (
        f"replace(replace({value(key)}, 'am Vormittag', 'AM'), 'am Namittag', 'PM')"
    )
    parsed = f"try_strptime({normalized}, ['%Y-%m-%d %H:%M:%S %z', '%Y-%m-%d %I:%M:%S %p %z'])"
    return f"CASE WHEN TRY_CAST(left({normalized}, 10) AS DATE) IS NOT NULL THEN {parsed} END"


# One row per entry, with its timestamp and, for intervals, its end timestamp; ``decoded`` filters to the valid rows.
DECODED_CTE = f"""
{PARSED_CTE},
entries AS MATERIALIZED (
    SELECT *, unnest(CASE WHEN feed IN ('android 9', 'android 10') AND len(entries) = 0
                          THEN [json('{{}}')] ELSE entries END) AS entry
    FROM parsed WHERE user_id IS NOT NULL
),
timed AS MATERIALIZED (
    SELECT platform, upload, row_no, user_id, event_id, feed, entry,
           CASE WHEN feed IN ('ios 11', 'ios 13', 'ios 18', 'ios 19', 'ios 23', 'ios 111', 'ios 181')
                     THEN {instant(number(value("timestamp")))}
                WHEN feed = 'ios 22' THEN {_parse_health_date("start_date")}
                WHEN feed = 'android 202' THEN {instant(number(value("start_time")), 1000)}
                WHEN feed IN ('android 210', 'android 211') THEN {instant(number(value("date")), 1000)}
                WHEN feed = 'android 22' THEN CASE WHEN {number(value("last_time_used"))} >= 1696090012000
                                                   THEN {instant(number(value("last_time_used")), 1000)} END
                ELSE sent END AS ts,
           CASE feed WHEN 'ios 21' THEN {instant(number(value("field[0]")))}
                     WHEN 'ios 22' THEN {_parse_health_date("end_date")}
                     WHEN 'android 202' THEN {instant(number(value("end_time")), 1000)}
                     ELSE ts END AS end_ts,
           feed IN ('android 22', 'android 211') OR ts IS NOT NULL AND end_ts IS NOT NULL AS usable
    FROM entries
    WHERE feed <> 'ios 22' OR {value("sample_type")} = 'HKQuantityTypeIdentifierStepCount'
),
feeds AS (
    SELECT sensor, unnest(own) AS feed FROM (VALUES
        ('LOCATION', ['ios 151', 'ios 152', 'android 2']), ('LOCATION_MORE', ['android 2']),
        ('LOCATION_PING', ['android 902']), ('WIFI_CONNECTED', ['ios 18', 'android 91']),
        ('WIFI_STATE', ['ios 181']), ('WIFI_SCANNED', ['android 9']), ('BLUETOOTH', ['ios 19', 'android 10']),
        ('STEPS_IOS', ['ios 21']), ('STEPS', ['ios 22', 'android 202']), ('CALL_LOG', ['ios 23', 'android 210']),
        ('ACTIVITY', ['ios 16']), ('BRIGHTNESS', ['ios 13']), ('SCREEN', ['ios 14', 'android 136']),
        ('BATTERY_STATE', ['ios 111', 'android 171']), ('BATTERY_LEVEL', ['ios 11', 'android 171']),
        ('SMS', ['android 211']), ('APP_USAGE', ['android 22']), ('HEART_BEAT', ['ios 987']),
        ('NOTIFICATIONS', ['android 301'])
    ) AS sensors (sensor, own)
),
decoded AS MATERIALIZED (
    SELECT * FROM timed JOIN feeds USING (feed) WHERE usable
    QUALIFY sensor <> 'WIFI_STATE' OR 1 = row_number() OVER (
        PARTITION BY sensor, upload, user_id, ts, {parse_boolean(value("wifi_connected"))}, {parse_boolean(value("wifi_enabled"))}
    )
)
"""

_DESCRIPTOR_PATTERN = "name:(.*?), bundle:(.*?), version:(.*?), productType:(.*?), operatingSystemVersion:(.*?)>"

DEVICES_CTE = f"""
samples AS (
    SELECT upload, arg_min(ts, row_no) AS start_time,
           CASE WHEN regexp_matches({value("source")}, '{_DESCRIPTOR_PATTERN}')
                THEN regexp_extract({value("source")}, '{_DESCRIPTOR_PATTERN}', ['a', 'b', 'c', 'd', 'e']) END AS found
    FROM decoded WHERE feed = 'ios 22' GROUP BY ALL
),
devices AS (
    SELECT upload, user_id, device_id, 'ios' AS os, found.a AS name, found.b AS bundle, found.c AS version,
           found.d AS producttype, found.e AS operatingsystemversion, start_time
    FROM samples JOIN (
        SELECT DISTINCT ON (upload) upload, user_id, device_id FROM event_log
        WHERE platform = 'ios' AND user_id IS NOT NULL ORDER BY row_no
    ) USING (upload)
    UNION ALL BY NAME
    SELECT DISTINCT upload, user_id, device_id, platform AS os FROM event_log
    WHERE user_id IS NOT NULL AND (platform = 'android' OR upload NOT IN (SELECT upload FROM samples))
)
"""
