"""DuckDB SQL equivalents of the sensor decoding jobs."""

from __future__ import annotations

from sensemill.plans.terms_sql import (
    DECODED_CTE,
    DEVICES_CTE,
    FIELDS_AS_TEXT,
    double,
    parse_boolean,
    number,
    statement,
    value,
    parse_integer,
)

_INTERVAL_COLUMNS = "ts AS start_time, end_ts AS end_time"


def _build_sensor_query(
    sensor: str, time_columns: str = 'ts AS "timestamp"', **column_exprs: str
) -> str:
    value_columns = ", ".join(
        f'{expression} AS "{name}"' for name, expression in column_exprs.items()
    )
    return statement(
        DECODED_CTE,
        f"SELECT user_id, {time_columns}, {value_columns} FROM decoded WHERE sensor = '{sensor}'",
    )


def _case_by_platform(ios_expr: str, android_expr: str) -> str:
    return f"(CASE platform WHEN 'ios' THEN {ios_expr} ELSE {android_expr} END)"


def _position_value(key: str) -> str:
    return _case_by_platform(value(key), value(key.upper()))


def _code_to_label(key: str, first_code: int, *labels: str) -> str:
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in enumerate(labels, first_code)
    )
    return f"(CASE {number(value(key))} {when_clauses} END)"


def _case_insensitive_value(key: str) -> str:
    return f"json_extract_string(entry, '$.*')[list_position([lower(k) FOR k IN json_keys(entry)], '{key}')]"


def _null_if_disconnected(key: str) -> str:
    return f"CASE WHEN {value('state')} IS DISTINCT FROM 'disconnected' THEN {value(key)} END"


SENSOR_LOCATION = _build_sensor_query(
    "LOCATION",
    latitude=f"TRY_CAST(round({number(_position_value('latitude'))}, 6) AS DECIMAL(9, 6))",
    longitude=f"TRY_CAST(round({number(_position_value('longitude'))}, 6) AS DECIMAL(9, 6))",
    accuracy=double(_position_value("accuracy")),
    altitude=double(_position_value("altitude")),
    source=_case_by_platform("if(event_id = 151, 'all', 'app')", value("PROVIDER")),
)

SENSOR_LOCATION_MORE = _build_sensor_query(
    "LOCATION_MORE",
    satellites=parse_integer(value("STAELLITES"), "SMALLINT"),
    speed=double(value("SPEED")),
    newworklocationsource=value("NEWWORKLOCATIONSOURCE"),
    bearing=double(value("BEARING")),
    hasbearing=parse_boolean(value("HASBEARING")),
    newworklocationtype=value("NEWWORKLOCATIONTYPE"),
    hasspeed=parse_boolean(value("HASSPEED")),
    travelstate=value("TRAVELSTATE"),
)

SENSOR_LOCATION_PING = _build_sensor_query(
    "LOCATION_PING", ping=parse_boolean(value("value"))
)

SENSOR_WIFI_CONNECTED = _build_sensor_query(
    "WIFI_CONNECTED",
    bssid=_case_by_platform(value("bssid"), _null_if_disconnected("bssid")),
    ssid=_case_by_platform(value("ssid"), _null_if_disconnected("SSID")),
)

SENSOR_WIFI_STATE = _build_sensor_query(
    "WIFI_STATE",
    wifi_connected=parse_boolean(value("wifi_connected")),
    wifi_enabled=parse_boolean(value("wifi_enabled")),
)

SENSOR_WIFI_SCANNED = _build_sensor_query(
    "WIFI_SCANNED",
    bssid=_case_insensitive_value("bssid"),
    ssid=_case_insensitive_value("ssid"),
    frequency=double(_case_insensitive_value("frequency")),
    capability=_case_insensitive_value("capability"),
    level=double(_case_insensitive_value("level")),
)

SENSOR_BLUETOOTH = _build_sensor_query(
    "BLUETOOTH",
    bt_address=_case_by_platform(value("bt_address"), value("DEVICE")),
    bt_rssi=parse_integer(_case_by_platform(value("bt_rssi"), value("RSSI"))),
    bt_name=_case_by_platform(value("bt_name"), "NULL"),
    bt_class=_case_by_platform("NULL", value("CLASS")),
)

SENSOR_STEPS_IOS = _build_sensor_query(
    "STEPS_IOS",
    _INTERVAL_COLUMNS,
    step_count=parse_integer(value("field[1]")),
    est_distance=double(value("field[2]")),
    floors_ascended=double(value("field[3]")),
    floors_descended=double(value("field[4]")),
)

SENSOR_STEPS = _build_sensor_query(
    "STEPS",
    _INTERVAL_COLUMNS,
    steps=parse_integer(
        _case_by_platform(f"left({value('sample_quantity')}, -6)", value("steps"))
    ),
    steps_since_boot=_case_by_platform(
        "NULL", parse_integer(value("steps_since_boot"))
    ),
    time_since_boot=_case_by_platform(
        "NULL", f"TRY_CAST(trunc({number(value('time_since_boot'))}) AS BIGINT) // 1000"
    ),
)

SENSOR_CALL_LOG = _build_sensor_query(
    "CALL_LOG",
    callid=_case_by_platform(value("callId"), value("number")),
    calltype=_case_by_platform(
        value("callType"),
        _code_to_label(
            "type",
            1,
            "incoming",
            "outgoing",
            "missed",
            "voicemail",
            "rejected",
            "blocked",
            "answered_externally",
        ),
    ),
    duration=double(value("duration")),
)

SENSOR_SMS = _build_sensor_query(
    "SMS",
    address=value("address"),
    type=parse_integer(value("type"), "TINYINT"),
    read=parse_integer(value("read"), "TINYINT"),
    body=parse_integer(value("body"), "SMALLINT"),
    status=parse_integer(value("status"), "TINYINT"),
    thread_id=parse_integer(value("thread_id"), "SMALLINT"),
)

SENSOR_ACTIVITY = _build_sensor_query(
    "ACTIVITY", activity=f"trim({value('field[0]')}, ' ')", confidence=value("field[1]")
)

SENSOR_BRIGHTNESS = _build_sensor_query(
    "BRIGHTNESS", brightness=double(value("brightness"))
)

SENSOR_SCREEN = _build_sensor_query(
    "SCREEN",
    lockstate=parse_boolean(
        _case_by_platform(value("LockState"), value("screen_state"))
    ),
)

SENSOR_BATTERY_STATE = _build_sensor_query(
    "BATTERY_STATE",
    battery_state=_case_by_platform(
        _code_to_label("battery_state", 0, "unknown", "unplugged", "charging", "full"),
        _code_to_label(
            "state", 1, "unknown", "charging", "unplugged", "unplugged", "full"
        ),
    ),
)

SENSOR_BATTERY_LEVEL = _build_sensor_query(
    "BATTERY_LEVEL",
    battery_left=parse_integer(
        _case_by_platform(value("battery_left"), value("level")), "TINYINT"
    ),
)

SENSOR_APP_USAGE = _build_sensor_query(
    "APP_USAGE",
    last_time_used=parse_integer(value("last_time_used"), "BIGINT"),
    time_in_foreground=parse_integer(value("time_in_foreground"), "BIGINT"),
    package_name=value("package_name"),
    package_category=value("package_category"),
)

SENSOR_HEART_BEAT = _build_sensor_query("HEART_BEAT", heart_beat=value("value"))

SENSOR_NOTIFICATIONS = _build_sensor_query(
    "NOTIFICATIONS", event_id="event_id", fields=FIELDS_AS_TEXT
)

SENSOR_DEVICE_INFO = statement(DECODED_CTE, DEVICES_CTE, "SELECT * FROM devices")
