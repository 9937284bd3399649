"""Schemas of the sensor tables and the job input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
COORDINATE = DecimalType(9, 6)
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()


def _build_schema(required: Iterable[str] = (), **column_types: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in column_types.items()
        ]
    )


def _reading_schema(**column_types: DataType) -> StructType:
    return _build_schema(
        ("user_id", "timestamp"), user_id=STRING, timestamp=TIMESTAMP, **column_types
    )


def _interval_schema(**column_types: DataType) -> StructType:
    required = ("user_id", "start_time", "end_time")
    return _build_schema(
        required,
        user_id=STRING,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        **column_types,
    )


def _account_schema(**column_types: DataType) -> StructType:
    return _build_schema(("user_id",), user_id=STRING, **column_types)


# Rows with a null in a non-nullable column are never written to the table.
SENSOR_SCHEMAS = {
    "LOCATION": _reading_schema(
        latitude=COORDINATE,
        longitude=COORDINATE,
        accuracy=DOUBLE,
        altitude=DOUBLE,
        source=STRING,
    ),
    "LOCATION_MORE": _reading_schema(
        satellites=SMALLINT,
        speed=DOUBLE,
        newworklocationsource=STRING,
        bearing=DOUBLE,
        hasbearing=BOOLEAN,
        newworklocationtype=STRING,
        hasspeed=BOOLEAN,
        travelstate=STRING,
    ),
    "LOCATION_PING": _reading_schema(ping=BOOLEAN),
    "WIFI_CONNECTED": _reading_schema(bssid=STRING, ssid=STRING),
    "WIFI_STATE": _reading_schema(wifi_connected=BOOLEAN, wifi_enabled=BOOLEAN),
    "WIFI_SCANNED": _reading_schema(
        bssid=STRING, ssid=STRING, frequency=DOUBLE, capability=STRING, level=DOUBLE
    ),
    "BLUETOOTH": _reading_schema(
        bt_address=STRING, bt_rssi=INT, bt_name=STRING, bt_class=STRING
    ),
    "STEPS_IOS": _interval_schema(
        step_count=INT,
        est_distance=DOUBLE,
        floors_ascended=DOUBLE,
        floors_descended=DOUBLE,
    ),
    "STEPS": _interval_schema(steps=INT, steps_since_boot=INT, time_since_boot=BIGINT),
    "DEVICE_INFO": _account_schema(
        device_id=STRING,
        os=STRING,
        name=STRING,
        bundle=STRING,
        version=STRING,
        producttype=STRING,
        operatingsystemversion=STRING,
        start_time=TIMESTAMP,
    ),
    "CALL_LOG": _reading_schema(callid=STRING, calltype=STRING, duration=DOUBLE),
    "ACTIVITY": _reading_schema(activity=STRING, confidence=STRING),
    "BRIGHTNESS": _reading_schema(brightness=DOUBLE),
    "SCREEN": _reading_schema(lockstate=BOOLEAN),
    "BATTERY_STATE": _reading_schema(battery_state=STRING),
    "BATTERY_LEVEL": _reading_schema(battery_left=TINYINT),
    "SMS": _account_schema(
        timestamp=TIMESTAMP,
        address=STRING,
        type=TINYINT,
        read=TINYINT,
        body=SMALLINT,
        status=TINYINT,
        thread_id=SMALLINT,
    ),
    "APP_USAGE": _account_schema(
        timestamp=TIMESTAMP,
        last_time_used=BIGINT,
        time_in_foreground=BIGINT,
        package_name=STRING,
        package_category=STRING,
    ),
    "HEART_BEAT": _reading_schema(heart_beat=STRING),
    "NOTIFICATIONS": _reading_schema(event_id=INT, fields=MapType(STRING, STRING)),
}

SENSORS = tuple(SENSOR_SCHEMAS)

# The sensors that count towards coverage.
TIMED_SENSORS = tuple(
    name
    for name in SENSORS
    if name not in ("DEVICE_INFO", "HEART_BEAT", "NOTIFICATIONS")
)

# Store table names. The store also has one table per sensor and one per additional coaching export.
RAW_EVENTS = "raw_events"
REJECTED_EVENTS = "rejected_events"
LEDGER = "ingest_ledger"
SURVEYS = "ema"
ACCOUNTS = "coach_accounts"
VARIABLES = "coach_variables"
START_TIMES = "start_times"
OVERVIEW = "overview"
DAILY_SUMMARY = "daily_summary"
REPORT = "participant_report"
ERASURES = "erasures"

# Name suffix for a table that holds another table's quarantined rows.
QUARANTINE = "_quarantine"

# The live tables and their state tables.
DAILY_YIELD = "daily_yield"
COUNTED_ACCOUNTS = "daily_yield_accounts"
SENSED_RUNS = "sensed_runs"
SILENCE_GAPS = "silence_gaps"
ACTIVE_SPELLS = "active_spells"
LAST_HEARD = "last_heard"
SURVEY_PROGRESS = "survey_progress"
SURVEY_DAYS = "survey_days"
DISTINCT_EVENTS = "distinct_events"
LIVE_COVERAGE_TABLES = (
    DAILY_YIELD,
    COUNTED_ACCOUNTS,
    SENSED_RUNS,
    ACTIVE_SPELLS,
    LAST_HEARD,
    SILENCE_GAPS,
)

# Reserved tables that a coaching export must not overwrite.
STUDY_TABLES = (
    *(
        RAW_EVENTS,
        REJECTED_EVENTS,
        LEDGER,
        SURVEYS,
        START_TIMES,
        OVERVIEW,
        DAILY_SUMMARY,
        REPORT,
        ERASURES,
    ),
    *(*LIVE_COVERAGE_TABLES, SURVEY_PROGRESS, SURVEY_DAYS, DISTINCT_EVENTS),
    *(sensor.lower() for sensor in SENSORS),
)

# The stream name used for surveys alongside the sensors in coverage reports.
SURVEY_STREAM = "EMA"

# The union of the timed sensor tables, limited to the columns that the analyses use.
SENSOR_RECORDS_SCHEMA = _build_schema(
    user_id=STRING,
    sensor=STRING,
    ts=TIMESTAMP,
    end_ts=TIMESTAMP,
    loaded_on=DATE,
    latitude=COORDINATE,
    longitude=COORDINATE,
    accuracy=DOUBLE,
    bssid=STRING,
    bt_address=STRING,
    activity=STRING,
    lockstate=BOOLEAN,
    steps=INT,
    battery_left=INT,
    calltype=STRING,
    duration=DOUBLE,
)

IOS_EVENTS_SCHEMA = _build_schema(
    upload=STRING,
    row_no=BIGINT,
    arrived_at=TIMESTAMP,
    event_time=DOUBLE,
    event_id=INT,
    event_data=BINARY,
    device_id=STRING,
    user_id=STRING,
)

ANDROID_EVENTS_SCHEMA = _build_schema(
    upload=STRING,
    row_no=BIGINT,
    arrived_at=TIMESTAMP,
    event_time=BIGINT,
    data_type=INT,
    event_data=BINARY,
)

LEDGER_SCHEMA = _build_schema(
    upload=STRING,
    sensor=STRING,
    status=STRING,
    n_events=BIGINT,
    n_rows=BIGINT,
    batch=INT,
)

# Table schemas of a study dump, which is a folder with one ``<name>.parquet`` per table.
DUMP_SCHEMAS = {
    "phone_uploads": _build_schema(
        upload=STRING, arrived_at=TIMESTAMP, file_bytes=BINARY
    ),
    "ingested_paths": _build_schema(upload=STRING),
    "ios_events": IOS_EVENTS_SCHEMA,
    "android_events": ANDROID_EVENTS_SCHEMA,
    "sensor_records": SENSOR_RECORDS_SCHEMA,
    "ema_old": _build_schema(
        response_id=BIGINT,
        participantcode=STRING,
        datestamp=STRING,
        mood=INT,
        stress=INT,
        sleep_quality=INT,
        note=STRING,
    ),
    "ema_new": _build_schema(
        response_id=BIGINT,
        datestamp=STRING,
        participantcode=STRING,
        stress=INT,
        energy=INT,
        mood=INT,
        alone=STRING,
        note=STRING,
    ),
    "coach_accounts": _build_schema(
        object_id=STRING, nickname=STRING, locale=STRING, created_ms=BIGINT
    ),
    "coach_variables": _build_schema(
        object_id=STRING,
        participant=STRING,
        var_name=STRING,
        var_value=STRING,
        former_values=STRING,
    ),
    "coach_messages": _build_schema(
        object_id=STRING,
        participant=STRING,
        sent_ms=BIGINT,
        message=STRING,
        answer=STRING,
    ),
    "device_roster": _build_schema(
        line_no=BIGINT, user_id=STRING, nickname=STRING, os=STRING
    ),
}


def resolve_sensors(names: Iterable[str] | None = None) -> tuple[str, ...]:
    """Validate case-insensitive sensor names and return them in canonical order. ``None`` selects all sensors."""
    if names is None:
        return SENSORS
    requested = {name.upper() for name in names}
    if unknown := sorted(requested.difference(SENSORS)):
        raise ValueError(f"Unknown sensors {unknown}; choose from {list(SENSORS)}")
    return tuple(name for name in SENSORS if name in requested)


def get_time_column(sensor: str) -> str:
    """Return a sensor's event-time column. Interval sensors use their start time."""
    return "timestamp" if "timestamp" in SENSOR_SCHEMAS[sensor].names else "start_time"


def get_required_time_columns(sensor: str) -> list[str]:
    """Return a sensor's non-nullable timestamp columns."""
    return [
        field.name
        for field in SENSOR_SCHEMAS[sensor]
        if field.dataType == TIMESTAMP and not field.nullable
    ]


def get_record_column_mapping(sensor: str) -> dict[str, str]:
    """Map a sensor table's columns to their names in ``SENSOR_RECORDS_SCHEMA``, omitting those not in that schema."""
    renames = {
        get_time_column(sensor): "ts",
        "end_time": "end_ts",
        "step_count": "steps",
    }
    column_mapping = {
        name: renames.get(name, name) for name in get_stored_schema(sensor).names
    }
    return {
        source: target
        for source, target in column_mapping.items()
        if target in SENSOR_RECORDS_SCHEMA.names
    }


def get_stored_schema(sensor: str) -> StructType:
    """Return a sensor table's stored schema, which adds lineage columns for the source upload and its arrival date."""
    return StructType(
        [*SENSOR_SCHEMAS[sensor], *_build_schema(upload=STRING, loaded_on=DATE)]
    )
