"""Map event codes to sensor tables, and payload fields to their columns.

Each payload is first parsed into an array of *entries*: string maps that each become one row. A malformed payload
parses to null. To support a new event code, add a route to :data:`ROUTES`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from sensemill.config import StudyConfig
from sensemill.functions import plain_json, strict_json
from sensemill.functions.expressions import let, literal, map_lookup
from sensemill.functions.identifiers import ANDROID, IOS
from sensemill.functions.python_literals import parse_literal_list
from sensemill.functions.times import from_epoch_text, from_health_date
from sensemill.functions.values import cast_text, typed_null, to_code, to_decimal
from sensemill.schemas import INT, SENSOR_SCHEMAS

# Platform-specific codes mapped to the labels used in the sensor tables.
IOS_LOCATION_SOURCES = {151: "all", 152: "app"}
IOS_BATTERY_STATES = {0: "unknown", 1: "unplugged", 2: "charging", 3: "full"}
ANDROID_BATTERY_STATES = {
    1: "unknown",
    2: "charging",
    3: "unplugged",
    4: "unplugged",
    5: "full",
}
ANDROID_CALL_TYPES = {
    1: "incoming",
    2: "outgoing",
    3: "missed",
    4: "voicemail",
    5: "rejected",
    6: "blocked",
    7: "answered_externally",
}
STEP_SAMPLE_TYPE = "HKQuantityTypeIdentifierStepCount"
STEP_SAMPLE_UNIT = " count"


@dataclass(frozen=True)
class PayloadParser:
    """SQL expressions that parse the ``payload`` column into entries.

    Attributes:
        parsed: General-purpose expression that handles any payload.
        shortcut: Builds an equivalent fast-path expression for the required keys. It evaluates to null for
            payloads the fast path cannot handle.
    """

    parsed: str
    shortcut: Callable[[Sequence[str]], str] = lambda keys: "NULL"


@dataclass(frozen=True)
class ComputedColumn:
    """A column derived from a SQL expression over the event and the given keys of ``entry``."""

    expression: Callable[[StudyConfig], str]
    keys: tuple[str, ...] = ()


# A plain string names an entry key whose value is cast to the column's declared type.
ColumnSource = str | ComputedColumn


@dataclass(frozen=True)
class Route:
    """A mapping from one platform's events to rows of one sensor table. Columns without a source are null."""

    sensor: str
    platform: str
    codes: tuple[int, ...]
    shape: PayloadParser
    sources: Mapping[str, ColumnSource]

    def value(self, column: str, config: StudyConfig) -> str:
        """Return the SQL expression for the given sensor column."""
        source = self.sources.get(column)
        data_type = SENSOR_SCHEMAS[self.sensor][column].dataType
        if source is None:
            return typed_null(data_type)
        return (
            cast_text(entry_text(source), data_type)
            if isinstance(source, str)
            else source.expression(config)
        )

    def keys(self, columns: Iterable[str]) -> list[str]:
        """Return the entry keys required to compute the given sensor columns."""
        sources = [self.sources[column] for column in columns if column in self.sources]
        return [
            key
            for source in sources
            for key in ([source] if isinstance(source, str) else source.keys)
        ]


def entry_text(key: str) -> str:
    """Return the SQL expression for the string value of ``key`` in ``entry``."""
    return f"entry[{literal(key)}]"


def _singleton_array(value: str, entry: str = "parsed") -> str:
    return let("parsed", value, f"if(parsed IS NULL, NULL, array({entry}))")


def _parse_plain_object(keys: Sequence[str]) -> str:
    return f"if({plain_json.is_plain_object('payload')}, array({plain_json.members('payload', keys)}), NULL)"


def _parse_plain_list(keys: Sequence[str]) -> str:
    return plain_json.parse_wrapped_list("payload", keys)


def _filter_step_samples(samples: str) -> str:
    return f"filter({samples}, sample -> sample['sample_type'] = '{STEP_SAMPLE_TYPE}')"


def _pad_empty_scan(scan: str) -> str:
    """Pad an empty scan with one empty entry, since it still shows that the phone was collecting data."""
    return let("found", scan, "if(size(found) = 0, array(map()), found)")


def _make_csv_parser(*names: str) -> PayloadParser:
    map_args = ", ".join(
        f"'{name}', get(parsed, {position})" for position, name in enumerate(names)
    )
    return PayloadParser(
        _singleton_array(
            "if(payload = '', NULL, split(payload, ','))", f"map({map_args})"
        )
    )


_FULL_OBJECT_PARSER = PayloadParser(
    _singleton_array(strict_json.json_object("payload"))
)
_OBJECT_PARSER = PayloadParser(_FULL_OBJECT_PARSER.parsed, _parse_plain_object)
_REPAIRED_OBJECT_PARSER = PayloadParser(
    _singleton_array(strict_json.closed_json_object("payload")), _parse_plain_object
)
_STEP_SAMPLE_PARSER = PayloadParser(
    _filter_step_samples(_REPAIRED_OBJECT_PARSER.parsed),
    lambda keys: _filter_step_samples(_parse_plain_object([*keys, "sample_type"])),
)
_SCALAR_PARSER = PayloadParser(
    _singleton_array(strict_json.parse_json_scalar("payload"), "map('value', parsed)")
)
_LITERAL_LIST_PARSER = PayloadParser(parse_literal_list("payload"))
_WRAPPED_LIST_PARSER = PayloadParser(
    strict_json.wrapped_list("payload"), _parse_plain_list
)
_SCAN_PARSER = PayloadParser(
    _pad_empty_scan(_WRAPPED_LIST_PARSER.parsed),
    lambda keys: _pad_empty_scan(_parse_plain_list(keys)),
)
_CASE_INSENSITIVE_SCAN_PARSER = PayloadParser(
    f"transform({_SCAN_PARSER.parsed}, point -> {strict_json.lowercase_keys('point')})",
    lambda keys: "NULL" if keys else _SCAN_PARSER.shortcut(keys),
)


def _event_column(expression: str) -> ComputedColumn:
    return ComputedColumn(lambda config: expression)


def _entry_column(key: str, convert: Callable[[str], str]) -> ComputedColumn:
    return ComputedColumn(lambda config: convert(entry_text(key)), (key,))


def _epoch_column(key: str, unit: str) -> ComputedColumn:
    return _entry_column(key, lambda text: from_epoch_text(text, unit))


def _label_column(key: str, labels: Mapping[int, str]) -> ComputedColumn:
    return _entry_column(key, lambda text: map_lookup(to_code(text), labels))


def _null_if_disconnected(key: str) -> ComputedColumn:
    expression = f"if({entry_text('state')} = 'disconnected', NULL, {entry_text(key)})"
    return ComputedColumn(lambda config: expression, ("state", key))


def _parse_step_count(quantity: str) -> str:
    return cast_text(
        f"left({quantity}, length({quantity}) - {len(STEP_SAMPLE_UNIT)})", INT
    )


def _millis_to_seconds(milliseconds: str) -> str:
    return f"try_cast({to_decimal(milliseconds, 34, 12)} * 0.001 AS BIGINT)"


def _parse_last_used(config: StudyConfig) -> str:
    return from_epoch_text(
        entry_text("last_time_used"), "ms", earliest=config.earliest_app_usage_ms
    )


def _same_name_sources(*columns: str) -> dict[str, ColumnSource]:
    return {name: name for name in columns}


def _upper_case_sources(*columns: str) -> dict[str, ColumnSource]:
    return {name: name.upper() for name in columns}


def _ios_route(
    sensor: str,
    codes: Iterable[int],
    parser: PayloadParser = _REPAIRED_OBJECT_PARSER,
    **sources: ColumnSource,
) -> Route:
    return Route(sensor, IOS, tuple(codes), parser, sources)


def _android_route(
    sensor: str,
    codes: Iterable[int],
    parser: PayloadParser = _OBJECT_PARSER,
    **sources: ColumnSource,
) -> Route:
    return Route(sensor, ANDROID, tuple(codes), parser, sources)


_ENVELOPE_TIME = _event_column("timestamp")
_PAYLOAD_TIME = _epoch_column("timestamp", "s")
_ENTRY_DATE = _epoch_column("date", "ms")
_POSITION_COLUMNS = ("latitude", "longitude", "accuracy", "altitude")
_PEDOMETER_COLUMNS = (
    "step_count",
    "est_distance",
    "floors_ascended",
    "floors_descended",
)

# Keys match the app payloads exactly, including typos.
ROUTES = (
    _ios_route(
        "BATTERY_LEVEL", [11], timestamp=_PAYLOAD_TIME, battery_left="battery_left"
    ),
    _ios_route("BRIGHTNESS", [13], timestamp=_PAYLOAD_TIME, brightness="brightness"),
    _ios_route("SCREEN", [14], timestamp=_ENVELOPE_TIME, lockstate="LockState"),
    _ios_route(
        "ACTIVITY",
        [16],
        _make_csv_parser("activity", "confidence"),
        timestamp=_ENVELOPE_TIME,
        activity=_entry_column("activity", lambda text: f"trim({text})"),
        confidence="confidence",
    ),
    _ios_route(
        "WIFI_CONNECTED",
        [18],
        timestamp=_PAYLOAD_TIME,
        **_same_name_sources("bssid", "ssid"),
    ),
    _ios_route(
        "BLUETOOTH",
        [19],
        timestamp=_PAYLOAD_TIME,
        **_same_name_sources("bt_address", "bt_rssi", "bt_name"),
    ),
    _ios_route(
        "STEPS_IOS",
        [21],
        _make_csv_parser("end_time", *_PEDOMETER_COLUMNS),
        start_time=_ENVELOPE_TIME,
        end_time=_epoch_column("end_time", "s"),
        **_same_name_sources(*_PEDOMETER_COLUMNS),
    ),
    _ios_route(
        "STEPS",
        [22],
        _STEP_SAMPLE_PARSER,
        start_time=_entry_column("start_date", from_health_date),
        end_time=_entry_column("end_date", from_health_date),
        steps=_entry_column("sample_quantity", _parse_step_count),
    ),
    _ios_route(
        "CALL_LOG",
        [23],
        timestamp=_PAYLOAD_TIME,
        callid="callId",
        calltype="callType",
        duration="duration",
    ),
    _ios_route(
        "BATTERY_STATE",
        [111],
        timestamp=_PAYLOAD_TIME,
        battery_state=_label_column("battery_state", IOS_BATTERY_STATES),
    ),
    _ios_route(
        "LOCATION",
        IOS_LOCATION_SOURCES,
        timestamp=_ENVELOPE_TIME,
        source=_event_column(map_lookup("event_id", IOS_LOCATION_SOURCES)),
        **_same_name_sources(*_POSITION_COLUMNS),
    ),
    _ios_route(
        "WIFI_STATE",
        [181],
        timestamp=_PAYLOAD_TIME,
        **_same_name_sources("wifi_connected", "wifi_enabled"),
    ),
    _ios_route(
        "HEART_BEAT",
        [987],
        _SCALAR_PARSER,
        timestamp=_ENVELOPE_TIME,
        heart_beat="value",
    ),
    _android_route(
        "LOCATION",
        [2],
        timestamp=_ENVELOPE_TIME,
        source="PROVIDER",
        **_upper_case_sources(*_POSITION_COLUMNS),
    ),
    _android_route(
        "LOCATION_MORE",
        [2],
        timestamp=_ENVELOPE_TIME,
        satellites="STAELLITES",
        **_upper_case_sources(
            "speed",
            "newworklocationsource",
            "bearing",
            "hasbearing",
            "newworklocationtype",
            "hasspeed",
            "travelstate",
        ),
    ),
    _android_route(
        "WIFI_SCANNED",
        [9],
        _CASE_INSENSITIVE_SCAN_PARSER,
        timestamp=_ENVELOPE_TIME,
        **_same_name_sources("bssid", "ssid", "frequency", "capability", "level"),
    ),
    _android_route(
        "BLUETOOTH",
        [10],
        _SCAN_PARSER,
        timestamp=_ENVELOPE_TIME,
        bt_address="DEVICE",
        bt_rssi="RSSI",
        bt_class="CLASS",
    ),
    _android_route(
        "APP_USAGE",
        [22],
        _WRAPPED_LIST_PARSER,
        timestamp=ComputedColumn(_parse_last_used, ("last_time_used",)),
        **_same_name_sources(
            "last_time_used", "time_in_foreground", "package_name", "package_category"
        ),
    ),
    _android_route(
        "WIFI_CONNECTED",
        [91],
        timestamp=_ENVELOPE_TIME,
        bssid=_null_if_disconnected("bssid"),
        ssid=_null_if_disconnected("SSID"),
    ),
    _android_route("SCREEN", [136], timestamp=_ENVELOPE_TIME, lockstate="screen_state"),
    _android_route(
        "BATTERY_LEVEL", [171], timestamp=_ENVELOPE_TIME, battery_left="level"
    ),
    _android_route(
        "BATTERY_STATE",
        [171],
        timestamp=_ENVELOPE_TIME,
        battery_state=_label_column("state", ANDROID_BATTERY_STATES),
    ),
    _android_route(
        "STEPS",
        [202],
        start_time=_epoch_column("start_time", "ms"),
        end_time=_epoch_column("end_time", "ms"),
        time_since_boot=_entry_column("time_since_boot", _millis_to_seconds),
        **_same_name_sources("steps", "steps_since_boot"),
    ),
    _android_route(
        "CALL_LOG",
        [210],
        _LITERAL_LIST_PARSER,
        timestamp=_ENTRY_DATE,
        callid="number",
        calltype=_label_column("type", ANDROID_CALL_TYPES),
        duration="duration",
    ),
    _android_route(
        "SMS",
        [211],
        _LITERAL_LIST_PARSER,
        timestamp=_ENTRY_DATE,
        **_same_name_sources("address", "type", "read", "body", "status", "thread_id"),
    ),
    _android_route(
        "NOTIFICATIONS",
        [301],
        _FULL_OBJECT_PARSER,
        timestamp=_ENVELOPE_TIME,
        event_id=_event_column("event_id"),
        fields=_event_column(strict_json.deduplicate_keys("entry")),
    ),
    _android_route(
        "LOCATION_PING", [902], _SCALAR_PARSER, timestamp=_ENVELOPE_TIME, ping="value"
    ),
)


def select_routes(sensors: Iterable[str], platform: str | None = None) -> list[Route]:
    """Return the routes for the given sensors, optionally filtered by platform."""
    sensor_names = set(sensors)
    return [
        route
        for route in ROUTES
        if route.sensor in sensor_names and platform in (None, route.platform)
    ]
