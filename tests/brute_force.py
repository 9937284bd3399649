"""Pure-Python, event-by-event reference implementation of decoding and ingestion, used to verify the Spark jobs."""

from __future__ import annotations

import ast
import json
import math
import re
import sqlite3
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import closing, suppress
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from sensemill.schemas import SENSORS

_SENSORS_BY_PLATFORM = {
    "ios": {
        **{
            151: "LOCATION",
            152: "LOCATION",
            18: "WIFI_CONNECTED",
            181: "WIFI_STATE",
            19: "BLUETOOTH",
        },
        **{
            21: "STEPS_IOS",
            22: "STEPS",
            23: "CALL_LOG",
            987: "HEART_BEAT",
            16: "ACTIVITY",
            13: "BRIGHTNESS",
        },
        **{14: "SCREEN", 111: "BATTERY_STATE", 11: "BATTERY_LEVEL"},
    },
    "android": {
        **{
            171: "BATTERY_LEVEL BATTERY_STATE",
            2: "LOCATION LOCATION_MORE",
            902: "LOCATION_PING",
        },
        **{
            91: "WIFI_CONNECTED",
            9: "WIFI_SCANNED",
            10: "BLUETOOTH",
            202: "STEPS",
            210: "CALL_LOG",
        },
        **{136: "SCREEN", 211: "SMS", 22: "APP_USAGE", 301: "NOTIFICATIONS"},
    },
}
_DESCRIPTOR_PATTERN = "name:(.*?), bundle:(.*?), version:(.*?), productType:(.*?), operatingSystemVersion:(.*?)>"
_CALL_TYPES = (
    "- incoming outgoing missed voicemail rejected blocked answered_externally"
)


class _RawJsonFloat(float):
    """A JSON float that preserves its original text."""

    def __init__(self, digits: str) -> None:
        self.digits = digits


@dataclass
class DecodeResult:
    """Sensor rows (upload as the last field), rejected events, and event counts by (upload, sensor, produced rows)."""

    rows: dict[str, list[tuple]] = field(
        default_factory=lambda: {sensor: [] for sensor in SENSORS}
    )
    rejects: list[tuple] = field(default_factory=list)
    events: Counter = field(default_factory=Counter)


def parse_strict_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_float=_RawJsonFloat, parse_constant=reject_constant)


def as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return _to_json(value)


def _to_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json(key)}:{_to_json(member)}" for key, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    return (
        value.digits
        if isinstance(value, _RawJsonFloat)
        else json.dumps(value, ensure_ascii=False)
    )


def decode_all(ios_log: Iterable[dict], android_log: Iterable[dict]) -> DecodeResult:
    result = DecodeResult()
    devices = {}
    descriptors_by_upload = {}
    tagged_events = [("ios", event) for event in ios_log] + [
        ("android", event) for event in android_log
    ]
    for platform, event in sorted(tagged_events, key=lambda pair: pair[1]["row_no"]):
        upload, code = (
            event["upload"],
            event["event_id" if platform == "ios" else "data_type"],
        )
        account = (
            event["user_id"]
            if platform == "ios"
            else (upload.split("/")[-1] + "_").split("_")[1].split(".")[0]
        )
        if account:
            devices.setdefault((platform, upload), {})[
                account, event.get("device_id")
            ] = None
        sensors = _SENSORS_BY_PLATFORM[platform].get(code, "").split()
        reject_reason, entries = (
            _extract_entries(platform, code, event["event_data"])
            if account
            else ("no_account", [])
        )
        for sensor in sensors:
            count_before = len(result.rows[sensor])
            for entry in entries:
                row = _build_sensor_row(
                    sensor,
                    platform,
                    code,
                    entry,
                    _parse_epoch_timestamp(as_text(event["event_time"])),
                )
                if (
                    None
                    in row[
                        : {"SMS": 0, "APP_USAGE": 0, "STEPS": 2, "STEPS_IOS": 2}.get(
                            sensor, 1
                        )
                    ]
                ):
                    reject_reason = "no_time"
                    continue
                result.rows[sensor].append((account, *row, upload))
                if (platform, code) == ("ios", 22):
                    descriptor_match = re.search(
                        _DESCRIPTOR_PATTERN, entry.get("source") or ""
                    )
                    descriptors_by_upload.setdefault(upload, {}).setdefault(
                        descriptor_match.groups() if descriptor_match else (None,) * 5,
                        row[0],
                    )
            result.events[upload, sensor, len(result.rows[sensor]) > count_before] += 1
        if sensors and reject_reason:
            result.rejects.append(
                (
                    platform,
                    upload,
                    event["row_no"],
                    code,
                    reject_reason,
                    event["event_data"],
                )
            )
    result.rows["WIFI_STATE"] = list(set(result.rows["WIFI_STATE"]))
    for (platform, upload), device_keys in devices.items():
        descriptors = descriptors_by_upload.get(upload, {}) if platform == "ios" else {}
        rows = [
            (*next(iter(device_keys)), platform, *descriptor, start, upload)
            for descriptor, start in descriptors.items()
        ]
        result.rows["DEVICE_INFO"] += rows or [
            (*device_key, platform, *[None] * 6, upload) for device_key in device_keys
        ]
    return result


def parse_uploads(
    files: Mapping[str, bytes],
) -> tuple[dict[str, str], list[dict], list[dict]]:
    """Return the read status of each upload, the iOS events and the Android events."""
    statuses, logs = {}, {".db": [], ".dbr": []}
    queries = {
        ".db": "SELECT event_time, event_id, CAST(event_data AS BLOB) AS event_data, device_id, user_id FROM events",
        ".dbr": "SELECT timestamp AS event_time, data_type, CAST(data AS BLOB) AS event_data FROM events",
    }
    for upload, content in files.items():
        if (extension := upload[upload.rfind(".") :]) not in queries:
            continue
        try:
            with closing(sqlite3.connect(":memory:")) as connection:
                if content:
                    connection.deserialize(content[:18] + b"\1\1" + content[20:])
                connection.row_factory = sqlite3.Row
                rows = connection.execute(queries[extension]).fetchall()
        except sqlite3.DatabaseError as error:
            statuses[upload] = (
                "no_events_table" if "no such table" in str(error) else "unreadable"
            )
            continue
        statuses[upload] = "read" if rows else "empty"
        logs[extension] += [
            dict(row, upload=upload, row_no=row_no)
            for row_no, row in enumerate(rows, start=1)
        ]
    return statuses, logs[".db"], logs[".dbr"]


def ingest(files: Mapping[str, bytes]) -> DecodeResult:
    return decode_all(*parse_uploads(files)[1:])


def build_expected_ledger(
    files: Mapping[str, bytes], selected_sensors: Iterable[str] = SENSORS
) -> list[tuple]:
    """Return the expected ledger rows after one run, excluding DEVICE_INFO."""
    result, event_counts = ingest(files), Counter()
    row_counts = Counter(
        (row[-1], sensor, "loaded")
        for sensor, rows in result.rows.items()
        for row in rows
    )
    for (upload, sensor, has_rows), n in result.events.items():
        event_counts[
            upload,
            sensor,
            (
                ("loaded" if has_rows else "rejected")
                if sensor in selected_sensors
                else "skipped"
            ),
        ] += n
    counted_uploads = {upload for upload, _, _ in event_counts}
    for upload, status in parse_uploads(files)[0].items():
        if upload not in counted_uploads:
            event_counts[upload, "*", "empty" if status == "read" else status] = 0
    return [(*key, n, row_counts[key]) for key, n in event_counts.items()]


def _extract_entries(
    platform: str, code: int | None, payload: bytes | None
) -> tuple[str | None, list[dict]]:
    if not payload:
        return "no_payload", []
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        return "bad_encoding", []
    for repair_suffix in (
        ("", "}", '"}') if platform == "ios" and code != 987 else ("",)
    ):
        with suppress(ValueError, SyntaxError, TypeError, AttributeError, IndexError):
            entries = _parse_payload(platform, code, text + repair_suffix)
            if isinstance(entries, list):
                return None, [
                    {key: as_text(value) for key, value in entry.items()}
                    for entry in entries
                ]
    return "bad_shape", []


def _parse_payload(platform: str, code: int | None, text: str) -> object:
    if code in (16, 21):
        return [dict(enumerate(text.split(",")))]
    if code in (210, 211):
        return ast.literal_eval(text)
    value = parse_strict_json(text)
    if code in (902, 987):
        return [{0: value}] if isinstance(value, (str, int, float)) else None
    if platform == "android" and code in (9, 10, 22):
        first_value = list(value.values())[0]
        return [{}] if first_value == [] and code != 22 else first_value
    return (
        []
        if code == 22
        and value.get("sample_type") != "HKQuantityTypeIdentifierStepCount"
        else [value]
    )


def _parse_decimal(text: str | None) -> Decimal | None:
    is_numeric = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_numeric else None


def _round_half_up(number: Decimal, step: str = "1") -> Decimal:
    return number.quantize(Decimal(step), ROUND_HALF_UP, Context(prec=1000))


def _parse_double(text: str | None) -> float | None:
    return (
        float(text)
        if _parse_decimal(text) is not None and math.isfinite(float(text))
        else None
    )


def _parse_integer(text: str | None, bits: int = 32) -> int | None:
    value = (
        None
        if _parse_decimal(text) is None
        else int(_round_half_up(_parse_decimal(text)))
    )
    return (
        value
        if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def _parse_degrees(text: str | None) -> Decimal | None:
    value = (
        None
        if _parse_decimal(text) is None
        else _round_half_up(_parse_decimal(text), "1e-6")
    )
    return value if value is not None and abs(value) < 1000 else None


def _parse_boolean(text: str | None) -> bool | None:
    return {"true": True, "false": False}.get(
        text, None if _parse_decimal(text) is None else _parse_decimal(text) != 0
    )


def _lookup_label(text: str | None, names: str) -> str | None:
    return {code: name for code, name in enumerate(names.split()) if name != "-"}.get(
        _parse_decimal(text)
    )


def _parse_epoch_timestamp(
    text: str | None, units_per_second: int = 1, min_seconds: int = 1
) -> datetime | None:
    if _parse_decimal(text) is None or not min_seconds <= _parse_decimal(
        text
    ) / units_per_second < 2**31 - 1 + Decimal("1e-7"):
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        microseconds=int(
            _round_half_up(_parse_decimal(text) * 10**6 / units_per_second)
        )
    )


def _parse_health_date(text: str | None) -> datetime | None:
    text = (text or "").replace("am Vormittag", "AM").replace("am Namittag", "PM")
    for date_format in ("%Y-%m-%d %H:%M:%S %z", "%Y-%m-%d %I:%M:%S %p %z"):
        with suppress(ValueError):
            return datetime.strptime(text, date_format).astimezone(UTC)
    return None


def _build_sensor_row(
    sensor: str, platform: str, code: int, entry: dict, envelope_ts: datetime | None
) -> tuple:
    get, is_ios = entry.get, platform == "ios"
    ts = _parse_epoch_timestamp(get("timestamp")) if is_ios else envelope_ts
    match sensor:
        case "LOCATION":
            lat, lon, *rest = (
                get(k if is_ios else k.upper())
                for k in ("latitude", "longitude", "accuracy", "altitude")
            )
            source = {151: "all", 152: "app", 2: get("PROVIDER")}[code]
            return (
                envelope_ts,
                _parse_degrees(lat),
                _parse_degrees(lon),
                *map(_parse_double, rest),
                source,
            )
        case "LOCATION_MORE":
            keys = "SPEED NEWWORKLOCATIONSOURCE BEARING HASBEARING NEWWORKLOCATIONTYPE HASSPEED TRAVELSTATE".split()
            parsers = (
                _parse_double,
                as_text,
                _parse_double,
                _parse_boolean,
                as_text,
                _parse_boolean,
                as_text,
            )
            return (
                envelope_ts,
                _parse_integer(get("STAELLITES"), 16),
                *(parse(get(key)) for key, parse in zip(keys, parsers)),
            )
        case "LOCATION_PING":
            return envelope_ts, _parse_boolean(get(0))
        case "WIFI_CONNECTED":
            if not is_ios and get("state") == "disconnected":
                return ts, None, None
            return ts, get("bssid"), get("ssid" if is_ios else "SSID")
        case "WIFI_STATE":
            return (
                ts,
                _parse_boolean(get("wifi_connected")),
                _parse_boolean(get("wifi_enabled")),
            )
        case "WIFI_SCANNED":
            get = {key.lower(): value for key, value in entry.items()}.get
            return (
                envelope_ts,
                get("bssid"),
                get("ssid"),
                _parse_double(get("frequency")),
                get("capability"),
                _parse_double(get("level")),
            )
        case "BLUETOOTH" if is_ios:
            return (
                ts,
                get("bt_address"),
                _parse_integer(get("bt_rssi")),
                get("bt_name"),
                None,
            )
        case "BLUETOOTH":
            return (
                envelope_ts,
                get("DEVICE"),
                _parse_integer(get("RSSI")),
                None,
                get("CLASS"),
            )
        case "STEPS_IOS":
            return (
                envelope_ts,
                _parse_epoch_timestamp(get(0)),
                _parse_integer(get(1)),
                _parse_double(get(2)),
                _parse_double(get(3)),
                _parse_double(get(4)),
            )
        case "STEPS" if is_ios:
            steps = _parse_integer((get("sample_quantity") or "")[:-6])
            return (
                _parse_health_date(get("start_date")),
                _parse_health_date(get("end_date")),
                steps,
                None,
                None,
            )
        case "STEPS":
            uptime_ms = _parse_decimal(get("time_since_boot"))
            uptime_seconds = (
                None
                if uptime_ms is None
                else _parse_integer(str(int(uptime_ms / 1000)), 64)
            )
            counts = _parse_integer(get("steps")), _parse_integer(
                get("steps_since_boot")
            )
            return (
                _parse_epoch_timestamp(get("start_time"), 1000),
                _parse_epoch_timestamp(get("end_time"), 1000),
                *counts,
                uptime_seconds,
            )
        case "CALL_LOG" if is_ios:
            return ts, get("callId"), get("callType"), _parse_double(get("duration"))
        case "CALL_LOG":
            call_type = _lookup_label(get("type"), _CALL_TYPES)
            return (
                _parse_epoch_timestamp(get("date"), 1000),
                get("number"),
                call_type,
                _parse_double(get("duration")),
            )
        case "ACTIVITY":
            return envelope_ts, get(0).strip(" "), get(1)
        case "BRIGHTNESS":
            return ts, _parse_double(get("brightness"))
        case "SCREEN":
            return envelope_ts, _parse_boolean(
                get("LockState" if is_ios else "screen_state")
            )
        case "BATTERY_STATE" if is_ios:
            return ts, _lookup_label(
                get("battery_state"), "unknown unplugged charging full"
            )
        case "BATTERY_STATE":
            return ts, _lookup_label(
                get("state"), "- unknown charging unplugged unplugged full"
            )
        case "BATTERY_LEVEL":
            return ts, _parse_integer(get("battery_left" if is_ios else "level"), 8)
        case "SMS":
            bit_widths = {
                "type": 8,
                "read": 8,
                "body": 16,
                "status": 8,
                "thread_id": 16,
            }
            return (
                _parse_epoch_timestamp(get("date"), 1000),
                get("address"),
                *(_parse_integer(get(k), bits) for k, bits in bit_widths.items()),
            )
        case "APP_USAGE":
            last_used = get("last_time_used")
            package_fields = (get("package_name"), get("package_category"))
            return (
                _parse_epoch_timestamp(last_used, 1000, 1696090012),
                _parse_integer(last_used, 64),
                _parse_integer(get("time_in_foreground"), 64),
                *package_fields,
            )
        case "HEART_BEAT":
            return envelope_ts, get(0)
    return envelope_ts, code, list(entry.items())
