"""Generate a fuzzed study dominated by edge cases. All values, including corrupt payloads, are synthetic test data.

Values are drawn from small pools, so ties, duplicates, shared codes and timestamps on window boundaries are common.
The date range includes the end of daylight saving time.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from sensemill.schemas import TIMED_SENSORS
from tests.builders import (
    ARRIVAL_TIME,
    make_android_event,
    make_ios_event,
    make_record,
    split_logs,
    make_sqlite_file,
    make_upload_files,
    write_dump,
)
from tests.support import utc

FIRST_DAY = utc("2024-10-24 00:00")
ACCOUNTS = [f"acc{i}" for i in range(9)] + ["ACC1", " acc2"]
CODES = [
    *"MC_1001 MC_1001_b MC_10012 BMC_2004 MC_3005 MC_3007 mc_1001".split(),
    " MC_3005",
    "tester",
    "",
    None,
]
MISTYPED_CODES = [
    "MC_100",
    "MC_10011",
    "MC_3006",
    "MC_1⁰01",
    " bmc_2004 ",
    "MC_9999",
    "MC_1001_b" * 9,
    "t",
    "MC__1001",
]
TEXTS = [
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "🙂",
    "#",
    "NULL",
    "",
    None,
]

_EPOCH = int(FIRST_DAY.timestamp())
_SOURCES = [
    "<name:Phone, bundle:org.example, version:17.2, productType:P1,2, operatingSystemVersion:17.2.1>",
    "<name:, bundle:b, bundle:c, version:1, productType:W, operatingSystemVersion:9>>",
    "<name:a\n, bundle:b, version:1, productType:W, operatingSystemVersion:9>",
    "<manual entry>",
]
_HEALTH_DATES = [
    "2024-10-27 2:30:00 +0100",
    "2024-10-27 12:05:00 AM -0500",
    "2024-10-28 1:05:00 am Namittag +0100",
    "2024-10-28 11:55:00 am Vormittag +0530",
    "2024-02-30 1:00:00 +0100",
    "yesterday",
]
_DISCHARGE_DATES = [
    "3.4.2024",
    "03.04.2024",
    "31.2.2024",
    " 3.4.2024",
    "3.4.24",
    "2024-04-03",
    "3.4.2024\n",
    None,
]
_OBJECT_KEYS = {
    ("ios", 151): "latitude longitude accuracy altitude",
    ("ios", 152): "latitude longitude accuracy",
    ("ios", 18): "timestamp bssid ssid",
    ("ios", 181): "timestamp wifi_connected wifi_enabled",
    ("ios", 19): "timestamp bt_address bt_rssi bt_name",
    ("ios", 22): "sample_type sample_quantity start_date end_date source",
    ("ios", 23): "timestamp callId callType duration",
    ("ios", 13): "timestamp brightness",
    ("ios", 14): "LockState lockstate",
    ("ios", 111): "timestamp battery_state",
    ("ios", 11): "timestamp battery_left",
    ("ios", 640): "status",
    ("ios", None): "status",
    ("android", 171): "level state",
    (
        "android",
        2,
    ): "LATITUDE LONGITUDE ACCURACY PROVIDER STAELLITES SATELLITES SPEED HASSPEED TRAVELSTATE",
    ("android", 91): "state SSID bssid",
    ("android", 202): "start_time end_time steps steps_since_boot time_since_boot",
    ("android", 136): "screen_state",
    ("android", 301): "package Title a a1 ä",
    ("android", 151): "latitude",
}
_LIST_KEYS = {
    9: "BSSID ssid Frequency capability LEVEL timestamp user_id",
    10: "DEVICE RSSI CLASS",
    22: "last_time_used time_in_foreground package_name",
    210: "number type date duration",
    211: "address type date read body thread_id",
}

# JSON literals that SQL can also parse, followed by extreme values for comparison against a reference parser.
_VALUES = '0 1 2 3 2.0 -2.5 127.5 40000 47.3768865 null true false "1" "true" "5." ".5" "" "n/a" "disconnected"'.split()
_VALUES += ['" 7 "', '"a,b:c"', '"{x}"', r'"q\"\\"', '"ü📶"', "[1,2.5]", '{"k":"v"}']
_EXTREME_VALUES = "1e2 1E400 1e-400 1.50 999.9999995 9223372036854775807.5 0.49999999999999999999".split()
_EXTREME_VALUES += [
    '"1d"',
    '"NaN"',
    '"null"',
    '"+3"',
    '":1.5,"',
    r'"ä\n"',
    r'"\"state\":1"',
    '"٣"',
]
_MALFORMED_FRAGMENTS = ["", " x", "]", "}", ",", ',{"a":1}', "\x00", '],"b":[1']


def generate_fuzzed_events(
    rng: Random, count: int, extreme: bool = False
) -> list[dict]:
    """Generate events across all codes. About 25% have a corrupt payload, and some lack a timestamp or account."""
    feeds = [
        *_OBJECT_KEYS,
        *(("android", code) for code in (*_LIST_KEYS, 902)),
        ("ios", 16),
        ("ios", 21),
        ("ios", 987),
    ]
    events = []
    for _ in range(count):
        (platform, code), account = rng.choice(feeds), rng.choice([*ACCOUNTS[:4], ""])
        payload = _maybe_corrupt_payload(
            rng,
            _generate_payload(rng, platform, code, _VALUES + _EXTREME_VALUES * extreme),
        )
        event_time = rng.choice(
            [_EPOCH + 43_200 * rng.randrange(40)] * 12
            + [None, 0, 1, _EPOCH * 1000, 2**31 - 1]
        )
        columns = {
            "event_time": event_time,
            "arrived_at": ARRIVAL_TIME + timedelta(days=rng.choice([0, 280, 300])),
        }
        if platform == "ios":
            ids = {
                "user_id": rng.choice([account] * 8 + [None, "acc7"]),
                "device_id": rng.choice(["p", "q", "", None]),
            }
            event = make_ios_event(
                code,
                payload,
                upload=f"phone/a{account}/{account}_{_EPOCH}_mca.db",
                **ids,
                **columns,
            )
        else:
            event = make_android_event(
                code,
                payload,
                upload=f"phone/a_{account}/{_EPOCH}123_{account}.dbr",
                **columns,
            )
        events += [event] * rng.choice([1, 1, 1, 2])
    return events


def generate_fuzzed_records(rng: Random, count: int) -> list[dict]:
    """Generate skewed sensor records, with about a third belonging to one account."""
    rows = []
    for _ in range(count):
        frequent_sensors = ["LOCATION"] * 8 + [
            "SCREEN",
            "LOCATION_PING",
            "BLUETOOTH",
            "STEPS",
        ] * 3
        sensor = rng.choice([*TIMED_SENSORS, *frequent_sensors])
        ts = None if rng.random() < 0.03 else _generate_timestamp(rng)
        readings = {
            "end_ts": ts and rng.choice([None, ts + timedelta(minutes=5)]),
            "latitude": _generate_coordinate(rng, 91),
            "longitude": _generate_coordinate(rng, 181),
            "accuracy": rng.choice([5.0, 5.0, 0.0, 100.0, 100.5, -1.0, None]),
            "bssid": rng.choice(["w1", "W1", "", None]),
            "bt_address": rng.choice(["d1", "d2", "d3", "", None]),
            "activity": rng.choice(["walking", "Walking", "stationary", "", None]),
            "lockstate": rng.choice([True, False, None]),
            "steps": rng.choice([0, 10, 2**31 - 1, -5, None]),
            "calltype": rng.choice(
                ["Dialing", "incoming", " Disconnected", "missed", "fax", None]
            ),
        }
        account = rng.choice(ACCOUNTS[1:] + ACCOUNTS[:1] * 5)
        rows += [
            make_record(
                account,
                sensor,
                ts,
                **readings,
                loaded_on=_generate_timestamp(rng).date(),
            )
        ] * rng.choice([1, 1, 2])
    return [
        *rows,
        make_record("untimed", "SMS", None),
        make_record("acc0", "SCREEN", "1969-12-31 22:59:59.5"),
    ]


def write_fuzzed_dump(output_dir: Path, seed: int = 1) -> Path:
    rng = Random(seed)
    events = generate_fuzzed_events(rng, 2500)
    ios, android = split_logs(events)
    files = make_upload_files(events) | {
        "phone/x/1_junk.dbr": b"not a database",
        "phone/x/2_void.dbr": b"",
        "phone/x/3_other table.dbr": make_sqlite_file("a", table="other"),
        "phone/x/4_no%20rows[1].dbr": make_sqlite_file("timestamp, data_type, data"),
        "phone/x/5_stray.dbr.bak": make_sqlite_file(
            "timestamp, data_type, data", [(_EPOCH, 902, "1")]
        ),
    }
    account_codes = [(rng.choice(ACCOUNTS[:8]), code) for code in CODES * 2] + [
        ("silent", "MC_4008"),
        ("lone", "MC_5009"),
    ]

    def generate_survey_responses(**extra_columns: list) -> list[dict]:
        codes = rng.choices(CODES + MISTYPED_CODES + CODES[:1] * 10, k=220) + [
            "MC_4008"
        ]
        invalid_timestamps = [
            None,
            "0000-00-00 00:00:00",
            "2024-02-30 10:00:00",
            "2024-10-25T10:00:00",
        ]
        return [
            {
                "response_id": response_id,
                "participantcode": code,
                "datestamp": (
                    rng.choice(invalid_timestamps)
                    if rng.random() < 0.04
                    else f"{_generate_timestamp(rng):%F %T}"
                ),
                "mood": rng.choice([1, 4, 7, None]),
                **{name: rng.choice(pool) for name, pool in extra_columns.items()},
            }
            for response_id, code in enumerate(codes)
        ]

    return write_dump(
        output_dir,
        ios_events=ios,
        android_events=android,
        phone_uploads=[
            {"upload": p, "arrived_at": _generate_timestamp(rng), "file_bytes": data}
            for p, data in files.items()
        ],
        ingested_paths=[
            {"upload": path}
            for path in [*list(files)[:2], "phone/gone.db", list(files)[3].upper()]
        ],
        sensor_records=generate_fuzzed_records(rng, 6000),
        ema_old=generate_survey_responses(note=TEXTS, sleep_quality=[1, None]),
        ema_new=generate_survey_responses(note=TEXTS, alone=["Y", "N", ""]),
        coach_accounts=[
            {"object_id": rng.choice([f"ObjectId({a})", a]), "nickname": c}
            for a, c in account_codes * 2
        ],
        coach_variables=[
            {
                "object_id": "v",
                "participant": rng.choice(
                    ["ObjectId(acc1)", "acc2", "ObjectId()", None]
                ),
                "var_name": name,
                "var_value": value,
                "former_values": rng.choice([*TEXTS, "ab" + "🙂" * 9_999]),
            }
            for name in ("$endOfRehaDay", "$endofrehaday", "$endOfRehaDay ")
            for value in _DISCHARGE_DATES
        ],
        coach_messages=[
            {"object_id": "m", "sent_ms": -5, "message": a, "answer": b}
            for a in TEXTS
            for b in TEXTS
        ],
        device_roster=[
            {
                "line_no": line_no,
                "user_id": rng.choice([*ACCOUNTS[1:], None]),
                "nickname": rng.choice(TEXTS),
            }
            for line_no in rng.sample(range(100), 25)
        ],
    )


def _generate_timestamp(rng: Random) -> datetime:
    day = rng.choice([3, 3, 4, rng.randrange(40)])
    hour = rng.randrange(24)
    second = rng.choice([0, 0, 60, 60.000001, -30])
    return FIRST_DAY + timedelta(days=day, hours=hour, seconds=second)


def _generate_coordinate(rng: Random, out_of_range_value: int) -> Decimal | None:
    near_zero = Decimal(rng.randrange(-12, 12)) / 2000
    return rng.choice(
        [near_zero] * 10 + [Decimal(0), Decimal(out_of_range_value), None]
    )


def _generate_json_value(rng: Random, key: str, values: list[str]) -> str:
    epoch = _EPOCH + 86_400 * rng.randrange(3)
    typical_values = {
        "timestamp": [epoch, str(epoch), epoch + 0.25],
        **dict.fromkeys(
            ["date", "start_time", "end_time"], [epoch * 1000 + 1, str(epoch * 1000)]
        ),
        "last_time_used": [epoch * 1000, 1696090012000, 1696090011999],
        **dict.fromkeys(["start_date", "end_date"], _HEALTH_DATES),
        "sample_type": ["HKQuantityTypeIdentifierStepCount"],
        "sample_quantity": ["120 count", "12.5 count", "count"],
        "source": _SOURCES,
    }
    return (
        json.dumps(rng.choice(typical_values[key]))
        if key in typical_values and rng.random() < 0.85
        else rng.choice(values)
    )


def _generate_json_object(rng: Random, keys: str, values: list[str]) -> str:
    sampled_keys = [
        key for key in rng.sample(keys.split(), len(keys.split())) if rng.random() < 0.9
    ]
    colon = rng.choice([":"] * 5 + [" : "])
    return (
        "{"
        + ",".join(
            f'"{key}"{colon}{_generate_json_value(rng, key, values)}'
            for key in sampled_keys
        )
        + "}"
    )


def _generate_payload(
    rng: Random, platform: str, code: int | None, values: list[str]
) -> str:
    if (platform, code) in _OBJECT_KEYS:
        return _generate_json_object(rng, _OBJECT_KEYS[platform, code], values)
    if code in (902, 987):
        return rng.choice(values)
    if code in (16, 21):
        first_field = rng.choice([" walking\t", f" {_EPOCH}.5"])
        fields = [first_field, *(value.strip('"') for value in rng.sample(values, 5))]
        return ",".join(fields[: rng.randint(1, 6)])
    if code in (210, 211):
        simple_values = [value for value in _VALUES if not set(value) & set("[{\\")]
        return repr(
            [
                json.loads(_generate_json_object(rng, _LIST_KEYS[code], simple_values))
                for _ in range(rng.randrange(4))
            ]
        )
    entries = [
        _generate_json_object(rng, _LIST_KEYS[code], values)
        for _ in range(rng.randrange(4))
    ]
    entries += rng.choice([[]] * 12 + [["null"], ["7"]])
    return (
        '{"z":['
        + ",".join(entries)
        + "]"
        + rng.choice(["", ',"count":2', ',"a":[{"DEVICE":"x"}]'])
        + "}"
    )


def _maybe_corrupt_payload(rng: Random, payload: str) -> bytes | None:
    truncate_at = rng.randrange(len(payload))
    with_trailing_data = payload + rng.choice(_MALFORMED_FRAGMENTS)
    mutations = [
        payload[:-1],
        payload[:-2],
        payload[:truncate_at],
        with_trailing_data,
        "null",
        "[7]",
        f" {payload}\n",
    ]
    corrupt_payloads = [
        *(text.encode() for text in mutations),
        payload[:truncate_at].encode() + b"\xff",
        b"",
        None,
    ]
    return rng.choice(corrupt_payloads) if rng.random() < 0.25 else payload.encode()
