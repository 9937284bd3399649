"""Test decoding of events into sensor rows. All payloads, including corrupt ones, are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from sensemill.operators import decoding, payloads
from sensemill.operators.envelope import with_local_time
from sensemill.operators.routes import ROUTES
from sensemill.schemas import SENSOR_SCHEMAS, SENSORS, TIMED_SENSORS, get_stored_schema
from tests import brute_force
from tests.builders import (
    ARRIVAL_TIME,
    make_android_event,
    make_events_df,
    make_ios_event,
    split_logs,
)
from tests.odd_study import generate_fuzzed_events
from tests.support import assert_same_rows, collect_sorted_rows, utc

SENT = utc("2024-01-01 10:00")
MEASURED = utc("2024-01-01 10:01")
TIME = '"timestamp":1704103260'
SOURCE = "<name:Phone, bundle:org.example, version:17.2, productType:P1, operatingSystemVersion:17.2.1>"
STEP_COUNT_SAMPLE = {
    "sample_type": "HKQuantityTypeIdentifierStepCount",
    "sample_quantity": "120 count",
    "start_date": "2024-01-01 11:55:00 am Vormittag +0100",
    "end_date": "2024-01-01 1:05:00 am Namittag +0100",
    "source": SOURCE,
}

EXAMPLE_EVENTS = [
    make_ios_event(
        151, '{"latitude":47.3768866,"longitude":8.5,"accuracy":5,"altitude":408}'
    ),
    make_ios_event(152, '{"latitude":"46.9"'),
    make_ios_event(18, "{" + TIME + ',"bssid":"b1","ssid":"ho'),
    make_ios_event(181, "{" + TIME + ',"wifi_connected":1,"wifi_enabled":"0"}'),
    make_ios_event(181, "{" + TIME + ',"wifi_connected":true,"wifi_enabled":false}'),
    make_ios_event(
        19, "{" + TIME + ',"bt_address":"d1","bt_rssi":-60.5,"bt_name":"watch"}'
    ),
    make_ios_event(21, "1704103260,40,31.5,1"),
    make_ios_event(22, json.dumps(STEP_COUNT_SAMPLE)),
    make_ios_event(
        22,
        json.dumps(
            STEP_COUNT_SAMPLE | {"sample_type": "HKQuantityTypeIdentifierHeartRate"}
        ),
    ),
    make_ios_event(
        23, "{" + TIME + ',"callId":"c1","callType":"Disconnected","duration":"12"}'
    ),
    make_ios_event(987, '"alive"'),
    make_ios_event(16, " walking , high,1"),
    make_ios_event(13, "{" + TIME + ',"brightness":"0.5"}', event_time=None),
    make_ios_event(14, '{"lockstate":1}'),
    make_ios_event(111, "{" + TIME + ',"battery_state":3.0}'),
    make_ios_event(11, "{" + TIME + ',"battery_left":"86.7"}'),
    make_android_event(171, '{"level":155,"state":4}'),
    make_android_event(
        2,
        '{"LATITUDE":47.1,"PROVIDER":"gps","STAELLITES":7,"SATELLITES":9,"HASSPEED":1}',
    ),
    make_android_event(902, "-0.5"),
    make_android_event(91, '{"state":"disconnected","SSID":"home","bssid":"b1"}'),
    make_android_event(
        9,
        '{"scan":[{"BSSID":"b1","Level":-50,"user_id":"other"},{"bssid":"b2"}],"count":2}',
    ),
    make_android_event(10, '{"devices":[]}'),
    make_android_event(
        202,
        '{"start_time":1704103200000,"end_time":1704103260000,"steps":30,"time_since_boot":61999}',
    ),
    make_android_event(
        210,
        "[{'number': 'h1', 'type': 3, 'date': 1704103260000, 'duration': 0}, {'date': None}]",
    ),
    make_android_event(136, '{"screen_state":2}'),
    make_android_event(
        211,
        "[{'address': 'None', 'type': 2, 'date': None, 'body': 42, 'thread_id': 40000}]",
    ),
    make_android_event(
        22,
        '{"apps":[{"last_time_used":1704103260000,"package_name":"a"},{"last_time_used":7000}]}',
    ),
    make_android_event(301, '{"package":"org.a","extras":{"n":1},"package":"org.a"}'),
]

EXAMPLE_ROWS = {
    "LOCATION": [
        ("ann", SENT, Decimal("47.376887"), Decimal("8.5"), 5.0, 408.0, "all"),
        ("ann", SENT, Decimal("46.9"), None, None, None, "app"),
        ("bo", SENT, Decimal("47.1"), None, None, None, "gps"),
    ],
    "LOCATION_MORE": [("bo", SENT, 7, None, None, None, None, None, True, None)],
    "LOCATION_PING": [("bo", SENT, True)],
    "WIFI_CONNECTED": [("ann", MEASURED, "b1", "ho"), ("bo", SENT, None, None)],
    "WIFI_STATE": [("ann", MEASURED, True, False)],
    "WIFI_SCANNED": [
        ("bo", SENT, "b1", None, None, None, -50.0),
        ("bo", SENT, "b2", None, None, None, None),
    ],
    "BLUETOOTH": [
        ("ann", MEASURED, "d1", -61, "watch", None),
        ("bo", SENT, None, None, None, None),
    ],
    "STEPS_IOS": [("ann", SENT, MEASURED, 40, 31.5, 1.0, None)],
    "STEPS": [
        ("ann", utc("2024-01-01 10:55"), utc("2024-01-01 12:05"), 120, None, None),
        ("bo", SENT, MEASURED, 30, None, 61),
    ],
    "DEVICE_INFO": [
        (
            "ann",
            "phone-1",
            "ios",
            "Phone",
            "org.example",
            "17.2",
            "P1",
            "17.2.1",
            utc("2024-01-01 10:55"),
        ),
        ("bo", None, "android", None, None, None, None, None, None),
    ],
    "CALL_LOG": [
        ("ann", MEASURED, "c1", "Disconnected", 12.0),
        ("bo", MEASURED, "h1", "missed", 0.0),
    ],
    "ACTIVITY": [("ann", SENT, "walking", " high")],
    "BRIGHTNESS": [("ann", MEASURED, 0.5)],
    "SCREEN": [("ann", SENT, None), ("bo", SENT, True)],
    "BATTERY_STATE": [("ann", MEASURED, "full"), ("bo", SENT, "unplugged")],
    "BATTERY_LEVEL": [("ann", MEASURED, 87), ("bo", SENT, None)],
    "SMS": [("bo", None, "None", 2, None, 42, None, None)],
    "APP_USAGE": [
        ("bo", MEASURED, 1704103260000, None, "a", None),
        ("bo", None, 7000, None, None, None),
    ],
    "HEART_BEAT": [("ann", SENT, "alive")],
    "NOTIFICATIONS": [("bo", SENT, 301, [("package", "org.a"), ("extras", '{"n":1}')])],
}

MIXED_EVENTS = EXAMPLE_EVENTS + generate_fuzzed_events(Random(3), 12_000, extreme=True)


@pytest.fixture(scope="module")
def mixed(spark):
    return make_events_df(spark, MIXED_EVENTS)


@pytest.fixture(scope="module")
def expected():
    return brute_force.decode_all(*split_logs(MIXED_EVENTS))


def test_examples_cover_every_route():
    feeds = {
        f"ios_{e['event_id']}" if "event_id" in e else f"android_{e['data_type']}"
        for e in EXAMPLE_EVENTS
    }
    assert feeds == set(decoding.get_route_feeds(ROUTES))
    assert all(
        route.sources.keys() <= set(SENSOR_SCHEMAS[route.sensor].names)
        for route in ROUTES
    )


@pytest.mark.parametrize("sensor", SENSORS)
def test_decode_returns_expected_schema_and_rows(mixed, expected, sensor):
    decoded_df = decoding.decode(mixed, sensor)
    assert decoded_df.schema.simpleString() == get_stored_schema(sensor).simpleString()
    assert set(
        collect_sorted_rows(decoded_df.filter("user_id IN ('ann', 'bo')"), "loaded_on")
    ) == {(ARRIVAL_TIME.date(),)}
    rows = collect_sorted_rows(decoded_df.drop("loaded_on"))
    assert_same_rows(
        [row[:-1] for row in rows if row[0] in ("ann", "bo")], EXAMPLE_ROWS[sensor]
    )
    assert_same_rows(rows, expected.rows[sensor])


def test_rejected_events_match_brute_force(mixed, expected):
    assert {row[4] for row in expected.rejects} == {
        "no_account",
        "no_payload",
        "bad_encoding",
        "bad_shape",
        "no_time",
    }
    assert_same_rows(
        collect_sorted_rows(decoding.rejects(decoding.with_decode_status(mixed))),
        expected.rejects,
    )


def test_extracts_all_sensor_timestamps_in_one_pass(mixed, expected):
    expected_timestamps = [
        (row[0], sensor, row[1])
        for sensor in TIMED_SENSORS
        for row in expected.rows[sensor]
        if row[1]
    ]
    assert_same_rows(
        collect_sorted_rows(decoding.extract_sensor_timestamps(mixed, TIMED_SENSORS)),
        expected_timestamps,
    )


def test_decode_status_reports_reject_reason_and_row_count(spark):
    cases = [
        (make_ios_event(14, b"\xff", user_id=""), "no_account", 0),
        (make_android_event(136, '{"screen_state":1'), "bad_shape", 0),
        (make_android_event(10, '{"devices":[]}', event_time=0), "no_time", 0),
        (make_android_event(210, "[{'date': 1704103260000}, {}]"), "no_time", 1),
        (make_android_event(210, "[]", event_time=None), None, 0),
        (make_android_event(211, "[{}, {}]"), None, 2),
        (make_ios_event(22, '{"sample_type":"other"}'), None, 0),
        (make_android_event(199, b"\xff"), None, 0),
        (make_ios_event(None, None), None, 0),
    ]
    status_df = decoding.with_decode_status(
        make_events_df(spark, [event for event, *_ in cases])
    )
    assert [
        row[1:] for row in collect_sorted_rows(status_df, "row_no", "reason", "n_rows")
    ] == [case[1:] for case in cases]


def test_decodes_long_lists_and_wide_objects_without_truncation(spark):
    devices = [{"DEVICE": str(i), "RSSI": 0.5} for i in range(30_000)]
    events = make_events_df(
        spark,
        [
            make_android_event(
                10, json.dumps({"plain": devices}, separators=(",", ":"))
            ),
            make_android_event(10, json.dumps({"spaced": devices})),
            make_android_event(211, repr(devices)),
            make_android_event(301, json.dumps({f"key{i}": i for i in range(30_000)})),
        ],
    )
    assert (
        decoding.decode(events, "BLUETOOTH").selectExpr("sum(bt_rssi)").first()[0]
        == 60_000
    )
    assert decoding.decode(events, "SMS").count() == 30_000
    assert (
        decoding.decode(events, "NOTIFICATIONS").selectExpr("size(fields)").first()[0]
        == 30_000
    )
    assert payloads.explode_list_payloads(events).toArrow().num_rows == 60_000


def test_unknown_sensor_raises_value_error(mixed):
    with pytest.raises(ValueError, match="GYROSCOPE"):
        decoding.decode(mixed, "gyroscope")


def test_repair_payloads_is_idempotent(mixed):
    first_pass_df = payloads.repair_payloads(mixed).filter("state = 'repaired'")
    second_pass_df = payloads.repair_payloads(first_pass_df)
    assert (
        collect_sorted_rows(second_pass_df, "payload", "state")
        == [
            (payload, "valid")
            for (payload,) in collect_sorted_rows(first_pass_df, "payload")
        ]
        != []
    )


def test_expands_json_payloads_for_any_event_code(spark):
    events = make_events_df(
        spark,
        [
            make_android_event(7, '{"at":1704103260000,"a.b":[1]}'),
            make_android_event(7, '{"at":1'),
        ],
    )
    expanded_df = payloads.expand_json_payloads(
        events, "android", 7, ["a.b", "absent"], time_key="at", unit="ms"
    )
    assert [row[2:] for row in collect_sorted_rows(expanded_df)] == [
        ("bo", SENT, MEASURED, "[1]", None)
    ]


def test_with_local_time_respects_epoch_unit_and_time_zone(spark):
    df = spark.createDataFrame([(1704151800500,), (5,)], "epoch bigint")
    assert collect_sorted_rows(
        with_local_time(df, "epoch", "Asia/Kolkata", unit="ms")
    ) == [
        (5, None, None, None),
        (
            1704151800500,
            utc("2024-01-01 23:30:00.5"),
            datetime(2024, 1, 2, 5, 0, 0, 500_000),
            date(2024, 1, 2),
        ),
    ]
