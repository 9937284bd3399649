"""Boundary-case tests that run jobs on small synthetic studies and compare with hand-computed results."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest

from sensemill.plans import analyses, coverage, events, identity, reports
from tests.builders import (
    ENVELOPE_EPOCH,
    make_android_event,
    make_ios_event,
    make_record,
    split_logs,
    write_dump,
)
from tests.support import assert_same_rows, collect_sorted_rows, utc

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path) -> Callable:
    """Run a job on sensor records, (account, code) enrollments, (code, local time) survey answers and events."""

    def run_job(
        job, *columns, records=(), enrolled=(), answers=(), log=(), **options
    ) -> list[tuple]:
        ios, android = split_logs(log)
        accounts = [
            {"object_id": f"ObjectId({account})", "nickname": code}
            for account, code in enrolled
        ]
        surveys = [
            {
                "response_id": response_id,
                "participantcode": code,
                "datestamp": time and f"2024-01-{time}:00",
            }
            for response_id, (code, time) in enumerate(answers)
        ]
        tables = {
            "coach_accounts": accounts,
            "ema_old": surveys,
            "ios_events": ios,
            "android_events": android,
        }
        return collect_sorted_rows(
            job(
                spark,
                str(write_dump(tmp_path, sensor_records=records, **tables)),
                **options,
            ),
            *columns,
        )

    return run_job


def row(sensor: str, local_time: str, account: str = "a", **readings: object) -> dict:
    """Build a sensor record for a day and local time in January 2024, when the study time zone is UTC+1."""
    utc_offset = utc("2024-01-01 01:00") - utc("2024-01-01 00:00")
    return make_record(
        account, sensor, utc(f"2024-01-{local_time}") - utc_offset, **readings
    )


def make_location_record(
    local_time: str, latitude: str | None = "47", longitude: str = "8", **kwargs: object
) -> dict:
    return row(
        "LOCATION",
        local_time,
        latitude=latitude and Decimal(latitude),
        longitude=Decimal(longitude),
        **kwargs,
    )


def make_study_start_surveys(*codes: str) -> list[tuple]:
    return [(code, time) for code in codes for time in ("01 09:00", "02 09:00")]


def test_survey_context_window_excludes_start_and_includes_end(run):
    records = [
        row("SCREEN", "05 09:00:00"),
        row("SCREEN", "05 09:00:00.000001"),
        row("ACTIVITY", "05 11:00", activity="asleep"),
        row("ACTIVITY", "05 12:00", activity="walking"),
        row("ACTIVITY", "05 12:00", "b", activity="cycling"),
        row("ACTIVITY", "05 12:00:00.000001", activity="afterwards"),
        *[
            row("BLUETOOTH", "05 10:00", bt_address=address)
            for address in ("x", "x", "y", None)
        ],
        *[
            row("STEPS", "05 10:00", account, steps=steps)
            for account, steps in (("a", 5), ("a", 5), ("c", 100))
        ],
    ]
    answers = [
        ("K", "05 12:00"),
        ("K", "20 12:00"),
        ("K", None),
        ("unknown", "05 12:00"),
    ]
    columns = ("response_id", "n_core_rows", "steps", "n_nearby", "last_activity")
    enrolled = [("a", "K"), ("a", "K"), ("b", "K"), ("c", "k")]
    actual = run(
        analyses.survey_context_features,
        *columns,
        records=records,
        enrolled=enrolled,
        answers=answers,
    )
    assert actual == [(0, 8, 10, 2, "cycling"), (1, 0, 0, 0, None)]


def test_daytime_ping_matches_location_fix_within_one_minute(run):
    pings = [
        "07:59:59",
        "08:00:00",
        "08:00:00",
        "10:00:00",
        "12:00:00",
        "13:00:00",
        "17:59:50",
        "18:00:00",
    ]
    fixes = [
        make_location_record("05 08:01:00"),
        make_location_record("05 09:59:59"),
        make_location_record("05 10:01:00.000001"),
        make_location_record("05 12:00:05", None),
    ]
    fixes += [
        make_location_record("05 12:00:05", account="b"),
        make_location_record("05 13:00:00"),
        make_location_record("05 18:00:20"),
        make_location_record("05 18:00:30"),
    ]
    records = (
        [row("LOCATION_PING", f"05 {time}") for time in pings]
        + fixes
        + [row("LOCATION_PING", "06 09:00")]
    )
    assert run(analyses.missed_location_pings, records=records) == [
        ("a", date(2024, 1, 5), 5, 2, (60 + 0 + 30) / 3),
        ("a", date(2024, 1, 6), 1, 1, None),
    ]


def test_diagonally_adjacent_dense_cells_merge_into_one_place(run):
    def make_visits(latitude: str, longitude: str, *days: int) -> list[dict]:
        return [
            make_location_record(f"{day:02} 12:00", latitude, longitude) for day in days
        ]

    diagonal_visits = make_visits("-0.0001", "8.0009", 1, 2, 3) + make_visits(
        "0.0009", "8.001", 3, 4, 5
    )
    sparse_and_isolated_visits = make_visits("0.001", "8.002", 1, 1, 2) + make_visits(
        "0.002", "8.003", 1, 2, 3
    )
    actual = run(
        analyses.frequent_places,
        records=diagonal_visits
        + sparse_and_isolated_visits
        + make_visits("0", "0", 1, 2, 3),
    )
    assert_same_rows(
        actual,
        [
            ("a", -1, 8000, 2, 6, 5, 0.0004, 8.00095),
            ("a", 2, 8003, 1, 3, 3, 0.002, 8.003),
        ],
    )


def test_daily_behavior_features_aggregate_steps_unlocks_and_distance(run):
    steps = [
        row("STEPS", time, steps=n)
        for time, n in (("05 08:00", 10), ("05 08:00", 30), ("05 09:00", 5))
    ]
    states = [
        ("08:00", False),
        ("08:01", False),
        ("08:03", False),
        ("08:03", True),
        ("23:59", False),
        ("10:00", None),
    ]
    screen = [row("SCREEN", f"05 {time}", lockstate=state) for time, state in states]
    route = [("08:00", "47", 0), ("09:00", "60", 100.5), ("10:00", "48", 100)]
    fixes = [
        make_location_record(f"05 {time}", latitude, accuracy=accuracy)
        for time, latitude, accuracy in route
    ]
    next_day = [
        row("SCREEN", "06 00:00", lockstate=True),
        make_location_record("06 00:00", "50", accuracy=1),
    ]
    actual = run(
        analyses.daily_behavior_features,
        records=(steps + screen + fixes + next_day) * 2,
    )
    km_per_degree = 6371 * math.pi / 180
    expected = [
        ("a", date(2024, 1, 5), 35, 2, 180.0, km_per_degree),
        ("a", date(2024, 1, 6), 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(actual, expected)


def test_daily_communication_deduplicates_resent_logs(run):
    epoch_ms = ENVELOPE_EPOCH * 1000
    call = {"number": "x", "type": 1, "date": epoch_ms, "duration": 20}
    missed_call = {"number": None, "type": 3, "date": epoch_ms}
    call_logs = [
        [call, missed_call],
        [call, missed_call],
        [call | {"duration": 45}, call | {"date": 0}],
    ]
    messages = [
        {"address": address, "type": 1, "date": epoch_ms, "read": read}
        for address in "xy"
        for read in (0, 1)
    ]
    log = [make_android_event(210, repr(call_log)) for call_log in call_logs] + [
        make_android_event(211, repr(messages))
    ]
    assert run(analyses.daily_communication, log=log) == [
        ("bo", date(2024, 1, 1), 2, 1, 45.0, 2, 2)
    ]


def test_harmonizes_call_types_across_platforms(run):
    expected = [
        (None, "unknown", None),
        (" Dialing", "outgoing", "out"),
        ("Connected", "connected", None),
        ("Disconnected", "ended", None),
        ("Incoming", "incoming", "in"),
        ("missed", "missed", "in"),
        ("on hold", "unknown", None),
    ]
    records = [
        row("CALL_LOG", "05 10:00", calltype=calltype) for calltype, *_ in expected
    ]
    assert (
        run(
            analyses.harmonize_call_types,
            "calltype",
            "call_kind",
            "direction",
            records=records,
        )
        == expected
    )


def test_device_concurrency_uses_inclusive_interval_overlap(run):
    device_times = [
        ("p", 10),
        ("p", 20),
        ("q", 20),
        ("q", 30),
        ("r", 30.000001),
        ("s", 0),
        ("", 25),
    ]
    log = [
        make_ios_event(1, None, device_id=device, event_time=time)
        for device, time in device_times
    ]
    log.append(make_ios_event(1, None, user_id="one phone", device_id="p"))
    actual = run(
        identity.multi_device_accounts,
        "device_id",
        "n_devices",
        "n_events",
        "concurrent",
        log=log,
    )
    assert actual == [
        ("p", 4, 2, True),
        ("q", 4, 2, True),
        ("r", 4, 1, False),
        ("s", 4, 1, False),
    ]


def test_accounts_are_linked_transitively_by_device_and_participant(run):
    enrolled = [
        ("d", "MC_1001"),
        ("c", "MC_1001_b"),
        ("b", "MC_2002"),
        ("e", "tester"),
        ("f", "tester"),
    ]
    account_devices = [
        ("c", "phone"),
        ("b", "phone"),
        ("b", "tablet"),
        ("a", "tablet"),
        ("e", ""),
        ("f", ""),
        ("", "phone"),
    ]
    log = [
        make_ios_event(1, None, user_id=account, device_id=device)
        for account, device in account_devices
    ]
    expected = [(account, "a", 4, 2) for account in "abcd"] + [
        ("e", "e", 1, 0),
        ("f", "f", 1, 0),
    ]
    assert run(identity.linked_accounts, enrolled=enrolled, log=log) == expected


def test_mistyped_code_with_tied_candidates_is_unmatched(run):
    enrolled = [("a", "MC_1001"), ("b", "MC_1001"), ("c", "MC_1002"), ("d", "MC_5678")]
    entered_codes = [
        " mc_1001 ",
        "MC5678",
        "MC5678",
        "MC_1001",
        "MC_1003",
        "MC_5687",
        None,
    ]
    assert run(
        identity.mistyped_code_matches,
        enrolled=enrolled,
        answers=[(code, None) for code in entered_codes],
    ) == [
        (" mc_1001 ", 1, 0, 1, "MC_1001"),
        ("MC5678", 2, 1, 1, "MC_5678"),
        ("MC_1003", 1, 1, 2, None),
        ("MC_5687", 1, None, 0, None),
    ]


def test_daytime_window_includes_0800_and_excludes_1800(run):
    full_day = [row("SCREEN", f"02 {hour:02}:00") for hour in range(8, 18)]
    boundary_records = [
        row("SCREEN", time)
        for time in ("03 07:59:59", "03 18:00", "29 17:59:59", "30 12:00", "01 12:00")
    ]
    study = {
        "enrolled": [("a", "K"), ("b", "K")],
        "answers": make_study_start_surveys("K"),
    }
    actual = run(
        coverage.hourly_sensing_gaps,
        records=[*full_day, *boundary_records, row("SMS", "04 12:00")],
        **study,
    )
    assert actual == [("a", "K", None, 269, 96.07, 1), ("b", "K", None, 280, 100.0, 0)]


def test_new_events_recover_only_missing_study_days(run):
    def make_event(event_id: int, payload: str, day: int, hours: int = 0) -> dict:
        return make_android_event(
            event_id,
            payload,
            event_time=ENVELOPE_EPOCH + (day - 1) * SECONDS_PER_DAY + hours * 3600,
        )

    log = [make_event(136, "{}", day) for day in (1, 2, 4, 4, 30)]
    log += [
        make_event(10, '{"devices":[]}', 3, hours=13),
        make_event(136, "junk", 5),
        make_event(902, "1", 6),
    ]
    study = {"enrolled": [("bo", "K")], "answers": make_study_start_surveys("K")}
    actual = run(
        coverage.days_recovered_by_new_events,
        records=[row("SCREEN", "02 12:00", "bo")],
        log=log,
        **study,
    )
    assert actual == [("bo", "K", date(2024, 1, 4), 3, 3, 2)]


def test_payload_keys_are_counted_once_per_valid_json_object(run):
    log = [
        make_ios_event(7, payload)
        for payload in ('{"k":1,"k":2}', "{}", '{"k":1', '[{"k":1}]')
    ]
    log += [
        make_ios_event(7, '{"k":null}', event_time=ENVELOPE_EPOCH + 13 * 3600),
        make_ios_event(None, '{"k":1}'),
    ]
    log.append(make_ios_event(7, '{"K":{"inner":1}}', event_time=0))
    assert run(events.payload_key_profile, log=log) == [
        ("ios", 7, "K", 1, 0.25, None, None),
        ("ios", 7, "k", 2, 0.5, date(2024, 1, 1), date(2024, 1, 2)),
    ]


def test_payload_keys_are_prefixed_on_column_name_collision(run):
    log = [make_ios_event(19, '{"timestamp":1.50,"k":1,"K":2}')]
    columns = ("timestamp", "payload_timestamp", "k", "payload_K")
    actual = run(
        events.expand_json_payloads,
        *columns,
        log=log,
        keys=["timestamp", "k", "K", "k"],
    )
    assert actual == [(utc("1970-01-01 00:00:01.5"), "1.50", "1", "2")]


def test_study_day_coverage_and_yield_charts_for_small_cohort(run):
    sensed_days = {"a": (2, 3, 29), "b": (2,), "c": (1, 3)}
    study = {
        "records": [
            row("SCREEN", f"{day:02} 00:00", account)
            for account, days in sensed_days.items()
            for day in days
        ],
        "enrolled": [
            ("a", "MC_1001"),
            ("b", "MC_1001"),
            ("c", "MC_2002"),
            ("d", "MC_3003"),
            ("a", "tester"),
        ],
        "answers": make_study_start_surveys("MC_1001", "MC_2002", "tester")
        + [("MC_2002", "09 09:00")] * 34
        + [("MC_3003", "01 09:00")],
    }
    present = [1, 1] + [0] * 26
    missing = [1, 1] + [3] * 25 + [2]
    assert run(reports.study_day_coverage, **study) == list(
        zip(range(1, 29), present, missing)
    )

    charts: dict[str, list[int]] = {}
    for chart, _, n in run(reports.cohort_yield_charts, **study):
        charts.setdefault(chart, []).append(n)
    assert charts == {
        "days_missing": missing,
        "days_present": present,
        "missed_pct_10": [0, 0, 0, 0, 0, 1, 0, 0, 0, 2],
        "missed_pct_4": [0, 0, 1, 2],
        "sensed_days": [1, 0, 1, 0, 1],
    }


def test_conflicting_discharge_dates_resolve_to_null(spark, tmp_path):
    discharge_dates = {
        "a": ["30.12.2023"] * 2,
        "b": ["3.1.2024", "03.01.2024", " 4.1.2024"],
        "c": ["1.1.2024", "2.1.2024"],
    }
    variables = [
        {
            "participant": f"ObjectId({account})",
            "var_name": "$endOfRehaDay",
            "var_value": value,
        }
        for account, values in discharge_dates.items()
        for value in values
    ]
    enrolled = [(account, "MC_1001") for account in "abcd"] + [
        ("a", "MC_2002"),
        ("a", "tester"),
    ]
    accounts = [{"object_id": account, "nickname": code} for account, code in enrolled]
    surveys = [{"participantcode": "MC_1001", "datestamp": "2024-01-02 09:00:00"}] * 2
    dump_dir = write_dump(
        tmp_path, coach_variables=variables, coach_accounts=accounts, ema_new=surveys
    )
    assert collect_sorted_rows(
        identity.study_start_vs_discharge(spark, str(dump_dir)).drop(
            "part_code_harm", "start_date"
        )
    ) == [
        ("a", "MC_1001", 1, date(2023, 12, 30), 3),
        ("a", "MC_2002", 1, date(2023, 12, 30), None),
        ("b", "MC_1001", 1, date(2024, 1, 3), -1),
        ("c", "MC_1001", 2, None, None),
        ("d", "MC_1001", 0, None, None),
    ]
