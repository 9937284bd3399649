"""Time-window features: a lookback before each survey and a lookahead after each location ping.

A range join would pair every survey or ping with every row in its window. Instead, both sides share one timeline
and running aggregates are evaluated at each survey or ping. The timeline is partitioned into time buckets (*slots*),
and a row whose window crosses a boundary is replicated to the adjacent slot. This keeps the cost linear and spreads
a skewed account over one window partition per slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions import times
from sensemill.functions.expressions import columns, to_named_columns, is_in
from sensemill.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from sensemill.operators.combine import union_by_name
from sensemill.operators.coverage import is_core, is_daytime

# About a week of three-hour slots.
_SLOTS_PER_PERIOD = 64


def count_missed_location_pings(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG, wait_seconds: int = 60
) -> DataFrame:
    """Return the daytime ping count, missed ping count and mean wait for a fix, per account and day.

    A ping is missed if no location fix follows within ``wait_seconds``.
    """
    lookback_start = f"if(is_fix, ts - INTERVAL {wait_seconds} SECONDS, ts)"
    slots = (
        times.time_bucket(ts, max(SECONDS_PER_HOUR, wait_seconds))
        for ts in (lookback_start, "ts")
    )
    next_fix = (
        "min(if(is_fix, ts, NULL)) OVER (PARTITION BY user_id, slot ORDER BY ts DESC)"
    )
    answered_filter = f"FILTER (WHERE wait <= {wait_seconds * MICROS_PER_SECOND})"
    aggs = to_named_columns(
        n_pings="count(*)",
        n_missed=f"count(*) - count(*) {answered_filter}",
        mean_wait_s=f"avg(wait) {answered_filter} / {MICROS_PER_SECOND}",
    )
    return (
        records.filter("ts IS NOT NULL AND sensor IN ('LOCATION', 'LOCATION_PING')")
        .filter(
            f"if(sensor = 'LOCATION', latitude IS NOT NULL AND longitude IS NOT NULL, {is_daytime(config)})"
        )
        .selectExpr("user_id", "ts", "sensor = 'LOCATION' AS is_fix")
        .distinct()
        .selectExpr("*", f"explode(sequence({', '.join(slots)})) AS slot")
        .selectExpr("*", f"{times.micros_between('ts', next_fix)} AS wait")
        .filter("NOT is_fix")
        .groupBy("user_id", *to_named_columns(day=times.local_day("ts", config.zone)))
        .agg(*aggs)
    )


def build_survey_context_features(
    records: DataFrame,
    surveys: DataFrame,
    enrolled: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
    hours: int = 3,
) -> DataFrame:
    """Compute sensor features over the ``hours`` before each timestamped survey of an enrolled code.

    The features cover all of the code's accounts: core row count, total steps, distinct Bluetooth devices and
    latest activity. Timestamps are compared in wall-clock time because surveys have no time zone.
    """
    window_micros = hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    slot_expr = f"clock - pmod(clock, {window_micros})"
    accounts = enrolled.selectExpr("part_code AS participantcode", "user_id")
    survey_cols = ("version", "response_id", "participantcode", "survey_time", "mood")
    timed_surveys = (
        surveys.filter("datestamp IS NOT NULL")
        .withColumns(
            columns(survey_time="datestamp", clock=times.wall_clock_micros("datestamp"))
        )
        .selectExpr(*survey_cols, "clock", f"{slot_expr} AS slot")
    )
    readings = _select_context_readings(records, config).selectExpr(
        "*", f"{slot_expr} AS own_slot"
    )
    aggregated_readings = (
        readings.join(
            _get_required_slots(timed_surveys, readings, accounts, window_micros),
            ["user_id", "own_slot"],
        )
        .groupBy("participantcode", "slot", "clock", "address", "activity")
        .agg(*to_named_columns(n_core_rows="count_if(is_core)", steps="sum(steps)"))
    )
    timeline = union_by_name(
        [timed_surveys.join(accounts, "participantcode", "semi"), aggregated_readings]
    ).repartition("participantcode", "slot")
    running_window = "OVER (PARTITION BY participantcode, slot ORDER BY clock)"
    totals = {
        name: f"coalesce(sum({name}) {running_window}, 0)"
        for name in ("n_core_rows", "steps", "n_nearby")
    }
    # The minimum struct is the latest activity. Ties are broken by activity name in code point order.
    latest_activity = f"min(if(activity IS NULL, NULL, struct(-clock AS age, activity))) {running_window}"
    return (
        _to_window_deltas(timeline, survey_cols, window_micros)
        .withColumns(columns(**totals, latest=latest_activity))
        .filter("survey_time IS NOT NULL")
        .selectExpr(
            *survey_cols,
            *totals,
            f"if(clock + latest.age < {window_micros}, latest.activity, NULL) AS last_activity",
        )
    )


def _select_context_readings(records: DataFrame, config: StudyConfig) -> DataFrame:
    sensors = sorted({*config.core_sensors, "STEPS", "BLUETOOTH", "ACTIVITY"})
    return records.filter(f"ts IS NOT NULL AND {is_in('sensor', sensors)}").selectExpr(
        "user_id",
        f"{times.local_micros('ts', config.zone)} AS clock",
        f"{is_core(config)} AS is_core",
        "if(sensor = 'STEPS', steps, NULL) AS steps",
        "if(sensor = 'BLUETOOTH', bt_address, NULL) AS address",
        "if(sensor = 'ACTIVITY', activity, NULL) AS activity",
    )


def _get_required_slots(
    surveys: DataFrame, readings: DataFrame, accounts: DataFrame, window_micros: int
) -> DataFrame:
    """Map each code's survey ``slot`` to the current and previous reading slots (``own_slot``) of its accounts.

    An account is only joined to slots in periods where it has readings. Otherwise a code shared by many accounts
    would produce the Cartesian product of its accounts and slots.
    """
    period_expr = f"own_slot DIV {window_micros * _SLOTS_PER_PERIOD} AS period"
    active_periods = (
        readings.selectExpr("user_id", period_expr).distinct().join(accounts, "user_id")
    )
    return (
        surveys.select("participantcode", "slot")
        .distinct()
        .selectExpr("*", f"explode(array(slot, slot - {window_micros})) AS own_slot")
        .selectExpr("*", period_expr)
        .join(active_periods, ["participantcode", "period"])
    )


def _to_window_deltas(
    timeline: DataFrame, passthrough_cols: Sequence[str], window_micros: int
) -> DataFrame:
    """Emit a positive delta when a reading enters the sliding window and a negative delta when it expires.

    To count distinct devices, a sighting only increments the count if the device is not already in the window, and
    only decrements it if the device is not seen again before expiry. Deltas past the end of the slot are dropped,
    which leaves one row per survey.
    """
    device_window = "OVER (PARTITION BY participantcode, slot, address ORDER BY clock)"
    presence_flags = columns(
        appears=f"int(address IS NOT NULL AND (clock - lag(clock) {device_window} <= {window_micros}) IS NOT TRUE)",
        vanishes=f"int(address IS NOT NULL AND (lead(clock) {device_window} - clock <= {window_micros}) IS NOT TRUE)",
    )
    entry_delta = "clock, n_core_rows, steps, appears, activity"
    expiry_delta = f"clock + {window_micros}, -n_core_rows, -steps, -vanishes, NULL"
    deltas = f"stack(2, {entry_delta}, {expiry_delta}) AS (clock, n_core_rows, steps, n_nearby, activity)"
    return (
        timeline.withColumns(presence_flags)
        .selectExpr(*passthrough_cols, "slot", deltas)
        .filter(f"clock < slot + {window_micros}")
    )
