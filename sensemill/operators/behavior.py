"""Daily behavior features per account: steps, screen usage, distance travelled and communication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import columns, map_lookup, to_named_columns, is_in
from sensemill.functions.geo import haversine_km, is_valid_position
from sensemill.functions.identifiers import ANDROID
from sensemill.functions.times import MICROS_PER_SECOND, local_day, micros_between
from sensemill.functions.values import lower_ascii, to_code
from sensemill.operators.combine import union_by_name
from sensemill.operators.decoding import explode_entries
from sensemill.operators.routes import ANDROID_CALL_TYPES, entry_text, select_routes
from sensemill.operators.sequences import (
    SKEW_ROW_THRESHOLD,
    find_skewed_keys,
    with_lag_columns,
)

# Location fixes with an accuracy radius above this many metres would add spurious distance.
ACCURACY_THRESHOLD_M = 100

# iOS logs call state transitions, while Android logs the type of a completed call. Only the ringing and dialling
# states indicate the direction of an iOS call, so the other states keep their own labels.
CALL_VOCABULARY = {
    **{name: name for name in ANDROID_CALL_TYPES.values()},
    "dialing": "outgoing",
    "connected": "connected",
    "disconnected": "ended",
}
CALL_DIRECTIONS = {
    name: "out" if name == "outgoing" else "in" for name in ANDROID_CALL_TYPES.values()
}

_ACCOUNT_DAY = ["user_id", "day"]


def daily_behavior_features(
    records: DataFrame,
    config: StudyConfig = DEFAULT_CONFIG,
    busy_rows: int = SKEW_ROW_THRESHOLD,
) -> DataFrame:
    """Compute steps, unlocks, unlocked seconds and kilometres travelled for each account and day with data.

    Each day is computed independently, duplicate rows do not affect the result, and metrics without data default to 0.
    """
    dated_records = records.filter("ts IS NOT NULL").withColumns(
        columns(day=local_day("ts", config.zone))
    )
    agg_exprs = to_named_columns(
        steps="coalesce(sum(steps), 0)",
        n_unlocks="count_if(unlocks)",
        unlocked_s=f"coalesce(sum(unlocked_micros), 0) / {MICROS_PER_SECOND}",
        distance_km="coalesce(sum(distance_km), 0)",
    )
    skewed_keys = find_skewed_keys(
        dated_records.filter("sensor IN ('SCREEN', 'LOCATION')"),
        _ACCOUNT_DAY,
        busy_rows,
    )
    dfs = [
        dated_records.select(*_ACCOUNT_DAY),
        _steps(dated_records),
        _compute_screen_usage(dated_records, skewed_keys),
        _compute_leg_distances(dated_records, skewed_keys),
    ]
    return union_by_name(dfs).groupBy(*_ACCOUNT_DAY).agg(*agg_exprs)


def daily_communication(
    events: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate calls, messages and contacts per Android account and day.

    Phones repeatedly upload their history, so entries are deduplicated by timestamp, contact and type.
    """
    (call_route,), (sms_route,) = select_routes(["CALL_LOG"], ANDROID), select_routes(
        ["SMS"], ANDROID
    )
    is_call = is_in("event_id", call_route.codes)
    dedup_keys = to_named_columns(
        is_call=is_call,
        ts=f"if({is_call}, {call_route.value('timestamp', config)}, {sms_route.value('timestamp', config)})",
        contact=f"if({is_call}, {call_route.value('callid', config)}, {sms_route.value('address', config)})",
        code=to_code(entry_text("type")),
    )
    agg_exprs = to_named_columns(
        n_calls="count_if(is_call)",
        n_missed_calls=f"count_if(is_call AND {map_lookup('code', ANDROID_CALL_TYPES)} = 'missed')",
        call_seconds="coalesce(sum(if(is_call, duration, NULL)), 0)",
        n_messages="count_if(NOT is_call)",
        n_contacts="count(DISTINCT contact)",
    )
    return (
        explode_entries(
            events, [call_route, sms_route], lambda route: route.keys(route.sources)
        )
        .groupBy("user_id", *dedup_keys)
        .agg(*to_named_columns(duration=f"max({call_route.value('duration', config)})"))
        .filter("ts IS NOT NULL")
        .groupBy("user_id", *to_named_columns(day=local_day("ts", config.zone)))
        .agg(*agg_exprs)
    )


def harmonize_call_types(calls: DataFrame) -> DataFrame:
    """Add ``call_kind``, which normalizes ``calltype`` across both platforms, and the ``direction`` derived from it."""
    kind_expr = f"coalesce({map_lookup(lower_ascii('trim(calltype)'), CALL_VOCABULARY)}, 'unknown')"
    return calls.withColumns(
        columns(call_kind=kind_expr, direction=map_lookup(kind_expr, CALL_DIRECTIONS))
    )


def _steps(records: DataFrame) -> DataFrame:
    """Return the maximum step count per interval, since an interval is reported again as its count grows."""
    intervals = records.filter("sensor = 'STEPS'").groupBy(
        *_ACCOUNT_DAY, "ts", "end_ts"
    )
    return intervals.agg(*to_named_columns(steps="max(steps)")).drop("ts", "end_ts")


def _compute_screen_usage(
    records: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    """Compute unlock events and unlocked durations. A timestamp with both lock states is treated as locked."""
    screen_events = records.filter("sensor = 'SCREEN' AND lockstate IS NOT NULL")
    lock_states = screen_events.groupBy(*_ACCOUNT_DAY, "ts").agg(
        *to_named_columns(locked="bool_or(lockstate)")
    )
    return with_lag_columns(lock_states, _ACCOUNT_DAY, skewed_keys).selectExpr(
        *_ACCOUNT_DAY,
        "NOT locked AND previous_locked IS NOT FALSE AS unlocks",
        f"if(NOT previous_locked, {micros_between('previous_ts', 'ts')}, NULL) AS unlocked_micros",
    )


def _compute_leg_distances(
    records: DataFrame, skewed_keys: DataFrame | None
) -> DataFrame:
    is_valid_fix = f"accuracy BETWEEN 0 AND {ACCURACY_THRESHOLD_M} AND {is_valid_position('latitude', 'longitude')}"
    locations = records.filter(f"sensor = 'LOCATION' AND {is_valid_fix}").selectExpr(
        *_ACCOUNT_DAY,
        "ts",
        "double(latitude) AS latitude",
        "double(longitude) AS longitude",
    )
    distance_expr = haversine_km(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    return with_lag_columns(locations, _ACCOUNT_DAY, skewed_keys).selectExpr(
        *_ACCOUNT_DAY, f"{distance_expr} AS distance_km"
    )
