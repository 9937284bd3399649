"""Decode events into typed sensor rows using the routes in :mod:`sensemill.operators.routes`.

Decoding filters on platform and event code (pushed down to the scan), parses each event once and projects the
result. Only the two deduplicated sensors need a shuffle. Parsing is always followed by an outer generator, because
Spark would otherwise inline the parse expression into every filter on its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import (
    case_when,
    columns,
    literal,
    map_lookup,
    to_named_columns,
    is_in,
)
from sensemill.functions.identifiers import IOS
from sensemill.functions.times import local_day
from sensemill.operators.combine import union_by_name
from sensemill.operators.envelope import PAYLOAD_BYTES
from sensemill.operators.routes import ROUTES, Route, entry_text, select_routes
from sensemill.schemas import (
    SENSOR_SCHEMAS,
    get_required_time_columns,
    resolve_sensors,
    get_stored_schema,
    get_time_column,
)

# Phones log the same Wi-Fi state repeatedly, so identical rows are deduplicated within each upload.
_DEDUPLICATED_PER_UPLOAD = ("WIFI_STATE",)

# Sensors that can produce fewer rows than their events have entries.
DEDUPLICATED_SENSORS = (*_DEDUPLICATED_PER_UPLOAD, "DEVICE_INFO")

# Matches the source descriptor of an iOS health sample. Atomic groups prevent backtracking on partial matches.
_DESCRIPTOR_PATTERN = r"(?d)name:(?>(.*?), bundle:)(?>(.*?), version:)(?>(.*?), productType:)(?>(.*?), operatingSystemVersion:)(.*?)>"
_DESCRIPTOR_COLUMNS = (
    "name",
    "bundle",
    "version",
    "producttype",
    "operatingsystemversion",
)


def decode(
    events: DataFrame, sensor: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Decode events into rows with one sensor's schema plus ``upload`` and ``loaded_on``.

    Malformed events, events without an account and rows missing a required timestamp are dropped. Values that are
    missing, unparseable or overflow their column type become null. Only WIFI_STATE and DEVICE_INFO are deduplicated.
    """
    (sensor,) = resolve_sensors([sensor])
    events = events.withColumns(columns(loaded_on=local_day("arrived_at", config.zone)))
    if sensor == "DEVICE_INFO":
        return _decode_device_info(events, config)
    decoded = union_by_name(
        _decode_route(events, route, config, ["upload", "loaded_on"])
        for route in select_routes([sensor])
    )
    if sensor in _DEDUPLICATED_PER_UPLOAD:
        return decoded.groupBy(*SENSOR_SCHEMAS[sensor].names, "upload").agg(
            *to_named_columns(loaded_on="min(loaded_on)")
        )
    return decoded


def explode_entries(
    events: DataFrame,
    routes: Sequence[Route],
    get_keys: Callable[[Route], Iterable[str]],
) -> DataFrame:
    """Explode events that have an account and match one of the routes into one row per ``entry``.

    Each entry contains at least the keys that ``get_keys`` returns for its route.
    """
    return (
        events.filter(f"{_matches_any_route(routes)} AND user_id IS NOT NULL")
        .selectExpr("*", f"{_entries_expr(routes, get_keys)} AS entries")
        .selectExpr("*", "explode_outer(entries) AS entry")
        .filter("entry IS NOT NULL")
    )


def extract_sensor_timestamps(
    events: DataFrame, sensors: Sequence[str], config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``user_id, sensor, ts`` of every timed row that :func:`decode` gives for the sensors.

    Coverage needs no readings, so all sensors share one pass over the events.
    """

    def timestamp_expr(route: Route) -> str:
        start = route.value(get_time_column(route.sensor), config)
        return (
            f"if({route.value('end_time', config)} IS NULL, NULL, {start})"
            if "end_time" in route.sources
            else start
        )

    dfs = [
        decode(events, sensor, config).selectExpr(
            "user_id", f"'{sensor}' AS sensor", "timestamp AS ts"
        )
        for sensor in sensors
        if sensor in _DEDUPLICATED_PER_UPLOAD
    ]
    if routes := select_routes(set(sensors).difference(_DEDUPLICATED_PER_UPLOAD)):
        dfs.append(
            explode_entries(events, routes, _get_time_keys)
            .selectExpr(
                "*", f"explode(array({_case_by_route(routes, timestamp_expr)})) AS ts"
            )
            .filter("ts IS NOT NULL")
            .selectExpr(
                "user_id",
                f"explode({feed_sensors_expr(event_feed_expr(), routes)}) AS sensor",
                "ts",
            )
        )
    return union_by_name(dfs)


def with_decode_status(
    events: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add each event's decoded row count per sensor (``n_rows``) and its rejection ``reason``, if any.

    The reason is the first match among ``no_account``, ``bad_encoding``, ``no_payload``, ``bad_shape`` and
    ``no_time``. An event with ``no_time`` may still produce rows for its other entries. Unlisted event codes get a
    null reason.
    """

    def has_required_timestamps(route: Route) -> str:
        return _all_not_null(
            route.value(name, config)
            for name in get_required_time_columns(route.sensor)
        )

    reasons = {
        f"{_matches_any_route(ROUTES)} IS NOT TRUE": "NULL",
        "user_id IS NULL": "'no_account'",
        "undecodable IS NOT NULL": "'bad_encoding'",
        "payload IS NULL OR payload = ''": "'no_payload'",
        "entries IS NULL": "'bad_shape'",
        "n_rows < size(entries)": "'no_time'",
    }
    n_timed_entries = f"size(filter(entries, entry -> {_case_by_route(ROUTES, has_required_timestamps)}))"
    return (
        events.selectExpr("*", f"{_entries_expr(ROUTES, _get_time_keys)} AS entries")
        .selectExpr(
            "*",
            f"if(user_id IS NULL OR entries IS NULL, 0, {n_timed_entries}) AS n_rows",
        )
        .selectExpr("*", f"explode_outer(array({case_when(reasons)})) AS reason")
        .drop("entries")
    )


def rejects(events_with_status: DataFrame) -> DataFrame:
    """Return the events flagged by :func:`with_decode_status`, with their raw payload bytes."""
    return events_with_status.filter("reason IS NOT NULL").selectExpr(
        "platform",
        "upload",
        "row_no",
        "event_id",
        "reason",
        f"{PAYLOAD_BYTES} AS event_data",
    )


def get_route_feeds(routes: Iterable[Route]) -> list[str]:
    """Return the feeds the routes read. A *feed* is a platform plus a listed event code, such as ``ios_151``."""
    return [f"{route.platform}_{code}" for route in routes for code in route.codes]


def event_feed_expr() -> str:
    """Return a SQL expression for an event's feed, or ``unlisted`` if no route matches."""
    return f"if({_matches_any_route(ROUTES)}, concat(platform, '_', string(event_id)), 'unlisted')"


def feed_sensors_expr(feed: str, routes: Sequence[Route] = ROUTES) -> str:
    """Return a SQL expression for the sensors a feed populates, or null if none of the routes reads it."""
    sensors_by_feed: dict[str, list[str]] = {}
    for route in routes:
        for name in get_route_feeds([route]):
            sensors_by_feed.setdefault(name, []).append(route.sensor)
    return map_lookup(feed, sensors_by_feed)


def _matches_any_route(routes: Iterable[Route]) -> str:
    codes_by_platform: dict[str, set[int]] = {}
    for route in routes:
        codes_by_platform.setdefault(route.platform, set()).update(route.codes)
    predicates = (
        f"platform = '{platform}' AND {is_in('event_id', sorted(codes))}"
        for platform, codes in codes_by_platform.items()
    )
    return f"({' OR '.join(predicates)})"


def _case_by_route(routes: Iterable[Route], build_expr: Callable[[Route], str]) -> str:
    """Build a SQL expression that dispatches on an event's route. Routes with equal expressions share a branch."""
    routes_by_expr: dict[str, list[Route]] = {}
    for route in routes:
        routes_by_expr.setdefault(build_expr(route), []).append(route)
    if len(routes_by_expr) == 1:
        return next(iter(routes_by_expr))
    return case_when(
        {_matches_any_route(group): expr for expr, group in routes_by_expr.items()}
    )


def _entries_expr(
    routes: Sequence[Route], get_keys: Callable[[Route], Iterable[str]]
) -> str:
    fast_path = _case_by_route(
        routes, lambda route: route.shape.shortcut(sorted(set(get_keys(route))))
    )
    return f"coalesce({fast_path}, {_case_by_route(routes, lambda route: route.shape.parsed)})"


def _get_time_keys(route: Route) -> list[str]:
    return route.keys([get_time_column(route.sensor), "end_time"])


def _decode_route(
    events: DataFrame,
    route: Route,
    config: StudyConfig,
    carried: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Decode one route into typed rows, passing through the ``carried`` columns and adding ``keys`` as strings."""
    sensor_cols = SENSOR_SCHEMAS[route.sensor].names[1:]
    exprs = {name: route.value(name, config) for name in sensor_cols} | {
        key: entry_text(key) for key in keys
    }
    return (
        explode_entries(events, [route], lambda _: [*route.keys(sensor_cols), *keys])
        .selectExpr(
            "user_id", *(f"{expr} AS {name}" for name, expr in exprs.items()), *carried
        )
        .filter(_all_not_null(get_required_time_columns(route.sensor)))
    )


def _all_not_null(exprs: Iterable[str]) -> str:
    return " AND ".join(f"{expr} IS NOT NULL" for expr in exprs) or "true"


def _decode_device_info(events: DataFrame, config: StudyConfig) -> DataFrame:
    """Return the distinct devices per upload, or the source descriptors of its iOS step samples if it has any."""
    upload_devices = (
        events.filter("user_id IS NOT NULL")
        .groupBy(*to_named_columns(os="platform"), "upload", "user_id", "device_id")
        .agg(*to_named_columns(first_row="min(row_no)", loaded_on="min(loaded_on)"))
    )
    (step_route,) = select_routes(["STEPS"], IOS)
    descriptor_exprs = {
        name: f"regexp_extract(found, {literal(_DESCRIPTOR_PATTERN)}, {group})"
        for group, name in enumerate(_DESCRIPTOR_COLUMNS, start=1)
    }
    step_sources = (
        _decode_route(
            events,
            step_route,
            config,
            ["platform", "upload", "row_no"],
            keys=["source"],
        )
        .withColumns(
            columns(found=f"regexp_substr(source, {literal(_DESCRIPTOR_PATTERN)})")
        )
        .groupBy("upload", *to_named_columns(os="platform", **descriptor_exprs))
        .agg(*to_named_columns(start_time="min_by(start_time, row_no)"))
    )
    # Both inputs are already aggregated to distinct devices per upload, so the window partitions are small.
    upload_window = "OVER (PARTITION BY os, upload)"
    fill_exprs = {
        name: f"if(first_row IS NULL, min_by({name}, first_row) {upload_window}, {name})"
        for name in ("user_id", "device_id", "loaded_on")
    }
    return (
        union_by_name([upload_devices, step_sources])
        .withColumns(
            columns(
                **fill_exprs, is_described=f"bool_or(first_row IS NULL) {upload_window}"
            )
        )
        .filter("first_row IS NULL OR NOT is_described")
        .selectExpr(*get_stored_schema("DEVICE_INFO").names)
    )
