"""Repair, flatten, explode and profile JSON payloads independently of the sensor schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sensemill.functions import plain_json, strict_json
from sensemill.functions.expressions import (
    case_when,
    columns,
    literal,
    to_named_columns,
    is_in,
)
from sensemill.functions.identifiers import ANDROID, IOS
from sensemill.functions.times import from_epoch_text, local_day
from sensemill.operators.routes import entry_text
from sensemill.session import materialize

# Event codes whose payload is a JSON object, and the subset whose object wraps a list.
OBJECT_CODES = {
    IOS: (11, 13, 14, 18, 19, 22, 23, 111, 151, 152, 181),
    ANDROID: (2, 9, 10, 22, 91, 136, 171, 202, 301),
}
WRAPPED_LIST_CODES = (9, 10, 22)


def repair_payloads(events: DataFrame) -> DataFrame:
    """Validate the events whose payload should be a JSON object, and repair truncated iOS payloads.

    Adds ``state``: ``valid``, ``repaired`` or ``malformed``. Malformed payloads are set to null.
    """
    is_valid = f"{plain_json.is_plain_object('payload')} OR {strict_json.is_json_object('payload')}"
    suffix_cases = {is_valid: "''", f"platform <> '{IOS}'": "NULL"}
    for suffix in map(literal, strict_json.CLOSING_SUFFIXES):
        suffix_cases[strict_json.is_json_object(f"concat(payload, {suffix})")] = suffix
    state = case_when(
        {"ending = ''": "'valid'", "ending <> ''": "'repaired'"},
        otherwise="'malformed'",
    )
    return (
        events.filter(
            " OR ".join(
                _has_code(platform, codes) for platform, codes in OBJECT_CODES.items()
            )
        )
        .withColumns(columns(ending=case_when(suffix_cases)))
        .withColumns(columns(state=state, payload="concat(payload, ending)"))
        .drop("ending")
    )


def expand_json_payloads(
    events: DataFrame,
    platform: str,
    code: int,
    keys: Sequence[str],
    time_key: str = "timestamp",
    unit: str = "s",
) -> DataFrame:
    """Flatten the JSON payloads of one event code into one string column per key, dropping malformed events.

    ``envelope_time`` is the event's timestamp and ``timestamp`` is parsed from the epoch in ``time_key``. Neither
    falls back to the other. A key that collides with another column (case-insensitive) is prefixed with ``payload_``.
    """
    parse = (
        strict_json.closed_json_object if platform == IOS else strict_json.json_object
    )
    exprs = {
        "upload": "upload",
        "row_no": "row_no",
        "user_id": "coalesce(stated_user_id, user_id)",
        "envelope_time": "timestamp",
        "timestamp": from_epoch_text(entry_text(time_key), unit),
    }
    for key in dict.fromkeys(keys):
        name = key
        while name.lower() in map(str.lower, exprs):
            name = f"payload_{name}"
        exprs[name] = entry_text(key)
    return _parse_and_filter(
        events.filter(_has_code(platform, [code])), parse("payload"), "entry"
    ).select(*to_named_columns(**exprs))


def explode_list_payloads(
    events: DataFrame, codes: Sequence[int] = WRAPPED_LIST_CODES
) -> DataFrame:
    """Explode the list under an Android payload's first key into one row per entry, stored in the map ``fields``.

    Entries are numbered from 1; an empty list produces one row numbered 0. The event's ``user_id`` and ``timestamp``
    override entry keys with the same names.
    """
    entry_fields = (
        "map_filter(entry, (key, value) -> key NOT IN ('user_id', 'timestamp'))"
    )
    return (
        _parse_and_filter(
            events.filter(_has_code(ANDROID, codes)),
            strict_json.wrapped_list("payload"),
            "entries",
        )
        .selectExpr("*", "get(json_object_keys(payload), 0) AS list_key")
        .selectExpr("*", "posexplode_outer(entries) AS (position, entry)")
        .withColumns(columns(entry_no="coalesce(position + 1, 0)", entry=entry_fields))
        .withColumns(columns(fields=strict_json.deduplicate_keys("entry")))
        .select(
            "upload",
            "row_no",
            "entry_no",
            "event_id",
            "list_key",
            "user_id",
            "timestamp",
            "fields",
        )
    )


def profile_payload_keys(events: DataFrame, zone: str) -> DataFrame:
    """Return the event count, share and first and last day seen per platform, event code and top-level JSON key.

    A key that appears or disappears indicates schema drift in the app. Payloads are profiled as is, without repair.
    """
    group_cols = ["platform", "event_id"]
    payload_keys = f"array_distinct(map_keys({strict_json.parse_strict('payload', strict_json.FIELDS_TYPE)}))"
    day_aggs = {
        "first_day": local_day("min(timestamp)", zone),
        "last_day": local_day("max(timestamp)", zone),
    }
    # Append a null key to every object to get the total per event code in the same pass.
    key_counts = materialize(
        events.filter("event_id IS NOT NULL AND contains(payload, '{')")
        .selectExpr(
            *group_cols,
            "timestamp",
            f"explode(array_append({payload_keys}, NULL)) AS payload_key",
        )
        .groupBy(*group_cols, "payload_key")
        .agg(*to_named_columns(n_events="count(*)", **day_aggs))
    )
    totals = key_counts.filter("payload_key IS NULL").selectExpr(
        *group_cols, "n_events AS n_objects"
    )
    return (
        key_counts.filter("payload_key IS NOT NULL")
        .join(totals, group_cols)
        .selectExpr(
            *group_cols,
            "payload_key",
            "n_events",
            "n_events / n_objects AS share",
            *day_aggs,
        )
    )


def _has_code(platform: str, codes: Sequence[int]) -> str:
    return f"platform = {literal(platform)} AND {is_in('event_id', codes)}"


def _parse_and_filter(events: DataFrame, parse_expr: str, output_col: str) -> DataFrame:
    """Parse into ``output_col`` and drop failures. The generator stops Spark from parsing again for the filter."""
    return events.selectExpr(
        "*", f"explode(array({parse_expr})) AS {output_col}"
    ).filter(f"{output_col} IS NOT NULL")
