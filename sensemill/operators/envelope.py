"""Normalize the iOS and Android logs to a common event schema.

An *event* has the columns ``platform, upload, row_no, arrived_at, user_id, stated_user_id, device_id, event_id,
timestamp, payload, undecodable``. ``user_id`` is the account, or null if there is none; ``stated_user_id`` is the
raw ID reported by an iOS phone. Valid UTF-8 payloads are stored as strings, and others as bytes in ``undecodable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.functions.expressions import columns, identifier
from sensemill.functions.identifiers import ANDROID, IOS, extract_android_account
from sensemill.functions.times import from_epoch, from_epoch_text, local_day, local_time

# An event's raw payload bytes, exactly as the phone sent them.
PAYLOAD_BYTES = "coalesce(binary(payload), undecodable)"


def normalize_events(df: DataFrame, *carried: str) -> DataFrame:
    """Convert rows with ``platform`` and the iOS log columns to the event schema. No rows are dropped."""
    account_expr = (
        f"if(platform = '{ANDROID}', {extract_android_account('upload')}, user_id)"
    )
    return df.selectExpr(
        "platform",
        "upload",
        "row_no",
        "arrived_at",
        f"nullif({account_expr}, '') AS user_id",
        "user_id AS stated_user_id",
        "device_id",
        "event_id",
        f"{from_epoch('event_time')} AS timestamp",
        "try_validate_utf8(string(event_data)) AS payload",
        "if(is_valid_utf8(string(event_data)), NULL, event_data) AS undecodable",
        *carried,
    )


def union_event_logs(ios_log: DataFrame, android_log: DataFrame) -> DataFrame:
    """Normalize and union the iOS and Android logs. Accepts batch or streaming DataFrames."""
    ios = ios_log.selectExpr("*", f"'{IOS}' AS platform")
    android = android_log.selectExpr(
        "*",
        f"'{ANDROID}' AS platform",
        "data_type AS event_id",
        "string(NULL) AS device_id",
        "string(NULL) AS user_id",
    )
    return normalize_events(ios).union(normalize_events(android))


def with_local_time(
    df: DataFrame, time_col: str, zone: str, unit: str = "s"
) -> DataFrame:
    """Add ``instant``, ``local_time`` and ``local_day``. They are null where the time is missing or invalid.

    Args:
        time_col: Name of a timestamp column, or of a numeric or string epoch column.
        unit: Unit of epoch values, ``s`` or ``ms``.
    """
    dtype = dict(df.dtypes)[time_col]
    parse_epoch = from_epoch_text if dtype == "string" else from_epoch
    timestamp_expr = (
        identifier(time_col)
        if dtype == "timestamp"
        else parse_epoch(identifier(time_col), unit)
    )
    local_cols = columns(
        local_time=local_time("instant", zone), local_day=local_day("instant", zone)
    )
    return df.withColumns(columns(instant=timestamp_expr)).withColumns(local_cols)
