"""Build timeline and heatmap data for a manually maintained roster of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import literal, to_named_columns, is_in
from sensemill.functions.times import local_day
from sensemill.operators.combine import join_lookup


def get_latest_nicknames(roster: DataFrame) -> DataFrame:
    """Return the nickname from each account's last roster line, even if it is blank."""
    return (
        roster.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*to_named_columns(nickname="max_by(nickname, line_no)"))
    )


def build_event_timeline(
    records: DataFrame, roster: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the record timestamps of the charted sensors for each account in the roster."""
    roster_records = join_lookup(
        _select_charted_records(records, config),
        get_latest_nicknames(roster),
        ["user_id"],
    )
    return roster_records.selectExpr("user_id", "nickname", "sensor", "ts AS timestamp")


def build_daily_count_grid(
    records: DataFrame, roster: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count records per roster account, charted sensor and day, zero-filled from the account's first day to its last.

    Each day with data also generates the empty days up to the next one, so the counts are read only once.
    """
    counts = ", ".join(
        f"{sensor}, count_if(sensor = {sensor})"
        for sensor in map(literal, config.charted_sensors)
    )
    return (
        _select_charted_records(records, config)
        .groupBy("user_id", *to_named_columns(sensed_day=local_day("ts", config.zone)))
        .agg(*to_named_columns(counts=f"map({counts})"))
        .join(get_latest_nicknames(roster), "user_id")
        .selectExpr(
            "*",
            "lead(sensed_day) OVER (PARTITION BY user_id ORDER BY sensed_day) AS next_sensed_day",
        )
        .selectExpr(
            "*",
            "explode(sequence(sensed_day, coalesce(date_sub(next_sensed_day, 1), sensed_day))) AS day",
        )
        .selectExpr("*", "explode(counts) AS (sensor, n)")
        .selectExpr(
            "user_id", "nickname", "sensor", "day", "if(day = sensed_day, n, 0) AS n"
        )
    )


def _select_charted_records(records: DataFrame, config: StudyConfig) -> DataFrame:
    charted_records = records.filter(
        f"{is_in('sensor', config.charted_sensors)} AND ts IS NOT NULL"
    )
    return charted_records.select("user_id", "sensor", "ts")
