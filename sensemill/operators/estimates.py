"""Approximate study-wide statistics, computed with mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import literal, to_named_columns
from sensemill.functions.times import (
    SECONDS_PER_DAY,
    local_day,
    year_month,
    seconds_between,
)
from sensemill.operators.sequences import (
    SKEW_ROW_THRESHOLD,
    find_skewed_keys,
    with_lag_columns,
)

# Placeholder for "all accounts" or "all months" in rollup rows.
ROLLUP_LABEL = "*"

# 2^13 registers give distinct counts a standard error of about 1%.
_HLL_LG_CONFIG_K = 13

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def estimate_nearby_devices(
    records: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count Bluetooth sightings and estimate distinct devices per account and month, with rollup totals.

    One HyperLogLog sketch is built per account and month, and the totals merge those sketches. Addresses are hashed
    first because the sketch ignores empty strings.
    """
    return (
        records.filter(
            "sensor = 'BLUETOOTH' AND ts IS NOT NULL AND bt_address IS NOT NULL"
        )
        .groupBy(
            "user_id", *to_named_columns(month=year_month(local_day("ts", config.zone)))
        )
        .agg(
            *to_named_columns(
                n="count(*)",
                devices=f"hll_sketch_agg(xxhash64(bt_address), {_HLL_LG_CONFIG_K})",
            )
        )
        .cube("user_id", "month")
        .agg(
            *to_named_columns(
                n_sightings="sum(n)",
                n_devices="hll_sketch_estimate(hll_union_agg(devices))",
            )
        )
        .fillna(ROLLUP_LABEL, ["user_id", "month"])
    )


def estimate_sampling_gaps(
    records: DataFrame, skew_threshold: int = SKEW_ROW_THRESHOLD
) -> DataFrame:
    """Return the count, maximum and approximate quantiles of sampling gaps per sensor.

    A gap is the number of seconds between an account's consecutive timestamps for that sensor.
    """
    keys = ["user_id", "sensor"]
    timestamps = records.filter("ts IS NOT NULL").select(*keys, "ts")
    return (
        with_lag_columns(
            timestamps, keys, find_skewed_keys(timestamps, keys, skew_threshold)
        )
        .filter("previous_ts IS NOT NULL")
        .selectExpr("sensor", f"{seconds_between('previous_ts', 'ts')} AS gap")
        .groupBy("sensor")
        .agg(
            *to_named_columns(
                n_gaps="count(*)", max_s="max(gap)", **_quantile_exprs("gap")
            )
        )
    )


def estimate_upload_delay(
    events: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the delay in seconds from event time to arrival, per platform and arrival month."""
    return (
        events.filter("timestamp IS NOT NULL")
        .selectExpr("*", f"{seconds_between('timestamp', 'arrived_at')} AS delay")
        .groupBy(
            "platform",
            *to_named_columns(month=year_month(local_day("arrived_at", config.zone))),
        )
        .agg(
            *to_named_columns(
                n_events="count(*)",
                n_over_week=f"count_if(delay > {7 * SECONDS_PER_DAY})",
                **_quantile_exprs("delay"),
            )
        )
    )


def _quantile_exprs(value_col: str) -> dict[str, str]:
    quantiles = f"percentile_approx({value_col}, {literal(list(_QUANTILES.values()))}, {_QUANTILE_ACCURACY})"
    return {name: f"{quantiles}[{index}]" for index, name in enumerate(_QUANTILES)}
