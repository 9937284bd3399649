"""Window operations on time-ordered rows: consecutive-day runs, interval merging and skew-aware lag."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sensemill.functions.expressions import columns, to_named_columns
from sensemill.functions.times import SECONDS_PER_HOUR, time_bucket
from sensemill.session import materialize

SKEW_ROW_THRESHOLD = 100_000

# About 10 MB of keys.
_MAX_BROADCAST_KEYS = 100_000


def find_consecutive_day_runs(
    days: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Find the maximal runs of consecutive days per key, as ``first_day``, ``last_day`` and ``n_days``.

    ``days`` must have one row per key and ``day``, so each window partition is bounded by the number of calendar
    days. Uses the gaps-and-islands technique: within a run, the date minus its row number is constant.
    """
    return (
        days.selectExpr(
            "*",
            f"date_sub(day, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY day)) AS run",
        )
        .groupBy(*keys, "run")
        .agg(
            *to_named_columns(
                first_day="min(day)",
                last_day="max(day)",
                n_days="int(count(day))",
                **aggregates,
            )
        )
        .drop("run")
    )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    bounds: tuple[str, str],
    has_gap: Callable[[str, str], str],
    **aggregates: str,
) -> DataFrame:
    """Merge each key's intervals, starting a new one wherever ``has_gap(max_previous_end, start)`` is true."""
    start, end = bounds
    window_spec = f"PARTITION BY {key} ORDER BY {start}, {end}"
    max_previous_end = f"max({end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr("*", f"{has_gap(max_previous_end, start)} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS merged")
        .groupBy(key, "merged")
        .agg(
            *to_named_columns(
                **{start: f"min({start})", end: f"max({end})"}, **aggregates
            )
        )
        .drop("merged")
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], row_threshold: int = SKEW_ROW_THRESHOLD
) -> DataFrame | None:
    """Return the keys with too many rows to sort in one task, or ``None`` if there are none.

    The result has a broadcast hint if it is small enough.
    """
    skewed_keys = materialize(
        df.groupBy(*keys).count().filter(f"count > {row_threshold}").select(*keys)
    )
    if n_skewed := skewed_keys.count():
        return (
            skewed_keys.hint("broadcast")
            if n_skewed <= _MAX_BROADCAST_KEYS
            else skewed_keys
        )
    return None


def with_lag_columns(
    df: DataFrame, keys: Sequence[str], skewed_keys: DataFrame | None
) -> DataFrame:
    """Deduplicate rows and add the previous row's values within each key as ``previous_<column>``.

    Rows are ordered by ``ts``, then by their other columns. A plain ``lag`` sorts a key's whole history in one task,
    which is fine for most keys. Keys from :func:`find_skewed_keys` are also partitioned by hour, with the same result.
    """
    value_columns = ["ts", *(name for name in df.columns if name not in (*keys, "ts"))]
    bucketed = df.selectExpr("*", "0L AS slot", "true AS is_own")
    if skewed_keys is not None:
        skewed_rows = _bucket_by_hour(
            bucketed.join(skewed_keys, list(keys), "semi"), keys, value_columns
        )
        bucketed = bucketed.join(skewed_keys, list(keys), "anti").unionByName(
            skewed_rows
        )
    window_spec = (
        f"PARTITION BY {', '.join(keys)}, slot ORDER BY {', '.join(value_columns)}"
    )
    is_distinct = " OR ".join(
        f"{name} IS DISTINCT FROM previous_{name}" for name in value_columns
    )
    return (
        bucketed.selectExpr(
            "*",
            *(
                f"lag({name}) OVER ({window_spec}) AS previous_{name}"
                for name in value_columns
            ),
        )
        .filter(f"is_own AND ({is_distinct})")
        .drop("slot", "is_own")
    )


def _bucket_by_hour(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Bucket rows by hour, and copy each bucket's last row into the key's next non-empty bucket to seed ``lag``."""
    bucketed = df.withColumns(columns(slot=time_bucket("ts", SECONDS_PER_HOUR)))
    next_bucket = f"lead(slot) OVER (PARTITION BY {', '.join(keys)} ORDER BY slot)"
    boundary_rows = (
        bucketed.groupBy(*keys, "slot")
        .agg(*to_named_columns(last_row=f"max(struct({', '.join(value_columns)}))"))
        .selectExpr(*keys, "last_row.*", f"{next_bucket} AS slot", "false AS is_own")
        .filter("slot IS NOT NULL")
    )
    return bucketed.distinct().unionByName(boundary_rows)
