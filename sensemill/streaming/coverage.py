"""Live coverage tables, updated incrementally from a store's sensor tables or from a stream of sensor records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensemill.functions import times
from sensemill.functions.expressions import to_named_columns, is_in
from sensemill.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from sensemill.operators.combine import union_by_name
from sensemill.operators.coverage import select_core_records
from sensemill.operators.sequences import merge_intervals
from sensemill.schemas import (
    ACTIVE_SPELLS,
    COUNTED_ACCOUNTS,
    DAILY_YIELD,
    LAST_HEARD,
    LIVE_COVERAGE_TABLES,
    SENSED_RUNS,
    SILENCE_GAPS,
)
from sensemill.session import materialize, run_concurrently
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import (
    StoredStudy,
    read_incremental_records,
    encode_sensor_versions,
)
from sensemill.streaming.runner import start
from sensemill.streaming.state import BucketedTable, create_result_and_state_tables

_YIELD_SCHEMAS = {
    DAILY_YIELD: "sensor string, day date, n_rows bigint, n_accounts bigint, n_late bigint",
    COUNTED_ACCOUNTS: "sensor string, day date, user_id string",
}
_RUN_SCHEMAS = {
    SENSED_RUNS: "user_id string, first_day date, last_day date, n_rows bigint, bucket int"
}
_SILENCE_SCHEMAS = {
    SILENCE_GAPS: "user_id string, silent_from timestamp, resumed_at timestamp, bucket int",
    ACTIVE_SPELLS: "user_id string, first_ts timestamp, last_ts timestamp, bucket int",
    LAST_HEARD: "user_id string, last_ts timestamp",
}

# New rows from any account can open a gap for another account, so open-ended gaps share a dedicated bucket.
_OPEN_ENDED = -1


def refresh_live_coverage(store: StudyStore) -> None:
    """Refresh all three live tables, reading only the rows added to the sensor tables since the last refresh.

    An interrupted refresh is completed first. The tables are fully rebuilt on the first run, and whenever one of them
    was dropped or a sensor table was rewritten since the last refresh.
    """
    store.create_sensor_tables()
    current_versions = encode_sensor_versions(store)
    shortest_history, *_, longest_history = sorted(
        map(store.batches, LIVE_COVERAGE_TABLES), key=len
    )
    applied_versions = shortest_history[-1] if shortest_history else ""
    for target_versions in [
        *longest_history[len(shortest_history) :],
        current_versions,
    ]:
        if target_versions == applied_versions:
            continue
        if (
            new_records := read_incremental_records(
                store, applied_versions, target_versions
            )
        ) is None:
            run_concurrently(
                store.spark, store.drop, filter(store.exists, LIVE_COVERAGE_TABLES)
            )
            _update_coverage_tables(
                store, StoredStudy(store).records(), current_versions
            )
            return
        _update_coverage_tables(store, new_records, target_versions)
        applied_versions = target_versions


def start_daily_yield_stream(
    records: DataFrame, store: StudyStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_yield``: exact counts of rows, distinct accounts and rows over a day late per sensor and day."""
    create_result_and_state_tables(store, _YIELD_SCHEMAS)
    projected = records.select("user_id", "sensor", "ts", "loaded_on")
    return start(
        projected, store, DAILY_YIELD, partial(_update_daily_yield, store), every
    )


def start_sensed_runs_stream(
    records: DataFrame, store: StudyStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``sensed_runs``: each account's runs of consecutive days with core data. Late days merge adjacent runs."""
    create_result_and_state_tables(store, _RUN_SCHEMAS)
    return start(
        select_core_records(records, store.config),
        store,
        SENSED_RUNS,
        partial(_update_sensed_runs, store),
        every,
    )


def start_silence_gaps_stream(
    records: DataFrame,
    store: StudyStore,
    every: str | None = None,
    silent_seconds: int = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Maintain ``silence_gaps``: the intervals longer than ``silent_seconds`` in which an account sent no core data.

    Late rows shorten or remove a gap. An open-ended gap is measured against the latest event time across all
    accounts, not against wall-clock time.
    """
    create_result_and_state_tables(store, _SILENCE_SCHEMAS)
    process_batch = partial(_update_silence_gaps, store, silent_seconds=silent_seconds)
    return start(
        select_core_records(records, store.config),
        store,
        SILENCE_GAPS,
        process_batch,
        every,
    )


def _update_coverage_tables(store: StudyStore, records: DataFrame, batch: str) -> None:
    for schemas in (_YIELD_SCHEMAS, _RUN_SCHEMAS, _SILENCE_SCHEMAS):
        create_result_and_state_tables(store, schemas)
    core = select_core_records(records, store.config)
    inputs = {
        _update_silence_gaps: core,
        _update_sensed_runs: core,
        _update_daily_yield: records,
    }
    run_concurrently(
        store.spark, lambda update: update(store, inputs[update], batch), inputs
    )


def _update_daily_yield(store: StudyStore, records: DataFrame, batch: str) -> None:
    """Add a batch to the daily totals. The state tracks accounts already counted; only the batch's days are read."""
    key_cols = ["sensor", "day"]
    account_counts = materialize(
        records.filter("ts IS NOT NULL")
        .selectExpr("*", f"{times.local_day('ts', store.config.zone)} AS day")
        .groupBy(*key_cols, "user_id")
        .agg(
            *to_named_columns(
                n_rows="count(*)", n_late="count_if(datediff(loaded_on, day) > 1)"
            )
        )
    )
    # The distinct days are few enough to collect, and as literals they can be pushed down to the scan.
    batch_days = account_counts.selectExpr("collect_set(day)").first()[0]
    counted_accounts = store.read(COUNTED_ACCOUNTS).filter(is_in("day", batch_days))
    new_accounts = account_counts.join(
        counted_accounts, [*key_cols, "user_id"], "left_anti"
    ).select(*key_cols, "user_id")
    totals = union_by_name(
        [
            store.read(DAILY_YIELD),
            account_counts,
            new_accounts.selectExpr("*", "1 AS n_accounts"),
        ]
    )
    sum_exprs = {name: f"sum({name})" for name in ("n_rows", "n_accounts", "n_late")}
    # Write the totals first. If the job fails between the writes, the replay skips them and finds the same new accounts.
    store.replace(
        DAILY_YIELD,
        totals.groupBy(*key_cols).agg(*to_named_columns(**sum_exprs)),
        batch,
    )
    store.append(COUNTED_ACCOUNTS, new_accounts.sortWithinPartitions("day"), batch)


def _update_sensed_runs(store: StudyStore, core: DataFrame, batch: str) -> None:
    def is_gap(last_day: str, next_day: str) -> str:
        return f"datediff({next_day}, {last_day}) > 1"

    def merge_runs(runs: DataFrame) -> DataFrame:
        return merge_intervals(
            runs, "user_id", ("first_day", "last_day"), is_gap, n_rows="sum(n_rows)"
        )

    day_expr = times.local_day("ts", store.config.zone)
    daily_counts = core.groupBy(
        "user_id", *to_named_columns(first_day=day_expr, last_day=day_expr)
    ).agg(*to_named_columns(n_rows="count(*)"))
    BucketedTable(store, SENSED_RUNS, "user_id").merge(
        materialize(daily_counts), merge_runs, batch
    )


def _update_silence_gaps(
    store: StudyStore,
    core: DataFrame,
    batch: str,
    silent_seconds: int = SECONDS_PER_DAY,
) -> None:
    """Update each account's activity intervals and latest timestamp, then recompute the affected gaps."""

    def is_gap(last_ts: str, next_ts: str) -> str:
        return f"{times.micros_between(last_ts, next_ts)} > {silent_seconds * MICROS_PER_SECOND}"

    def merge_active_intervals(df: DataFrame) -> DataFrame:
        return merge_intervals(df, "user_id", ("first_ts", "last_ts"), is_gap)

    intervals_table, gaps_table = (
        BucketedTable(store, table, "user_id")
        for table in (ACTIVE_SPELLS, SILENCE_GAPS)
    )
    # A gap cannot fit inside a slot of ``silent_seconds``, so each slot's rows pre-aggregate to a single interval.
    slots = core.groupBy(
        "user_id", *to_named_columns(slot=times.time_bucket("ts", silent_seconds))
    )
    new_intervals = materialize(
        slots.agg(*to_named_columns(first_ts="min(ts)", last_ts="max(ts)")).drop("slot")
    )
    affected_buckets = intervals_table.merge(
        new_intervals, merge_active_intervals, batch
    )
    last_seen = (
        union_by_name([store.read(LAST_HEARD), new_intervals])
        .groupBy("user_id")
        .agg(*to_named_columns(last_ts="max(last_ts)"))
    )
    store.replace(LAST_HEARD, last_seen, batch)

    last_seen = store.read(LAST_HEARD)
    resumed_at = "lead(first_ts) OVER (PARTITION BY user_id ORDER BY first_ts)"
    candidate_gaps = intervals_table.read(affected_buckets).selectExpr(
        "user_id", "last_ts AS silent_from", f"{resumed_at} AS resumed_at"
    )
    closed_gaps = gaps_table.with_bucket(
        candidate_gaps.filter("resumed_at IS NOT NULL")
    )
    open_gaps = (
        last_seen.withColumn("latest", last_seen.selectExpr("max(last_ts)").scalar())
        .filter(is_gap("last_ts", "latest"))
        .selectExpr("user_id", "last_ts AS silent_from", f"{_OPEN_ENDED} AS bucket")
    )
    gaps_table.replace(
        affected_buckets | {_OPEN_ENDED}, union_by_name([closed_gaps, open_gaps]), batch
    )
