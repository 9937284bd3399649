"""Incrementally maintained daily summary of row counts per account, sensor and day.

It has the columns of :func:`sensemill.operators.coverage.daily_counts`, so any coverage report can use it as input.
The table is partitioned by month, and a merge atomically overwrites only the partitions affected by its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.functions.expressions import case_when, to_named_columns, is_in
from sensemill.functions.times import year_month
from sensemill.operators.coverage import COUNT_ROLLUP_AGGS, daily_counts
from sensemill.schemas import DAILY_SUMMARY
from sensemill.session import materialize
from sensemill.sources.store import StudyStore, generate_batch_name
from sensemill.sources.study_data import (
    StoredStudy,
    read_incremental_records,
    encode_sensor_versions,
)

_KEY_COLUMNS = ("user_id", "sensor", "day")


def refresh_daily_summary(store: StudyStore) -> None:
    """Update the summary from the store's sensor tables, reading only rows added since the last refresh.

    Falls back to a full rebuild on the first run, or if a table was dropped or replaced since the last refresh.
    """
    store.create_sensor_tables()
    current_versions = encode_sensor_versions(store)
    committed_batches = store.batches(DAILY_SUMMARY)
    last_batch = committed_batches[-1] if committed_batches else ""
    if last_batch == current_versions:
        return
    if (
        new_records := read_incremental_records(store, last_batch, current_versions)
    ) is not None:
        merge_into_daily_summary(store, new_records, current_versions)
        return
    if current_versions in committed_batches:
        # Other batches were merged after these versions were summarized, and batch names must be unique per table.
        store.drop(DAILY_SUMMARY)
    build_daily_summary(store, StoredStudy(store).records(), current_versions)


def build_daily_summary(store: StudyStore, records: DataFrame, batch: str = "") -> None:
    """Rebuild the summary from the given sensor records, overwriting the table."""
    summary = _summarize_records(store, records, n_merged="0L")
    store.replace(
        DAILY_SUMMARY,
        summary.hint("rebalance", "month"),
        batch or generate_batch_name(),
        "month",
    )


def merge_into_daily_summary(store: StudyStore, records: DataFrame, batch: str) -> None:
    """Merge new sensor records, including late-arriving ones, into the summary. Idempotent per batch name."""
    if not batch:
        raise ValueError("A batch needs a name, or a second delivery would count twice")
    if batch in store.batches(DAILY_SUMMARY):
        return
    counts = materialize(_summarize_records(store, records, n_merged="n"))
    if store.exists(DAILY_SUMMARY):
        # There are few distinct months, so collecting is safe, and filtering on literals enables partition pruning.
        months = [row.month for row in counts.select("month").distinct().collect()]
        counts = counts.unionByName(
            store.read(DAILY_SUMMARY).filter(is_in("month", months))
        )
    merged = counts.groupBy(*_KEY_COLUMNS, "month").agg(
        *to_named_columns(**COUNT_ROLLUP_AGGS, n_merged="sum(n_merged)")
    )
    store.replace_partitions(
        DAILY_SUMMARY, merged.hint("rebalance", "month"), "month", batch
    )


def read_daily_summary(store: StudyStore) -> DataFrame:
    """Read the summary with each row's ``outcome`` since the last build: ``inserted``, ``updated`` or ``unchanged``."""
    outcome = case_when(
        {"n_merged = 0": "'unchanged'", "n_merged = n": "'inserted'"},
        otherwise="'updated'",
    )
    return store.read(DAILY_SUMMARY).selectExpr(
        *_KEY_COLUMNS, *COUNT_ROLLUP_AGGS, f"{outcome} AS outcome"
    )


def _summarize_records(
    store: StudyStore, records: DataFrame, n_merged: str
) -> DataFrame:
    counts = daily_counts(records, store.config)
    return counts.selectExpr(
        "*", f"{n_merged} AS n_merged", f"{year_month('day')} AS month"
    )
