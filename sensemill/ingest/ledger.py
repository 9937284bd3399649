"""The ingestion ledger, which tracks processing status per upload and sensor.

Its columns are ``upload, sensor, status, n_events, n_rows, batch``. An event is counted for each sensor that its code
maps to: as ``loaded`` if it produced a row, ``rejected`` if it produced none, ``skipped`` if the sensor was not
selected and ``failed`` if the sensor's table could not be written. An upload with no event of a known code has one
row with the sensor ``*`` and the status ``empty``, ``no_events_table`` or ``unreadable``.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from sensemill.functions.expressions import (
    case_when,
    columns,
    map_lookup,
    to_named_columns,
    is_in,
)
from sensemill.ingest.routing import (
    last_raw_batch,
    raw_batch_name,
    list_raw_batches,
    read_raw_events_after,
)
from sensemill.operators.combine import union_by_name
from sensemill.operators.decoding import DEDUPLICATED_SENSORS, feed_sensors_expr
from sensemill.schemas import LEDGER, LEDGER_SCHEMA, RAW_EVENTS, SENSORS
from sensemill.sources.store import StudyStore, generate_batch_name
from sensemill.sources.upload_tasks import EMPTY, NO_EVENTS_TABLE, READ, UNREADABLE

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"
FAILED = "failed"
WHOLE_FILE = "*"

# Files with these statuses may be replaced by a valid copy, so they are retried on every run.
UNREAD_STATUSES = (UNREADABLE, NO_EVENTS_TABLE)

_IS_READ = f"NOT {is_in('status', UNREAD_STATUSES)}"


def read_ledger(store: StudyStore) -> DataFrame:
    """Return the current ledger, excluding failed read attempts for files that were later read successfully."""
    return (
        _read_stored_ledger(store)
        .withColumns(
            columns(was_read=f"bool_or({_IS_READ}) OVER (PARTITION BY upload)")
        )
        .filter(f"{_IS_READ} OR NOT was_read")
        .drop("was_read")
    )


def finished_uploads(store: StudyStore) -> DataFrame:
    """Return the uploads that were read successfully and have no skipped or failed sensors."""
    return (
        _read_stored_ledger(store)
        .filter(_IS_READ)
        .groupBy("upload")
        .agg(
            *to_named_columns(is_open=f"bool_or({is_in('status', [SKIPPED, FAILED])})")
        )
        .filter("NOT is_open")
        .select("upload")
    )


def upload_statuses(store: StudyStore) -> DataFrame:
    """Return ``upload, status`` for every attempted file, even if its run stopped before updating the ledger."""
    sources = [_read_stored_ledger(store)]
    ledger_batch = last_raw_batch(store, LEDGER)
    if last_raw_batch(store, RAW_EVENTS) > ledger_batch:
        sources.append(read_raw_events_after(store, ledger_batch))
    return union_by_name(df.select("upload", "status") for df in sources)


def update_ledger(store: StudyStore, failed_tables: Collection[str] = ()) -> None:
    """Reconcile the ledger with the sensor tables in a single write, so it only ever reports committed data.

    Rows for new batches are appended. Rows for batches affected by a backfilled or dropped sensor table are replaced.
    """
    latest_batch = last_raw_batch(store, RAW_EVENTS)
    progress = {
        sensor: _SensorProgress(
            last_raw_batch(store, sensor),
            FAILED if sensor in failed_tables else SKIPPED,
        )
        for sensor in SENSORS
    }
    ledger_batch, prev_progress = _read_recorded_progress(store)
    changed_after = (
        min(old.reached, new.reached)
        for old, new in zip(prev_progress, progress.values())
        if old != new
    )
    last_unchanged_batch = min([ledger_batch, *changed_after])
    if last_unchanged_batch >= latest_batch:
        return
    markers = (f"{state.reached}{state.beyond[0]}" for state in progress.values())
    batch_name = "-".join(
        [raw_batch_name(latest_batch), *markers, generate_batch_name()]
    )
    new_rows = _build_ledger_rows(store, last_unchanged_batch, progress)
    if last_unchanged_batch == ledger_batch:
        store.append(LEDGER, new_rows, batch_name)
    else:
        # Batches that are no longer in the raw log cannot be recomputed, so keep their existing rows.
        unchanged = store.read(LEDGER).filter(
            f"batch <= {max(last_unchanged_batch, list_raw_batches(store, RAW_EVENTS)[0] - 1)}"
        )
        store.replace(LEDGER, unchanged.unionByName(new_rows), batch_name)


class _SensorProgress(NamedTuple):
    """The last raw batch written to a sensor's table, and the status to assign to events in later batches."""

    reached: int
    beyond: str


def _read_stored_ledger(store: StudyStore) -> DataFrame:
    store.create(LEDGER, LEDGER_SCHEMA)
    return store.read(LEDGER)


def _read_recorded_progress(store: StudyStore) -> tuple[int, list[_SensorProgress]]:
    """Parse the last recorded raw batch number and per-sensor progress from the ledger's latest batch name."""
    if not (batch_names := store.batches(LEDGER)):
        return 0, []
    _, ledger_batch, *markers, _ = batch_names[-1].split("-")
    return int(ledger_batch), [
        _SensorProgress(
            int(marker[:-1]), FAILED if marker[-1] == FAILED[0] else SKIPPED
        )
        for marker in markers
    ]


def _build_ledger_rows(
    store: StudyStore, after_batch: int, progress: dict[str, _SensorProgress]
) -> DataFrame:
    """Build ledger rows for batches after ``after_batch`` from the raw log's decode results. Payloads are not read."""
    event_counts = (
        read_raw_events_after(store, after_batch)
        .groupBy(
            "batch",
            "upload",
            "status",
            "feed",
            *to_named_columns(has_account="user_id IS NOT NULL", yields="n_rows > 0"),
        )
        .agg(*to_named_columns(n_events="count(*)", n_rows="sum(n_rows)"))
        .withColumns(columns(sensors=feed_sensors_expr("feed")))
        .withColumns(
            columns(is_blank="count(sensors) OVER (PARTITION BY batch, upload) = 0")
        )
    )
    last_batch, pending_status = (
        map_lookup("sensor", dict(zip(progress, values)))
        for values in zip(*progress.values())
    )
    extra_sensors = f"array(if(has_account, 'DEVICE_INFO', NULL), if(is_blank, '{WHOLE_FILE}', NULL))"
    status = case_when(
        {
            f"sensor = '{WHOLE_FILE}'": f"if(status = '{READ}', '{EMPTY}', status)",
            f"state = '{LOADED}' AND NOT yields AND sensor <> 'DEVICE_INFO'": f"'{REJECTED}'",
        },
        otherwise="state",
    )
    sensor_counts = (
        event_counts.selectExpr(
            "*",
            f"explode(array_compact(concat(coalesce(sensors, array()), {extra_sensors}))) AS sensor",
        )
        .withColumns(
            columns(state=f"if(batch <= {last_batch}, '{LOADED}', {pending_status})")
        )
        .selectExpr(
            "batch",
            "upload",
            "sensor",
            f"{status} AS status",
            f"if(sensor = '{WHOLE_FILE}', 0, n_events) AS n_events",
            f"if(state = '{LOADED}' AND NOT {is_in('sensor', DEDUPLICATED_SENSORS)}, n_rows, 0) AS n_rows",
        )
    )

    def read_stored_rows(sensor: str) -> DataFrame:
        first_batch = min(
            batch_id
            for batch_id in list_raw_batches(store, sensor)
            if batch_id > after_batch
        )
        df = store.read_from(sensor, raw_batch_name(first_batch))
        return df.selectExpr(
            "upload", f"'{sensor}' AS sensor", f"'{LOADED}' AS status", "1 AS n_rows"
        )

    # The raw log's row counts include duplicates, so count deduplicated sensors from their own tables.
    deduplicated_dfs = [
        read_stored_rows(sensor)
        for sensor in DEDUPLICATED_SENSORS
        if progress[sensor].reached > after_batch
    ]
    aggs = to_named_columns(
        n_events="sum(n_events)", n_rows="sum(n_rows)", batch="max(batch)"
    )
    return (
        union_by_name([sensor_counts, *deduplicated_dfs])
        .groupBy("upload", "sensor", "status")
        .agg(*aggs)
        .filter("batch IS NOT NULL")
    )
