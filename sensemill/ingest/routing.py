"""Route events to the sensor tables in two steps.

1. :func:`land_events` appends a numbered batch of events to the raw log, partitioned by feed.
2. :func:`route_batches` appends all pending raw batches to each sensor table, in one write named after the last batch.

Each table therefore tracks its own high-water mark, so the second step also resumes interrupted runs, backfills
skipped or failed sensors, and rebuilds dropped tables, all without rereading the uploads.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from sensemill.functions.expressions import is_in
from sensemill.operators import decoding
from sensemill.operators.routes import select_routes
from sensemill.schemas import (
    LEDGER,
    RAW_EVENTS,
    REJECTED_EVENTS,
    SENSORS,
    resolve_sensors,
)
from sensemill.session import materialize, run_concurrently
from sensemill.sources.store import StudyStore
from sensemill.sources.upload_tasks import READ
from sensemill.sources.uploads import join_selected_uploads

logger = logging.getLogger(__name__)

# Maps each table whose write failed to the exception raised.
Failures = Mapping[str, Exception]


class IngestError(RuntimeError):
    """Some table writes failed. All others succeeded, and the next run retries only the missing writes."""

    def __init__(self, failures: Failures) -> None:
        super().__init__(f"Could not write {sorted(failures)}")
        self.failures = failures


class IngestPaused(RuntimeError):
    """A run hit its write limit and stopped before updating the ledger. The next run resumes from there."""


def route_events(
    store: StudyStore, events: DataFrame, sensors: Iterable[str] | None = None
) -> None:
    """Append events from new uploads to the raw log, then update the selected sensor tables (default: all).

    All events of an upload must be passed in one call. The same events can then be replayed, also for other sensors.
    """
    selected_sensors = resolve_sensors(sensors)
    has_new_uploads = True
    if store.exists(RAW_EVENTS):
        landed_uploads = (
            store.read(RAW_EVENTS)
            .filter(f"status = '{READ}'")
            .select("upload")
            .distinct()
        )
        new_uploads = materialize(
            events.select("upload")
            .distinct()
            .join(landed_uploads, "upload", "left_anti")
        )
        events = join_selected_uploads(events, new_uploads)
        has_new_uploads = not new_uploads.isEmpty()
    if has_new_uploads:
        land_events(store, events.selectExpr("*", f"'{READ}' AS status"))
    raise_if_failed(route_batches(store, selected_sensors))


def land_events(store: StudyStore, events: DataFrame) -> None:
    """Append all events, unfiltered, to the raw log with their file's ``status`` and their decode status."""
    # If the raw log was dropped, continue numbering from the latest batch in the downstream tables.
    downstream_tables = (*SENSORS, REJECTED_EVENTS, LEDGER)
    batch_id = 1 + (
        last_raw_batch(store, RAW_EVENTS)
        or max(last_raw_batch(store, table) for table in downstream_tables)
    )
    # Rebalance to write a few evenly sized files per feed and to spread the parsing of large uploads across tasks.
    by_feed = events.selectExpr("*", f"{decoding.event_feed_expr()} AS feed").hint(
        "rebalance", "feed"
    )
    batch_df = decoding.with_decode_status(by_feed, store.config).selectExpr(
        "*", f"{batch_id} AS batch"
    )
    store.append(RAW_EVENTS, batch_df, raw_batch_name(batch_id), "feed")


def route_batches(
    store: StudyStore, sensors: Iterable[str], max_writes: int | None = None
) -> Failures:
    """Write pending raw batches to the sensor and quarantine tables. A failed write does not stop the others.

    Args:
        max_writes: Raise :class:`IngestPaused` after this many tables if more are pending.
    """
    store.create_sensor_tables()
    latest_batch = last_raw_batch(store, RAW_EVENTS)
    last_batches = {
        table: last_raw_batch(store, table) for table in (*sensors, REJECTED_EVENTS)
    }
    pending_tables = [
        table for table in last_batches if last_batches[table] < latest_batch
    ]
    events_after = {
        batch_id: read_raw_events_after(store, batch_id)
        for batch_id in {last_batches[table] for table in pending_tables}
    }
    failures = {}

    def append_pending_batches(table: str) -> None:
        try:
            store.append(
                table,
                _build_table_rows(table, events_after[last_batches[table]], store),
                raw_batch_name(latest_batch),
            )
        except Exception as error:
            logger.exception("Could not write to %s", table)
            failures[table] = error

    # Deduplicated tables need a shuffle and take longest, so schedule them first.
    scheduled_tables = sorted(
        pending_tables[:max_writes],
        key=lambda table: table not in decoding.DEDUPLICATED_SENSORS,
    )
    run_concurrently(store.spark, append_pending_batches, scheduled_tables)
    if len(pending_tables) > len(scheduled_tables):
        raise IngestPaused(
            f"{len(pending_tables) - len(scheduled_tables)} writes are left for the next run"
        )
    return failures


def raw_batch_name(batch_id: int) -> str:
    """Return the batch name for a write that covers raw batches up to and including ``batch_id``."""
    return f"raw-{batch_id}"


def list_raw_batches(store: StudyStore, table: str) -> list[int]:
    """Return the last raw batch ID covered by each write to a table, oldest first."""
    return [
        int(match[1])
        for name in store.batches(table)
        if (match := re.match(r"raw-(\d+)", name))
    ]


def last_raw_batch(store: StudyStore, table: str) -> int:
    """Return the ID of the latest raw batch written to a table, or 0 if there is none."""
    return max(list_raw_batches(store, table), default=0)


def read_raw_events_after(store: StudyStore, batch_id: int) -> DataFrame:
    """Read the raw batches after ``batch_id`` without listing the directories of earlier batches."""
    return store.read_from(RAW_EVENTS, raw_batch_name(batch_id + 1)).filter(
        f"batch > {batch_id}"
    )


def raise_if_failed(failures: Failures) -> None:
    """Raise :class:`IngestError` if any table write failed."""
    if failures:
        raise IngestError(failures) from next(iter(failures.values()))


def _build_table_rows(
    table: str, raw_events: DataFrame, store: StudyStore
) -> DataFrame:
    if table == REJECTED_EVENTS:
        return decoding.rejects(raw_events)
    if feeds := decoding.get_route_feeds(select_routes([table])):
        raw_events = raw_events.filter(is_in("feed", feeds))
    return decoding.decode(raw_events, table, store.config)
