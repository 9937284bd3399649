"""Phone upload ingestion: read new files once, decode them, and record the results in the ledger."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from sensemill.functions.expressions import columns, to_named_columns, is_in
from sensemill.ingest.ledger import UNREAD_STATUSES, update_ledger, upload_statuses
from sensemill.ingest.routing import land_events, raise_if_failed, route_batches
from sensemill.operators.envelope import normalize_events
from sensemill.schemas import resolve_sensors
from sensemill.session import materialize
from sensemill.sources.store import StudyStore
from sensemill.sources.upload_tasks import READ
from sensemill.sources.uploads import (
    Uploads,
    filter_uploads,
    pending,
    read_uploads,
    join_selected_uploads,
    repartition_by_size,
)

logger = logging.getLogger(__name__)


def ingest_uploads(
    store: StudyStore,
    files: DataFrame,
    sensors: Iterable[str] | None = None,
    finished: Uploads | None = None,
    max_writes: int | None = None,
) -> None:
    """Ingest the uploads that the store has not read yet, and resume any incomplete work from previous runs.

    Args:
        files: Candidate files in the input format of :func:`sensemill.sources.uploads.read_uploads`, with ``arrived_at``.
        sensors: The sensors to decode (default: all). The others are recorded as skipped and can be backfilled later.
        finished: Uploads to exclude because they were ingested elsewhere.
        max_writes: Raise ``IngestPaused`` after writing this many tables, to split a long backfill across runs.
    """
    selected_sensors = resolve_sensors(sensors)
    _land_new_uploads(store, files, finished)
    failures = route_batches(store, selected_sensors, max_writes)
    update_ledger(store, failures)
    raise_if_failed(failures)


def _land_new_uploads(
    store: StudyStore, files: DataFrame, finished: Uploads | None
) -> None:
    """Load unread files into the raw log. A retry that fails with an already recorded status is not reported again."""
    failure_aggs = {
        status: f"bool_or(status = '{status}')" for status in UNREAD_STATUSES
    }
    was_read = f"bool_or(NOT {is_in('status', UNREAD_STATUSES)})"
    read_history = (
        upload_statuses(store)
        .groupBy("upload")
        .agg(*to_named_columns(was_read=was_read, **failure_aggs))
    )
    candidates = (
        filter_uploads(files).drop("file_bytes")
        if finished is None
        else pending(files, finished)
    )
    unread = materialize(
        candidates.join(read_history, "upload", "left").filter("was_read IS NOT TRUE")
    )
    has_content = "file_bytes" in files.columns
    files_to_read = (
        join_selected_uploads(files.select("upload", "file_bytes"), unread)
        if has_content
        else repartition_by_size(unread)
    )
    is_repeat_failure = " OR ".join(
        f"status = '{status}' AND {status}" for status in failure_aggs
    )
    new_events = read_uploads(files_to_read).filter(
        f"({is_repeat_failure}) IS NOT TRUE"
    )
    n_new_uploads = unread.filter("was_read IS NULL").count()
    logger.info("Found %d new uploads", n_new_uploads)
    if n_new_uploads or new_events.count():
        # The placeholder row for a file without events must not get a user_id from the file name.
        masked_user_id = columns(user_id=f"if(status = '{READ}', user_id, NULL)")
        land_events(
            store, normalize_events(new_events, "status").withColumns(masked_user_id)
        )
