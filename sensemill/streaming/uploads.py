"""Streaming ingestion of uploads as they arrive in the raw folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensemill.ingest.phone import ingest_uploads
from sensemill.schemas import RAW_EVENTS, resolve_sensors
from sensemill.sources.store import StudyStore
from sensemill.sources.uploads import stream_files
from sensemill.streaming.coverage import refresh_live_coverage
from sensemill.streaming.runner import start


def start_upload_ingest_stream(
    store: StudyStore,
    raw_folder: str,
    sensors: Iterable[str] | None = None,
    every: str | None = None,
    afterwards: Sequence[Callable[[StudyStore], None]] = (),
) -> StreamingQuery:
    """Ingest the files under ``<raw_folder>/phone`` that are new, or have become readable, since the last trigger.

    Each trigger lists the folder once and runs a regular batch ingest, so replays are idempotent, and
    streaming and batch runs can alternate on the same store.

    Args:
        afterwards: Callbacks to run after every trigger, for example to refresh the daily summary.
    """
    selected_sensors = resolve_sensors(sensors)

    def process_batch(files: DataFrame, _: str) -> None:
        ingest_uploads(store, files, selected_sensors)
        for refresh in afterwards:
            refresh(store)

    store.create_sensor_tables()
    return start(
        stream_files(store.spark, raw_folder), store, RAW_EVENTS, process_batch, every
    )


def start_live_coverage_stream(
    store: StudyStore, raw_folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest new uploads and refresh ``daily_yield``, ``sensed_runs`` and ``silence_gaps`` after every trigger."""
    return start_upload_ingest_stream(
        store, raw_folder, every=every, afterwards=[refresh_live_coverage]
    )
