"""Jobs that process the ``phone_uploads`` table of a study dump."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from sensemill.ingest import inventory
from sensemill.ingest.ledger import read_ledger
from sensemill.ingest.phone import ingest_uploads
from sensemill.ingest.routing import IngestPaused
from sensemill.sources import uploads
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import open_study


def pending_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the uploads that previous runs have not fully ingested, without reading file contents."""
    study = open_study(spark, folder)
    uploads_df = study.table("phone_uploads")
    return uploads.pending(uploads_df, study.table("ingested_paths")).select(
        "upload", "platform", "arrived_at"
    )


def ingest_audit(
    spark: SparkSession,
    folder: str,
    store_root: str | None = None,
    sensors: Iterable[str] | None = None,
) -> DataFrame:
    """Ingest the uploads (core sensors only by default) and return the ingest status of each upload's events."""
    study = open_study(spark, folder)
    store = StudyStore.at(spark, store_root, study.config)
    ingest_uploads(
        store,
        study.table("phone_uploads"),
        study.config.core_sensors if sensors is None else sensors,
    )
    return read_ledger(store).filter("sensor <> 'DEVICE_INFO'").drop("batch")


def resume_ingest(
    spark: SparkSession, folder: str, store_root: str | None = None, stop_after: int = 7
) -> DataFrame:
    """Ingest pending uploads with a simulated restart, and return the stored row count per upload and sensor.

    The first run stops after ``stop_after`` table writes, the second completes the ingest and the third is a no-op.
    """
    study = open_study(spark, folder)
    store = StudyStore.at(spark, store_root, study.config)
    uploads_df = study.table("phone_uploads")
    ingested_paths_df = study.table("ingested_paths")
    with suppress(IngestPaused):
        ingest_uploads(
            store, uploads_df, finished=ingested_paths_df, max_writes=stop_after
        )
    for _ in range(2):
        ingest_uploads(store, uploads_df, finished=ingested_paths_df)
    return (
        inventory.sensor_rows(store)
        .groupBy("upload", "sensor")
        .count()
        .withColumnRenamed("count", "n_rows")
    )


def backfill_skipped_sensors(
    spark: SparkSession,
    folder: str,
    store_root: str | None = None,
    urgent: Iterable[str] = ("LOCATION", "SCREEN"),
) -> DataFrame:
    """Ingest the ``urgent`` sensors, backfill the rest, and return each sensor's row count after each run."""
    study = open_study(spark, folder)
    store = StudyStore.at(spark, store_root, study.config)
    ingest_uploads(store, study.table("phone_uploads"), urgent)
    initial_counts_df = inventory.sensor_totals(store).selectExpr(
        "sensor", "n_rows AS rows_after_first"
    )
    ingest_uploads(store, study.table("phone_uploads"))
    final_counts_df = inventory.sensor_totals(store).selectExpr(
        "sensor", "n_rows AS rows_after_second", "n_uploads"
    )
    return initial_counts_df.join(final_counts_df, "sensor")
