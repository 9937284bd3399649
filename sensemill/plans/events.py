"""Jobs that process the raw event log."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensemill.functions.expressions import columns
from sensemill.functions.identifiers import IOS, upload_sent_at
from sensemill.functions.strict_json import format_fields
from sensemill.functions.times import local_time
from sensemill.ingest import inventory
from sensemill.ingest.routing import route_events
from sensemill.operators import coverage, decoding, payloads
from sensemill.operators.envelope import with_local_time
from sensemill.schemas import RAW_EVENTS, REJECTED_EVENTS
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import open_study

_EVENT_KEY = ("platform", "upload", "row_no")


def normalize_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Union the iOS and Android logs into a raw event table in a new store and return it."""
    events_df = open_study(spark, folder).events()
    store = StudyStore.at(spark)
    store.append(RAW_EVENTS, events_df)
    return store.read(RAW_EVENTS).select(
        *_EVENT_KEY, "user_id", "device_id", "event_id", "timestamp", "payload"
    )


def localize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's timestamp, local time and local date, and the local time its upload was sent."""
    study = open_study(spark, folder)
    sent_time_expr = local_time(upload_sent_at("platform", "upload"), study.config.zone)
    return with_local_time(study.events(), "timestamp", study.config.zone).selectExpr(
        *_EVENT_KEY,
        "instant",
        "local_time",
        "local_day",
        f"{sent_time_expr} AS sent_local_time",
    )


def expand_json_payloads(
    spark: SparkSession,
    folder: str,
    platform: str = IOS,
    code: int = 19,
    keys: Sequence[str] = ("bt_address", "bt_rssi", "bt_name"),
) -> DataFrame:
    """Flatten one event code's JSON payloads into string columns. Defaults to iOS Bluetooth detections."""
    return payloads.expand_json_payloads(
        open_study(spark, folder).events(), platform, code, keys
    )


def repair_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return every payload expected to be a JSON object, marked as valid, repaired or malformed."""
    validated_df = payloads.repair_payloads(open_study(spark, folder).events())
    return validated_df.select(*_EVENT_KEY, "event_id", "state", "payload")


def explode_list_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Explode Android scans and app-usage dumps into one row per entry, with fields formatted as a string."""
    entries_df = payloads.explode_list_payloads(open_study(spark, folder).events())
    return entries_df.withColumns(columns(fields=format_fields("fields")))


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys of each event code, with their frequency and first and last dates seen."""
    study = open_study(spark, folder)
    return payloads.profile_payload_keys(study.events(), study.config.zone)


def rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine events that cannot be fully decoded to a new store and return them with the rejection reason."""
    study = open_study(spark, folder)
    store = StudyStore.at(spark)
    store.append(
        REJECTED_EVENTS,
        decoding.rejects(decoding.with_decode_status(study.events(), study.config)),
    )
    return store.read(REJECTED_EVENTS).selectExpr(
        *_EVENT_KEY, "event_id", "reason", "hex(event_data) AS payload_hex"
    )


def route_streams(
    spark: SparkSession,
    folder: str,
    store_root: str | None = None,
    sensors: Iterable[str] | None = None,
) -> DataFrame:
    """Decode the event log into a store's sensor tables and return summary statistics for each table."""
    study = open_study(spark, folder)
    store = StudyStore.at(spark, store_root, study.config)
    route_events(store, study.events(), sensors)
    return inventory.sensor_totals(store).drop("n_uploads")


def core_sensing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account and timestamp of each core sensor record, labelled ``stored`` or ``new`` (from the event log)."""
    study = open_study(spark, folder)
    stored_df = coverage.select_core_records(study.records(), study.config)
    new_df = decoding.extract_sensor_timestamps(
        study.events(), study.config.core_sensors, study.config
    )
    output_cols = ("user_id", "sensor", "ts AS timestamp")
    return stored_df.selectExpr("'stored' AS origin", *output_cols).union(
        new_df.selectExpr("'new' AS origin", *output_cols)
    )
