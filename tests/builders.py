"""Builders for small test inputs. All accounts, payloads and survey responses are synthetic."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterable, Mapping
from contextlib import closing
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sensemill.operators.envelope import union_event_logs
from sensemill.operators.identity import enrolments
from sensemill.operators.surveys import union_survey_versions
from sensemill.schemas import DUMP_SCHEMAS
from tests.support import utc

ARRIVAL_TIME = utc("2024-02-01 00:00")

# 2024-01-01 10:00 UTC
ENVELOPE_EPOCH = 1704103200


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts using the named dump schema. Missing columns default to null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(DUMP_SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), DUMP_SCHEMAS[name])


def write_dump(folder: Path, **tables: Iterable[Mapping]) -> Path:
    """Write a study dump as Parquet files. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in DUMP_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def read_dump(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def make_ios_event(
    code: int | None, payload: str | bytes | None, **overrides: object
) -> dict:
    ios_fields = {
        "upload": "phone/ann/ann_1704100000_mca.db",
        "event_id": code,
        "user_id": "ann",
        "device_id": "phone-1",
    }
    return _make_base_event(payload) | ios_fields | overrides


def make_android_event(
    code: int | None, payload: str | bytes | None, **overrides: object
) -> dict:
    return (
        _make_base_event(payload)
        | {"upload": "phone/bo/1704100000000_bo.dbr", "data_type": code}
        | overrides
    )


def split_logs(events: Iterable[dict]) -> tuple[list[dict], list[dict]]:
    """Assign row numbers to events and split them into iOS and Android logs."""
    numbered = [
        event | {"row_no": row_no} for row_no, event in enumerate(events, start=1)
    ]
    return [e for e in numbered if "event_id" in e], [
        e for e in numbered if "data_type" in e
    ]


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    ios, android = split_logs(events)
    return union_event_logs(
        frame(spark, "ios_events", ios), frame(spark, "android_events", android)
    )


def make_record(
    user_id: str, sensor: str, ts: str | datetime | None, **readings: object
) -> dict:
    timestamp = utc(ts) if isinstance(ts, str) else ts
    return {
        "user_id": user_id,
        "sensor": sensor,
        "ts": timestamp,
        "loaded_on": ARRIVAL_TIME.date(),
    } | readings


def make_records_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return frame(spark, "sensor_records", records)


def make_surveys_df(
    spark: SparkSession, responses: Iterable[tuple[str | None, str | None]]
) -> DataFrame:
    """Build a surveys DataFrame from (participant code, datestamp) pairs."""
    rows = [
        {"response_id": i, "participantcode": code, "datestamp": ts}
        for i, (code, ts) in enumerate(responses)
    ]
    return union_survey_versions({"old": frame(spark, "ema_old", rows)})


def make_enrolled_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Build an enrolments DataFrame from (account, participant code) pairs."""
    rows = [
        {"object_id": f"ObjectId({account})", "nickname": code}
        for account, code in pairs
    ]
    return enrolments(frame(spark, "coach_accounts", rows))


def make_sqlite_file(
    columns: str, rows: Iterable[tuple] = (), table: str = "events", extra_sql: str = ""
) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"PRAGMA page_size = 512; CREATE TABLE {table} ({columns}); {extra_sql}"
        )
        placeholders = ", ".join("?" * len(columns.split(",")))
        connection.executemany(f"INSERT INTO {table} VALUES ({placeholders})", rows)
        connection.commit()
        return connection.serialize()


def make_upload_files(events: Iterable[dict]) -> dict[str, bytes]:
    """Serialize events into one SQLite file per upload, keyed by path."""
    events_by_upload: dict[str, list[dict]] = {}
    for event in events:
        events_by_upload.setdefault(event["upload"], []).append(event)

    def serialize_upload(path: str, upload_events: list[dict]) -> bytes:
        if path.endswith(".db"):
            column_map = {
                name: name
                for name in (
                    "user_id",
                    "event_id",
                    "event_time",
                    "event_data",
                    "device_id",
                )
            }
        else:
            column_map = {
                "data": "event_data",
                "timestamp": "event_time",
                "data_type": "data_type",
            }
        return make_sqlite_file(
            ", ".join(column_map),
            [
                tuple(event[name] for name in column_map.values())
                for event in upload_events
            ],
        )

    return {
        path: serialize_upload(path, upload_events)
        for path, upload_events in events_by_upload.items()
    }


def make_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    rows = [
        {"upload": path, "arrived_at": ARRIVAL_TIME, "file_bytes": content}
        for path, content in files.items()
    ]
    return frame(spark, "phone_uploads", rows).coalesce(1)


def write_files(folder: Path, files: Mapping[str, bytes | str]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def _make_base_event(payload: str | bytes | None) -> dict:
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    return {
        "arrived_at": ARRIVAL_TIME,
        "event_time": ENVELOPE_EPOCH,
        "event_data": payload_bytes,
    }
