"""Tests that streaming jobs match batch results for any micro-batch split and are idempotent on batch replay."""

from __future__ import annotations

import os
import threading
from datetime import date
from pathlib import Path
from random import Random
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensemill import schemas
from sensemill.ingest.conform import append_records
from sensemill.maintenance.compaction import compact_store
from sensemill.operators.envelope import union_event_logs
from sensemill.operators.surveys import union_survey_versions
from sensemill.schemas import DUMP_SCHEMAS, LEDGER
from sensemill.session import session_settings
from sensemill.streaming import coverage, events, surveys
from sensemill.streaming.runner import read_parquet_stream
from sensemill.streaming.uploads import (
    start_upload_ingest_stream,
    start_live_coverage_stream,
)
from tests.builders import (
    ENVELOPE_EPOCH,
    make_android_event,
    make_arrow_table,
    make_enrolled_df,
    make_ios_event,
    make_record,
    make_records_df,
    make_upload_files,
    write_files,
)
from tests.ingest_support import (
    SENSOR_SUBSET,
    FILES,
    FaultyStore,
    assert_ingested,
    get_table_versions,
)
from tests.odd_study import generate_fuzzed_records
from tests.support import assert_same_rows, collect_sorted_rows, utc


class ParquetStreamInput:
    """Per-table Parquet stream sources. Each new file gets an earlier modification time than the previous one."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def deliver(self, table: str, rows: list[dict]) -> None:
        self.deliveries += 1
        path = self._folder_of(table) / f"{self.deliveries}.parquet"
        pq.write_table(make_arrow_table(table, rows), path)
        os.utime(path, (0, 1_700_000_000 - self.deliveries * 30 * 86_400))

    def stream(self, table: str):
        return read_parquet_stream(
            self.spark, str(self._folder_of(table)), DUMP_SCHEMAS[table], max_files=1
        )

    def _folder_of(self, table: str) -> Path:
        (self.folder / table).mkdir(exist_ok=True)
        return self.folder / table


@pytest.fixture
def inbox(spark, tmp_path) -> ParquetStreamInput:
    return ParquetStreamInput(spark, tmp_path)


def make_screen_records(account: str, *timestamps: str) -> list[dict]:
    return [
        make_record(account, "SCREEN", f"2024-01-{timestamp}")
        for timestamp in timestamps
    ]


def test_daily_yield_recovers_from_failure_between_table_writes(store, inbox):
    rows = generate_fuzzed_records(Random(4), 600)
    for part in range(3):
        inbox.deliver("sensor_records", rows[part::3])
    faulty_store = FaultyStore(store, "daily_yield_accounts", OSError)
    with pytest.raises(StreamingQueryException):
        coverage.start_daily_yield_stream(
            inbox.stream("sensor_records"), faulty_store
        ).awaitTermination()
    coverage.start_daily_yield_stream(
        inbox.stream("sensor_records"), store
    ).awaitTermination()
    groups: dict[tuple, list[dict]] = {}
    for row in (row for row in rows if row["ts"]):
        groups.setdefault(
            (row["sensor"], row["ts"].astimezone(ZoneInfo("Europe/Zurich")).date()), []
        ).append(row)
    expected = [
        (
            sensor,
            day,
            len(group),
            len({r["user_id"] for r in group}),
            sum((r["loaded_on"] - day).days > 1 for r in group),
        )
        for (sensor, day), group in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(store.read(schemas.DAILY_YIELD)), expected)


def test_late_arriving_day_merges_adjacent_runs(store, inbox):
    def ingest_and_get_runs(rows: list[dict]) -> list[tuple]:
        inbox.deliver("sensor_records", rows)
        coverage.start_sensed_runs_stream(
            inbox.stream("sensor_records"), store
        ).awaitTermination()
        runs = collect_sorted_rows(store.read(schemas.SENSED_RUNS).drop("bucket"))
        return [(account, first.day, last.day, n) for account, first, last, n in runs]

    initial_records = make_screen_records(
        "a", "01 12:00", "02 23:30", "05 12:00"
    ) + make_screen_records("b", "01 12:00")
    initial_runs = [("a", 1, 1, 1), ("a", 3, 3, 1), ("a", 5, 5, 1), ("b", 1, 1, 1)]
    assert (
        ingest_and_get_runs([*initial_records, make_record("a", "SMS", "2024-01-04")])
        == initial_runs
    )
    merged_runs = [("a", 1, 3, 4), ("a", 5, 5, 1), ("b", 1, 1, 1)]
    assert (
        ingest_and_get_runs(make_screen_records("a", "02 12:00", "01 12:00"))
        == merged_runs
    )
    store.drop(schemas.SENSED_RUNS)
    assert ingest_and_get_runs([]) == merged_runs


def test_late_rows_retract_and_split_silence_gaps(store, inbox):
    def ingest_and_get_gaps(rows: list[dict]) -> list[tuple]:
        inbox.deliver("sensor_records", rows)
        coverage.start_silence_gaps_stream(
            inbox.stream("sensor_records"), store
        ).awaitTermination()
        return collect_sorted_rows(store.read(schemas.SILENCE_GAPS).drop("bucket"))

    assert ingest_and_get_gaps(
        make_screen_records("a", "01 00:00", "03 00:00", "07 00:00")
        + make_screen_records("b", "06 00:00")
    ) == [
        ("a", utc("2024-01-01"), utc("2024-01-03")),
        ("a", utc("2024-01-03"), utc("2024-01-07")),
    ]
    assert ingest_and_get_gaps(
        make_screen_records("a", "02 00:00", "05 00:00", "07 00:00:00.000001")
    ) == [
        ("a", utc("2024-01-03"), utc("2024-01-05")),
        ("a", utc("2024-01-05"), utc("2024-01-07")),
        ("b", utc("2024-01-06"), None),
    ]


def test_late_survey_updates_study_start_date(spark, store, inbox):
    enrolled_df = make_enrolled_df(
        spark, [("a", "MC_1001_b"), ("b", "MC_1001_b"), ("c", "tester")]
    )

    def ingest_and_get_progress(table: str, *responses: tuple) -> list[tuple]:
        rows = [
            {"participantcode": code, "datestamp": day and f"2024-{day} 09:00:00"}
            for code, day in responses
        ]
        inbox.deliver(table, rows)
        stream_df = union_survey_versions(
            {name: inbox.stream(name) for name in ("ema_old", "ema_new")}
        )
        surveys.start_survey_progress_stream(
            stream_df, enrolled_df, store
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(schemas.SURVEY_PROGRESS),
            "part_code_harm",
            "n_surveys",
            "start_date",
            "n_in_window",
        )

    responses = [("MC_1001_b", day) for day in ("01-05", "01-10", "02-06")]
    assert ingest_and_get_progress("ema_old", *responses, ("unknown", "01-01")) == [
        ("MC_1001", 3, date(2024, 1, 10), 2)
    ]
    assert ingest_and_get_progress(
        "ema_new", ("MC_1001_b", None), ("tester", None)
    ) == [
        (None, 0, None, 0),
        ("MC_1001", 3, date(2024, 1, 5), 2),
    ]


def test_events_are_deduplicated_when_committed_batch_is_replayed(
    store, inbox, monkeypatch
):
    def run_stream() -> None:
        events_df = union_event_logs(
            inbox.stream("ios_events"), inbox.stream("android_events")
        )
        events.start_event_deduplication_stream(events_df, store).awaitTermination()

    def append_then_fail(*args) -> None:
        type(store).append(store, *args)
        raise OSError

    initial_events = [
        make_ios_event(None, None),
        make_ios_event(None, None),
        make_ios_event(None, b""),
        make_ios_event(1, b"\xff"),
    ]
    inbox.deliver(
        "ios_events",
        [
            *initial_events,
            make_ios_event(1, "x", user_id=""),
            make_ios_event(1, "x", event_time=0),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "append", append_then_fail)
        run_stream()
    inbox.deliver(
        "ios_events",
        [
            event | {"upload": "again.db", "device_id": "other"}
            for event in initial_events
        ],
    )
    inbox.deliver("android_events", [make_android_event(1, b"\xff")])
    run_stream()
    assert collect_sorted_rows(
        store.read(schemas.DISTINCT_EVENTS), "platform", "event_id", "event_data"
    ) == [
        ("android", 1, b"\xff"),
        ("ios", None, None),
        ("ios", None, b""),
        ("ios", 1, b"\xff"),
    ]


def test_deduplication_state_uses_configured_shuffle_partitions(spark, store, inbox):
    inbox.deliver("ios_events", [make_ios_event(1, "x")])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        events_df = union_event_logs(
            inbox.stream("ios_events"), inbox.stream("android_events")
        )
        query = events.start_event_deduplication_stream(events_df, store)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_uploads_are_ingested_exactly_once(store, tmp_path):
    raw_dir = tmp_path / "raw data"
    paths = sorted(FILES)
    assert any("/_" in path for path in paths)
    partial_upload = "phone/aacc1/acc1_1729728000_mca.db"
    write_files(
        raw_dir,
        {path: FILES[path] for path in paths[::2]}
        | {partial_upload: FILES[partial_upload][:2000]},
    )
    with pytest.raises(StreamingQueryException):
        start_upload_ingest_stream(
            FaultyStore(store, LEDGER, OSError), str(raw_dir), SENSOR_SUBSET
        ).awaitTermination()
    write_files(raw_dir, {path: FILES[path] for path in [*paths[1::2], partial_upload]})
    for path in paths[1::2]:
        os.utime(raw_dir / path, (0, 1_000_000))
    start_upload_ingest_stream(store, str(raw_dir), SENSOR_SUBSET).awaitTermination()
    assert_ingested(store, FILES, SENSOR_SUBSET)
    versions_before = get_table_versions(store)
    start_upload_ingest_stream(store, str(raw_dir), SENSOR_SUBSET).awaitTermination()
    assert get_table_versions(store) == versions_before


def test_ingests_single_rewritten_hidden_or_empty_file(store, tmp_path):
    complete_files = make_upload_files(
        [
            make_android_event(136, "{}", upload=f"phone/x/{name}_x.dbr")
            for name in ("1", "_2")
        ]
    )
    batches = [
        {"phone/x/1_x.dbr": complete_files["phone/x/1_x.dbr"][:300]},
        *({path: complete_files[path]} for path in complete_files),
    ]
    files: dict[str, bytes] = {}
    for batch in [*batches, {"phone/y/3_y.dbr": b""}]:
        files |= batch
        start_upload_ingest_stream(
            store, write_files(tmp_path / "raw", batch), ["SCREEN"]
        ).awaitTermination()
        assert_ingested(store, files, ("SCREEN",))


def test_long_running_stream_refreshes_after_every_trigger(store, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", make_upload_files([make_android_event(136, "{}")])
    )
    refreshed = threading.Semaphore(0)
    query = start_upload_ingest_stream(
        store,
        raw_dir,
        ["SCREEN"],
        "1 second",
        afterwards=[lambda _: refreshed.release()],
    )
    try:
        assert refreshed.acquire(timeout=120) and refreshed.acquire(timeout=120)
    finally:
        query.stop()
    assert store.read("screen").count() == 1


def test_single_account_batch_rewrites_one_file_per_table(spark, store, inbox):
    accounts = [f"MC_{number}" for number in range(1000, 1100)]
    enrolled_df = make_enrolled_df(spark, zip(accounts, accounts))
    tables = [schemas.SENSED_RUNS, schemas.SILENCE_GAPS, schemas.ACTIVE_SPELLS]
    tables += [schemas.SURVEY_PROGRESS, schemas.SURVEY_DAYS]

    def ingest_and_list_files(
        batch_accounts: list[str], *days: str
    ) -> dict[str, set[str]]:
        inbox.deliver(
            "sensor_records",
            [
                row
                for account in batch_accounts
                for row in make_screen_records(account, *days)
            ],
        )
        inbox.deliver(
            "ema_old", [{"participantcode": account} for account in batch_accounts]
        )
        queries = [
            coverage.start_sensed_runs_stream(inbox.stream("sensor_records"), store),
            coverage.start_silence_gaps_stream(inbox.stream("sensor_records"), store),
            surveys.start_survey_progress_stream(
                union_survey_versions({"old": inbox.stream("ema_old")}),
                enrolled_df,
                store,
            ),
        ]
        for query in queries:
            query.awaitTermination()
        return {table: set(store.read(table).inputFiles()) for table in tables}

    files_before = ingest_and_list_files(accounts, "01", "05")
    files_after = ingest_and_list_files(accounts[:1], "03")
    assert all(
        len(files_before[table]) > 10
        and len(files_before[table] - files_after[table]) == 1
        for table in tables
    )


def test_survey_progress_reflects_enrollment_changes(spark, store, inbox):
    def ingest_and_get_codes(
        respondent_codes: list[str], enrolled_codes: list[str]
    ) -> list[tuple]:
        inbox.deliver(
            "ema_old", [{"participantcode": code} for code in respondent_codes]
        )
        stream_df = union_survey_versions({"old": inbox.stream("ema_old")})
        surveys.start_survey_progress_stream(
            stream_df,
            make_enrolled_df(spark, zip(enrolled_codes, enrolled_codes)),
            store,
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(schemas.SURVEY_PROGRESS), "participantcode"
        )

    assert ingest_and_get_codes(["early", "late"], ["early"]) == [("early",)]
    assert ingest_and_get_codes(["stranger"], ["late"]) == [("late",)]


def test_live_coverage_tracks_uploads_and_recovers_from_failure(store, tmp_path):
    def write_upload(arrival_day: int, *days: int) -> str:
        path = f"phone/bo/{arrival_day}_bo.dbr"
        log = [
            make_android_event(
                136, "{}", upload=path, event_time=ENVELOPE_EPOCH + (day - 1) * 86_400
            )
            for day in days
        ]
        raw_dir = write_files(tmp_path / "raw", make_upload_files(log))
        os.utime(f"{raw_dir}/{path}", (0, ENVELOPE_EPOCH + (arrival_day - 1) * 86_400))
        return raw_dir

    start_live_coverage_stream(store, write_upload(4, 1, 4)).awaitTermination()
    assert collect_sorted_rows(store.read(schemas.SILENCE_GAPS), "resumed_at") == [
        (utc("2024-01-04 10:00"),)
    ]
    with pytest.raises(StreamingQueryException):
        start_live_coverage_stream(
            FaultyStore(store, schemas.LAST_HEARD, OSError), write_upload(5, 2, 4)
        ).awaitTermination()
    raw_dir = write_upload(6, 3)
    start_live_coverage_stream(store, raw_dir).awaitTermination()
    assert collect_sorted_rows(
        store.read(schemas.DAILY_YIELD).selectExpr(
            "day(day)", "n_rows", "n_accounts", "n_late"
        )
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 2, 1, 0),
    ]
    assert collect_sorted_rows(store.read(schemas.SENSED_RUNS).drop("bucket")) == [
        ("bo", date(2024, 1, 1), date(2024, 1, 4), 5)
    ]
    assert (
        store.read(schemas.SILENCE_GAPS).isEmpty()
        and len(store.batches(schemas.SILENCE_GAPS)) == 3
    )
    versions_before = get_table_versions(store)
    start_live_coverage_stream(store, raw_dir).awaitTermination()
    assert get_table_versions(store) == versions_before


def test_live_coverage_resumes_after_compaction_and_rebuilds_after_rewrite(
    spark, store
):
    def ingest_and_get_row_counts(*days: str) -> list[tuple]:
        append_records(store, make_records_df(spark, make_screen_records("a", *days)))
        coverage.refresh_live_coverage(store)
        return collect_sorted_rows(store.read(schemas.SENSED_RUNS), "n_rows")

    assert ingest_and_get_row_counts("01", "02") == [(2,)]
    compact_store(store)
    assert (
        ingest_and_get_row_counts("03") == [(3,)]
        and len(store.batches(schemas.SENSED_RUNS)) == 2
    )
    store.drop("screen")
    assert ingest_and_get_row_counts("09") == [(1,)]
