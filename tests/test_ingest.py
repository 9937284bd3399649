"""End-to-end ingestion tests covering interruptions, failures and reruns. All uploads are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from sensemill import open_study
from sensemill.ingest import daily_summary
from sensemill.ingest.conform import append_conformed
from sensemill.ingest.ledger import finished_uploads, read_ledger
from sensemill.ingest.phone import ingest_uploads
from sensemill.ingest.routing import IngestError, IngestPaused, route_events
from sensemill.ingest.study_folder import ingest_study_folder
from sensemill.maintenance.compaction import compact_store
from sensemill.operators.coverage import daily_counts
from sensemill.plans import events as event_jobs
from sensemill.plans import uploads
from sensemill.schemas import (
    DAILY_SUMMARY,
    LEDGER,
    RAW_EVENTS,
    REJECTED_EVENTS,
    SENSORS,
)
from tests import brute_force
from tests.builders import (
    ARRIVAL_TIME,
    make_android_event,
    make_events_df,
    make_files_df,
    read_dump,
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
from tests.support import assert_same_rows, collect_sorted_rows


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing ``except Exception`` handlers."""


def test_skipped_sensors_are_backfilled_and_rerun_is_noop(spark, store):
    files_df = make_files_df(spark, FILES)
    ingest_uploads(store, files_df, SENSOR_SUBSET)
    assert_ingested(store, FILES, SENSOR_SUBSET)
    assert store.read("location").isEmpty() and finished_uploads(store).isEmpty()
    initial_versions = get_table_versions(store)

    ingest_uploads(store, make_files_df(spark, {}))
    assert_ingested(store, FILES, SENSORS)
    assert finished_uploads(store).count() == len(FILES) - 2
    backfill_versions = get_table_versions(store)
    assert all(
        backfill_versions[table] == initial_versions[table]
        for table in ("screen", "sms", RAW_EVENTS, REJECTED_EVENTS)
    )

    ingest_uploads(store, files_df)
    assert get_table_versions(store) == backfill_versions


@pytest.mark.parametrize("table", [RAW_EVENTS, "SCREEN", REJECTED_EVENTS, LEDGER])
def test_ingest_resumes_after_crash(spark, store, table):
    initial_files = dict(list(FILES.items())[:4])
    with pytest.raises(SimulatedCrash):
        ingest_uploads(
            FaultyStore(store, table, SimulatedCrash),
            make_files_df(spark, initial_files),
            SENSOR_SUBSET,
        )
    assert read_ledger(store).isEmpty()
    ingest_uploads(store, make_files_df(spark, FILES), SENSOR_SUBSET)
    assert_ingested(store, FILES, SENSOR_SUBSET)


def test_paused_ingest_leaves_ledger_empty(spark, store):
    with pytest.raises(IngestPaused):
        ingest_uploads(store, make_files_df(spark, FILES), SENSOR_SUBSET, max_writes=2)
    assert sum(bool(store.batches(sensor)) for sensor in SENSORS) == 2
    assert read_ledger(store).isEmpty()


def test_resume_ingest_matches_single_run_over_unfinished_uploads(spark, odd_dump):
    finished = {row["upload"] for row in read_dump(odd_dump, "ingested_paths")}
    files = {
        row["upload"]: row["file_bytes"] for row in read_dump(odd_dump, "phone_uploads")
    }
    tables = brute_force.ingest(
        {path: content for path, content in files.items() if path not in finished}
    ).rows
    counts = Counter(
        (row[-1], sensor) for sensor, rows in tables.items() for row in rows
    )
    assert_same_rows(
        collect_sorted_rows(uploads.resume_ingest(spark, str(odd_dump))),
        [(*key, n) for key, n in counts.items()],
    )


def test_sensor_failure_does_not_block_other_sensors(spark, store):
    files_df = make_files_df(spark, FILES)
    with pytest.raises(IngestError, match="SCREEN"):
        ingest_uploads(FaultyStore(store, "SCREEN", OSError), files_df, SENSOR_SUBSET)
    assert store.read("screen").isEmpty() and not store.read("sms").isEmpty()
    assert set(
        collect_sorted_rows(
            read_ledger(store).filter("sensor = 'SCREEN'"), "status", "n_rows"
        )
    ) == {("failed", 0)}
    ingest_uploads(store, files_df, SENSOR_SUBSET)
    assert_ingested(store, FILES, SENSOR_SUBSET)


def test_truncated_file_is_ingested_once_complete(spark, store):
    complete_files = make_upload_files(
        [
            make_android_event(136, '{"screen_state":1}', upload=f"phone/x/{n}_x.dbr")
            for n in (1, 2)
        ]
    )
    finished = ["phone/x/2_x.dbr"]
    ingest_uploads(
        store,
        make_files_df(
            spark, {path: content[:600] for path, content in complete_files.items()}
        ),
        ["screen"],
        finished,
    )
    ingest_uploads(store, make_files_df(spark, complete_files), ["screen"], finished)
    assert collect_sorted_rows(store.read("screen"), "upload") == [("phone/x/1_x.dbr",)]


def test_dropped_table_is_rebuilt_from_raw_events(spark, store):
    events_df = make_events_df(
        spark, [make_android_event(136, "{}"), make_android_event(199, b"\xff")]
    )
    route_events(store, events_df, ["SCREEN"])
    store.drop("screen")
    route_events(store, events_df, ["SCREEN"])
    assert store.read("screen").count() == 1
    assert collect_sorted_rows(store.read(RAW_EVENTS), "feed", "undecodable") == [
        ("android_136", None),
        ("unlisted", b"\xff"),
    ]


def test_incremental_routing_by_sensor_matches_full_run(spark, store, odd_dump):
    for sensors in (["SCREEN"], ["BRIGHTNESS"], None):
        totals_df = event_jobs.route_streams(
            spark, str(odd_dump), store.root.path, sensors
        )
    expected = brute_force.decode_all(
        read_dump(odd_dump, "ios_events"), read_dump(odd_dump, "android_events")
    )
    assert collect_sorted_rows(totals_df, "sensor", "n_rows") == sorted(
        (name, len(rows)) for name, rows in expected.rows.items()
    )
    assert (
        store.read(REJECTED_EVENTS).count() == len(expected.rejects)
        and store.version(RAW_EVENTS) == 1
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_multi_batch_backfill_writes_once_per_table(spark, store, compacted):
    paths = sorted(FILES)
    for batch_idx in range(4):
        ingest_uploads(
            store,
            make_files_df(spark, {path: FILES[path] for path in paths[batch_idx::4]}),
            SENSOR_SUBSET[: batch_idx == 0],
        )
    if compacted:
        compact_store(store)
    before = get_table_versions(store)
    ingest_uploads(store, make_files_df(spark, FILES), SENSOR_SUBSET)
    assert_ingested(store, FILES, SENSOR_SUBSET)
    write_counts = {
        table: version - before[table]
        for table, version in get_table_versions(store).items()
        if version != before[table]
    }
    assert write_counts == dict.fromkeys([*map(str.lower, SENSOR_SUBSET), LEDGER], 1)


def test_ingest_continues_after_raw_events_table_is_dropped(spark, store):
    files = make_upload_files(
        [make_android_event(136, "{}", upload=f"phone/x/{n}_x.dbr") for n in (1, 2)]
    )
    ingest_uploads(
        store, make_files_df(spark, files), ["screen"], finished=["phone/x/2_x.dbr"]
    )
    store.drop(RAW_EVENTS)
    ingest_uploads(store, make_files_df(spark, files), ["screen", "sms"])
    assert collect_sorted_rows(store.read("screen"), "upload", "loaded_on") == [
        (path, ARRIVAL_TIME.date()) for path in files
    ]
    assert collect_sorted_rows(
        read_ledger(store).filter("status = 'loaded'"), "upload"
    ) == [(path,) for path in files]


def test_invalid_arguments_raise_before_any_write(spark, store, tmp_path):
    with pytest.raises(ValueError, match="GYROSCOPE"):
        ingest_uploads(store, make_files_df(spark, FILES), ["gyroscope"])
    with pytest.raises(ValueError, match="mongo_export"):
        ingest_study_folder(
            store,
            write_files(
                tmp_path / "raw", FILES | {"ema/a.csv": "", "mongo_export": ""}
            ),
        )
    assert store.tables() == []


def test_audit_and_backfill_match_brute_force_on_sample_uploads(spark, sample_dumps):
    dump = sample_dumps / "sf0.01"
    files = {
        row["upload"]: row["file_bytes"] for row in read_dump(dump, "phone_uploads")
    }
    core_sensors = open_study(spark, str(dump)).config.core_sensors
    assert_same_rows(
        collect_sorted_rows(uploads.ingest_audit(spark, str(dump))),
        brute_force.build_expected_ledger(files, core_sensors),
    )
    expected = [
        (
            sensor,
            len(rows) * (sensor in ("LOCATION", "SCREEN")),
            len(rows),
            len({row[-1] for row in rows}),
        )
        for sensor, rows in brute_force.ingest(files).rows.items()
    ]
    assert_same_rows(
        collect_sorted_rows(uploads.backfill_skipped_sensors(spark, str(dump))),
        expected,
    )


def test_incremental_summary_merge_matches_full_recompute(spark, store):
    rows = generate_fuzzed_records(Random(2), 900)
    base_df, late_df, extra_df = (
        make_records_df(spark, rows[start::3]) for start in range(3)
    )
    daily_summary.build_daily_summary(store, base_df)
    before = collect_sorted_rows(daily_summary.read_daily_summary(store))
    with pytest.raises(SimulatedCrash):
        daily_summary.merge_into_daily_summary(
            FaultyStore(store, DAILY_SUMMARY, SimulatedCrash), late_df, "late"
        )
    assert collect_sorted_rows(daily_summary.read_daily_summary(store)) == before
    for batch_id, batch_df in (
        ("late", late_df),
        ("more", extra_df),
        ("late", late_df),
        ("nothing", base_df.limit(0)),
    ):
        daily_summary.merge_into_daily_summary(store, batch_df, batch_id)
    merged = collect_sorted_rows(daily_summary.read_daily_summary(store))
    assert [row[:-1] for row in merged] == collect_sorted_rows(
        daily_counts(make_records_df(spark, rows))
    )
    outcomes = Counter(row[-1] for row in merged)
    assert outcomes["inserted"] == len(merged) - len(before) and outcomes[
        "unchanged"
    ] == len(set(merged) & set(before))
