"""End-to-end CLI tests, from raw data ingestion to reporting. The study data is synthetic."""

from __future__ import annotations

import re

import pytest

from sensemill import StudyStore
from sensemill.cli import jobs, main
from tests.builders import make_android_event, make_upload_files, write_files
from tests.support import collect_sorted_rows

RAW_FOLDER = {
    **make_upload_files(
        [
            make_android_event(136, '{"screen_state":1}'),
            make_android_event(136, "junk"),
            make_android_event(902, "1"),
        ]
    ),
    "ema/first.csv": "participantCode,datestamp\nMC_1001,2023-12-31 09:00:00\nMC_1001,2024-01-01 09:00:00\n",
    "mongo_export/Participant.csv": "_id,nickname\nObjectId(bo),MC_1001\n",
    "study.json": '{"study_days": 3, "expected_surveys": 4}',
}


def test_ingest_to_report_end_to_end(spark, tmp_path, capsys):
    raw_dir = write_files(tmp_path / "raw", RAW_FOLDER)
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "report")
    main(
        [
            "ingest",
            raw_dir,
            store_dir,
            "--config",
            f"{raw_dir}/study.json",
            "--sensors",
            "screen",
        ]
    )
    assert "skipped" in capsys.readouterr().out
    main(["pending", raw_dir, store_dir])
    assert "1704100000000_bo.dbr" in capsys.readouterr().out

    main(["run", "participant_report", store_dir, "--csv", output_dir])
    assert collect_sorted_rows(
        spark.read.csv(output_dir, header=True),
        "ema_missed_pct",
        "all_windows",
        "dates_no_ps_idx",
    ) == [("75.0", "EMA:2023-12-31/2024-01-01,SCREEN:2024-01-01/2024-01-01", "2,3")]

    main(["run", "sensor_location_ping", store_dir])
    assert "true" in capsys.readouterr().out
    main(
        [
            "sql",
            store_dir,
            "SELECT part_code_harm FROM screen JOIN overview USING (user_id)",
        ]
    )
    assert "MC_1001" in capsys.readouterr().out

    main(["drop", store_dir, "sms"])
    main(["tables", store_dir])
    listing = capsys.readouterr().out
    assert "rejected_events" in listing and "sms" not in listing
    main(["run", "sensed_day_count", store_dir])
    assert "bo" in capsys.readouterr().out


def test_refresh_watch_compact_and_erase_on_ongoing_study(spark, tmp_path, capsys):
    raw_dir = write_files(tmp_path / "raw", RAW_FOLDER | {"withdrawn.txt": "bo\n"})
    store_dir = str(tmp_path / "store")
    for run, expected_gains in enumerate(
        [("2", "3", "2", "0", "1"), ("0", "2", "2", "1", "1")]
    ):
        main(
            [
                "refresh",
                raw_dir,
                store_dir,
                "--config",
                f"{raw_dir}/study.json",
                "--csv",
                str(tmp_path / f"gains{run}"),
            ]
        )
        assert collect_sorted_rows(
            spark.read.csv(str(tmp_path / f"gains{run}"), header=True)
        ) == [("MC_1001", "1", *expected_gains)]
    store = StudyStore(spark, store_dir)
    assert collect_sorted_rows(store.read("participant_report"), "dates_no_ps_idx") == [
        ([2, 3],)
    ]

    main(["run", "sensing_windows", store_dir, "--sensor", "location_ping"])
    assert re.findall("[A-Z_]{6,}", capsys.readouterr().out) == ["LOCATION_PING"]
    for job, expected_error in (
        ("stream_span", "Unknown sensor"),
        ("daily_counts", "takes no --sensor"),
    ):
        with pytest.raises(SystemExit, match=expected_error):
            main(["run", job, store_dir, "--sensor", "gyroscope"])

    write_files(
        tmp_path / "raw",
        make_upload_files([make_android_event(136, "{}", upload="phone/bo/2_bo.dbr")]),
    )
    main(["watch", raw_dir, store_dir, "--live"])
    assert (
        collect_sorted_rows(store.read("sensed_runs"), "n_rows")
        == collect_sorted_rows(store.read("daily_summary"), "n")[1:]
        == [(2,)]
    )
    main(["compact", store_dir, "screen"])
    assert "1 after" in capsys.readouterr().out
    main(["erase", store_dir, f"{raw_dir}/withdrawn.txt"])
    assert {table for table in store.tables() if not store.read(table).isEmpty()} == {
        "erasures",
        "ingest_ledger",
    }


def test_jobs_command_lists_every_job(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )


def test_drop_requires_table_name_or_all(tmp_path):
    with pytest.raises(SystemExit):
        main(["drop", str(tmp_path)])


def test_drop_unknown_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No table 'gyroscope'"):
        main(["drop", str(tmp_path), "gyroscope"])
