"""Tests for file compaction and account erasure. All accounts and their data are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sensemill import schemas
from sensemill.ingest.conform import append_conformed
from sensemill.ingest.study_folder import ingest_study_folder
from sensemill.maintenance.compaction import compact_store
from sensemill.maintenance.erasure import (
    find_accounts_without_participant,
    erase_accounts,
)
from sensemill.sources import filesystem
from tests.builders import make_ios_event, make_upload_files, write_files
from tests.ingest_support import FaultyStore, get_table_versions
from tests.support import collect_sorted_rows

PAYLOADS = {
    "stays": ["{}", "junk of one"],
    "leaver": ["{}", "{}", "junk of the leaver"],
    None: ["{}"],
}
RAW_FOLDER = {
    **make_upload_files(
        [
            make_ios_event(14, payload, user_id=account)
            for account, payloads in PAYLOADS.items()
            for payload in payloads
        ]
    ),
    "ema/first.csv": "participantCode,datestamp\nleaver's code,\nshared,\nunknown,\n,\n",
    "mongo_export/Participant.csv": "_id,nickname\nleaver,leaver's code\nleaver,shared\nstays,shared\nstays,MC_1001\n",
    "mongo_export/messages.csv": "participant,message\nObjectId(leaver),bye\nObjectId(stays),hi\n,to all\n",
}
EXPECTED_DELETION_COUNTS = [
    ("coach_accounts", 4, 2),
    ("ema", 4, 1),
    ("messages", 3, 1),
    ("raw_events", 6, 3),
    ("rejected_events", 3, 1),
    ("screen", 3, 2),
    ("screen_quarantine", 1, 1),
]


@pytest.fixture
def filled(spark, store, tmp_path):
    ingest_study_folder(store, write_files(tmp_path / "raw", RAW_FOLDER), ["SCREEN"])
    append_conformed(store, "screen", spark.range(1).selectExpr("'leaver' AS user_id"))
    return store


def find_files_containing(text: str, folder: Path) -> list[Path]:
    return [
        path
        for path in folder.rglob("*.parquet")
        if text in str(pq.ParquetFile(path).read().to_pylist())
    ]


def simulate_new_run(monkeypatch) -> None:
    monkeypatch.setattr(filesystem, "_made_in_this_run", set())


def test_compaction_merges_only_small_files_and_preserves_batch_ids(
    spark, store, tmp_path
):
    store.append(
        "t",
        spark.range(50_000, numPartitions=1).selectExpr("xxhash64(id) AS id"),
        batch="large",
    )
    (large_file,) = store.read("t").inputFiles()
    for day in range(3):
        store.append("t", spark.range(4, numPartitions=2), batch=f"day{day}")
    rows = collect_sorted_rows(store.read("t"))
    version = store.version("t")

    with pytest.raises(OSError):
        compact_store(FaultyStore(store, "t", OSError), file_bytes=100_000)
    assert collect_sorted_rows(store.read("t")) == rows
    assert compact_store(store, file_bytes=100_000) == [("t", 7, 2, [])]
    assert (
        collect_sorted_rows(store.read("t")) == rows and store.version("t") == version
    )
    assert (
        large_file in store.read("t").inputFiles()
        and len(list(tmp_path.rglob("*.parquet"))) == 2
    )

    assert not store.append("t", spark.range(1), batch="day1")
    assert store.append("t", spark.range(1, numPartitions=1), batch="day3")
    assert collect_sorted_rows(store.read_between("t", version, version + 1)) == [(0,)]
    assert compact_store(store, ["T"]) == [("t", 3, 1, [])]
    assert (
        store.batches("t") == ["large", "day0", "day1", "day2", "day3"]
        and store.read("t").count() == len(rows) + 1
    )
    with pytest.raises(ValueError, match="gyroscope"):
        compact_store(store, ["t", "gyroscope"])


def test_partitions_can_be_replaced_after_compaction(spark, store):
    def make_partitioned_df(start: int, stop: int):
        return spark.range(start, stop, numPartitions=1).selectExpr(
            "id", "int(id % 3) AS part"
        )

    store.append("t", make_partitioned_df(0, 3), partition_by="part")
    store.append("t", make_partitioned_df(3, 5), partition_by="part")
    assert compact_store(store) == [("t", 5, 3, [])]
    store.replace_partitions("t", make_partitioned_df(5, 7), "part")
    assert collect_sorted_rows(store.read("t"), "id") == [(1,), (4,), (5,), (6,)]
    store.drop("t")
    assert store.tables() == []


def test_files_from_previous_runs_are_reported_but_not_deleted(
    spark, store, tmp_path, monkeypatch
):
    store.append("t", spark.range(4, numPartitions=2))
    existing_paths = set(tmp_path.rglob("*"))
    simulate_new_run(monkeypatch)
    ((*_, orphaned_dirs),) = compact_store(store)
    assert orphaned_dirs == store.unused_folders() != [] and existing_paths <= set(
        tmp_path.rglob("*")
    )
    assert store.root.remove_own([store.root.path, store.root / "t"]) == [
        store.root.path,
        store.root / "t",
    ]


@pytest.mark.parametrize("stop_at", [schemas.REJECTED_EVENTS, schemas.ACCOUNTS])
def test_interrupted_erasure_resumes_and_purges_account_from_all_files(
    filled, tmp_path, stop_at
):
    assert collect_sorted_rows(find_accounts_without_participant(filled)) == [
        ("leaver",)
    ]
    with pytest.raises(OSError):
        erase_accounts(FaultyStore(filled, stop_at, OSError), ["ObjectId(leaver)"])
    assert erase_accounts(filled, ["leaver", "", "stranger"]).left_behind == []
    assert find_files_containing("leaver", tmp_path / "store") == []
    assert (
        collect_sorted_rows(filled.read(schemas.ERASURES).drop("version"))
        == EXPECTED_DELETION_COUNTS
    )
    assert [filled.read(table).count() for table, *_ in EXPECTED_DELETION_COUNTS] == [
        n_before - n_erased for _, n_before, n_erased in EXPECTED_DELETION_COUNTS
    ]
    assert filled.schema("screen") == schemas.get_stored_schema("SCREEN")

    versions_before = get_table_versions(filled)
    assert (
        erase_accounts(filled, ["leaver"]).losses.filter("n_erased > 0").isEmpty()
        and get_table_versions(filled) == versions_before
    )
    ingest_study_folder(filled, str(tmp_path / "raw"), ["SCREEN", "DEVICE_INFO"])
    assert (
        collect_sorted_rows(filled.read("screen"), "user_id")
        == collect_sorted_rows(filled.read("device_info"), "user_id")
        == [("stays",)]
    )


def test_erasure_does_not_rewrite_unaffected_directories(spark, store):
    store.append("t", spark.range(1).selectExpr("'stays' AS user_id"))
    unaffected_files = set(store.read("t").inputFiles())
    store.append(
        "t",
        spark.range(1).selectExpr("explode(array('stays', 'leaver')) AS user_id"),
        batch="second",
    )
    erase_accounts(store, ["leaver"])
    assert collect_sorted_rows(store.read("t")) == [
        ("stays",),
        ("stays",),
    ] and unaffected_files < set(store.read("t").inputFiles())
    assert store.batches("t") == ["second"] and store.read_between("t", 2, 3) is None


def test_erasure_reports_all_orphaned_directories_containing_account_rows(
    filled, tmp_path, monkeypatch
):
    simulate_new_run(monkeypatch)
    deletion_counts_df, orphaned_dirs = erase_accounts(filled, ["leaver"])
    assert (
        collect_sorted_rows(deletion_counts_df.filter("n_erased > 0"))
        == EXPECTED_DELETION_COUNTS
    )
    residual_files = find_files_containing("leaver", tmp_path / "store")
    assert residual_files and all(
        f"file:{path}".startswith(tuple(orphaned_dirs)) for path in residual_files
    )
