"""Tests for the table store, appends with type coercion, and the shared scratch directory."""

from __future__ import annotations

import shutil
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sensemill import StudyConfig, StudyStore, session
from sensemill.functions.expressions import literal
from sensemill.ingest.conform import append_conformed, quarantine_table_name
from sensemill.plans.identity import participant_overview
from sensemill.schemas import SENSORS, get_stored_schema
from tests.builders import frame, make_surveys_df
from tests.support import collect_sorted_rows, utc


def numbers(spark, *values: int):
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({literal(values)}) AS n"
    )


def test_sensor_tables_are_created_with_declared_schemas(store):
    store.create_sensor_tables()
    assert store.tables() == sorted(sensor.lower() for sensor in SENSORS)
    assert store.schema("SMS") == get_stored_schema("SMS")
    assert (
        store.read("sms").schema.simpleString()
        == get_stored_schema("SMS").simpleString()
    )
    assert store.read("sms").isEmpty()


def test_appends_accumulate_and_named_batches_are_idempotent(spark, store):
    assert store.append("t", numbers(spark, 1), batch="first")
    assert not store.append("t", numbers(spark, 9), batch="first")
    store.append("t", numbers(spark, 1, 2))
    store.create("t", store.schema("t"))
    assert collect_sorted_rows(StudyStore(spark, store.root.path).read("T")) == [
        (1,),
        (1,),
        (2,),
    ]
    store.append("t", numbers(spark, 3), batch="last")
    assert collect_sorted_rows(store.read_from("t", "last")) == [(3,)]
    assert collect_sorted_rows(store.read_between("t", 1, 2)) == [(1,), (2,)]


def test_table_can_be_overwritten_from_its_own_rows(spark, store):
    store.append("t", numbers(spark, 1, 2))
    original_df = store.read("t")
    store.replace("t", original_df.selectExpr("string(n * 10) AS text"))
    assert collect_sorted_rows(store.read("t")) == [("10",), ("20",)]
    assert collect_sorted_rows(original_df) == [(1,), (2,)]
    assert store.read_between("t", 1, 2) is None


def test_failed_write_leaves_table_unchanged(spark, store):
    store.append("t", numbers(spark, 1))
    with pytest.raises(PySparkException):
        store.replace(
            "t",
            numbers(spark, 2, 3).selectExpr("if(n = 3, raise_error('lost'), n) AS n"),
            batch="b",
        )
    assert collect_sorted_rows(store.read("t")) == [(1,)]
    assert store.replace("t", numbers(spark, 4), batch="b")
    assert collect_sorted_rows(store.read("t")) == [(4,)]


def test_replace_partitions_overwrites_only_written_partitions(spark, store):
    def make_parity_df(*values: int):
        return numbers(spark, *values).selectExpr("concat('0', n % 2) AS part", "n")

    store.replace("t", make_parity_df(1, 2, 3), partition_by="part")
    store.replace_partitions("t", make_parity_df(5), "part")
    store.append("t", make_parity_df(4), partition_by="part")
    assert collect_sorted_rows(store.read("t")) == [("00", 2), ("00", 4), ("01", 5)]


def test_dropping_tables_does_not_delete_files(spark, store, tmp_path):
    store.append("a", numbers(spark, 1), batch="b")
    store.append("b", numbers(spark, 2))
    (tmp_path / "store" / "notes").mkdir()
    files = set(tmp_path.rglob("*"))
    old_checkpoint_dir = store.checkpoint_folder("a")
    store.drop_all()
    assert store.tables() == [] and files <= set(tmp_path.rglob("*"))
    assert store.append("a", numbers(spark, 3), batch="b") and collect_sorted_rows(
        store.read("a")
    ) == [(3,)]
    unused_dirs = [
        Path(folder.removeprefix("file:")) for folder in store.unused_folders()
    ]
    assert (
        unused_dirs
        == sorted(path for path in files if path.name.startswith("_write="))
        != []
    )
    assert store.checkpoint_folder("a") != old_checkpoint_dir


def test_deleting_unused_folders_preserves_table_data(spark, store):
    def make_parity_df(*values: int):
        return numbers(spark, *values).selectExpr("string(n % 2) AS part", "n")

    for batch, values in {"a": (1, 2), "b": (3,), "c": (5,)}.items():
        store.replace_partitions("t", make_parity_df(*values), "part", batch)
    assert len(store.unused_folders()) == 2
    for unused_dir in store.unused_folders():
        shutil.rmtree(unused_dir.removeprefix("file:"))
    assert not store.replace_partitions("t", make_parity_df(3), "part", "b")
    assert collect_sorted_rows(store.read("t"), "n") == [(2,), (5,)]


@pytest.mark.parametrize("name", ["absent", "", None, "../other", "*"])
def test_rejects_unknown_or_invalid_table_names(store, name):
    for action in (store.drop, store.read):
        with pytest.raises(ValueError):
            action(name)


def test_append_rejects_schema_mismatch(spark, store):
    store.append("t", numbers(spark, 1))
    with pytest.raises(ValueError, match="holds"):
        store.append("t", spark.range(1).selectExpr("'1' AS n"))


def test_root_path_supports_special_characters(spark, tmp_path):
    store = StudyStore(spark, str(tmp_path / "study [2024], 5%"))
    store.append("t", numbers(spark, 1))
    assert collect_sorted_rows(store.read("t")) == [(1,)]


def test_store_persists_study_config(spark, tmp_path):
    config = StudyConfig(zone="America/New_York", core_sensors=("SCREEN",))
    StudyStore(spark, str(tmp_path), config)
    assert StudyStore(spark, str(tmp_path)).config == config
    with pytest.raises(ValueError, match="other settings"):
        StudyStore(spark, str(tmp_path), StudyConfig())


def test_non_empty_store_rejects_different_config(spark, store):
    store.append("t", numbers(spark, 1))
    assert StudyStore(spark, store.root.path, StudyConfig()).tables() == ["t"]
    with pytest.raises(ValueError, match="other settings"):
        StudyStore(spark, store.root.path, StudyConfig(zone="UTC"))


def test_rebuilding_overview_leaves_no_stale_rows(spark, store):
    store.replace("ema", make_surveys_df(spark, []))
    for account in ("left", "joined"):
        store.replace(
            "coach_accounts",
            frame(spark, "coach_accounts", [{"object_id": account}] * 2),
        )
        participant_overview(spark, store.root.path)
    assert collect_sorted_rows(store.read("overview"), "user_id") == [("joined",)]


def test_append_conformed_coerces_types_and_quarantines_invalid_rows(spark, store):
    batch_df = spark.createDataFrame(
        [
            ("47.0000005", "2024-07-01 12:00:00", "a"),
            ("n/a", "1719828000", "a"),
            ("1", "never", "a"),
            ("1", None, ""),
        ],
        "Latitude string, TIMESTAMP string, USER_ID string",
    )
    for _ in range(2):
        append_conformed(store, "LOCATION", batch_df, batch="sheet")
    local_time_df = spark.createDataFrame(
        [("b", datetime(2024, 7, 1, 12))], "user_id string, timestamp timestamp_ntz"
    )
    append_conformed(store, "location", local_time_df)
    local_noon = utc("2024-07-01 10:00")
    assert collect_sorted_rows(
        store.read("location"), "user_id", "timestamp", "latitude", "source"
    ) == [
        ("a", local_noon, None, None),
        ("a", local_noon, Decimal("47.000001"), None),
        ("b", local_noon, None, None),
    ]
    assert collect_sorted_rows(
        store.read(quarantine_table_name("location")), "missing"
    ) == [("timestamp",), ("user_id,timestamp",)]
    with pytest.raises(ValueError, match="colour"):
        append_conformed(store, "location", batch_df.selectExpr("*", "'red' AS colour"))


def test_scratch_path_uses_session_checkpoint_dir(spark, tmp_path):
    assert session.new_scratch_path(spark, "x") != session.new_scratch_path(spark, "x")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    other_session.conf.set(session.CHECKPOINT_DIR_KEY, str(tmp_path))
    assert session.new_scratch_path(other_session, "x").startswith(f"{tmp_path}/x-")


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    other_session.conf.set(session.CHECKPOINT_DIR_KEY, "")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.get_scratch_root(other_session)
