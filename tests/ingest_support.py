"""Synthetic upload files, a fault-injecting store, and assertions on ingested data."""

from __future__ import annotations

from random import Random

from sensemill import StudyStore
from sensemill.ingest.ledger import read_ledger
from sensemill.schemas import REJECTED_EVENTS
from tests import brute_force
from tests.builders import make_upload_files
from tests.odd_study import generate_fuzzed_events
from tests.support import assert_same_rows, collect_sorted_rows

FILES = make_upload_files(generate_fuzzed_events(Random(5), 800)) | {
    "phone/x/1_late.dbr": b"half a file",
    "phone/x/2_void.dbr": b"",
}
SENSOR_SUBSET = ("WIFI_STATE", "SCREEN", "SMS")


class FaultyStore(StudyStore):
    """A store that fails writes to the given table after the data files are written."""

    def __init__(
        self, store: StudyStore, table: str, error: type[BaseException]
    ) -> None:
        super().__init__(store.spark, store.root.path)
        self.table, self.error = table.lower(), error

    def _finish(self, write, schema, **summary) -> None:
        if write.table == self.table and self.root.exists(write.folder):
            raise self.error
        super()._finish(write, schema, **summary)


def assert_ingested(
    store: StudyStore, files: dict[str, bytes], sensors: tuple[str, ...]
) -> None:
    expected = brute_force.ingest(files)
    for sensor in sensors:
        assert_same_rows(
            collect_sorted_rows(store.read(sensor).drop("loaded_on")),
            expected.rows[sensor],
        )
    assert_same_rows(collect_sorted_rows(store.read(REJECTED_EVENTS)), expected.rejects)
    ledger_df = read_ledger(store).filter("sensor <> 'DEVICE_INFO'").drop("batch")
    assert_same_rows(
        collect_sorted_rows(ledger_df),
        brute_force.build_expected_ledger(files, sensors),
    )


def get_table_versions(store: StudyStore) -> dict[str, int]:
    return {table: store.version(table) for table in store.tables()}
