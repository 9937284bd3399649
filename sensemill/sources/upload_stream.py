"""Structured Streaming source for the upload folder. This module is shipped to the executors.

Account folders are distributed round-robin across tasks for listing, and an offset is just the listing timestamp. No
process holds all upload paths, and the checkpoint does not grow with them. A join with the ledger finds new uploads.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sensemill.sources.upload_tasks import expand_folders


class UploadFolderDataSource(DataSource):
    """Lists the path in the ``folder`` option on every trigger, with parallelism set by the ``tasks`` option."""

    @classmethod
    def name(cls) -> str:
        return "study_uploads"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _UploadListingStreamReader(
            self.options["folder"], int(self.options["tasks"])
        )


class _UploadListingStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, tasks: int) -> None:
        self._folder, self._tasks = folder, tasks

    def initialOffset(self) -> dict:
        return {"listed_at": 0}

    def latestOffset(self) -> dict:
        return {"listed_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        root_batch = pa.record_batch({"path": [self._folder], "is_folder": [True]})
        account_folders = pa.concat_batches(
            list(expand_folders([root_batch], recursive=False))
        )
        indices_per_task = (
            np.arange(task, len(account_folders), self._tasks)
            for task in range(self._tasks)
        )
        return [
            InputPartition(account_folders.take(indices))
            for indices in indices_per_task
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return expand_folders([partition.value], recursive=True)
