"""Executor-side functions that list upload folders and read the events table from SQLite files.

This module is shipped to the executors, so everything it imports from the package must be shipped too.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterable, Iterator
from contextlib import closing

import pyarrow as pa

from sensemill.sources.task_files import FileSystemResolver

READ = "read"
EMPTY = "empty"
NO_EVENTS_TABLE = "no_events_table"
UNREADABLE = "unreadable"

# Each platform's column names for event time, event code, payload, device and account.
_SOURCE_COLUMNS = {
    "ios": ("event_time", "event_id", "event_data", "device_id", "user_id"),
    "android": ("timestamp", "data_type", "data", "NULL", "NULL"),
}

# SQLite is dynamically typed, so a column can hold any type. NOT INDEXED prevents an index from changing row order.
_SELECT_EVENTS = """
    SELECT CASE WHEN typeof({0}) IN ('integer', 'real') THEN CAST({0} AS REAL) END,
           CASE WHEN typeof({1}) = 'integer' AND {1} BETWEEN -2147483648 AND 2147483647 THEN {1} END,
           CASE WHEN typeof({2}) = 'blob' THEN {2} ELSE CAST({2} AS TEXT) END,
           CAST({3} AS TEXT),
           CAST({4} AS TEXT)
    FROM events NOT INDEXED
"""
_FIND_EVENTS = (
    "SELECT 1 FROM sqlite_master WHERE type = 'table' AND lower(name) = 'events'"
)

_EVENT_COLUMNS = pa.schema(
    {
        "event_time": pa.float64(),
        "event_id": pa.int32(),
        "event_data": pa.binary(),
        "device_id": pa.binary(),
        "user_id": pa.binary(),
        "row_no": pa.int64(),
        "status": pa.string(),
    }
)
_LISTING_COLUMNS = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "arrived_at": pa.timestamp("us", "UTC"),
    }
)

_SQLITE_MAGIC = b"SQLite format 3\x00"
_ROWS_PER_BATCH = 10_000


def expand_folders(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in a listing with its contents."""
    resolver = FileSystemResolver()
    rows = []
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        if entry["is_folder"]:
            for path, info in resolver.entries(entry["path"], recursive):
                rows.append(
                    {
                        "path": path,
                        "is_folder": not info.is_file,
                        "size": info.size,
                        "arrived_at": info.mtime,
                    }
                )
        else:
            rows.append(entry)
        if len(rows) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _LISTING_COLUMNS)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, _LISTING_COLUMNS)


def read_files(
    batches: Iterable[pa.RecordBatch], carried: list[str]
) -> Iterator[pa.RecordBatch]:
    """Read each file's events from ``file_bytes`` or ``path``, prepending the pass-through columns in ``carried``.

    Storage errors propagate so that Spark retries the task. A file is marked unreadable only for invalid content.
    """
    resolver = FileSystemResolver()
    for batch in batches:
        is_inline = "file_bytes" in batch.schema.names
        file_indices, event_batches = [], []
        for index, platform in enumerate(batch["platform"].to_pylist()):
            content = (
                batch["file_bytes"][index].as_py()
                if is_inline
                else resolver.read(batch["path"][index].as_py())
            )
            for event_batch in read_events(content, platform):
                file_indices += [index] * event_batch.num_rows
                event_batches.append(event_batch)
                if len(file_indices) >= _ROWS_PER_BATCH:
                    yield _concat_columns(
                        batch.select(carried).take(file_indices),
                        pa.concat_batches(event_batches),
                    )
                    file_indices, event_batches = [], []
        if event_batches:
            yield _concat_columns(
                batch.select(carried).take(file_indices),
                pa.concat_batches(event_batches),
            )


def read_events(content: bytes | None, platform: str) -> list[pa.RecordBatch]:
    """Return all events in a file, or a single status row with ``row_no`` 0 giving the reason there are none."""
    if not content:
        return _build_status_batches(NO_EVENTS_TABLE)
    if not _is_complete_database(content):
        return _build_status_batches(UNREADABLE)
    db_bytes = bytearray(content)
    # An in-memory database cannot be opened in write-ahead log (WAL) mode, so reset the header bytes that enable it.
    db_bytes[18:20] = b"\x01\x01"
    batches = []
    try:
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.deserialize(db_bytes)
            connection.text_factory = bytes
            if not connection.execute(_FIND_EVENTS).fetchone():
                return _build_status_batches(NO_EVENTS_TABLE)
            cursor = connection.execute(
                _SELECT_EVENTS.format(*_SOURCE_COLUMNS[platform])
            )
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                batches.append(
                    _to_record_batch(rows, len(batches) * _ROWS_PER_BATCH + 1, READ)
                )
    except (sqlite3.DatabaseError, UnicodeDecodeError):
        return _build_status_batches(UNREADABLE)
    return batches or _build_status_batches(EMPTY)


def _is_complete_database(content: bytes) -> bool:
    """Validate the file length against the header, since SQLite silently zero-pads a truncated last page."""
    page_size = int.from_bytes(content[16:18])
    page_size = 65536 if page_size == 1 else page_size
    if not content.startswith(_SQLITE_MAGIC) or not 512 <= page_size <= len(content):
        return False
    page_count_is_current = content[24:28] == content[92:96]
    if page_count_is_current:
        return len(content) >= page_size * int.from_bytes(content[28:32])
    return len(content) % page_size == 0


def _build_status_batches(status: str) -> list[pa.RecordBatch]:
    return [_to_record_batch([(None,) * 5], 0, status)]


def _to_record_batch(
    rows: list[tuple], first_row_no: int, status: str
) -> pa.RecordBatch:
    row_numbers = range(first_row_no, first_row_no + len(rows))
    return pa.record_batch(
        [*zip(*rows), row_numbers, [status] * len(rows)], schema=_EVENT_COLUMNS
    )


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, names=left.schema.names + right.schema.names
    )
