"""Executor-side CSV helpers that find record boundaries and parse record-aligned splits.

A quote opens a quoted value only at the start of a field; elsewhere it is a literal character. Inside a quoted value,
quotes are escaped by doubling and line breaks are preserved. This module is pickled by value and shipped with the tasks.
"""

from __future__ import annotations

import csv
import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv

from sensemill.sources.task_files import FileSystemResolver

_REST_OF_VALUE = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\r\n])"' + _REST_OF_VALUE + rb'|(?<=[^,\r\n])"'
_RECORD = rb'(?:[^"\n]++|' + _QUOTE + rb")*+\n"
_WHOLE_RECORDS = re.compile(rb"(?:" + _RECORD + rb")*+")
_REST_OF_RECORD = re.compile(_REST_OF_VALUE + _RECORD)

# Arrow's parser can miss a delimiter after a NUL byte, so NUL is swapped for a placeholder that never occurs in UTF-8.
_ZERO_STAND_IN = b"\xff"


class FileSplit(NamedTuple):
    """A byte range of a file. If ``stop`` is ``None``, the range extends to the end of the file."""

    path: str
    start: int
    stop: int | None


def read_header(fs_resolver: FileSystemResolver, path: str) -> list[str]:
    """Return the lower-cased column names from a file's first record."""
    fs, fs_path = fs_resolver.resolve(path)
    with io.TextIOWrapper(
        fs.open_input_stream(fs_path), "utf-8-sig", newline=""
    ) as stream:
        return [name.lower() for name in next(filter(None, csv.reader(stream)), [])]


def probe_block(
    fs_resolver: FileSystemResolver, block: FileSplit
) -> dict[str, int | bool | None]:
    """Scan the lines that start in a block for record boundaries, under both possible initial quote states.

    Returns:
        The offset of the block's first record, if any, and whether the block ends inside a quoted value. Keys ending
        in ``_if_open`` assume that the block starts inside a quoted value; the others assume that it starts outside.
    """
    fs, fs_path = fs_resolver.resolve(block.path)
    with io.BufferedReader(fs.open_input_file(fs_path)) as file:
        start = _find_line_start(file, block.start)
        stop = _find_line_start(file, block.stop)
        file.seek(start)
        data = file.read(stop - start)
    data = data if start else data.removeprefix(BOM_UTF8)
    continuation = _REST_OF_RECORD.match(data)
    return {
        "first_record": start if data else None,
        "ends_open": _WHOLE_RECORDS.match(data).end() < len(data),
        "first_record_if_open": continuation and start + continuation.end(),
        "ends_open_if_open": not continuation
        or _WHOLE_RECORDS.match(data, continuation.end()).end() < len(data),
    }


def read_split(
    fs_resolver: FileSystemResolver,
    split: FileSplit,
    header: list[str],
    keep_empty_text: bool,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Parse a split into batches of string columns named by index. Raises if a record has the wrong field count."""
    if not split.start and (
        file_header := read_header(fs_resolver, split.path)
    ) not in (header, []):
        raise ValueError(f"{split.path} has the header {file_header}, not {header}")
    rows_to_skip = int(not split.start)
    for chunk in _iter_record_chunks(fs_resolver, split, chunk_bytes):
        try:
            table = _parse_csv_records(chunk, len(header), keep_empty_text)
        except pa.ArrowInvalid as error:
            raise ValueError(f"Cannot read {split.path}: {error}") from error
        yield from table.slice(min(rows_to_skip, len(table))).to_batches()
        rows_to_skip = 0 if len(table) else rows_to_skip


def _find_line_start(file: io.BufferedReader, offset: int) -> int:
    """Return the position of the first line that starts at or after ``offset``."""
    if offset:
        file.seek(offset - 1)
        offset += len(file.readline()) - 1
    return offset


def _iter_record_chunks(
    fs_resolver: FileSystemResolver, split: FileSplit, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a split's bytes in record-aligned chunks. Only whole-file splits may be compressed."""
    fs, fs_path = fs_resolver.resolve(split.path)
    is_whole_file = split.stop is None
    with (
        fs.open_input_stream(fs_path) if is_whole_file else fs.open_input_file(fs_path)
    ) as file:
        stream = (
            file
            if is_whole_file
            else file.get_stream(split.start, split.stop - split.start)
        )
        buffer = (
            b"" if split.start else stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
        )
        buffer += stream.read(chunk_bytes)
        while next_chunk := stream.read(chunk_bytes):
            boundary = _WHOLE_RECORDS.match(buffer).end()
            yield buffer[:boundary]
            buffer = buffer[boundary:] + next_chunk
        yield buffer


def _parse_csv_records(
    records: bytes, num_columns: int, keep_empty_text: bool
) -> pa.Table:
    column_names = list(map(str, range(num_columns)))
    if _ZERO_STAND_IN in records:
        raise pa.ArrowInvalid("the text is not UTF-8")
    # Prepend a blank line so that the parser does not mistake the start of a value for a byte order mark.
    columns = arrow_csv.read_csv(
        pa.BufferReader(b"\n" + records.replace(b"\0", _ZERO_STAND_IN)),
        arrow_csv.ReadOptions(
            use_threads=False, block_size=len(records) + 1, column_names=column_names
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.binary()),
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=not keep_empty_text,
        ),
    ).columns
    if b"\0" in records:
        columns = [
            pc.replace_substring(column, _ZERO_STAND_IN, b"\0") for column in columns
        ]
    return pa.table([column.cast(pa.string()) for column in columns], column_names)
