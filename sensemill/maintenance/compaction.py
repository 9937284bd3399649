"""Compaction of the small files produced by repeated ingests.

Only folders of small files are rewritten, so the cost scales with the data added since the last compaction rather than
with table size. Like any other write, a compaction takes effect only once it completes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from sensemill.session import run_concurrently
from sensemill.sources.store import StudyStore

TARGET_FILE_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    """Result of compacting one table. ``left_behind`` lists stale folders from earlier runs for a retention job to delete."""

    table: str
    files_before: int
    files_after: int
    left_behind: list[str]


class _FolderStats(NamedTuple):
    folder: str
    count: int
    size: int


def compact_store(
    store: StudyStore,
    tables: Iterable[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactionResult]:
    """Compact the small files of the given tables (all by default) into files of about ``file_bytes``.

    Rows, column types and the record of loaded batches are preserved. Replaced files written by this run are deleted,
    so they must have no active readers. An unknown table raises ``ValueError`` before any table is modified.
    """
    existing_tables = store.tables()
    selected_tables = (
        existing_tables
        if tables is None
        else sorted({table.lower() for table in tables})
    )
    if unknown_tables := [
        table for table in selected_tables if table not in existing_tables
    ]:
        raise ValueError(f"No tables {unknown_tables} in {store.root.path}")
    return run_concurrently(
        store.spark,
        partial(_compact_table, store, file_bytes=file_bytes),
        selected_tables,
    )


def _compact_table(store: StudyStore, table: str, file_bytes: int) -> CompactionResult:
    stats_before = _get_folder_stats(store, table)
    candidates_by_partition = defaultdict(list)
    for stats in stats_before:
        if 2 * stats.size <= stats.count * file_bytes:
            candidates_by_partition[tuple(stats.folder.split("/")[2:])].append(stats)

    folders, n_output_files = [], 0
    for partition_stats in candidates_by_partition.values():
        min_files = sum(stats.size for stats in partition_stats) // file_bytes + 1
        if min_files < sum(stats.count for stats in partition_stats):
            folders += [stats.folder for stats in partition_stats]
            n_output_files += min_files
    store.replace_folders(
        table,
        folders,
        store.read(table, folders).coalesce(n_output_files or 1),
        are_same_rows=True,
    )
    stale_folders = store.root.remove_own(store.unused_folders(table))
    file_counts = (
        sum(stats.count for stats in listing)
        for listing in (stats_before, _get_folder_stats(store, table))
    )
    return CompactionResult(table, *file_counts, stale_folders)


def _get_folder_stats(store: StudyStore, table: str) -> list[_FolderStats]:
    root = store.root
    return [
        _FolderStats(folder, len(root.glob(f"{folder}/*.parquet")), root.size(folder))
        for folder in store.folders(table)
    ]
