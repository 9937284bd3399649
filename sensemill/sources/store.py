"""Storage for a study's tables, as plain Parquet folders under one root.

Every write goes to a new folder, ``<root>/<table>/_write=<name>``, and becomes visible only once a commit file of the
same name, containing the table's schema, exists in ``<root>/<table>/_finished``. As a result:

* Writes are atomic: a failed job leaves the table unchanged, and a table can be rebuilt from its own rows.
* Named batches are idempotent: a redelivered batch is not written again.
* Files are never overwritten. :meth:`StudyStore.unused_folders` lists what a retention job may delete.

Maintenance starts a new commit log folder with a summary of the previous commits. Tables are single-writer.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensemill.config import DEFAULT_CONFIG, StudyConfig
from sensemill.functions.expressions import identifier
from sensemill.functions.values import typed_null
from sensemill.schemas import SENSORS, get_stored_schema
from sensemill.session import new_scratch_path, run_concurrently
from sensemill.sources.filesystem import Folder, escape_glob_path

CONFIG_FILE = "study.json"

_COMMIT_LOG_DIR = "_finished"
_CREATE = "create"
_APPEND = "append"
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"
_DROP = "drop"
_SUMMARY = "summary"


class _Commit(NamedTuple):
    """A single change to a table. ``attempt`` prevents a retry from reusing the folder of a failed write."""

    table: str
    notes: str
    number: int
    mode: str
    batch: str
    attempt: str

    @classmethod
    def from_note(cls, path: str) -> _Commit:
        table, log_dir, name = path.split("/")
        version, mode, batch, attempt = name.split(".")
        return cls(table, log_dir, int(version), mode, batch, attempt)

    @property
    def name(self) -> str:
        return f"{self.number:08d}.{self.mode}.{self.batch}.{self.attempt}"

    @property
    def folder(self) -> str:
        return f"{self.table}/_write={self.name}"

    @property
    def note(self) -> str:
        return f"{self.table}/{self.notes}/{self.name}"


def read_config(folder: Folder) -> StudyConfig:
    """Read the config saved with a study's data, falling back to the default."""
    return (
        StudyConfig.from_json(folder.read_text(CONFIG_FILE))
        if folder.exists(CONFIG_FILE)
        else DEFAULT_CONFIG
    )


class StudyStore:
    """Creates, reads, appends to, replaces and drops the tables of one study. Table names are case-insensitive.

    ``config`` is persisted with a new store, so that all subsequent jobs count days consistently.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: StudyConfig | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        if config and not self.root.exists(CONFIG_FILE) and not self.tables():
            self.root.create_text(CONFIG_FILE, config.to_json())
        self.config = read_config(self.root)
        if config and config != self.config:
            raise ValueError(
                f"The store at {self.root.path} was set up with other settings: {self.config}"
            )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None = None,
        config: StudyConfig | None = None,
    ) -> StudyStore:
        """Open the store at ``root`` or, if omitted, an empty store in the shared scratch space."""
        return cls(spark, root or new_scratch_path(spark, "store"), config)

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(
            filter(
                self.exists,
                (path.split("/")[0] for path in self.root.glob(f"*/{_COMMIT_LOG_DIR}")),
            )
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self._history(table))

    def schema(self, table: str) -> StructType:
        """Return the table's declared schema, with required columns marked as non-nullable."""
        return self._schema_of(self._existing_history(table))

    def batches(self, table: str) -> list[str]:
        """Return the names of the batches committed to the table, oldest first."""
        return self._batches(self._history(table))

    def version(self, table: str) -> int:
        """Return the table version, or 0 for a missing table. It increases on every data change, even across drops."""
        return max((commit.number for commit in self._history(table)), default=0)

    def read(self, table: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally restricted to a subset of its :meth:`folders`."""
        history = self._existing_history(table)
        return self._read_folders(
            history, self._folders(history) if folders is None else list(folders)
        )

    def read_from(self, table: str, batch: str) -> DataFrame:
        """Read a batch and all subsequent appends, or the full table if it has been rewritten since."""
        history = self._existing_history(table)
        appends = _get_appends_since(
            history, next((c.number - 1 for c in history if c.batch == batch), 0)
        )
        folders = (
            self._folders(history)
            if appends is None
            else [commit.folder for commit in appends]
        )
        return self._read_folders(history, folders)

    def read_between(
        self, table: str, start_version: int, end_version: int
    ) -> DataFrame | None:
        """Read rows appended in ``(start_version, end_version]``. Return ``None`` if rewritten since the start."""
        history = self._existing_history(table)
        if (appends := _get_appends_since(history, start_version)) is None:
            return None
        return self._read_folders(
            history,
            [commit.folder for commit in appends if commit.number <= end_version],
        )

    def folders(self, table: str) -> list[str]:
        """List the table's active data folders, relative to the root. Partition folders are listed individually."""
        active_folders = self._folders(self._existing_history(table))
        return [
            leaf
            for folder in active_folders
            for leaf in self.root.glob(f"{folder}/*=*") or [folder]
        ]

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self._finish(self._next_write(table, _CREATE), schema)

    def create_sensor_tables(self) -> None:
        """Create any missing sensor tables."""
        run_concurrently(
            self.spark,
            lambda sensor: self.create(sensor, get_stored_schema(sensor)),
            SENSORS,
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: str = "",
        partition_by: str | None = None,
    ) -> bool:
        """Append rows that match the table's column names and types, creating the table if it does not exist.

        As with the other write modes, this is a no-op that returns ``False`` if the batch is already committed.
        """
        return self._write(table, df, _APPEND, batch, partition_by)

    def replace(
        self,
        table: str,
        df: DataFrame,
        batch: str = "",
        partition_by: str | None = None,
    ) -> bool:
        """Overwrite the entire table with ``df``."""
        return self._write(table, df, _REPLACE, batch, partition_by)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        batch: str = "",
        extra_partitions: Iterable[int] = (),
    ) -> bool:
        """Atomically overwrite the partitions in ``df`` plus ``extra_partitions``, leaving all others untouched."""
        return self._write(
            table, df, _REPLACE_PARTITIONS, batch, partition_by, extra_partitions
        )

    def replace_folders(
        self,
        table: str,
        folders: Collection[str],
        df: DataFrame,
        are_same_rows: bool = False,
    ) -> None:
        """Replace a subset of the table's :meth:`folders` with ``df``, and compact the commit log into a summary.

        Args:
            are_same_rows: Whether ``df`` holds exactly the rows of those folders. If so, the version is unchanged.
        """
        history = self._existing_history(table)
        latest = history[-1]
        retained_folders = sorted(set(self.folders(table)).difference(folders))
        log_dir = (
            f"{_COMMIT_LOG_DIR}-{int(latest.notes.partition('-')[2] or 0) + 1:06d}"
        )
        commit = _Commit(
            latest.table,
            log_dir,
            latest.number + (not are_same_rows),
            _SUMMARY,
            "",
            uuid.uuid4().hex[:8],
        )
        path = self.root.make_folder(commit.folder)
        partition_col = _infer_partition_column(folders)
        if folders:
            (
                df.hint("rebalance", partition_col) if partition_col else df
            ).write.parquet(path, "append", partition_col)
        self._finish(
            commit,
            self._schema_of(history),
            batches=self._batches(history),
            kept=retained_folders,
        )

    def drop(self, table: str | None) -> None:
        """Drop a table. Raises ``ValueError`` if the name is missing or unknown."""
        self._existing_history(table)
        self._finish(self._next_write(table, _DROP), StructType())

    def drop_all(self) -> None:
        """Drop every table in this store. Other files under its root are not touched."""
        run_concurrently(self.spark, self.drop, self.tables())

    def checkpoint_folder(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to a table. Dropping the table resets the stream."""
        drop_count = len(
            self.root.glob(
                f"{_normalize_table_name(table)}/{_COMMIT_LOG_DIR}*/[0-9]*.{_DROP}..*"
            )
        )
        return self.root / f"{_normalize_table_name(table)}/checkpoint-{drop_count}"

    def unused_folders(self, table: str = "*") -> list[str]:
        """List replaced, dropped and uncommitted folders. They are safe to delete while no job is running."""
        pattern, tables = (
            (table, self.tables())
            if table == "*"
            else (_normalize_table_name(table), [table])
        )
        active_folders = {
            path for name in tables for path in self._folders(self._history(name))
        }
        partially_active = {
            path.rsplit("/", 1)[0] for path in active_folders if path.count("/") == 2
        }
        write_folders = [
            folder
            for folder in self.root.glob(f"{pattern}/_write=*")
            if folder not in partially_active
        ]
        partition_folders = [
            path
            for folder in partially_active
            for path in self.root.glob(f"{folder}/*=*")
        ]
        return [
            self.root / path
            for path in sorted(write_folders + partition_folders)
            if path not in active_folders
        ]

    def _read_folders(self, history: list[_Commit], folders: list[str]) -> DataFrame:
        schema = self._schema_of(history)
        if not folders:
            null_exprs = [
                f"{typed_null(field.dataType)} AS {identifier(field.name)}"
                for field in schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.root / history[0].table
        )
        df = reader.parquet(*(escape_glob_path(self.root / name) for name in folders))
        return df.selectExpr(*map(identifier, schema.names))

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        batch: str,
        partition_by: str | None,
        extra_partitions: Iterable[int] = (),
    ) -> bool:
        if not re.fullmatch(r"[\w-]*", batch, re.ASCII):
            raise ValueError(
                f"A batch name may hold letters, digits, '_' and '-' only, not {batch!r}"
            )
        history = self._history(table)
        if batch and batch in self._batches(history):
            return False
        schema = self._schema_of(history) if history else None
        if schema is None or _get_column_types(df.schema) != _get_column_types(schema):
            if history and mode != _REPLACE:
                raise ValueError(
                    f"Table {table} holds {schema.simpleString()}, not {df.schema.simpleString()}"
                )
            schema = df.schema.toNullable()
        commit = self._next_write(table, mode, batch)
        df.write.parquet(self.root.make_folder(commit.folder), "append", partition_by)
        if partition_folders := {
            f"{commit.folder}/{partition_by}={value}" for value in extra_partitions
        }:
            for empty_partition in partition_folders.difference(
                self.root.glob(f"{commit.folder}/*=*")
            ):
                self.root.make_folder(empty_partition)
        self._finish(commit, schema)
        return True

    def _next_write(self, table: str, mode: str, batch: str = "") -> _Commit:
        name = _normalize_table_name(table)
        commits = self._finished_writes(name)
        log_dir, latest_version = (
            (commits[-1].notes, commits[-1].number) if commits else (_COMMIT_LOG_DIR, 0)
        )
        return _Commit(
            name, log_dir, latest_version + 1, mode, batch, uuid.uuid4().hex[:8]
        )

    def _finish(
        self, commit: _Commit, schema: StructType, **summary: list[str]
    ) -> None:
        self.root.create_text(commit.note, json.dumps(schema.jsonValue() | summary))

    def _finished_writes(self, table: str) -> list[_Commit]:
        """Return commits from the latest summary onward, skipping log folders where the summary failed to commit."""
        for log_dir in reversed(self.root.glob(f"{table}/{_COMMIT_LOG_DIR}*")):
            if commit_files := self.root.glob(f"{log_dir}/[0-9]*"):
                return [_Commit.from_note(path) for path in commit_files]
        return []

    def _history(self, table: str | None) -> list[_Commit]:
        """Return the commits since the table was last dropped."""
        commits = self._finished_writes(_normalize_table_name(table))
        drop_version = max(
            (commit.number for commit in commits if commit.mode == _DROP), default=0
        )
        return [commit for commit in commits if commit.number > drop_version]

    def _existing_history(self, table: str | None) -> list[_Commit]:
        if history := self._history(table):
            return history
        raise ValueError(f"No table {table!r} in {self.root.path}")

    def _schema_of(self, history: list[_Commit]) -> StructType:
        return StructType.fromJson(json.loads(self.root.read_text(history[-1].note)))

    def _summed_up(self, history: list[_Commit], key: str) -> list[str]:
        """Read ``key`` from the summary commit that starts the history, or return an empty list if there is none."""
        has_summary = history and history[0].mode == _SUMMARY
        return (
            json.loads(self.root.read_text(history[0].note))[key] if has_summary else []
        )

    def _batches(self, history: list[_Commit]) -> list[str]:
        return self._summed_up(history, "batches") + [
            commit.batch for commit in history if commit.batch
        ]

    def _folders(self, history: list[_Commit]) -> list[str]:
        """Return the data folders that make up the table's current snapshot."""
        replace_version = max(
            (commit.number for commit in history if commit.mode == _REPLACE), default=0
        )
        commits = [
            commit
            for commit in history
            if commit.number >= replace_version and commit.mode != _CREATE
        ]
        modes = dict.fromkeys(self._summed_up(commits, "kept"), _APPEND) | {
            c.folder: c.mode for c in commits
        }
        if _REPLACE_PARTITIONS not in modes.values():
            return list(modes)
        paths_by_partition: dict[str, list[str]] = {}
        for path in self.root.glob(f"{history[0].table}/_write=*/*=*"):
            folder, partition = path.rsplit("/", 1)
            if mode := modes.get(folder) or modes.get(path):
                retained_paths = (
                    []
                    if mode == _REPLACE_PARTITIONS
                    else paths_by_partition.get(partition, [])
                )
                paths_by_partition[partition] = [*retained_paths, path]
        return [path for paths in paths_by_partition.values() for path in paths]


def _get_appends_since(history: list[_Commit], version: int) -> list[_Commit] | None:
    commits = [commit for commit in history if commit.number > version]
    return (
        None
        if history[0].number > version
        or any(commit.mode != _APPEND for commit in commits)
        else commits
    )


def _infer_partition_column(folders: Iterable[str]) -> str | None:
    return next(
        (path.split("/")[2].split("=")[0] for path in folders if path.count("/") == 2),
        None,
    )


def generate_batch_name() -> str:
    """Generate a unique batch name."""
    return f"b{uuid.uuid4().hex[:16]}"


def _normalize_table_name(table: str | None) -> str:
    if not table or not re.fullmatch(r"[A-Za-z0-9]\w*", table, re.ASCII):
        raise ValueError(
            f"Expected a table name of letters, digits and '_', not {table!r}"
        )
    return table.lower()


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
