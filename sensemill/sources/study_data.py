"""Input tables for the jobs, read from a study's store or from a dump of it."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from sensemill import schemas
from sensemill.config import StudyConfig
from sensemill.functions.values import typed_null
from sensemill.operators import coverage, identity
from sensemill.operators.coaching import extract_discharge_dates
from sensemill.operators.combine import union_by_name
from sensemill.operators.decoding import decode
from sensemill.operators.envelope import union_event_logs
from sensemill.operators.surveys import union_survey_versions
from sensemill.schemas import (
    DUMP_SCHEMAS,
    SENSOR_RECORDS_SCHEMA,
    TIMED_SENSORS,
    get_record_column_mapping,
)
from sensemill.session import run_concurrently, temporary_views
from sensemill.sources.filesystem import Folder, escape_glob_path
from sensemill.sources.store import StudyStore, read_config
from sensemill.sources.upload_tasks import READ

SURVEY_VERSIONS = ("old", "new")

_VERSIONS_PREFIX = "tables_at"
_INGEST_METADATA_COLUMNS = ("status", "feed", "batch", "reason", "n_rows")


class StudyData(ABC):
    """Provides a study's tables in the schemas that the operators expect. Data is read lazily."""

    spark: SparkSession
    config: StudyConfig

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names accepted by :meth:`table`."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table by name. Sensor tables use the lowercase sensor name."""

    @abstractmethod
    def records(self) -> DataFrame:
        """Return the union of all timed sensor records."""

    @abstractmethod
    def events(self) -> DataFrame:
        """Return the raw, undecoded events from both platforms."""

    @abstractmethod
    def shared_tables(self) -> dict[str, DataFrame]:
        """Return the tables for downstream users: sensors, surveys, coaching exports, discharge dates and overview."""

    def surveys(self) -> DataFrame:
        """Return the surveys from all questionnaire versions."""
        return self.table(schemas.SURVEYS)

    def accounts(self) -> DataFrame:
        """Return the coaching app's accounts."""
        return self.table(schemas.ACCOUNTS)

    def daily_counts(self) -> DataFrame:
        """Return sensor row counts per account, sensor and day."""
        return coverage.daily_counts(self.records(), self.config)

    def dated_records(self) -> DataFrame:
        """Return sensor records with a day and a count, at row or daily granularity, whichever is cheaper."""
        return coverage.dated_records(self.records(), self.config)

    def enrolments(self) -> DataFrame:
        """Return the (participant code, account) pairs."""
        return identity.enrolments(self.accounts(), self.config)

    def overview(self) -> DataFrame:
        """Return the enrolments with their study windows, recomputed on each call."""
        return identity.build_participant_overview(
            self.enrolments(), self.surveys(), self.config
        )

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL against the study's tables and ``overview``. An invalid statement raises an exception.

        The statement reads the current snapshot of each table, and the session's existing views are restored
        afterwards. Keyword arguments are bound to ``:name`` parameter markers.
        """
        tokens = set(re.findall(r"\w+", statement.lower()))
        table_names = set(self.table_names())
        views = {name: self.table(name) for name in tokens & table_names}
        if (
            schemas.OVERVIEW in tokens
            and {schemas.ACCOUNTS, schemas.SURVEYS} <= table_names
        ):
            views[schemas.OVERVIEW] = self.overview()
        with temporary_views(self.spark, views):
            return self.spark.sql(statement, args=parameters)


class StoredStudy(StudyData):
    """Study data in a store populated by ingest. Coverage skips sensor table scans if the daily summary is current."""

    def __init__(self, store: StudyStore) -> None:
        self.store = store
        self.spark = store.spark
        self.config = store.config

    def table_names(self) -> list[str]:
        return self.store.tables()

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def records(self) -> DataFrame:
        table_names = set(self.table_names())
        if sensors := [
            sensor for sensor in TIMED_SENSORS if sensor.lower() in table_names
        ]:
            return union_by_name(
                run_concurrently(
                    self.spark,
                    lambda sensor: as_records(self.table(sensor), sensor),
                    sensors,
                )
            )
        raise ValueError(
            f"{self.store.root.path} is neither a study dump nor a store with sensor tables"
        )

    def daily_counts(self) -> DataFrame:
        return self._summary() if self._summary_is_current() else super().daily_counts()

    def dated_records(self) -> DataFrame:
        return (
            self._summary() if self._summary_is_current() else super().dated_records()
        )

    def events(self) -> DataFrame:
        return (
            self.table(schemas.RAW_EVENTS)
            .filter(f"status = '{READ}'")
            .drop(*_INGEST_METADATA_COLUMNS)
        )

    def shared_tables(self) -> dict[str, DataFrame]:
        internal = set(schemas.STUDY_TABLES) - {
            schemas.SURVEYS,
            schemas.START_TIMES,
            *map(str.lower, schemas.SENSORS),
        }
        names = [
            name
            for name in self.table_names()
            if name not in internal and not name.endswith(schemas.QUARANTINE)
        ]
        overview = (
            {schemas.OVERVIEW: self.overview()}
            if {schemas.ACCOUNTS, schemas.SURVEYS} <= set(names)
            else {}
        )
        return {name: self.table(name) for name in names} | overview

    def _summary(self) -> DataFrame:
        return self.table(schemas.DAILY_SUMMARY).select(
            "user_id", "sensor", "day", *coverage.COUNT_ROLLUP_AGGS
        )

    def _summary_is_current(self) -> bool:
        return self.store.batches(schemas.DAILY_SUMMARY)[-1:] == [
            encode_sensor_versions(self.store)
        ]


class StudyDump(StudyData):
    """A folder with one ``<name>.parquet`` per table in :data:`sensemill.schemas.DUMP_SCHEMAS` that a job needs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.config = read_config(self.folder)

    def table_names(self) -> list[str]:
        dump_tables = {
            name.removesuffix(".parquet") for name in self.folder.glob("*.parquet")
        } & DUMP_SCHEMAS.keys()
        return [
            *sorted(dump_tables),
            schemas.SURVEYS,
            *(sensor.lower() for sensor in TIMED_SENSORS),
        ]

    def table(self, name: str) -> DataFrame:
        if name.upper() in TIMED_SENSORS:
            return select_sensor_table(self.records(), name.upper())
        if name == schemas.SURVEYS:
            return union_survey_versions(
                {version: self.table(f"ema_{version}") for version in SURVEY_VERSIONS}
            )
        if name not in DUMP_SCHEMAS:
            raise ValueError(
                f"No table {name!r} in a study dump; choose from {self.table_names()}"
            )
        return self.spark.read.schema(DUMP_SCHEMAS[name]).parquet(
            escape_glob_path(self.folder / f"{name}.parquet")
        )

    def records(self) -> DataFrame:
        return self.table("sensor_records")

    def events(self) -> DataFrame:
        return union_event_logs(self.table("ios_events"), self.table("android_events"))

    def shared_tables(self) -> dict[str, DataFrame]:
        names = set(self.table_names())
        tables = {
            name: self.table(name)
            for name in names
            if name not in DUMP_SCHEMAS or name.startswith("coach_")
        }
        if {"ios_events", "android_events"} <= names:
            untimed_sensors = (
                sensor for sensor in schemas.SENSORS if sensor not in TIMED_SENSORS
            )
            tables |= {
                sensor.lower(): decode(self.events(), sensor, self.config)
                for sensor in untimed_sensors
            }
        if schemas.VARIABLES in names:
            tables[schemas.START_TIMES] = extract_discharge_dates(
                tables[schemas.VARIABLES], self.config
            )
        if schemas.ACCOUNTS in names:
            tables[schemas.OVERVIEW] = self.overview()
        return tables


def open_study(spark: SparkSession, folder: str) -> StudyData:
    """Open a folder that is either a study dump or the root of a store."""
    dump = StudyDump(spark, folder)
    if any(dump.folder.exists(f"{name}.parquet") for name in DUMP_SCHEMAS):
        return dump
    return StoredStudy(StudyStore(spark, folder))


def encode_sensor_versions(store: StudyStore) -> str:
    """Encode the timed sensor tables' versions as one string, used as the batch name for summaries of those tables."""
    return "-".join(
        [_VERSIONS_PREFIX, *(str(store.version(sensor)) for sensor in TIMED_SENSORS)]
    )


def is_derived_from_sensor_tables(store: StudyStore, table: str) -> bool:
    """Return whether a table's latest batch was derived from the store's sensor tables, at any version."""
    return "".join(store.batches(table)[-1:]).startswith(_VERSIONS_PREFIX)


def read_incremental_records(
    store: StudyStore, start_versions: str, end_versions: str
) -> DataFrame | None:
    """Read records appended between two :func:`encode_sensor_versions` values, or ``None`` after a table rewrite."""
    (prefix, *starts), (_, *ends) = start_versions.split("-"), end_versions.split("-")
    if prefix != _VERSIONS_PREFIX:
        return None
    bounds = {
        sensor: (int(start), int(end))
        for sensor, start, end in zip(TIMED_SENSORS, starts, ends)
    }
    new_dfs = run_concurrently(
        store.spark,
        lambda sensor: store.read_between(sensor, *bounds[sensor]),
        TIMED_SENSORS,
    )
    return (
        None
        if any(df is None for df in new_dfs)
        else union_by_name(map(as_records, new_dfs, TIMED_SENSORS))
    )


def as_records(rows: DataFrame, sensor: str) -> DataFrame:
    """Project a sensor table's rows onto the unified sensor records schema."""
    exprs = {
        target: source for source, target in get_record_column_mapping(sensor).items()
    } | {"sensor": f"'{sensor}'"}
    return rows.selectExpr(
        *(
            f"{exprs.get(f.name, typed_null(f.dataType))} AS {f.name}"
            for f in SENSOR_RECORDS_SCHEMA
        )
    )


def select_sensor_table(records_df: DataFrame, sensor: str) -> DataFrame:
    """Filter the records to one sensor and rename the columns to match that sensor's table."""
    exprs = [
        f"{source} AS {target}"
        for target, source in get_record_column_mapping(sensor).items()
    ]
    return records_df.filter(f"sensor = '{sensor}'").selectExpr(*exprs)
