"""Export the study as an analysis dataset: CSV tables of participant data filtered to the study windows.

::

    <output>/export-<number>/<sensor>.csv   one per timed sensor
                             ema.csv        surveys from all questionnaire versions
                             roster.csv     exported accounts, with participant codes as nicknames
                             manifest.csv   row counts and time ranges per code, sensor and study day

Each export is written to a new folder and committed only when complete, so a failure leaves the previous export
current and rows from different exports never mix. The chart jobs read an export folder directly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensemill.functions.expressions import to_named_columns
from sensemill.functions.times import local_day, local_time
from sensemill.operators.combine import union_by_name
from sensemill.operators.identity import join_study_windows
from sensemill.schemas import SURVEY_STREAM, TIMED_SENSORS, get_time_column
from sensemill.session import materialize, materialize_lookup, run_concurrently
from sensemill.sources.csv_files import read_extract, write_extract
from sensemill.sources.filesystem import Folder
from sensemill.sources.store import CONFIG_FILE
from sensemill.sources.study_data import StudyData

logger = logging.getLogger(__name__)

_EXPORT_GLOB = "export-" + "[0-9]" * 6
_LABEL_COLUMNS = ("part_code_harm", "part_code", "day_index")


def export_dataset(study: StudyData, output_dir: str) -> DataFrame:
    """Write a new export that supersedes the previous one, and return its manifest, computed from the written files.

    A sensor row is exported once per enrolment of its account whose study window contains its day; a survey is
    exported once. Previous exports are deleted if this run created them; otherwise they are kept and logged.
    """
    root = Folder(study.spark, output_dir)
    previous = root.glob(_EXPORT_GLOB)
    folder = Folder(
        study.spark,
        root.make_folder(f"export-{int(previous[-1][-6:]) + 1 if previous else 1:06d}"),
    )
    enrolled_df = (
        study.overview()
        .filter("is_participant AND start_date IS NOT NULL")
        .drop("is_participant")
    )
    accounts_df = materialize_lookup(enrolled_df)
    codes_df = materialize_lookup(
        enrolled_df.drop("user_id")
        .distinct()
        .selectExpr("*", "part_code AS participantcode")
    )

    def export_sensor(sensor: str) -> DataFrame:
        if sensor == SURVEY_STREAM:
            ts_col, df = "datestamp", join_study_windows(
                study.surveys(), codes_df, "participantcode", "date(datestamp)"
            )
            ts_exprs = ("CAST(NULL AS TIMESTAMP_LTZ) AS ts", ts_col)
        else:
            ts_col, zone = get_time_column(sensor), study.config.zone
            df = join_study_windows(
                study.table(sensor.lower()),
                accounts_df,
                "user_id",
                local_day(ts_col, zone),
            )
            ts_exprs = (f"{ts_col} AS ts",)
        path = folder / f"{sensor.lower()}.csv"
        write_extract(df, path)
        csv_df = read_extract(
            study.spark,
            path,
            StructType([df.schema[name] for name in (*_LABEL_COLUMNS, ts_col)]),
        )
        return csv_df.selectExpr(*_LABEL_COLUMNS, f"'{sensor}' AS sensor", *ts_exprs)

    table_names = set(study.table_names())
    sensors = [sensor for sensor in TIMED_SENSORS if sensor.lower() in table_names]
    exported_df = union_by_name(
        run_concurrently(study.spark, export_sensor, [*sensors, SURVEY_STREAM])
    )
    manifest_df = materialize(_build_manifest(exported_df, study.config.zone))
    write_extract(manifest_df, folder / "manifest.csv")
    roster_df = enrolled_df.selectExpr("user_id", "part_code AS nickname").orderBy(
        "user_id", "nickname"
    )
    write_extract(roster_df, folder / "roster.csv")
    # The study config is written last and serves as the commit marker.
    folder.create_text(CONFIG_FILE, study.config.to_json())
    for superseded_path in root.remove_own(root / name for name in previous):
        logger.warning("%s is superseded and can be cleared", superseded_path)
    return manifest_df


def get_latest_export_path(spark: SparkSession, output_dir: str) -> str:
    """Return the path of the latest complete export."""
    root = Folder(spark, output_dir)
    if commit_markers := root.glob(f"{_EXPORT_GLOB}/{CONFIG_FILE}"):
        return root / commit_markers[-1].split("/")[0]
    raise ValueError(f"No complete export in {output_dir}")


def _build_manifest(exported_df: DataFrame, zone: str) -> DataFrame:
    """Aggregate the union of all exported tables. Sensor rows have an instant, ``ts``; surveys a local ``datestamp``.

    A single aggregation lets Spark size its tasks from the combined data. With one aggregation per table, Spark sizes
    each independently and may then assign the counts of all tables to a single task.
    """
    aggregations = to_named_columns(
        n_rows="count(*)",
        first_time=f"coalesce(min(datestamp), {local_time('min(ts)', zone)})",
        last_time=f"coalesce(max(datestamp), {local_time('max(ts)', zone)})",
    )
    return exported_df.groupBy(
        "part_code_harm", "part_code", "sensor", "day_index"
    ).agg(*aggregations)
