"""Jobs that prepare per-account chart data from a folder of CSV extracts.

The folder contains ``roster.csv`` with ``user_id, nickname``, and one ``<sensor>.csv`` per charted sensor with
``user_id, timestamp``. Headers are case-insensitive. The roster is ordered by its ``line_no`` column if present, and
by line order otherwise. A roster split into part files must include ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensemill.config import StudyConfig
from sensemill.operators import timelines
from sensemill.operators.combine import union_by_name
from sensemill.schemas import BIGINT, TIMESTAMP, STRING
from sensemill.session import run_concurrently
from sensemill.sources.csv_files import read_extract
from sensemill.sources.filesystem import Folder
from sensemill.sources.outputs import write_output
from sensemill.sources.store import read_config

_ROSTER = (
    StructType().add("line_no", BIGINT).add("user_id", STRING).add("nickname", STRING)
)
_SENSOR = StructType().add("user_id", STRING).add("timestamp", TIMESTAMP)


def event_timeline(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the CSV extracts and write each roster account's event timeline for the charted sensors."""
    return write_output(
        timelines.build_event_timeline(*_read_extracts(spark, folder)), output
    )


def daily_count_grid(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Read the CSV extracts and write the zero-filled daily counts for each roster account's heat map."""
    return write_output(
        timelines.build_daily_count_grid(*_read_extracts(spark, folder)), output
    )


def _read_extracts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, StudyConfig]:
    root = Folder(spark, folder)
    config = read_config(root)

    def read_sensor_records(sensor: str) -> DataFrame:
        sensor_df = read_extract(
            spark, root / f"{sensor.lower()}.csv", _SENSOR, config.zone
        )
        return sensor_df.selectExpr(
            "user_id", f"'{sensor}' AS sensor", "timestamp AS ts"
        )

    roster_df = read_extract(
        spark, root / "roster.csv", _ROSTER, line_no="monotonically_increasing_id()"
    )
    return (
        union_by_name(
            run_concurrently(spark, read_sensor_records, config.charted_sensors)
        ),
        roster_df,
        config,
    )
