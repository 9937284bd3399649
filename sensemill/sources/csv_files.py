"""CSV exports from the survey and coaching tools, and CSV extracts of the study's own tables.

Both can be a single file or a folder of part files with the same header, and may contain multiline values. See
:func:`sensemill.sources.csv_blocks.read_csv` for the parsing rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, StructType, TimestampType

from sensemill.config import DEFAULT_CONFIG
from sensemill.functions.expressions import (
    identifier,
    literal,
    to_named_columns,
    nested_columns_to_json,
)
from sensemill.functions.times import parse_timestamp
from sensemill.functions.values import cast_text
from sensemill.sources.csv_blocks import read_csv
from sensemill.sources.filesystem import Folder

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def find_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the paths of a folder's CSV files, keyed by file name without the extension."""
    root = Folder(spark, folder)
    return {
        name[:-4]: root / name
        for name in root.glob("*.[cC][sS][vV]")
        if not name.startswith((".", "_"))
    }


def read_export(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read an export, lower-casing its header. Empty strings become null; untyped columns remain strings.

    A value that cannot be cast fails the job, because the configured type is then wrong and responses would be lost.
    """

    def cast_or_raise(name: str) -> str:
        column = identifier(name)
        error_message = literal(
            f"{name} in {path} is not all {column_types[name]}; adjust export_types"
        )
        return f"coalesce(try_cast({column} AS {column_types[name]}), if({column} IS NULL, NULL, raise_error({error_message})))"

    raw_df = read_csv(spark, path)
    return raw_df.select(
        *to_named_columns(
            **{
                name: cast_or_raise(name) if name in column_types else identifier(name)
                for name in raw_df.columns
            }
        )
    )


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_zone: str = DEFAULT_CONFIG.zone,
    **defaults: str,
) -> DataFrame:
    """Read an extract and cast it to ``schema``, ignoring the case and order of its header columns.

    Args:
        time_zone: Time zone for timestamps that have no UTC offset.
        defaults: Default SQL expressions for columns missing from the extract.
    """
    raw_df = read_csv(spark, path, keep_empty_text=True)
    cast_exprs = {
        f.name: _cast_from_text(identifier(f.name), f.dataType, time_zone)
        for f in schema
        if f.name in raw_df.columns
    }
    column_exprs = defaults | cast_exprs
    if missing := [name for name in schema.names if name not in column_exprs]:
        raise ValueError(f"The extract {path} lacks the columns {missing}")
    return raw_df.select(
        *to_named_columns(**{name: column_exprs[name] for name in schema.names})
    )


def write_extract(df: DataFrame, path: str, upper_case: bool = False) -> None:
    """Write a DataFrame to a new folder of CSV part files. Timestamps keep microseconds and, unless NTZ, an offset."""
    if upper_case:
        df = df.toDF(*(name.upper() for name in df.columns))
    formats = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    nested_columns_to_json(df).write.options(**_CSV_OPTIONS, **formats).csv(
        path, header=True
    )


def _cast_from_text(expr: str, data_type: DataType, time_zone: str) -> str:
    """Cast a string to ``data_type``. Unlike raw sensor readings, stored doubles must round-trip NaN and infinity."""
    if isinstance(data_type, DoubleType):
        return f"try_cast({expr} AS DOUBLE)"
    return (
        parse_timestamp(expr, time_zone)
        if isinstance(data_type, TimestampType)
        else cast_text(expr, data_type)
    )
