"""Conform external data, such as from a spreadsheet or notebook, to a table's schema and append it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensemill.functions.expressions import (
    identifier,
    literal,
    lowercase_column_names,
    to_named_columns,
)
from sensemill.functions.times import from_epoch, parse_timestamp
from sensemill.functions.values import cast_text, typed_null
from sensemill.schemas import (
    QUARANTINE,
    SENSORS,
    TIMED_SENSORS,
    get_required_time_columns,
    get_stored_schema,
)
from sensemill.session import run_concurrently
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import select_sensor_table


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected rows."""
    return table.lower() + QUARANTINE


def append_conformed(
    store: StudyStore, table: str, df: DataFrame, batch: str = ""
) -> None:
    """Append loosely typed rows to a table, matching columns by name regardless of case or order.

    If the table does not exist, it is created with the declared schema for a sensor, or the input schema otherwise.
    Rows missing a required value go to the quarantine table, where ``missing`` lists the affected columns.

    Args:
        batch: Idempotency key that allows the same rows to be redelivered without creating duplicates.
    """
    df = lowercase_column_names(df)
    store.create(
        table,
        (
            get_stored_schema(table.upper())
            if table.upper() in SENSORS
            else df.schema.toNullable()
        ),
    )
    schema = store.schema(table)
    conformed_df = conform_to_schema(df, schema, store.config.zone)
    if required_fields := [field for field in schema if not field.nullable]:
        missing_names = ", ".join(
            f"if({_is_blank(field)}, {literal(field.name)}, NULL)"
            for field in required_fields
        )
        checked_df = conformed_df.selectExpr(
            "*", f"concat_ws(',', {missing_names}) AS missing"
        )
        store.append(
            quarantine_table_name(table), checked_df.filter("missing <> ''"), batch
        )
        conformed_df = checked_df.filter("missing = ''").drop("missing")
    store.append(table, conformed_df, batch)


def append_records(store: StudyStore, records_df: DataFrame, batch: str = "") -> None:
    """Append combined sensor records, e.g. from a dump, to the timestamped sensor tables. Drop rows with null keys."""

    def append_sensor(sensor: str) -> None:
        df = conform_to_schema(
            select_sensor_table(records_df, sensor),
            get_stored_schema(sensor),
            store.config.zone,
        )
        store.append(
            sensor,
            df.dropna(subset=["user_id", *get_required_time_columns(sensor)]),
            batch,
        )

    store.create_sensor_tables()
    run_concurrently(store.spark, append_sensor, TIMED_SENSORS)


def conform_to_schema(df: DataFrame, schema: StructType, zone: str) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns and values that cannot be cast become null.

    Numbers are rounded half away from zero. Timestamps may be given as epoch seconds, strings or local times in
    ``zone``. Columns that are not in the schema raise ``ValueError`` to prevent data loss.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if unknown_cols := sorted(
        source_fields.keys() - {name.lower() for name in schema.names}
    ):
        raise ValueError(f"The table has no columns {unknown_cols}")

    def build_cast_expr(target: StructField) -> str:
        source = source_fields.get(target.name.lower())
        if source is None:
            return typed_null(target.dataType)
        return _coerce(identifier(source.name), source.dataType, target.dataType, zone)

    return df.select(
        *to_named_columns(**{field.name: build_cast_expr(field) for field in schema})
    )


def _coerce(value: str, source: DataType, target: DataType, zone: str) -> str:
    if source == target:
        return value
    if not isinstance(target, AtomicType):
        return f"try_cast({value} AS {target.simpleString()})"
    if isinstance(target, TimestampType):
        return (
            from_epoch(value)
            if isinstance(source, NumericType)
            else parse_timestamp(f"string({value})", zone)
        )
    return cast_text(f"string({value})", target)


def _is_blank(field: StructField) -> str:
    column = identifier(field.name)
    return (
        f"nullif({column}, '') IS NULL"
        if isinstance(field.dataType, StringType)
        else f"{column} IS NULL"
    )
