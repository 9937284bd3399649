"""Helpers for safe SQL quoting and for converting SQL expressions to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Constant = str | int | float | date | list | tuple | Mapping


def literal(value: Constant) -> str:
    """Render a Python constant as a SQL literal."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(item) for pair in value.items() for item in pair)})"
    if isinstance(value, (list, tuple)):
        return f"array({', '.join(map(literal, value))})"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def identifier(name: str) -> str:
    """Quote a column name so it resolves literally, even if it comes from a file header with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate over constants, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def matches(text: str, pattern: str) -> str:
    """Check whether a string contains a match for a Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that returns the value for the first true condition."""
    return f"CASE {' '.join(f'WHEN {cond} THEN {value}' for cond, value in branches.items())} ELSE {otherwise} END"


def map_lookup(key: str, mapping: Mapping[Constant, Constant]) -> str:
    """Look up a key in a small constant map."""
    return f"try_element_at({literal(mapping)}, {key})"


def let(name: str, value: str, body: str) -> str:
    """Bind an expensive expression to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def columns(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def nested_columns_to_json(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON, for formats that do not support nested types."""
    nested_cols = [name for name, dtype in df.dtypes if dtype.endswith(">")]
    return df.withColumns(
        columns(**{name: f"to_json({identifier(name)})" for name in nested_cols})
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))
