"""Cast strings sent by phones to typed values. Malformed and out-of-range values become null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

from sensemill.functions.expressions import case_when, matches

# Spark's casts would also accept "NaN", "1d" and "0x1p3", which are not valid numeric sensor values.
NUMERAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_NOT_ZERO = "^[^eE]*[1-9]"


def is_numeral(text: str) -> str:
    """Check whether a string is a decimal number, ignoring leading and trailing spaces."""
    return matches(text, rf"\A *{NUMERAL} *\z")


def is_short_integer(text: str) -> str:
    """Check for an integer of up to 18 digits, which fits a bigint. Most numbers qualify and can take a fast path."""
    return matches(text, r"\A-?[0-9]{1,18}\z")


def to_double(text: str) -> str:
    """Cast a numeric string to a finite double."""
    number = f"try_cast({text} AS DOUBLE)"
    is_finite = f"{is_numeral(text)} AND abs({number}) < double('Infinity')"
    return case_when({_is_short_decimal(text): number, is_finite: number})


def to_decimal(text: str, precision: int, scale: int) -> str:
    """Cast a numeric string to a decimal, rounding its exact value half away from zero."""
    # A value such as 1e-99999999 rounds to zero at any scale, and rescaling it digit by digit would stall the task.
    safe_text = f"if(abs(try_cast({text} AS DOUBLE)) < 1e-40D, '0', {text})"
    numeric_text = case_when(
        {_is_short_decimal(text): text, is_numeral(text): safe_text}
    )
    return f"try_cast({numeric_text} AS DECIMAL({precision}, {scale}))"


def to_bigint(text: str) -> str:
    """Cast a numeric string to a bigint, rounding half away from zero."""
    return f"if({is_short_integer(text)}, try_cast({text} AS BIGINT), try_cast({to_decimal(text, 19, 0)} AS BIGINT))"


def to_boolean(text: str) -> str:
    """Cast ``true``, ``false`` or a numeric string to a boolean. Any nonzero number is true."""
    keyword_branches = {
        f"{text} = '{keyword}'": keyword for keyword in ("true", "false")
    }
    return case_when(keyword_branches | {is_numeral(text): matches(text, _NOT_ZERO)})


def to_code(text: str) -> str:
    """Normalize a numeric code for comparison by value, so that ``2.0`` equals ``2`` and ``2.4`` does not."""
    rounds_to_zero = f"{is_numeral(text)} AND abs(try_cast({text} AS DOUBLE)) < 1e-19D AND {matches(text, _NOT_ZERO)}"
    branches = {
        is_short_integer(text): f"try_cast({text} AS BIGINT)",
        rounds_to_zero: "NULL",
    }
    return case_when(branches, otherwise=to_decimal(text, 38, 19))


def cast_text(text: str, data_type: DataType) -> str:
    """Cast a string to ``data_type`` using this module's conversion rules."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, BooleanType):
        return to_boolean(text)
    if isinstance(data_type, DecimalType):
        return to_decimal(text, data_type.precision, data_type.scale)
    if isinstance(data_type, DoubleType):
        return to_double(text)
    value = to_bigint(text) if isinstance(data_type, IntegralType) else text
    return f"try_cast({value} AS {data_type.simpleString()})"


def typed_null(data_type: DataType) -> str:
    """Return a null literal of the given type."""
    return f"cast(NULL AS {data_type.simpleString()})"


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only. Unlike ``lower``, this never maps a non-ASCII letter to an ASCII one."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _is_short_decimal(text: str) -> str:
    return matches(text, r"\A-?[0-9]{1,18}+(?:\.[0-9]++)?+\z")
