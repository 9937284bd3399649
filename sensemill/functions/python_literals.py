"""Parse the call and message dumps that Android phones write as Python literals.

The syntax differs from JSON in a few keywords and escape sequences. These are rewritten before the text is passed to
Spark's JSON parser, so dumps are decoded in the JVM like every other payload and no code is evaluated.
"""

from __future__ import annotations

from sensemill.functions.expressions import case_when, literal, map_lookup, matches
from sensemill.functions.strict_json import (
    FIELDS_TYPE,
    FRACTION_MARK,
    validate_object_list,
    parse_strict,
)
from sensemill.functions.values import NUMERAL, is_numeral

_STRING = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_JSON_COMPATIBLE = (
    rf"(?:{_STRING}|[\[{{]\s*+,?|[\s:\]}}]|,(?!\s*+[\]}}])|-?[0-9]++(?![.eE]))++"
)
_TOKEN = rf"(?s){_JSON_COMPATIBLE}|{NUMERAL}|\w++|."

# Only trailing commas become separate tokens. JSON keywords are not valid Python literals and must fail to parse.
_TOKEN_REPLACEMENTS = {
    "None": "null",
    "True": "true",
    "False": "false",
    ",": "",
    "null": "?",
    "true": "?",
    "false": "?",
}

_ESCAPE_OR_TEXT = (
    r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|.?)"
)
_NAMED_ESCAPES = {r"\a": r"\u0007", r"\v": r"\u000b"}
_BACKSLASH = literal("\\")


def parse_literal_list(text: str) -> str:
    """Parse a Python list-of-dicts literal into an array of string maps. Return null for any other input."""
    text = f"if(contains({text}, {_BACKSLASH}), {_rewrite_tokens(text, _ESCAPE_OR_TEXT, _to_json_escape())}, {text})"
    return validate_object_list(
        parse_strict(
            _rewrite_tokens(text, _TOKEN, _to_json_token()),
            f"array<{FIELDS_TYPE}>",
            single_quotes=True,
        )
    )


def _rewrite_tokens(text: str, token_pattern: str, replacement: str) -> str:
    return f"array_join(transform(regexp_extract_all({text}, {literal(token_pattern)}, 0), piece -> {replacement}), '')"


def _to_json_token() -> str:
    """Convert a token to JSON. Numbers other than plain integers become marked strings to preserve their digits."""
    marked_number = f"""concat('"{FRACTION_MARK}', piece, '"')"""
    return f"coalesce({map_lookup('piece', _TOKEN_REPLACEMENTS)}, if({is_numeral('piece')}, {marked_number}, piece))"


def _to_json_escape() -> str:
    def to_unicode_escape(hex_digits: str) -> str:
        return f"concat({_BACKSLASH}, 'u', lpad({hex_digits}, 4, '0'))"

    replacements = {
        r"""[^\\]|\\[\\'"bfnrtuxU]?\z""": "piece",
        r"\\x": to_unicode_escape("substr(piece, 3)"),
        r"\\U0000": to_unicode_escape("substr(piece, 7)"),
        r"\\U": "decode(unhex(substr(piece, 3)), 'UTF-32')",
        r"\\[0-7]": to_unicode_escape("conv(substr(piece, 2), 8, 16)"),
    }
    return case_when(
        {
            matches("piece", rf"\A(?:{prefix})"): replacement
            for prefix, replacement in replacements.items()
        },
        otherwise=f"coalesce({map_lookup('piece', _NAMED_ESCAPES)}, concat({_BACKSLASH}, piece))",
    )
