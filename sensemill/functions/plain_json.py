"""Fast path that bypasses the JSON parser for simple payloads.

About 90% of objects are *plain*: flat, with no whitespace between tokens and no escapes or braces in strings. A single
regex validates them, and their members can then be extracted by key several times faster than parsing with
:mod:`sensemill.functions.strict_json`. The results are identical; any other input returns null here.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from sensemill.functions.expressions import case_when, literal, matches
from sensemill.functions.strict_json import FIELDS_TYPE

_STRING = r'"[^"\\}\x00-\x1f]*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_MEMBER = rf"{_STRING}:(?:{_STRING}|{_NUMBER}|true|false|null)"
_OBJECT = rf'\{{(?:{_MEMBER}(?:,(?=")|(?=\}})))*+\}}'
_WRAPPED_LIST = (
    rf"\{{{_STRING}:\[(?:{_OBJECT}(?:,(?=\{{)|(?=\])))*+\](?:,{_MEMBER})*+\}}"
)
_LIST_ITEM = rf"\G(?:\{{{_STRING}:\[|,)(\{{[^}}]*+)\}}"


def is_plain_object(text: str) -> str:
    """Check whether a string is a plain JSON object."""
    return matches(text, rf"\A{_OBJECT}\z")


def extract_member(text: str, key: str) -> str:
    """Extract a key's value from a plain object as text. Strings contain no quotes, so ``"key":`` is unambiguous."""
    if not re.fullmatch(r"\w+", key):
        raise ValueError(f"Only a word can be looked up in a plain object, not {key!r}")
    string_prefix = literal(f'"{key}":"')
    key_prefix = literal(f'"{key}":')
    unquoted_value = f"substring_index(substring_index(substring_index({text}, {key_prefix}, -1), ',', 1), '}}', 1)"
    return case_when(
        {
            f"contains({text}, {string_prefix})": (
                f"""substring_index(substring_index({text}, {string_prefix}, -1), '"', 1)"""
            ),
            f"""contains({text}, {key_prefix}) AND NOT contains({text}, '"{key}":null')""": unquoted_value,
        }
    )


def members(text: str, keys: Sequence[str]) -> str:
    """Extract the given keys from a plain object into a map."""
    pairs = ", ".join(f"'{key}', {extract_member(text, key)}" for key in keys)
    return f"cast(map({pairs}) AS {FIELDS_TYPE})"


def parse_wrapped_list(text: str, keys: Sequence[str]) -> str:
    """Extract ``keys`` from each plain object in the array under the first key of an otherwise plain object."""
    items = f"regexp_extract_all({text}, {literal(_LIST_ITEM)}, 1)"
    is_plain = matches(text, rf"\A{_WRAPPED_LIST}\z")
    return f"if({is_plain}, transform({items}, item -> {members('item', keys)}), NULL)"
