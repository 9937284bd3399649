"""Strict parsing of JSON payloads into string maps.

``from_json`` alone is too permissive to detect corrupt payloads: it accepts single quotes and ``NaN``, and
ignores trailing content after the first value. It also converts fractional numbers to doubles, which changes
their digits. These functions avoid those problems and return null for input without the expected structure.

Map values hold the content of a string, or the JSON text of any other value, with no whitespace between tokens and
with numbers preserved as written. Duplicate keys are retained.
"""

from __future__ import annotations

import secrets

from sensemill.functions.expressions import case_when, let, literal, matches
from sensemill.functions.values import lower_ascii

FIELDS_TYPE = "map<string,string>"

# Suffixes that may be missing from a truncated iOS object, shortest first.
CLOSING_SUFFIXES = ("}", '"}')

# Sentinels inserted during parsing are randomized so that payload content cannot collide with them.
_END_KEY, _LIST_KEY, FRACTION_MARK = (
    f"{name}_{secrets.token_hex(8)}_" for name in ("end", "list", "number")
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long payloads.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_FRACTION = rf"{_INTEGER}(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_FIRST_KEY = rf"\A{_WHITESPACE}\{{{_WHITESPACE}{_STRING}{_WHITESPACE}:"


def parse_strict(text: str, data_type: str, single_quotes: bool = False) -> str:
    """Parse a string that contains exactly one JSON value.

    The input is wrapped in an object ending in a sentinel key. The parser reaches that key after exactly one
    value only if the input is complete and has no trailing content.
    """
    wrapped = f"""concat('{{"value":[', {text}, '],"{_END_KEY}":[]}}')"""
    options = f"map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'False')"
    is_complete = f"size(frame) = 2 AND frame['{_END_KEY}'] IS NOT NULL AND size(frame['value']) = 1"
    parsed = f"from_json({wrapped}, 'map<string,array<{data_type}>>', {options})"
    return let("frame", parsed, f"if({is_complete}, frame['value'][0], NULL)")


def json_object(text: str) -> str:
    """Parse a JSON object into a string map."""
    return unmark_fractions(parse_strict(_mark_fractions(text), FIELDS_TYPE))


def closed_json_object(text: str) -> str:
    """Parse a possibly truncated JSON object, retrying with each closing suffix if it does not parse as is."""
    parse_attempt = json_object(f"concat({text}, ending)")
    suffixes = literal(("", *CLOSING_SUFFIXES))
    return f"aggregate({suffixes}, cast(NULL AS {FIELDS_TYPE}), (found, ending) -> coalesce(found, {parse_attempt}))"


def is_json_object(text: str) -> str:
    """Check whether a string is exactly one JSON object, ignoring surrounding whitespace."""
    return f"({parse_strict(text, f'struct<{_END_KEY}:string>')} IS NOT NULL)"


def parse_json_scalar(text: str) -> str:
    """Return the content of a JSON string, or the original text of a JSON number or boolean."""
    unquoted = rf"\A{_WHITESPACE}(true|false|{_FRACTION}|{_INTEGER}){_WHITESPACE}\z"
    quoted = rf"\A{_WHITESPACE}{_STRING}{_WHITESPACE}\z"
    return case_when(
        {
            matches(text, unquoted): f"regexp_extract({text}, {literal(unquoted)})",
            matches(text, quoted): parse_strict(text, "string"),
        }
    )


def wrapped_list(text: str) -> str:
    """Parse the array of objects under an object's first key, regardless of the key's name."""
    # Move the array to a known key so that its elements can be parsed in a single pass.
    list_key_pattern = literal(rf"{_FIRST_KEY}(?={_WHITESPACE}\[)")
    rekeyed = f"""regexp_replace({_mark_fractions(text)}, {list_key_pattern}, '$0 0,"{_LIST_KEY}":')"""
    return validate_object_list(
        f"{parse_strict(rekeyed, f'struct<{_LIST_KEY}:array<{FIELDS_TYPE}>>')}.{_LIST_KEY}"
    )


def validate_object_list(items: str) -> str:
    """Return a parsed array with its fraction markers removed, or null if any element is null."""
    unmarked = f"transform(items, item -> {unmark_fractions('item')})"
    return let(
        "items", items, f"if(forall(items, item -> item IS NOT NULL), {unmarked}, NULL)"
    )


def unmark_fractions(fields: str) -> str:
    """Restore numbers from strings prefixed with ``FRACTION_MARK`` in a map's values, including nested JSON."""
    marker_pattern = literal(rf'\A{FRACTION_MARK}|"{FRACTION_MARK}([^"]*+)"')
    unmarked = f"if(contains(member, '{FRACTION_MARK}'), regexp_replace(member, {marker_pattern}, '$1'), member)"
    return f"transform_values({fields}, (member_key, member) -> {unmarked})"


def deduplicate_keys(fields: str) -> str:
    """Deduplicate a map's keys, keeping the first value for each."""
    return _first_value_per_key(f"map_keys({fields})", f"map_values({fields})")


def lowercase_keys(fields: str) -> str:
    """Lowercase the ASCII letters in a map's keys, keeping the first value when keys collide."""
    lowercased_keys = f"transform(map_keys({fields}), key -> {lower_ascii('key')})"
    return let(
        "lowered",
        lowercased_keys,
        _first_value_per_key("lowered", f"map_values({fields})"),
    )


def format_fields(fields: str) -> str:
    """A map without repeated keys as ``key=value`` pairs, sorted by key and joined by semicolons."""
    pairs = f"transform(sort_array(map_entries({fields})), pair -> concat_ws('', pair.key, '=', pair.value))"
    return f"array_join({pairs}, ';')"


def _first_value_per_key(keys: str, values: str) -> str:
    pair = f"struct(key, element_at({values}, int(array_position({keys}, key))))"
    deduplicated = f"map_from_entries(transform(array_distinct({keys}), key -> {pair}))"
    return f"if(size(array_distinct({keys})) = size({keys}), map_from_arrays({keys}, {values}), {deduplicated})"


def _mark_fractions(text: str) -> str:
    """Convert fractional numbers at any depth to marked strings to preserve their digits during parsing."""
    pattern = rf'\G((?:[^"0-9-]++|{_STRING}|{_INTEGER}(?![.eE]))*+)((?>{_FRACTION}))(?!{_WHITESPACE}:)'
    return f"""regexp_replace({text}, {literal(pattern)}, '$1"{FRACTION_MARK}$2"')"""
