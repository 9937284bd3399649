"""Tests for scalar functions that parse numbers, timestamps and payloads. All malformed inputs are synthetic."""

from __future__ import annotations

import ast
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest

from sensemill.functions import geo, identifiers, plain_json, strict_json, times, values
from sensemill.functions.expressions import identifier, literal
from sensemill.functions.python_literals import parse_literal_list
from sensemill.schemas import BIGINT, COORDINATE, DOUBLE, BOOLEAN, TINYINT
from tests import brute_force
from tests.support import collect_sorted_rows, utc

ZURICH = "Europe/Zurich"
MIDNIGHT = utc("2024-06-30 22:00")


def evaluate(spark, expression: str, texts) -> dict:
    """Evaluate a SQL expression over column ``t`` and return the results keyed by input string."""
    df = spark.createDataFrame([(text,) for text in texts], "t string").coalesce(1)
    return dict(collect_sorted_rows(df.selectExpr("t", f"{expression} AS result")))


def to_text_pairs(entry: dict) -> list[tuple]:
    return [(key, brute_force.as_text(value)) for key, value in entry.items()]


CASES = {
    "small integers": (
        values.cast_text("t", TINYINT),
        {
            "86.7": 87,
            "-2.5": -3,
            " 5. ": 5,
            ".5": 1,
            "+1e2": 100,
            "127.5": None,
            "300": None,
            "0e99": 0,
            "": None,
        },
    ),
    "integers at their written value": (
        values.cast_text("t", BIGINT),
        {"9223372036854775807": 2**63 - 1, "9223372036854775807.5": None}
        | {"0.49999999999999999999": 0, "1e-999999999": 0},
    ),
    "doubles": (
        values.cast_text("t", DOUBLE),
        {
            "5e-3": 0.005,
            "1e999": None,
            "NaN": None,
            "1d": None,
            "0x10": None,
            "\t1": None,
            "1\n": None,
            "٣": None,
        },
    ),
    "coordinates": (
        values.cast_text("t", COORDINATE),
        {
            "47.3768865": Decimal("47.376887"),
            "-8.0000005": Decimal("-8.000001"),
            "999.9999995": None,
        },
    ),
    "flags": (
        values.cast_text("t", BOOLEAN),
        {
            "true": True,
            "false": False,
            "0.0": False,
            "-1": True,
            "1e-400": True,
            "0e5": False,
        }
        | dict.fromkeys(["True", None]),
    ),
    "epoch seconds": (
        times.from_epoch_text("t"),
        {
            "1": utc("1970-01-01 00:00:01"),
            "1.7041032000000015e9": utc("2024-01-01 10:00:00.000002"),
            "0.9": None,
        }
        | {
            "2147483647": utc("2038-01-19 03:14:07"),
            "2147483647.5": None,
            "1704103200000": None,
            "1e30": None,
        },
    ),
    "epoch milliseconds": (
        times.from_epoch_text("t", "ms"),
        {
            "1704103200123.5": utc("2024-01-01 10:00:00.1235"),
            "999": None,
            "999999999999999999": None,
        },
    ),
    "numeric epochs": (
        times.from_epoch("double(t)"),
        {
            "1704103200.000001": utc("2024-01-01 10:00:00.000001"),
            "NaN": None,
            "Infinity": None,
            "-1": None,
        },
    ),
    "health dates": (
        times.from_health_date("t"),
        {
            "2024-01-01 11:55:00 am Vormittag +0100": utc("2024-01-01 10:55"),
            "2024-01-01 1:05:00 am Namittag +0100": utc("2024-01-01 12:05"),
            "2024-01-01 12:05:00 AM -0500": utc("2024-01-01 05:05"),
            "2024-01-01 07:00:00 +0000": utc("2024-01-01 07:00"),
            **dict.fromkeys(
                [
                    "2024-01-01 13:05:00 PM +0100",
                    "2024-02-30 1:05:00 +0100",
                    "2024-01-01 1:05:00",
                ]
            ),
        },
    ),
    "datestamps": (
        times.parse_datestamp("t"),
        {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
        | dict.fromkeys(
            [
                "0000-00-00 00:00:00",
                "2023-02-29 00:00:00",
                "2024-1-1 00:00:00",
                "2024-01-01 24:00:00",
            ]
        ),
    ),
    "dotted dates": (
        times.parse_dotted_date("t"),
        {
            "3.4.2024": date(2024, 4, 3),
            "31.02.2024": None,
            "3.4.24": None,
            " 3.4.2024": None,
            "3.4.2024\n": None,
        },
    ),
    "written times": (
        times.parse_timestamp("t", ZURICH),
        dict.fromkeys(
            ["2024-07-01 00:00:00", "2024-07-01", "2024-06-30T22:00:00Z", "1719784800"],
            MIDNIGHT,
        )
        | {
            "2024-06-30 18:00:00.000001-04:00": utc("2024-06-30 22:00:00.000001"),
            "soon": None,
            "": None,
        },
    ),
    "the repeated hour": (
        times.local_time(times.from_epoch_text("t"), ZURICH),
        dict.fromkeys(["1729989000", "1729992600"], datetime(2024, 10, 27, 2, 30)),
    ),
    "the hour that the session's zone repeats": (
        times.local_time(times.from_epoch_text("t"), ZURICH),
        {
            "1730611800": datetime(2024, 11, 3, 6, 30),
            "1730615400": datetime(2024, 11, 3, 7, 30),
        },
    ),
    "local days": (
        times.local_day("timestamp(t)", ZURICH),
        {
            "2024-01-01 23:30:00Z": date(2024, 1, 2),
            "1969-12-31 22:59:59.5Z": date(1969, 12, 31),
        },
    ),
    "android accounts": (
        identifiers.extract_android_account("t"),
        {
            "phone/a_b/17_abc.dbr": "abc",
            "17_a.b_c.dbr": "a",
            "phone/a_b/17.dbr": "",
            "17__a.dbr": "",
        },
    ),
    "antipodes": (
        f"round({geo.haversine_km('double(t)', '0', '(-double(t))', '180')})",
        {"0": 20015, "12.5": 20015},
    ),
    "scalars": (
        strict_json.parse_json_scalar("t"),
        {" 1.50 ": "1.50", "true": "true", r'"a\n"': "a\n", '""': ""}
        | dict.fromkeys(["null", "1.", "01", "[7]", '"a" "b"']),
    ),
    "repair": (
        strict_json.closed_json_object("t"),
        {
            '{"a":"b"': [("a", "b")],
            '{"a":"b': [("a", "b")],
            '{"a":1.50': [("a", "1.50")],
            "{": [],
        }
        | dict.fromkeys(
            [
                '{"a":',
                '{"a',
                '{"a":1,',
                "junk",
                '{"a":1}}',
                "{'a':1}",
                '{"a":NaN}',
                '{"a":1},{"b":2}',
                "",
            ]
        ),
    ),
    "fractions after nested values": (
        strict_json.json_object("t"),
        {
            '{"a":{"b":[2.5,"]"]},"c":1698307895.50}': [
                ("a", '{"b":[2.5,"]"]}'),
                ("c", "1698307895.50"),
            ]
        },
    ),
    "fractions in and after values of any depth": (
        strict_json.json_object("t"),
        {
            f'{{"a":{nested},"d":1.10}}': [("a", nested), ("d", "1.10")]
            for nested in (
                "[" * depth + '1.10,{"n":12345678901234567890.5}' + "]" * depth
                for depth in (1, 4, 5, 300)
            )
        }
        | dict.fromkeys(["{1.5:2}", '{"a":{1.5e3 :2}}', '{"a":[01.5]}']),
    ),
    "text that imitates the frame around it": (
        strict_json.is_json_object("t"),
        {
            '{"a":1}],"sensemill_end":[]} junk': False,
            '{"a":1}],"end":[]} junk': False,
            ' {"a":1} ': True,
        },
    ),
    "wrapped lists": (
        strict_json.wrapped_list("t"),
        {'{"z":[{"k":1.50},{}],"a":[7]}': [[("k", "1.50")], []], '{"z":[]}': []}
        | dict.fromkeys(
            [
                '{"a":1,"z":[]}',
                '{"z":"[]"}',
                '{"z":[{},null]}',
                '{"z":[{},7]}',
                '{"z":[]} x',
                "{}",
            ]
        ),
    ),
    "repeated keys": (
        strict_json.format_fields(
            strict_json.lowercase_keys(strict_json.json_object("t"))
        ),
        {'{"b":1,"B":2,"a1":null,"a":"x","b":3}': "a=x;a1=;b=1", "{}": ""},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_scalar_expression_returns_expected_values(spark, name):
    expression, expected = CASES[name]
    assert evaluate(spark, expression, expected) == expected


def test_quoting_preserves_special_characters(spark):
    text = 'it\'s \\n `a`.${b} "c"\n'
    result = spark.range(1).selectExpr(f"{literal(text)} AS {identifier('a.`b c')}")
    assert result.first().asDict() == {"a.`b c": text}


def test_unknown_epoch_unit_raises():
    with pytest.raises(ValueError, match="unit"):
        times.from_epoch("t", "minutes")


def test_large_payloads_are_parsed_without_truncation(spark):
    text = (
        "{"
        + ",".join(f'"k{n}":{n}.50' for n in range(20_000))
        + ',"long":"'
        + '\\"' * 200_000
        + '"}'
    )
    assert evaluate(spark, f"{strict_json.json_object('t')}['k19999']", [text]) == {
        text: "19999.50"
    }


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_parse_literal_list_matches_literal_eval(spark):
    valid = [
        "[]",
        "[{'a': [2.5, {'b': '2.5'}]}]",
        "[{'a': None, 'b': 'None', 'c': True, 'd': -3, 'e': 2.5, 'f': \"o'clock\", 'g': 'say \"True\"'},]",
        r"[{'a': 'x\'y\x41ä\U0001f600\U000000e4\101\d\\x\v\t'}, {}]",
    ]
    invalid = [
        "[,]",
        "[None]",
        "[7]",
        "{'a': 1}",
        "[{'a': null}]",
        "[{'a': 1}] x",
        "[{'a': 1}",
    ]
    invalid += ["[{'a': len('')}]", r"[{'a': '\x4'}]"]
    expected = {
        text: [to_text_pairs(entry) for entry in ast.literal_eval(text)]
        for text in valid
    } | dict.fromkeys(invalid)
    assert evaluate(spark, parse_literal_list("t"), expected) == expected


def generate_mutations(seeds: list[str], count: int) -> set[str]:
    """Return the seed strings plus variants with random character insertions, replacements or deletions."""
    rng, texts = Random(7), set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0.e-a\t'])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return texts


def try_parse_json(text: str) -> object:
    try:
        return brute_force.parse_strict_json(text)
    except ValueError:
        return None


def test_fuzzed_json_objects_match_python_parser(spark):
    seeds = [
        '{"k":-1.50,"s":"a,b:c","n":null,"t":true}',
        '{"s":"\\"k\\":1","k":10e-1}',
        '{"k":"","s":"null"}',
    ]
    texts = generate_mutations(seeds, 4000)
    fast_path_expr = f"if({plain_json.is_plain_object('t')}, {plain_json.members('t', ['k', 's'])}, NULL)"
    results = evaluate(
        spark, f"array({strict_json.json_object('t')}, {fast_path_expr})", texts
    )
    for text, (strict_result, fast_result) in results.items():
        value = try_parse_json(text)
        assert (strict_result is not None) == isinstance(value, dict), text
        for actual in filter(None, (strict_result, fast_result)):
            assert [dict(actual).get(key) for key in "ks"] == [
                brute_force.as_text(value.get(key)) for key in "ks"
            ], text
    assert sum(fast_result is not None for _, fast_result in results.values()) > 100


def test_fuzzed_wrapped_lists_match_python_parser(spark):
    texts = generate_mutations(
        ['{"k":[{"k":1.50,"s":"[{"},{"s":null},{}],"n":2}', '{"[{":[]}'], 3000
    )
    both_parsers_expr = f"array({strict_json.wrapped_list('t')}, {plain_json.parse_wrapped_list('t', ['k', 's'])})"
    results = evaluate(spark, both_parsers_expr, texts)
    for text, (strict_result, fast_result) in results.items():
        value = try_parse_json(text)
        first = next(iter(value.values()), None) if isinstance(value, dict) else None
        assert (strict_result is not None) == (
            isinstance(first, list) and all(isinstance(e, dict) for e in first)
        ), text
        for actual in (
            entries for entries in (strict_result, fast_result) if entries is not None
        ):
            expected = [
                [brute_force.as_text(entry.get(key)) for key in "ks"] for entry in first
            ]
            assert [
                [dict(entry).get(key) for key in "ks"] for entry in actual
            ] == expected, text
    assert sum(fast_result is not None for _, fast_result in results.values()) > 50
