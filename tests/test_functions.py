from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchledger.functions.market import (
    tenths_to_millions,
    points_per_million,
    transfer_pressure,
)
from pitchledger.functions.parsing import (
    parse_timestamp,
    parse_number,
    quoted,
    to_utc_date,
)
from tests.support import assert_rows, make_df


def assert_parses(spark, expression, cases):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert_rows(df.selectExpr("text", expression), cases.items())


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid = {
        "4.2": 4.2,
        " 4.2 ": 4.2,
        "4.200e+00": 4.2,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+7.": 7.0,
    }
    invalid = [
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "2f",
        "1.5d",
        "1,5",
        "4.2%",
        "1e999",
        "0x10",
        "4\n",
        "٤",
        ".",
        "1e",
        None,
    ]
    assert_parses(spark, parse_number("text"), valid | dict.fromkeys(invalid))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789.e+- f", max_size=6), min_size=40, max_size=80))
def test_parse_number_matches_python_float(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert_parses(
        spark, parse_number("text"), {text: parse_finite_float(text) for text in texts}
    )


def test_parse_number_matches_reference_regex_on_short_strings(spark):
    number_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("1.E+- d\t", repeat=length)
    ]
    cases = {
        text: float(text) if number_pattern.fullmatch(text) else None for text in texts
    }
    invalid = [
        "0x1p3",
        "-0X1.8P1",
        "+NaN",
        "-Infinity",
        "-inf",
        "-1e999",
        "9" * 400,
        "1F",
        "\x001",
        "1\x00",
        "1٤",
    ]
    assert_parses(spark, parse_number("text"), cases | dict.fromkeys(invalid))
    assert_parses(
        spark,
        f"string({parse_number('text')})",
        {"-0": "-0.0", "0": "0.0", "1.7e308": "1.7E308"},
    )


def test_parse_number_codegen_parses_once_without_regex(spark, capsys):
    spark.range(1).selectExpr(parse_number("string(id)")).explain("codegen")
    generated_code = capsys.readouterr().out
    assert (
        generated_code.count("Double.valueOf") == 1 and "Pattern" not in generated_code
    )


def test_parse_timestamp_requires_valid_date_and_utc_offset(spark):
    valid = {
        "2024-02-29T23:30:00Z": datetime(2024, 2, 29, 23, 30, tzinfo=UTC),
        "2024-01-01T23:30:00.000001-02:00": datetime(
            2024, 1, 2, 1, 30, 0, 1, tzinfo=UTC
        ),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01T00:00:00.1234567Z",
        "0000-01-01T00:00:00Z",
        "2024-01-01",
        "now",
    ]
    assert_parses(spark, parse_timestamp("text"), valid | dict.fromkeys(invalid))


def test_to_utc_date_uses_utc_day_boundaries(spark):
    cases = {
        "2024-01-01T23:30:00-02:00": date(2024, 1, 2),
        "2024-01-01T23:59:59.999999Z": date(2024, 1, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_parses(spark, to_utc_date(parse_timestamp("text")), cases)


def test_ratios_are_null_for_invalid_operands(spark):
    cases = [
        (22, 55, 400_000, 8.0, 4.0, 0.5),
        (10, 40, -50_000, 2.0, 2.5, -0.25),
        (0, 60, 0, 5.0, None, 0.0),
        (-1, 45, -15, 0.0, None, None),
        (4, 0, None, 1.0, None, None),
    ]
    players = make_df(
        spark,
        "points bigint, cost bigint, net bigint, owned double",
        [case[:4] for case in cases],
    )
    ratio_exprs = (
        points_per_million("points", tenths_to_millions("cost")),
        transfer_pressure("net", "owned"),
    )
    assert_rows(players.selectExpr("*", *ratio_exprs), cases)


def test_quoted_escapes_special_characters_in_identifiers(spark):
    name = "a.b `c`"
    assert spark.sql(f"SELECT 1 AS {quoted(name)}").selectExpr(
        quoted(name)
    ).columns == [name]
