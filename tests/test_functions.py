"""Tests for column functions. The malformed JSON is synthetic."""

import itertools
import json
from datetime import date

import pytest
from pyspark.sql.functions import col, unix_seconds, when

from rollbook.functions.dates import (
    timestamp_literal,
    school_year_start,
    utc_day,
    utc_hour,
    utc_month,
    parse_date,
)
from rollbook.functions.json_text import is_json_type, parse_json_object
from rollbook.functions.text import folded_id, normalize_name, within_one_edit
from tests.models import edit_distance


def assert_column_maps(spark, column, expected: dict) -> None:
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", column).collect()) == expected


def test_parse_json_object_accepts_only_a_single_strict_object(spark):
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[{}]",
        "{",
        "{} x",
        "{},{}",
        "{}]",
        '{}],"b":[1',
        "{'a': 1}",
        "{a: 1}",
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"b": {"c": 01}}',
        '{"b": "\t"}',
        '{"b": "\\x"}',
        "{} // note",
        "﻿{}",
    ]
    valid = {
        " {} ": (None,),
        '{"A": "x", "b": {"a": "nested"}}': (None,),
        '{"a": "first", "a": "last"}': ("last",),
        '{"a": "first", "a": null}': (None,),
        '{"\\u0061": " \\u00e9\\n"}': (" é\n",),
        '{"a": 12}': ("12",),
        '{"a": [true]}': ("[true]",),
    }
    assert_column_maps(
        spark, parse_json_object(col("text"), ["a"]), dict.fromkeys(invalid) | valid
    )


def test_parse_json_object_preserves_number_literals(spark):
    numbers = [
        "20260001.0",
        "12345678901234567890.5",
        "1e400",
        "-0",
        "1.50",
        "1E+2",
        "9" * 1200,
    ]
    values = {number: number for number in numbers} | {
        '{"n": [1.10, "2"]}': '{"n":[1.10,"2"]}',
        '["1",0]': '["1",0]',
    }
    values |= {json.dumps(text): text for text in ('["1.0",0]', 'say "1.0" \\', "1.0")}
    assert_column_maps(
        spark,
        parse_json_object(col("text"), ["a"])["a"],
        {f'{{"a": {x}}}': text for x, text in values.items()},
    )


@pytest.mark.parametrize("member_type", ["string", "variant"])
def test_parse_json_object_ignores_extra_fields_and_rejects_malformed_input(
    spark, member_type
):
    extras = [
        f'"b": {"9" * 1200}',
        f'"b": {"[" * 900}{"]" * 900}',
        '"items": "x", "broken": "y"',
    ]
    malformed = [
        '{"a": "x"}]}',
        '{"a": "x"}],"items":[{}',
        "{1: 2}",
        '{"a": 1.}',
        '{"a": -}',
        '{"a": 1 2}',
        '{"a": +1}',
    ]
    expected = {f'{{{extra}, "a": "x"}}': "x" for extra in extras} | dict.fromkeys(
        malformed, "no object"
    )
    parsed = parse_json_object(col("text"), ["a"], member_type)
    assert_column_maps(
        spark,
        when(parsed.isNull(), "no object").otherwise(parsed["a"].cast("string")),
        expected,
    )


def test_json_integers_must_fit_64_bits_without_fraction_or_exponent(spark):
    cases = {
        "-1": True,
        str(2**63 - 1): True,
        str(2**63): False,
        "1.0": False,
        "1e3": False,
        '"1"': False,
    }
    is_integer = is_json_type(
        parse_json_object(col("text"), ["a"], "variant")["a"], "BIGINT"
    )
    assert_column_maps(
        spark,
        is_integer,
        {f'{{"a": {number}}}': expected for number, expected in cases.items()},
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "2025-02-29",
        "2025-2-03",
        "0000-01-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025-01-01T00",
    ]
    valid = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
    }
    assert_column_maps(spark, parse_date("text"), dict.fromkeys(invalid) | valid)


def test_school_year_start_accepts_only_valid_school_years(spark):
    invalid = dict.fromkeys(
        [None, "", "2024-2026", "2024/25", "0000-0001", "2024-2025\n", "abcd-efgh"]
    )
    assert_column_maps(
        spark,
        school_year_start("text"),
        invalid | {"2024-2025": 2024, "9998-9999": 9998},
    )


def test_truncation_uses_utc_and_handles_pre_epoch_timestamps(spark):
    df = spark.range(1).select(
        timestamp_literal("1969-12-31T23:59:59.999999").alias("at")
    )
    periods = df.select(
        unix_seconds(utc_hour("at")), utc_day("at"), utc_month("at")
    ).first()
    assert tuple(periods) == (-3600, date(1969, 12, 31), date(1969, 12, 1))


def test_normalization_trims_only_spaces(spark):
    assert_column_maps(spark, folded_id("text"), {" stué1 ": "STUé1", "\ta": "\tA"})
    assert_column_maps(
        spark, normalize_name("text"), {" ÉVA ": "éva", "  ": None, "\t": "\t"}
    )


def test_within_one_edit_handles_short_and_very_long_strings(spark):
    words = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("a😀", repeat=length)
    ]
    cases = [
        (prefix + a + suffix, prefix + b + suffix, edit_distance(a, b) <= 1)
        for a, b in itertools.product(words, repeat=2)
        for prefix, suffix in (("", ""), ("a" * 1500, ""), ("", "é" * 1500))
    ]
    cases.append(("x" * 600_000 + "a", "x" * 600_000 + "b", True))
    pairs_df = spark.createDataFrame(cases, "a string, b string, expected boolean")
    assert pairs_df.filter(
        ~within_one_edit(col("a"), col("b")).eqNullSafe(col("expected"))
    ).isEmpty()
