"""Tests for column expressions, using synthetic and deliberately malformed text."""

import random
import re
import sys
from datetime import date
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from supplymart.functions import charsets, dates, delimited, labels, numbers, text
from tests import plain_cleaner
from tests.building import make_df


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_function_results(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_whitespace_constant_covers_all_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITE_SPACE) == {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }


def test_clean(spark):
    cases = {
        "\xa0\ta\r\nb  c\u3000": "a  b  c",
        " \n": None,
        "": None,
        None: None,
        "007": "007",
        "à": "à",
    }
    assert_function_results(spark, lambda _: text.clean("value"), cases)


def test_clean_fast_path_matches_full_cleaning(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("aa!~\xf1\r\n" + text.WHITE_SPACE[::3], k=n % 5))
        for n in range(2000)
    ]
    expected = [
        value.replace("\r", " ").replace("\n", " ").strip() or None for value in texts
    ]
    assert evaluate(spark, lambda _: text.clean("value"), texts) == expected


def test_business_key_preserves_null_positions(spark):
    assert_function_results(
        spark,
        lambda part: text.business_key(F.lit("a"), part, F.lit("b")),
        {None: "a__b", " x": "a_ x_b"},
    )


def test_parse_integer(spark):
    invalid_cases = dict.fromkeys(["2147483648", "1.0", " 1", "1\n", "", "٣", None])
    assert_function_results(
        spark,
        numbers.parse_integer,
        {"+7": 7, "-007": -7, "2147483647": 2**31 - 1} | invalid_cases,
    )


def test_parse_number(spark):
    invalid_cases = dict.fromkeys(
        ["nan", "Infinity", "1e999", "1d", "0x1p3", "1,5", ".", "e5", " 1"]
    )
    assert_function_results(
        spark,
        numbers.parse_number,
        {".5": 0.5, "5.": 5.0, "-4.5E-2": -0.045} | invalid_cases,
    )


def test_parse_decimal(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 50 + "1": "1",
    }
    expected = {raw: Decimal(value) for raw, value in cases.items()}
    invalid_cases = dict.fromkeys(["999.995", "1e999999999", "NaN"])
    assert_function_results(
        spark,
        lambda value: numbers.parse_decimal(value, "decimal(5,2)"),
        expected | invalid_cases,
    )


def test_to_hundredths_matches_numpy_rounding(spark):
    values = [n / 1000 for n in range(-2005, 2005, 10)] + [5000 * 0.165643]
    assert (
        evaluate(spark, numbers.to_hundredths, values, "double")
        == np.round(values, 2).tolist()
    )


def test_exact_ratio_rounds_half_away_from_zero(spark):
    cases = {1: Decimal("0.13"), -1: Decimal("-0.13"), 0: Decimal("0.00")}
    assert_function_results(
        spark,
        lambda value: numbers.exact_ratio(value, F.lit(8), "decimal(5,2)"),
        cases,
        "int",
    )


def test_parse_date(spark):
    leap_day_cases = dict.fromkeys(
        ["29/2/2024", "29/02/2024", "2024-02-29"], date(2024, 2, 29)
    )
    invalid_cases = dict.fromkeys(
        [
            "29/02/2023",
            "1/1/24",
            "001/1/2024",
            "2024-2-9",
            "1/1/0000",
            " 1/1/2024",
            "2024",
            "",
        ]
    )
    assert_function_results(
        spark,
        dates.parse_date,
        leap_day_cases | invalid_cases | {"1/2/0224": date(224, 2, 1)},
    )
    assert_function_results(
        spark,
        lambda value: dates.parse_date(value, accept_iso=False),
        {"2024-02-29": None},
    )


def test_iso_date_matches_python_datetime(spark):
    cases = {
        f"{d:02}/{m:02}/{y:04}": None
        for d in range(33)
        for m in range(14)
        for y in (0, 224, 1582, 1900, 2024)
    }
    for year in (224, 1582, 1900, 2024):
        days = map(
            date.fromordinal,
            range(date(year, 1, 1).toordinal(), date(year + 1, 1, 1).toordinal()),
        )
        cases |= {
            f"{day.day:02}/{day.month:02}/{year:04}": day.isoformat() for day in days
        }
    cases |= dict.fromkeys(["9/2/2024", "2024-02-09"], "2024-02-09")
    assert_function_results(
        spark,
        dates.iso_date,
        cases | dict.fromkeys(["01/01/2024\n", " 01/01/2024", "01/01/20245", "", None]),
    )


def test_date_keys_and_names(spark):
    day = date(2024, 5, 1)
    assert_function_results(
        spark,
        lambda value: dates.date_key(value, missing=-1),
        {day: 20240501, None: -1},
        "date",
    )
    assert_function_results(spark, dates.padded_month_name, {day: "May      "}, "date")
    assert_function_results(spark, dates.spanish_weekday, {day: "Miércoles"}, "date")
    assert_function_results(spark, dates.year_month, {day: "2024-05"}, "date")


def test_flags_and_bands(spark):
    assert_function_results(
        spark,
        labels.parse_flag,
        {"SÍ": True, "si": True, "TRUE": True, "No": False, "x": None, "sino": None},
    )
    bands = {
        "0.39": "BAJO RIESGO",
        "0.40": "RIESGO MEDIO",
        "0.69": "RIESGO MEDIO",
        "0.70": "ALTO RIESGO",
    }
    assert_function_results(
        spark,
        labels.risk_band,
        {Decimal(s): band for s, band in bands.items()} | {None: None},
        "decimal(5,2)",
    )
    assert_function_results(
        spark,
        labels.storage_condition,
        {1: "REFRIGERADO", 2: "CARGA SECA", None: "CARGA SECA"},
        "int",
    )


def test_charset_detection_and_decoding_match_python(spark):
    rng = random.Random(2)
    fragments = [
        bytes.fromhex(hex_str)
        for hex_str in (
            "61",
            "c3b1",
            "f1",
            "80",
            "9d",
            "eda080",
            "c0af",
            "f4908080",
            "e282",
        )
    ]
    contents = [bytes([code]) for code in range(256)] + [
        b"".join(rng.choices(fragments, k=2)) for _ in range(200)
    ]
    expected = [
        plain_cleaner.detect_charset(content, charsets.CHARSETS) for content in contents
    ]
    assert evaluate(spark, charsets.first_charset, contents, "binary") == expected
    decoded = evaluate(
        spark,
        lambda value: charsets.decode(value, charsets.first_charset(value)),
        contents,
        "binary",
    )
    assert decoded == [
        content.decode(charset) for content, charset in zip(contents, expected)
    ]


def test_splitting_matches_csv_module(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('a ;;""\r\n', k=rng.randrange(14))) for _ in range(3000)
    ]

    def parse(value):
        records = delimited.split_records(value)
        fields = F.transform(
            records,
            lambda record: F.struct(
                delimited.split_fields(record), delimited.count_fields(record)
            ),
        )
        return F.when(~F.exists(records, delimited.is_cut_off), fields)

    for raw, parsed in zip(texts, evaluate(spark, parse, texts)):
        records = plain_cleaner.split(raw)
        assert parsed == (
            None if records is None else [(record, len(record)) for record in records]
        ), repr(raw)


def test_join_and_split_round_trip_including_long_fields(spark):
    fields = ["plain", "", " a ", 'say "x"', "a;b", "line\nbreak", '";' * 200_000]
    records = evaluate(spark, delimited.join_fields, [fields], "array<string>")
    assert evaluate(spark, delimited.split_fields, records) == [fields]
    assert evaluate(
        spark, delimited.join_fields, [["a b", None, "a;b"]], "array<string>"
    ) == ['a b;;"a;b"']
