"""Tests for parsing raw text into typed values. The malformed inputs are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import transform

from flatcast.functions import csv_text, parsing
from tests.support import day, evaluate_expression


def assert_parses(spark, parser, cases):
    assert dict(zip(cases, evaluate_expression(spark, parser, list(cases)))) == cases


def test_only_exact_missing_markers_parse_as_null(spark):
    passthrough_cases = {
        text: text for text in [" NA", "na", "Null", "NAN", " ", "0012"]
    }
    assert_parses(
        spark,
        parsing.parse_text,
        dict.fromkeys([*parsing.MISSING_MARKERS, None]) | passthrough_cases,
    )


def test_parse_month_accepts_only_valid_dates_in_two_formats(spark):
    valid_cases = {
        "2017-01": day("2017-01"),
        " 2016-02-29 ": day("2016-02-29"),
        "9999-12-31": day("9999-12-31"),
    }
    invalid_inputs = [
        "2017-13",
        "2017-02-29",
        "2017/01",
        "2017-1",
        "201701",
        "2017",
        "2017-01-01 10:00",
        "2017-01\n",
        "0000-01",
    ]
    assert_parses(
        spark, parsing.parse_month, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_day_requires_full_date(spark):
    assert_parses(
        spark,
        parsing.parse_day,
        {"2025-05-01": day("2025-05"), "2025-05": None, " 2025-05-01": None},
    )


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid_cases = {
        "450000": 450000.0,
        " +4.5e+05 ": 450000.0,
        "-1": -1.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "1,000",
        "5d",
        "5f",
        "inf",
        "Infinity",
        "nan",
        "1e999",
        "0x10",
        ".",
        "e5",
        "1 0",
        "\t1",
        "１",
    ]
    assert_parses(
        spark, parsing.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_whole_number_truncates_toward_zero_within_int32_range(spark):
    cases = {
        "1990.9": 1990,
        "-3.7": -3,
        "2147483647.5": 2**31 - 1,
        "-2147483648.5": -(2**31),
        "2147483648": None,
    }
    assert_parses(spark, parsing.parse_whole_number, cases)


def test_parsing_does_not_depend_on_ansi_mode(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    assert_parses(
        spark, parsing.parse_whole_number, {"1990.0": 1990, "1e12": None, "19x3": None}
    )


def fields(line):
    return transform(csv_text.split_record(line), csv_text.field_text)


def test_csv_records_round_trip(spark):
    rng = random.Random(1)
    field_values = [
        "".join(rng.choices('a ,"\\#é', k=rng.randrange(5))) for _ in range(2000)
    ]
    records = [rng.choices(field_values, k=rng.randint(2, 6)) for _ in range(500)]
    records.append(['long "note", ' * 5000, "end"])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(record)
        lines.append(buffer.getvalue())
    assert evaluate_expression(spark, fields, lines) == [
        [field or None for field in record] for record in records
    ]


def test_malformed_quotes_are_parsed_as_literal_text(spark):
    assert evaluate_expression(spark, fields, ['a,"b,c', 'a,b"c,"']) == [
        ["a", '"b', "c"],
        ["a", 'b"c', '"'],
    ]


def test_header_names_are_normalised(spark):
    header = '\N{BYTE ORDER MARK}"Month", Flat Type ,FLOOR  AREA,'
    assert evaluate_expression(spark, csv_text.header_names, [header]) == [
        ["month", "flat_type", "floor__area", None]
    ]
