"""Tests for column expressions, using Python's parsers and datetime as the reference."""

import csv
import math
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shopmetrics.functions import events, fields, times
from shopmetrics.operators.cleaning import fingerprint
from tests.odd_shop import MALFORMED_TIMES
from tests.support import instant, make_df_from_tuples


def apply_to_values(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df_from_tuples(spark, zip(values), f"value {data_type}")
    return df.select(function(F.col("value"))).toArrow()[0].to_pylist()


def test_valid_timestamps_are_parsed_as_utc(spark):
    values = [
        "2020-04-01 00:00:00",
        "2020-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "2020-03-29 02:30:00",
    ]
    assert apply_to_values(
        spark, times.parse_event_time, [f"{value} UTC" for value in values]
    ) == list(map(instant, values))


def test_malformed_timestamps_are_null_and_invalid(spark):
    values = [*MALFORMED_TIMES, "", None]
    assert set(apply_to_values(spark, times.parse_event_time, values)) == {None}
    assert set(apply_to_values(spark, times.is_valid_time, values)) == {False}


def test_strict_parsing_raises_on_malformed_timestamps_but_allows_nulls(spark):
    def parse_strict(column):
        return times.parse_event_time(column, strict=True)

    assert apply_to_values(spark, parse_strict, [None]) == [None]
    with pytest.raises(PySparkException, match="Malformed event_time: pending"):
        apply_to_values(spark, parse_strict, ["pending"])


def test_parse_date_accepts_only_valid_complete_iso_dates(spark):
    values = ["2020-04-01", "2020-04-31", "2020-4-1", "2020-04-01 ", "2020-04", ""]
    assert apply_to_values(spark, times.parse_date, values) == [
        date(2020, 4, 1),
        None,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.event_date, lambda timestamp: timestamp.date()),
        (times.hour_of_day, lambda timestamp: timestamp.hour),
        (times.day_of_week, lambda timestamp: f"{timestamp:%A}"),
        (
            lambda column: times.week_start(times.event_date(column)),
            lambda timestamp: timestamp.date() - timedelta(timestamp.weekday()),
        ),
    ],
    ids=["date", "hour", "weekday", "week"],
)
def test_date_parts_ignore_session_time_zone(spark, function, expected):
    start_times = [instant("1969-12-27 23:59:59"), instant("2020-03-27 00:00:00")]
    timestamps = [
        start + timedelta(hours=hours)
        for start in start_times
        for hours in range(0, 240, 5)
    ]
    assert apply_to_values(spark, function, timestamps, "timestamp") == list(
        map(expected, timestamps)
    )


def test_main_category_returns_prefix_before_first_dot(spark):
    cases = {
        "a.b.c": "a",
        "toys": "toys",
        ".x": "",
        "": "",
        "A b.c": "A b",
        None: "unknown",
    }
    assert apply_to_values(spark, events.main_category, cases) == list(cases.values())


def test_id_to_string_preserves_precision(spark):
    assert apply_to_values(
        spark, events.id_to_string, [2**63 - 1, None], "bigint"
    ) == ["9223372036854775807", None]


def test_parse_integer_accepts_only_plain_integers(spark):
    cases = {"7": 7, "-7": -7, "+07": 7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), " 7", "7\n", "7.0", "2.4E+18", "guest", ""])
    assert apply_to_values(spark, fields.parse_integer, cases) == list(cases.values())


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    cases = {"1.5": 1.5, "-.5": -0.5, "3.": 3.0, "1e2": 100.0}
    cases |= dict.fromkeys(["$6.14", "1,5", "1.5d", " 1.5", "0x10", "NaN", "."])
    assert apply_to_values(spark, fields.parse_decimal, cases) == list(cases.values())


def test_split_fields_matches_stdlib_csv_reader(spark):
    lines = [
        "a,b",
        ",,",
        " a , b ",
        '"a,b",c',
        '"the ""x"", y",',
        '"",""""',
        'a\\,"b\\"',
        f'"{"x," * 50_000}",y',
    ]
    assert apply_to_values(spark, fields.split_fields, lines) == list(csv.reader(lines))


def test_fingerprint_matches_distinct_semantics(spark):
    strings = [None, "", "a", "b", "ab"]
    numbers = [None, 0.0, -0.0, math.nan, -math.nan, 1.0]
    combinations = [
        (a, b, x, y) for a in strings for b in strings for x in numbers for y in numbers
    ]
    df = make_df_from_tuples(
        spark, combinations, "a string, b string, x double, y double"
    )
    for hash_col in fingerprint(df.columns):
        assert (
            df.select(hash_col).distinct().count()
            == df.distinct().count()
            == 5 * 5 * 4 * 4
        )
