"""Tests for reading CSV exports and landing directories. The malformed lines are synthetic."""

import gzip
import math

import pytest

from shopmetrics.session import temporary_settings
from shopmetrics.sources import csv
from tests.support import (
    CSV_HEADER,
    assert_same_table,
    csv_line,
    event,
    make_df,
    to_sorted_rows,
    write_csv,
)


@pytest.fixture
def tiny_splits(spark):
    """Force small files into many input splits to simulate reading large files."""
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def test_export_round_trip_preserves_values(spark, tmp_path):
    brands = [
        "NA",
        " acme ",
        'the "x", y',
        '"',
        "a\\",
        "#1",
        "null",
        "🛒",
        "x" * 5_000,
        None,
    ]
    prices = [math.nan, math.inf, -1.0, 0.0, 1e-7, 12_345_678.91, None]
    raw_df = make_df(
        spark, [event(brand=brand, price=price) for brand in brands for price in prices]
    )
    csv.csv_export(raw_df, f"{tmp_path}/export.csv")
    assert_same_table(
        csv.csv_scan(spark, f"{tmp_path}/export.csv", allow_infinite=True).drop(
            "file_name"
        ),
        raw_df,
    )


def test_multiline_scan_preserves_embedded_newlines(spark, tmp_path):
    raw_df = make_df(spark, [event(brand="two\nlines"), event(brand="one")])
    csv.csv_export(raw_df, f"{tmp_path}/export.csv")
    assert_same_table(
        csv.csv_scan(spark, f"{tmp_path}/export.csv", multiline=True).drop("file_name"),
        raw_df,
    )


def test_multiline_scan_accepts_lf_and_crlf(spark, tmp_path):
    rows = [event(), event(user_session=None), event(user_session="a,b")]
    (tmp_path / "unix.csv").write_bytes(
        "\n".join([CSV_HEADER, *map(csv_line, rows), ""]).encode()
    )
    (tmp_path / "windows.csv").write_bytes(
        "\r\n".join([CSV_HEADER, *map(csv_line, rows), ""]).encode()
    )
    assert_same_table(
        csv.csv_scan(spark, str(tmp_path), multiline=True).drop("file_name"),
        make_df(spark, rows * 2),
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_scan_by_header_maps_columns_per_file(spark, tmp_path, multiline):
    (tmp_path / "a [1].csv").write_text(
        '\ufeffUser_ID,channel,"EVENT_TIME",product_id\n1,web,noon,2\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b"\nproduct_id,brand,event_time,user_id\r\n3,acme,night,4\r\n")
    )
    (tmp_path / "empty.csv").touch()
    events_df = csv.csv_scan_by_header(spark, [str(tmp_path)], multiline=multiline)
    assert to_sorted_rows(
        events_df.select("file_name", "event_time", "product_id", "user_id", "brand")
    ) == [
        ("a [1].csv", "noon", 2, 1, None),
        ("b.csv.gz", "night", 3, 4, "acme"),
    ]


def test_non_finite_prices_become_null_except_exact_nan_literal(spark, tmp_path):
    path = write_csv(
        tmp_path / "f.csv", [event(price=price) for price in ("NaN", "nan", "Infinity")]
    )
    assert [repr(row.price) for row in csv.csv_scan(spark, path).collect()] == [
        "nan",
        "None",
        "None",
    ]


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    lines = ["a,view,2.4E+18,8,,NA,$6.14,9,s,extra", "", "  ", "b,view,7", CSV_HEADER]
    assert to_sorted_rows(
        csv.csv_scan(spark, write_csv(tmp_path / "f.csv", lines)).drop("file_name")
    ) == [
        ("a", "view", None, 8, None, "NA", None, 9, "s"),
        ("b", "view", 7, None, None, None, None, None, None),
        (
            "event_time",
            "event_type",
            None,
            None,
            "category_code",
            "brand",
            None,
            None,
            "user_session",
        ),
    ]


@pytest.mark.parametrize("path", ["", "/", "/*.csv"])
def test_file_name_is_top_level_landing_entry(spark, tmp_path, path):
    write_csv(tmp_path / "a +é%.csv", [event(user_id=1)])
    write_csv(tmp_path / "parts.csv" / "part-0.csv", [event(user_id=2)])
    write_csv(tmp_path / "only-header.csv", [])
    file_names_df = csv.csv_scan(spark, f"{tmp_path}{path}").select(
        "user_id", "file_name"
    )
    assert to_sorted_rows(file_names_df) == [(1, "a +é%.csv"), (2, "parts.csv")]


@pytest.mark.parametrize(
    "reader", [csv.csv_scan, csv.csv_scan_prefix, csv.csv_scan_inferred, csv.csv_lines]
)
def test_missing_input_raises_file_not_found(spark, tmp_path, reader):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        reader(spark, f"{tmp_path}/absent.csv")


@pytest.mark.parametrize("n", [0, 1, 40, 41, 57, 1_000])
def test_prefix_scan_orders_by_file_name_and_line_number(
    spark, tmp_path, tiny_splits, n
):
    write_csv(tmp_path / "B.csv", ["", *[event(user_id=user) for user in range(1, 41)]])
    for user in range(41, 61):
        write_csv(tmp_path / f"a{user}.csv", [event(user_id=user)])
    prefix_df = csv.csv_scan_prefix(spark, str(tmp_path), n).select("row_no", "user_id")
    assert to_sorted_rows(prefix_df) == [
        (row_no, row_no) for row_no in range(1, min(n, 60) + 1)
    ]


def test_prefix_scan_skips_remaining_files_once_limit_is_reached(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [event(user_id=user) for user in range(1, 6)])
    (tmp_path / "b.csv.gz").write_bytes(b"not gzip, so reading it would fail")
    assert to_sorted_rows(
        csv.csv_scan_prefix(spark, str(tmp_path), 3).select("user_id")
    ) == [(1,), (2,), (3,)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, tiny_splits):
    files = {
        "a.csv": [f"line {number}" * (number % 4) for number in range(300)],
        "b.csv": ["x"],
    }
    for name, lines in files.items():
        write_csv(tmp_path / name, lines)
    assert to_sorted_rows(csv.csv_lines(spark, str(tmp_path))) == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate([CSV_HEADER, *lines], start=1)
    ]


def test_schema_inference_detects_numeric_types(spark, tmp_path):
    dtypes = dict(
        csv.csv_scan_inferred(
            spark, write_csv(tmp_path / "f.csv", [event(price=1.5)])
        ).dtypes
    )
    assert [dtypes[name] for name in ("product_id", "category_id", "price")] == [
        "int",
        "bigint",
        "double",
    ]
