"""Tests that the key, date and cell parsers accept only well-formed input."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gablemart.functions import cells, dates, keys
from gablemart.session import create_report_df


def assert_parses(spark, parser, expected: dict) -> None:
    df = create_report_df(spark, [(text,) for text in (*expected, None)], "text string")
    assert dict(df.select("text", parser(F.col("text"))).collect()) == {
        **expected,
        None: None,
    }


def expect_nulls(*texts: str) -> dict:
    return dict.fromkeys(texts)


def test_cast_key_accepts_only_ascii_digits_with_optional_padding(spark):
    valid = {"00417": 417, "  7 ": 7, "9" * 18: int("9" * 18), "0": 0}
    invalid = expect_nulls(
        "", " ", "9" * 19, "+7", "-7", "7.0", "7\n", "\t7", "٧", "4 1", "417-0001"
    )
    assert_parses(spark, keys.cast_key, valid | invalid)


@pytest.mark.parametrize("text", ["Total", None])
def test_strict_cast_key_raises_on_invalid_key(spark, text):
    df = create_report_df(spark, [("417",), (text,)], "text string")
    with pytest.raises(PySparkException, match="unreadable key"):
        df.select(keys.cast_key("text", strict=True)).collect()


def test_labelled_key_parses_only_second_field(spark):
    valid = {
        "Zip Code: 00417": 417,
        ": 1": 1,
        "a:  2 : b": 2,
        "a:b: 3: ": 3,
        "a\nb: 4": 4,
    }
    invalid = expect_nulls(
        "417", "a:417", "a: b: 417", "a: 417:", "a: ", "a: 417\n", "a: " + "1" * 19
    )
    assert_parses(spark, keys.labelled_key, valid | invalid)


def test_parse_yyyymm(spark):
    valid = {
        "202003": date(2020, 3, 1),
        " 000101 ": date(1, 1, 1),
        "999912": date(9999, 12, 1),
    }
    invalid = expect_nulls(
        "202013", "202000", "000012", "2020-03", "20203", "2020031", "Total"
    )
    assert_parses(spark, dates.parse_yyyymm, valid | invalid)


def test_parse_date(spark):
    invalid = expect_nulls(
        "2021-02-29", "2020-2-29", " 2020-02-29", "2020-02-29 00:00", "0000-01-01"
    )
    assert_parses(spark, dates.parse_date, {"2020-02-29": date(2020, 2, 29)} | invalid)
    us_dates = {"02/29/2020": date(2020, 2, 29), "02/30/2020": None}
    assert_parses(spark, lambda text: dates.parse_date(text, "MM/dd/yyyy"), us_dates)


def test_month_index_converts_back_to_month_end(spark):
    expected = {"2020-02-03": date(2020, 2, 29), "1999-12-31": date(1999, 12, 31)}
    assert_parses(
        spark,
        lambda t: dates.month_end(dates.month_index(dates.parse_date(t))),
        expected,
    )


def test_text_cell_nullifies_only_exact_null_markers(spark):
    unchanged = {text: text for text in (" ", " NA", "na", "None", "--")}
    assert_parses(spark, cells.text_cell, unchanged | expect_nulls(*cells.NULL_MARKERS))


def test_integer_cell(spark):
    valid = {" 007 ": 7, str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1}
    assert_parses(
        spark,
        cells.integer_cell,
        valid | expect_nulls(str(2**63), "-1", "1.0", "1,250"),
    )


def test_double_cell(spark):
    valid = {" 1.5 ": 1.5, "-.5": -0.5, "+2.": 2.0, "1E3": 1000.0, "25e-1": 2.5}
    invalid = expect_nulls(
        "", ".", "--", "1,250", "inf", "Infinity", "NaN", "12d", "0x1p3", "1e", "1_0"
    )
    assert_parses(spark, cells.double_cell, valid | invalid)


def test_whole_number_cell_preserves_precision(spark):
    valid = {
        "00417": 417,
        " 417.0 ": 417,
        "4.17E2": 417,
        "9007199254740993.0": 2**53 + 1,
    }
    invalid = expect_nulls("417.5", "-417", "1e30", "1e999999999", "x")
    assert_parses(spark, cells.whole_number_cell, valid | invalid)
