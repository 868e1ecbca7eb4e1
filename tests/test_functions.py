"""Text, number and date expressions on hand-picked values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaar.functions import (
    parse_code,
    parse_int,
    parse_loose_date,
    parse_number,
    parse_report_date,
    value_kind,
)
from bazaar.schema import REPORT_COLUMNS, normalize_name


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize(
    "text, want",
    [("12", 12.0), (" 1.5 ", 1.5), ("-3", -3.0), ("1e3", 1000.0), ("NaN", None), ("1,234.56", None),
     ("x", None), ("", None), (None, None), ("1 pc", None), ("one", None)],
)
def test_parse_number(spark, text, want):
    assert one(spark, parse_number, text) == want


@pytest.mark.parametrize("text, want", [("1.0", 1), ("2.7", 2), ("-2.7", -2), ("x", None), ("99999999999", None)])
def test_parse_int_truncates(spark, text, want):
    assert one(spark, parse_int, text) == want


@pytest.mark.parametrize("text, want", [("400081.0", "400081"), ("012345", "12345"), ("abc", None), (None, None)])
def test_parse_code(spark, text, want):
    assert one(spark, parse_code, text) == want


@pytest.mark.parametrize(
    "text, strict, loose",
    [("04-07-22", dt.date(2022, 4, 7), dt.date(2022, 4, 7)), ("4-7-22", None, dt.date(2022, 4, 7)),
     ("02-30-22", None, None), ("31-04-22", None, None), ("2022/04/31", None, None), ("bad-date", None, None),
     ("00-00-00", None, None), (None, None, None)],
)
def test_dates(spark, text, strict, loose):
    assert one(spark, parse_report_date, text) == strict
    assert one(spark, parse_loose_date, text) == loose


def test_dates_do_not_throw_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert one(spark, parse_report_date, "13-45-22") is None
        assert one(spark, parse_int, "1,0") is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "text, kind",
    [(None, "null"), ("12", "integer"), (" 12 ", "integer"), ("103174.0", "decimal"), ("1e3", "decimal"),
     ("TRUE", "boolean"), ("NaN", "text"), ("", "text"), ("1,234.56", "text")],
)
def test_value_kind(spark, text, kind):
    assert one(spark, value_kind, text) == kind


def test_header_names_normalise():
    assert normalize_name("Sales Channel ") == "sales_channel"
    assert normalize_name("Unnamed: 22") == "unnamed_22"
    assert normalize_name("﻿index") == "index"
    assert len(set(REPORT_COLUMNS)) == 22


def test_normalize_columns_renames_once_and_rejects_collisions(spark):
    from bazaar.operators.clean import normalize_columns

    df = spark.createDataFrame([(1, "a", "b")], ["index", "Order ID", "Sales Channel "])
    assert normalize_columns(df).columns == ["index", "order_id", "sales_channel"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["Order ID", "order-id"]))
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1,)], ["--"]))
