"""Scalar functions: defaults, id cleaning, name building and date parts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from starforge import functions as sf


def test_clean_id_rounds_half_away_from_zero_and_defaults(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (7.0,), (2.5,), (-2.5,), (2.4,)],
                               StructType([StructField("x", DoubleType())]))
    got = [r[0] for r in df.select(sf.clean_id("x", DoubleType())).collect()]
    assert got == [0, 0, 7, 3, -3, 2]


def test_clean_id_fails_outside_32_bits(spark):
    df = spark.createDataFrame([(3e9,)], StructType([StructField("x", DoubleType())]))
    with pytest.raises(Exception):
        df.select(sf.clean_id("x", DoubleType())).collect()


def test_full_name_keeps_space_and_strict_gives_null(spark):
    df = spark.createDataFrame([("a", None), (None, "b"), ("", "c"), (" X ", "y")],
                               StructType([StructField("f", StringType()),
                                           StructField("l", StringType())]))
    loose = [r[0] for r in df.select(sf.full_name("f", "l")).collect()]
    strict = [r[0] for r in df.select(sf.full_name("f", "l", strict=True)).collect()]
    assert loose == ["a ", " b", " c", " X  y"]
    assert strict == [None, None, " c", " X  y"]


def test_unknown_default_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",)], StructType([StructField("s", StringType())]))
    assert [r[0] for r in df.select(sf.default_string("s")).collect()] == ["UNKNOWN", "", "  "]


def test_month_name_and_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 5),)], "d date")
    got = df.select(sf.date_month_name("d"), sf.date_key("d"), sf.date_day("d"),
                    sf.date_month("d"), sf.date_year("d")).collect()
    assert [tuple(r) for r in got] == [("December", 20241230, 30, 12, 2024),
                                       ("January", 20210105, 5, 1, 2021)]


def test_cast_to_date_drops_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 59, 59),)],
                               StructType([StructField("ts", TimestampNTZType())]))
    assert df.select(sf.cast_to_date("ts")).first()[0] == dt.date(2024, 3, 1)


def test_cast_decimal_keeps_fraction(spark):
    df = spark.createDataFrame([(1.5,)], "x double")
    assert df.select(sf.cast_decimal("x", 19, 4)).first()[0] == decimal.Decimal("1.5000")


def test_checked_int_fails_even_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([(5_000_000_000,)], "x long")
        with pytest.raises(Exception, match="32-bit"):
            df.select(sf.checked_int("x")).collect()
        assert spark.createDataFrame([(7,)], "x long").select(sf.checked_int("x")).first()[0] == 7
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
