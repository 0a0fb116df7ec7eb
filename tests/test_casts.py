"""Edge values of the lenient casts and label rules, with ANSI mode on and off.

All inputs here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelflow.functions import casts, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, values, fn, dtype=StringType()):
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype, True)]))
    return [r[0] for r in df.select(fn(F.col("v"), dtype).alias("out")).collect()]


INT_CASES = {
    " 25 ": 25, "25.0": 25, "25.9": 25, "-3.7": -3, "+7": 7, "0": 0, "-0.5": 0,
    "1e2": None, "abc": None, "": None, "3000000000": None, "2147483647": 2147483647,
    "-2147483648": -2147483648, "1,299": None, "n/a": None, None: None,
}


def test_int_text(session):
    assert _apply(session, list(INT_CASES), casts.to_int) == list(INT_CASES.values())


def test_int_from_double(session):
    values = [37.7, -5.9, float("nan"), 5e9, -3e9, None, 2147483647.0]
    assert _apply(session, values, casts.to_int, DoubleType()) == [37, -5, None, None, None, None, 2147483647]


FLOAT_CASES = {" 7.5 ": 7.5, "1e2": 100.0, "0.27193361e8": 27193360.0, ".5": 0.5, "5.": 5.0,
               "NaN": None, "Infinity": None, "1.5f": None, "0x1p3": None, "abc": None, "": None,
               "1,299.00": None, "free": None}


def test_float_text(session):
    assert _apply(session, list(FLOAT_CASES), casts.to_float) == list(FLOAT_CASES.values())


BOOL_CASES = {"True": True, " T ": True, "yes": True, "1": True, "Y": True, " TRUE ": True,
              "no": False, "f": False, "0": False, "N": False, "False": False,
              "1.0": None, "on": None, "": None, "maybe": None, None: None}


def test_bool_text(session):
    assert _apply(session, list(BOOL_CASES), casts.to_bool) == list(BOOL_CASES.values())


DATE_CASES = {
    "2024-1-5": dt.date(2024, 1, 5), "2024-01-05 10:11:12": dt.date(2024, 1, 5),
    "2024-01-05T10:11:12": dt.date(2024, 1, 5), "2024-01": dt.date(2024, 1, 1), "2024": dt.date(2024, 1, 1),
    "01/05/2024": None, "2024-02-30": None, "2023-02-29": None, "2024-02-29": dt.date(2024, 2, 29),
    "bad": None, "": None, "2024-13-01": None, "19/07/2018": None, None: None,
}


def test_date_text(session):
    assert _apply(session, list(DATE_CASES), casts.to_date) == list(DATE_CASES.values())


def test_timestamp_text_is_utc(session):
    before = session.conf.get("spark.sql.session.timeZone")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        values = ["2024-01-05T10:11:12", "2024-01-05 10:11", "2024-01-05", "01/05/2024 10:11", "unknown",
                  "2024-01-05 25:00:00", ""]
        df = session.createDataFrame([(v,) for v in values], "v string")
        out = [r[0] for r in df.select(F.date_format(casts.to_timestamp_utc(F.col("v")), "yyyy-MM-dd HH:mm:ss")
                                       .alias("o")).collect()]
    finally:
        session.conf.set("spark.sql.session.timeZone", before)
    assert out[0] == "2024-01-05 05:11:12"
    assert out[1] == "2024-01-05 05:11:00"
    assert out[2] == "2024-01-04 19:00:00"
    assert out[3:] == [None, None, None, None]


def test_title_labels(spark):
    values = ["smart TV", " 4K", "new-york", "são paulo", " SAO PAULO ", "\tDesktop", "GAME  CONSOLE", "  "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = [r[0] for r in df.select(text.title_label(F.col("v"))).collect()]
    assert out == ["Smart Tv", "4k", "New-york", "São Paulo", "Sao Paulo", "\tdesktop", "Game  Console", ""]


def test_blank_to_null_keeps_padded_blanks(spark):
    df = spark.createDataFrame([("",), ("  ",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(text.blank_to_null(F.col("v"))).collect()] == [None, "  ", "x", None]
