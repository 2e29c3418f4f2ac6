"""Scalar rules of typing and cleaning, including NULL and malformed input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobgrid.functions import (
    words,
    annual_salary,
    clean_title,
    epoch_to_timestamp,
    is_decimal_text,
    label_key,
    null_placeholder,
    numeric_flag,
    to_boolean,
    to_integer,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,cleaned",
    [
        ("[Urgent] Nurse {nights}", " NURSE "),
        ("a (b (c) d) e", "A  D) E"),
        ("x [a (b] c) y", "X  C) Y"),
        ("open (paren", "OPEN (PAREN"),
        ("(all)", ""),
        ("Café", "CAFÉ"),
        ("straße", "STRASSE"),
        ("Data Engineer (Remote)", "DATA ENGINEER "),
        (None, None),
    ],
)
def test_clean_title(spark, raw, cleaned):
    assert one(spark, clean_title, raw) == cleaned


@pytest.mark.parametrize(
    "raw,value",
    [("77.0", 77), ("007", 7), (" 7 ", 7), ("22.5", 23), ("-22.5", -23), ("22.49", 22), ("1.69E+12", 1690000000000), (None, None)],
)
def test_to_integer(spark, raw, value):
    assert one(spark, to_integer, raw) == value


@pytest.mark.parametrize("raw", ["Acme", ""])
def test_to_integer_rejects_text(spark, raw):
    with pytest.raises(Exception):
        one(spark, to_integer, raw)


def test_epoch_millis_is_utc_wall_clock_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, epoch_to_timestamp, "1700000000123") == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
            assert one(spark, epoch_to_timestamp, "1.7E+12") == dt.datetime(2023, 11, 14, 22, 13, 20)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_seconds(spark):
    got = one(spark, lambda c: epoch_to_timestamp(c, "SECOND"), "1700000000")
    assert got == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert one(spark, epoch_to_timestamp, "1700000000") == dt.datetime(1970, 1, 20, 16, 13, 20)


@pytest.mark.parametrize("raw,flag", [("1.0", True), ("1", True), ("0", False), ("2", False), (None, None)])
def test_numeric_flag(spark, raw, flag):
    assert one(spark, numeric_flag, raw) is flag


@pytest.mark.parametrize("raw,flag", [("1", True), ("YES", True), ("n", False), ("t", True), ("False", False), (None, None)])
def test_to_boolean(spark, raw, flag):
    assert one(spark, to_boolean, raw) is flag


@pytest.mark.parametrize("raw", ["on", "1.0"])
def test_to_boolean_rejects(spark, raw):
    with pytest.raises(Exception):
        one(spark, to_boolean, raw)


def test_placeholder_and_labels(spark):
    assert one(spark, null_placeholder, "0") is None
    assert one(spark, null_placeholder, " 0") == " 0"
    assert one(spark, null_placeholder, "00") == "00"
    assert one(spark, label_key, "  Retail ") == "RETAIL"


def test_decimal_text(spark):
    assert one(spark, is_decimal_text, "-1.5e3") is True
    assert one(spark, is_decimal_text, "12a") is False


def test_annual_salary(spark):
    df = spark.createDataFrame([(10, "HOURLY"), (10, "BIWEEKLY"), (10, "DAILY")], "a bigint, p string")
    got = [r[0] for r in df.select(annual_salary("a", "p")).collect()]
    assert got == [20800, 260, None]


def test_words_are_found_before_lower_casing(spark):
    found = spark.range(1).select(words(F.lit("İzmir, ÉTÉ 42x")).alias("w")).first()["w"]
    assert found == ["i\u0307zmir", "été", "42x"]
