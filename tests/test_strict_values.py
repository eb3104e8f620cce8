"""Values and lines that lenient parsing or the session's time zone would change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.numeric import text_truncated, truncate_whole, whole_text_value
from encore.operators.constraints import key_text
from encore.operators.matching import rtrim_blanks


def test_numbers_are_cut_not_rounded(spark):
    row = spark.range(1).select(
        truncate_whole(F.lit(218.99999999996)), truncate_whole(F.lit(-3.99999999999)), text_truncated(F.lit("218.99999999996"))
    ).first()
    assert [int(x) for x in row] == [218, -3, 218]


def test_digits_behind_the_point_count_with_an_exponent(spark):
    texts = {"1.23456789012e11": 123456789012, "-2.5E1": -25, "19e-1": 1, "1e30": None, "x": None}
    row = spark.range(1).select(*[text_truncated(F.lit(t)) for t in texts]).first()
    assert [x if x is None else int(x) for x in row] == list(texts.values())


def test_tiny_fractions_are_no_whole_numbers(spark):
    texts = {"1.00000000001": None, "1.0": 1, "1e3": 1000, "12": 12, "1.5": None}
    row = spark.range(1).select(*[whole_text_value(F.lit(t), "long") for t in texts]).first()
    assert list(row) == list(texts.values())


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_key_text_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = F.lit("2018-11-04 00:30:00.5").cast("timestamp_ntz")
        assert spark.range(1).select(key_text(t, T.TimestampNTZType())).first()[0] == "2018-11-04 00:30:00.500"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_only_blanks_are_trimmed(spark):
    assert list(spark.range(1).select(rtrim_blanks(F.lit("a  ")), rtrim_blanks(F.lit("a \n"))).first()) == ["a", "a \n"]
