"""Calendar fields from epoch milliseconds, and numeric truncation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from encore.functions.calendar import calendar_fields, epoch_millis_to_ts, week_start
from encore.functions.numeric import truncate_whole, whole_text_to_int

# epoch ms -> (hour, day, week, month, year, weekday padded to nine characters)
BOUNDARIES = [
    (1541105830796, 20, 1, 44, "Nov", 2018, "Thursday "),
    (1546300799999, 23, 31, 53, "Dec", 2018, "Monday   "),
    (1546300800000, 0, 1, 1, "Jan", 2019, "Tuesday  "),
    (1582977600000, 12, 29, 9, "Feb", 2020, "Saturday "),
    (1609459200000, 0, 1, 1, "Jan", 2021, "Friday   "),
    (-1, 23, 31, 53, "Dec", 1969, "Wednesday"),
]


def test_calendar_boundaries_ignore_session_zone(spark):
    df = spark.createDataFrame([(b[0],) for b in BOUNDARIES], "ms long")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = df.select("ms", epoch_millis_to_ts("ms").alias("ts")).select("ms", "ts", *calendar_fields("ts")).collect()
        got = {r.ms: (r.hour, r.day, r.week, r.month, r.year, r.weekday) for r in rows}
        for ms, *want in BOUNDARIES:
            assert got[ms] == tuple(want), (zone, ms)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_millisecond_fraction_kept(spark):
    r = spark.createDataFrame([(1541105830796,)], "ms long").select(epoch_millis_to_ts("ms").alias("t")).first()
    assert r.t == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2018, 11, 4),), (dt.date(2018, 11, 5),), (dt.date(2018, 12, 31),)], "d date")
    got = [r.w for r in df.select(week_start("d").alias("w")).collect()]
    assert got == [dt.date(2018, 10, 29), dt.date(2018, 11, 5), dt.date(2018, 12, 31)]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(218.93,), (-3.7,), (35.96,), (-33.87,), (None,), (0.999,)], "x double")
    assert [r.t for r in df.select(truncate_whole("x").alias("t")).collect()] == [
        Decimal(218), Decimal(-3), Decimal(35), Decimal(-33), None, Decimal(0)
    ]


def test_whole_text_to_int(spark):
    df = spark.createDataFrame([("39",), (" 7 ",), ("",), ("  ",), ("123.0",), ("abc",), ("1.5",), (None,), ("99999999999",)], "s string")
    v, bad = whole_text_to_int("s")
    got = [(r.v, r.bad) for r in df.select(v.alias("v"), bad.alias("bad")).collect()]
    assert got == [(39, False), (7, False), (None, False), (None, False), (123, False), (None, True), (None, True), (None, False), (None, True)]
