"""Calendar expressions over event times.

Event times arrive as epoch milliseconds and are kept as zone-less wall-clock
timestamps (``timestamp_ntz``), so every field below is independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis_to_ts(ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``ms`` milliseconds, as ``timestamp_ntz``; keeps the fraction."""
    return F.timestamp_add("MILLISECOND", _c(ms), F.expr(EPOCH))


def event_date(ms: Column | str) -> Column:
    """Calendar date of an epoch-millisecond event time."""
    return F.to_date(epoch_millis_to_ts(ms))


def ts_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23."""
    return F.hour(_c(ts))


def ts_day(ts: Column | str) -> Column:
    """Day of month, 1-31."""
    return F.dayofmonth(_c(ts))


def ts_week(ts: Column | str) -> Column:
    """Week of year counted in seven-day blocks from 1 January (1-53), not the ISO week."""
    return (F.floor((F.dayofyear(_c(ts)) - 1) / 7) + 1).cast("int")


def ts_month_name(ts: Column | str) -> Column:
    """Three-letter English month name, such as ``Nov``."""
    return F.date_format(_c(ts).cast("date"), "MMM")


def ts_year(ts: Column | str) -> Column:
    return F.year(_c(ts))


def ts_weekday_name(ts: Column | str, pad: int = 9) -> Column:
    """English weekday name, right-padded with blanks to ``pad`` characters (0: no padding)."""
    name = F.date_format(_c(ts).cast("date"), "EEEE")
    return F.rpad(name, pad, " ") if pad else name


def week_start(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    d = _c(date)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def calendar_fields(ts: Column | str) -> list[Column]:
    """The six calendar columns of the time dimension, in table order."""
    return [
        ts_hour(ts).alias("hour"),
        ts_day(ts).alias("day"),
        ts_week(ts).alias("week"),
        ts_month_name(ts).alias("month"),
        ts_year(ts).alias("year"),
        ts_weekday_name(ts).alias("weekday"),
    ]
