"""Shared views of the raw log events used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_millis_to_ts
from encore.functions.text import has_user, user_id_int

NEXT_SONG = "NextSong"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exactly repeated rows (re-delivered files) collapsed to one copy.

    Nearly all rows are different, so they are dealt out before copies are looked for: a task that
    reads a large part of a file would otherwise hold all of its rows to find hardly any copy.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()


def with_time(df: DataFrame) -> DataFrame:
    """Adds ``t``: the event time as a zone-less timestamp, and ``d``: its date."""
    t = epoch_millis_to_ts("ts")
    return df.withColumn("t", t).withColumn("d", F.to_date(F.col("t")))


def plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == F.lit(NEXT_SONG))


def known_user(events: DataFrame) -> DataFrame:
    """Rows with a non-empty user id, plus ``uid`` as int."""
    return events.where(has_user("user_id")).withColumn("uid", user_id_int("user_id"))


def listener_text() -> F.Column:
    """The user id text where non-empty (for distinct-listener counts), else NULL."""
    return F.when(has_user("user_id"), F.col("user_id"))
