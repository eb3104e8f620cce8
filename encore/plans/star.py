"""Star-schema builds: the songplays fact and the users, songs, artists and time dimensions.

Each ``*_rows`` function is a pure transformation from staged DataFrames to the
table's rows, in table column order; ``*_guarded`` adds the checks that make
the writing job fail, without writing, on rows the table must refuse.
Builders read the staged inputs once each and use only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import calendar_fields
from encore.functions.numeric import round_scale
from encore.operators.constraints import guard
from encore.operators.identity import sparse_ids
from encore.operators.matching import left_join_two_keys, rtrim_blanks
from encore.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

NEXT_SONG = "NextSong"


def plays(staged_events: DataFrame) -> DataFrame:
    """Song-play events: page exactly ``NextSong``."""
    return staged_events.where(F.col("page") == F.lit(NEXT_SONG))


def songplays_rows(
    staged_events: DataFrame,
    staged_songs: DataFrame,
    plays_only: bool = False,
    ignore_trailing_blanks: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Fact rows without ids: every event joined to each catalogue row with equal artist and title.

    An event with no match keeps one row with NULL ``song_id`` and ``artist_id``;
    a missing user becomes -1.  ``plays_only`` keeps only ``NextSong`` events;
    ``ignore_trailing_blanks`` compares keys with trailing spaces removed.  Event columns
    in ``keep`` follow the fact's own.
    """
    ev = plays(staged_events) if plays_only else staged_events
    ev = ev.select("ts", "user_id", "level", "session_id", "location", "user_agent", "artist", "song", *keep)
    key_fn = rtrim_blanks if ignore_trailing_blanks else None
    joined = left_join_two_keys(ev, staged_songs, key_fn=key_fn)
    return joined.select(
        F.col("ts").alias("start_time"),
        F.coalesce(F.col("user_id"), F.lit(-1)).cast("int").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
        *keep,
    )


def songplays_guarded(rows: DataFrame, base: int | Column = 0) -> DataFrame:
    """Fact rows with distinct ids from ``base``; a NULL start time fails the write."""
    checked = guard(rows, SONGPLAYS.name, not_null=["start_time", "user_id"])
    return sparse_ids(checked, "songplay_id", base)


def users_rows(staged_events: DataFrame) -> DataFrame:
    """One row per play event (no deduplication): id, names, gender and level at that moment."""
    return plays(staged_events).select("user_id", "first_name", "last_name", "gender", "level")


def users_guarded(rows: DataFrame) -> DataFrame:
    return guard(
        rows,
        USERS.name,
        not_null=["first_name", "last_name", "gender", "level"],
        max_bytes={"first_name": 100, "last_name": 100, "gender": 10, "level": 10},
    )


def songs_rows(staged_songs: DataFrame) -> DataFrame:
    """One row per catalogue record: id, title, artist id, year, duration."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration")


def songs_exact_rows(song_records: DataFrame, scale: int = 5) -> DataFrame:
    """Songs with fractional durations kept, rounded half away from zero to ``scale`` places."""
    return song_records.select(
        "song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), round_scale("duration", scale).alias("duration")
    )


def songs_guarded(rows: DataFrame) -> DataFrame:
    return guard(
        rows,
        SONGS.name,
        not_null=["song_id", "title", "artist_id", "duration"],
        max_bytes={"title": 100},
    )


def artists_rows(staged_songs: DataFrame) -> DataFrame:
    """One row per catalogue record: artist id, name, location and whole-degree coordinates."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def artists_guarded(rows: DataFrame) -> DataFrame:
    return guard(rows, ARTISTS.name, not_null=["artist_id", "name"], max_bytes={"name": 100, "location": 100})


def time_rows(staged_events: DataFrame) -> DataFrame:
    """One row per staged event: its time and six calendar fields."""
    return staged_events.select(F.col("ts").alias("start_time"), *calendar_fields("ts"))


def time_guarded(rows: DataFrame) -> DataFrame:
    return guard(rows, TIME.name, not_null=["start_time"])


def distinct_time_rows(staged_events: DataFrame) -> DataFrame:
    """One row per distinct non-NULL event time.

    Distinct times are found before the calendar fields are computed, and the
    aggregation combines map-side, so a timestamp shared by many events costs
    one row per task.
    """
    times = staged_events.select(F.col("ts").alias("start_time")).where(F.col("start_time").isNotNull()).distinct()
    return times.select("start_time", *calendar_fields("start_time"))


def latest_users_rows(staged_events: DataFrame) -> DataFrame:
    """One row per known user from their latest play (ties broken on level, then names and gender)."""
    p = plays(staged_events).where(F.col("user_id").isNotNull())
    key = F.struct("ts", "level", "first_name", "last_name", "gender")
    return p.groupBy("user_id").agg(F.max(key).alias("_k")).select(
        "user_id", "_k.first_name", "_k.last_name", "_k.gender", "_k.level"
    )
