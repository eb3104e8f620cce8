"""Runnable star-schema jobs over a folder of raw input tables.

Each job reads the raw tables it needs from ``base`` (log events and catalogue
records as loaded from the app's files), writes its tables into a warehouse
(a fresh one unless given) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.frames import literal_rows
from encore.operators.identity import dense_ids
from encore.plans import pipeline, star
from encore.plans.staging import stage_events, stage_songs
from encore.schema import SONGPLAYS, SONGS, TIME, TableSpec, with_decimal
from encore.sources import tables as src
from encore.warehouse import Warehouse


def _staged(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return stage_events(src.log_events(spark, base), checked=False), stage_songs(src.song_records(spark, base), checked=False)


def _one(spark: SparkSession, base: str, name: str, wh: Warehouse | None) -> DataFrame:
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    pipeline.build_one(wh, name, ev, so)
    return wh.table(name)


def build_songplays(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The songplays fact: every staged event left-joined to the catalogue on artist and title."""
    return _one(spark, base, "songplays", wh)


def build_users(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The users dimension: one row per play event with the user's names, gender and level."""
    return _one(spark, base, "users", wh)


def build_songs(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The songs dimension: one row per catalogue record, whole-second durations."""
    return _one(spark, base, "songs", wh)


def build_artists(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The artists dimension: one row per catalogue record, whole-degree coordinates."""
    return _one(spark, base, "artists", wh)


def build_time(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The time dimension: each staged event's time with six calendar fields."""
    return _one(spark, base, "time", wh)


def build_star(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Append all five star tables in order; one row per table with the rows it added."""
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    done = pipeline.build_star(wh, ev, so)
    return literal_rows(spark, done, "table_name string, rows_added bigint")


def full_refresh(spark: SparkSession, base: str, wh: Warehouse | None = None, run_id: str | None = None) -> DataFrame:
    """Reset all seven tables, stage both inputs once, build the star; final row counts."""
    wh = wh or Warehouse.fresh(spark)
    raw_events = src.log_events(spark, base).drop("log_file")
    raw_songs = src.song_records(spark, base).drop("song_file")
    return pipeline.full_refresh(spark, wh, raw_events, raw_songs, run_id=run_id)


def stage_log_events(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Typed event staging: epoch ms to timestamps, text ids to int, lengths truncated."""
    wh = wh or Warehouse.fresh(spark)
    pipeline.append_table(wh, "log_events_staging", stage_events(src.log_events(spark, base)))
    return wh.table("log_events_staging")


def stage_song_records(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Typed catalogue staging: durations and coordinates truncated to whole numbers."""
    wh = wh or Warehouse.fresh(spark)
    pipeline.append_table(wh, "songs_staging", stage_songs(src.song_records(spark, base)))
    return wh.table("songs_staging")


FACT_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def assign_identity(spark: SparkSession, base: str) -> DataFrame:
    """The fact with dense, repeatable ids 0..n-1 in the order of all its columns, NULLs first."""
    ev, so = _staged(spark, base)
    rows = star.songplays_rows(ev, so)
    return dense_ids(rows, "songplay_id", [F.col(c).asc_nulls_first() for c in FACT_ORDER])


def songplays_plays_only(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The fact built from song plays only (page ``NextSong``)."""
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    pipeline.append_table(wh, "songplays", star.songplays_guarded(star.songplays_rows(ev, so, plays_only=True)))
    return wh.table("songplays")


def match_ignore_trailing_blanks(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The fact with artist and title compared after removing trailing spaces on both sides."""
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    rows = star.songplays_rows(ev, so, ignore_trailing_blanks=True)
    pipeline.append_table(wh, "songplays", star.songplays_guarded(rows))
    return wh.table("songplays")


def songs_exact_duration(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The songs dimension keeping durations to five decimal places."""
    wh = wh or Warehouse.fresh(spark)
    spec: TableSpec = with_decimal(SONGS, "duration", T.DecimalType(18, 5))
    rows = star.songs_guarded(star.songs_exact_rows(src.song_records(spark, base)))
    wh.replace(spec, rows)
    return wh.table("songs")


def time_distinct(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The time dimension with one row per distinct event time."""
    wh = wh or Warehouse.fresh(spark)
    ev = stage_events(src.log_events(spark, base), checked=False)
    wh.replace(TIME, star.distinct_time_rows(ev))
    return wh.table("time")
