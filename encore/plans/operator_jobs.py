"""Each building block of the warehouse, run on its own over the raw tables.

These jobs expose the individual operators the star builds are made of (loads,
conversions, calendar fields, projections, the fact join, table commands and
layouts) so each can be checked, timed and reused in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.frames import literal_rows
from encore.functions.calendar import epoch_millis_to_ts, ts_day, ts_hour, ts_month_name, ts_week, ts_weekday_name, ts_year
from encore.functions.numeric import truncate_whole, whole_text_to_int
from encore.operators.matching import left_join_two_keys as join_two_keys
from encore.plans import pipeline, star
from encore.plans.layout_jobs import replicated, with_dimensions
from encore.plans.staging import stage_events, stage_songs
from encore.schema import ALL_TABLES, SPECS, TIME
from encore.sources import json_logs, json_songs
from encore.sources import tables as src
from encore.warehouse import Warehouse

# -- sources and sinks ------------------------------------------------------------


def load_json_paths(spark: SparkSession, base: str) -> DataFrame:
    """Raw log lines mapped through the JSONPaths list: each line's reason (NULL if it loads) and typed columns."""
    paths = json_logs.jsonpath_list(src.log_jsonpaths(spark, base))
    return json_logs.parse_lines(src.log_lines(spark, base), paths)


def load_json_auto(spark: SparkSession, base: str) -> DataFrame:
    """Raw song files read by key names: one row per object with its reason and typed columns."""
    return json_songs.parse_files(src.song_lines(spark, base))


def scan_prefix(spark: SparkSession, base: str, prefix: str = "log_data/2018/11/") -> DataFrame:
    """Raw log lines of every file under a path prefix, nested folders included.

    Over files in storage the same selection is ``encore.sources.files.log_file_lines(spark, prefix)``.
    """
    return src.log_lines(spark, base).where(F.col("file_path").startswith(prefix))


def coerce_on_load(spark: SparkSession, base: str) -> DataFrame:
    """Loaded log events converted to the staging types, without refusing any row."""
    return stage_events(src.log_events(spark, base), checked=False)


def scan_table(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Stage the catalogue into its table, then scan the table back in full."""
    wh = wh or Warehouse.fresh(spark)
    pipeline.append_table(wh, "songs_staging", stage_songs(src.song_records(spark, base)))
    return wh.table("songs_staging")


def append_positional(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """``INSERT ... SELECT`` by position: artists rows appended under the table's own column names."""
    wh = wh or Warehouse.fresh(spark)
    rows = star.artists_rows(stage_songs(src.song_records(spark, base), checked=False))
    positional = rows.toDF(*[f"c{i}" for i in range(len(rows.columns))])
    pipeline.append_table(wh, "artists", positional)
    return wh.table("artists")


def append_columns(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Insert into the fact's listed columns; the omitted id column is generated."""
    wh = wh or Warehouse.fresh(spark)
    ev = stage_events(src.log_events(spark, base), checked=False)
    so = stage_songs(src.song_records(spark, base), checked=False)
    pipeline.build_one(wh, "songplays", ev, so)
    return wh.table("songplays")


def _tables_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    rows = []
    for spec in ALL_TABLES:
        exists = wh.exists(spec.name)
        cols = [f"{f.name} {f.dataType.simpleString()}" for f in wh.table(spec.name).schema.fields] if exists else []
        rows.append((spec.name, exists, cols, wh.row_count(spec.name) if exists else None))
    return literal_rows(spark, rows, "table_name string, exists boolean, columns array<string>, row_count bigint")


def create_table(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Create the seven tables unless they exist; which exist, with their columns and rows."""
    wh = wh or Warehouse.fresh(spark)
    for spec in ALL_TABLES:
        wh.create(spec)
    pipeline.append_table(wh, "songs_staging", stage_songs(src.song_records(spark, base)))
    for spec in ALL_TABLES:
        wh.create(spec)  # a second create leaves existing tables and their rows alone
    return _tables_report(spark, wh)


def drop_table(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Drop every table if it exists (twice, to show the second drop is harmless)."""
    wh = wh or Warehouse.fresh(spark)
    wh.reset()
    pipeline.append_table(wh, "songs_staging", stage_songs(src.song_records(spark, base)))
    for _ in range(2):
        for spec in ALL_TABLES:
            wh.drop(spec.name)
    return _tables_report(spark, wh)


def reset_schema(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Stage the catalogue, then drop and recreate all seven tables: all exist and are empty."""
    wh = wh or Warehouse.fresh(spark)
    pipeline.append_table(wh, "songs_staging", stage_songs(src.song_records(spark, base)))
    wh.reset()
    return _tables_report(spark, wh)


def load_staging(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Append typed events, then songs, to the staging tables; rows added to each."""
    wh = wh or Warehouse.fresh(spark)
    done = pipeline.load_staging(wh, src.log_events(spark, base).drop("log_file"), src.song_records(spark, base).drop("song_file"))
    return literal_rows(spark, done, "table_name string, rows_added bigint")


# -- layouts ---------------------------------------------------------------------------


def layout_bucketed(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The time table written bucketed on start_time, read back."""
    wh = wh or Warehouse.fresh(spark)
    wh.replace(TIME, star.time_guarded(star.time_rows(stage_events(src.log_events(spark, base), checked=False))))
    return wh.table("time")


def layout_replicated(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The fact joined to the songs table broadcast whole to every task (after a size check)."""
    wh = wh or Warehouse.fresh(spark)
    ev = stage_events(src.log_events(spark, base), checked=False)
    so = stage_songs(src.song_records(spark, base), checked=False)
    for name in ("songplays", "songs"):
        wh.replace(SPECS[name], pipeline.star_rows(name, ev, so))
    songs = replicated(wh.table("songs").select(F.col("song_id").alias("_sid"), "title"))
    return with_dimensions(wh.table("songplays"), {"song_id": songs}).select("songplay_id", "start_time", "song_id", "title")


def layout_sorted(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """The songs table written with each file sorted by song_id, read back."""
    wh = wh or Warehouse.fresh(spark)
    wh.replace(SPECS["songs"], pipeline.star_rows("songs", None, stage_songs(src.song_records(spark, base), checked=False)))
    return wh.table("songs")


# -- projections, filters, joins and scalar functions -------------------------------------


def project(spark: SparkSession, base: str) -> DataFrame:
    """The songs projection of the catalogue, duplicates kept."""
    return star.songs_rows(stage_songs(src.song_records(spark, base), checked=False))


def rename_to_target(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue columns renamed to the artists table's names by position."""
    rows = stage_songs(src.song_records(spark, base), checked=False).select(
        "artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"
    )
    return rows.toDF("artist_id", "name", "location", "latitude", "longitude")


def filter_equals(spark: SparkSession, base: str) -> DataFrame:
    """Log events whose page is exactly ``NextSong`` (NULL pages dropped)."""
    return src.log_events(spark, base).where(F.col("page") == F.lit("NextSong"))


def left_join_two_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every log event with the song and artist ids of each catalogue row equal on artist and title."""
    ev = src.log_events(spark, base)
    return join_two_keys(ev, src.song_records(spark, base))


def null_default(spark: SparkSession, base: str) -> DataFrame:
    """Each event's user id as int, with -1 for a missing user."""
    uid = whole_text_to_int("user_id")[0]
    return src.log_events(spark, base).select("user_id", F.coalesce(uid, F.lit(-1)).alias("user_key"))


def epoch_millis_to_timestamp(spark: SparkSession, base: str) -> DataFrame:
    """Each event's epoch milliseconds and its zone-less timestamp."""
    return src.log_events(spark, base).select("ts", epoch_millis_to_ts("ts").alias("start_time"))


def _times(spark: SparkSession, base: str) -> DataFrame:
    return src.log_events(spark, base).select("ts", epoch_millis_to_ts("ts").alias("t"))


def hour_of_event(spark: SparkSession, base: str) -> DataFrame:
    return _times(spark, base).select("ts", ts_hour("t").alias("hour"))


def day_of_event(spark: SparkSession, base: str) -> DataFrame:
    return _times(spark, base).select("ts", ts_day("t").alias("day"))


def week_of_event(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day blocks from 1 January, with the ISO week for comparison."""
    return _times(spark, base).select("ts", ts_week("t").alias("week"), F.weekofyear("t").alias("iso_week"))


def month_name_of_event(spark: SparkSession, base: str) -> DataFrame:
    return _times(spark, base).select("ts", ts_month_name("t").alias("month"))


def year_of_event(spark: SparkSession, base: str) -> DataFrame:
    return _times(spark, base).select("ts", ts_year("t").alias("year"))


def weekday_name_of_event(spark: SparkSession, base: str) -> DataFrame:
    return _times(spark, base).select("ts", ts_weekday_name("t").alias("weekday"))


def cast_text_to_int(spark: SparkSession, base: str) -> DataFrame:
    """Text user ids parsed as int, with whether the text failed to convert."""
    v, bad = whole_text_to_int("user_id")
    return src.log_events(spark, base).select("user_id", v.alias("user_id_int"), bad.alias("bad"))


def numeric_scale_zero(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue durations and coordinates truncated toward zero to whole numbers."""
    r = src.song_records(spark, base)
    return r.select(
        "song_id", "duration", truncate_whole("duration").alias("duration_whole"),
        truncate_whole("artist_latitude").alias("latitude_whole"), truncate_whole("artist_longitude").alias("longitude_whole"),
    )
