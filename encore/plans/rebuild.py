"""Rebuild the star from stored staging tables, and erase users from every stored table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import user_id_int
from encore.plans import pipeline, star_jobs
from encore.plans.staging import stage_events
from encore.schema import LOG_EVENTS_STAGING, SONGPLAYS, SONGS_STAGING, USERS
from encore.sources import json_songs
from encore.sources import tables as src
from encore.warehouse import Warehouse

CUT_OFF = dt.datetime(2018, 12, 15, tzinfo=dt.timezone.utc)


def latest_songs(deliveries: DataFrame) -> DataFrame:
    """Staging rows of the last version of every song file; a file that doesn't load fails the consuming job."""
    last = deliveries.groupBy("song_file").agg(F.max_by("body", "modified_at").alias("body"))
    return json_songs.strict(json_songs.parse_files(last))


def rebuild_star(wh: Warehouse) -> None:
    """Write the five star tables anew from the stored staging tables, each in the place of its old version."""
    events, songs = wh.table(LOG_EVENTS_STAGING.name), wh.table(SONGS_STAGING.name)
    for name in pipeline.STAR_ORDER:
        pipeline.replace_table(wh, name, pipeline.star_rows(name, events, songs))


def changed_matches(events: DataFrame, old_songs: DataFrame, new_songs: DataFrame) -> DataFrame:
    """Played (artist, song) pairs whose matching song ids differ between two catalogues.

    The catalogues are compared first, so only pairs that changed are looked up among the events.
    """
    both = old_songs.withColumn("old", F.lit(True)).unionByName(new_songs.withColumn("old", F.lit(False)))
    ids = lambda chosen: F.sort_array(F.collect_list(F.when(chosen, F.col("song_id"))))
    matches = both.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song")).agg(
        ids(F.col("old")).alias("old_song_ids"), ids(~F.col("old")).alias("new_song_ids")
    )
    played = events.groupBy("artist", "song").agg(F.count("*").alias("events"))
    return matches.where("old_song_ids != new_song_ids").join(played, ["artist", "song"]).select(
        "artist", "song", "events", "old_song_ids", "new_song_ids"
    )


def rebuild_star_from_staging(spark: SparkSession, base: str, wh: Warehouse | None = None, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Stage the events and the song files known before ``cut_off``, then add the later song files and rebuild the star.

    Returns the played songs whose matches changed.
    """
    wh = wh or Warehouse.fresh(spark)
    deliveries = src.read(spark, base, "song_deliveries")
    before = F.col("modified_at") < F.timestamp_micros(F.lit(int(cut_off.timestamp()) * 1_000_000))
    pipeline.replace_table(wh, LOG_EVENTS_STAGING.name, stage_events(src.log_events(spark, base)))
    old_place, _ = pipeline.replace_table(wh, SONGS_STAGING.name, latest_songs(deliveries.where(before)))
    pipeline.replace_table(wh, SONGS_STAGING.name, latest_songs(deliveries))
    rebuild_star(wh)
    old_songs = spark.read.schema(SONGS_STAGING.struct).parquet(old_place)
    return changed_matches(wh.table(LOG_EVENTS_STAGING.name), old_songs, wh.table(SONGS_STAGING.name))


def erase_users(wh: Warehouse, users: DataFrame) -> list[str]:
    """Erase the users in column ``user_id`` from event staging, users and songplays.

    Their plays stay as those of the unknown user -1, without location and user agent, and every row keeps
    its id.  The tables are written anew.  Old folders that ``wh`` made itself are deleted; the others,
    which still hold the erased values, are returned for their owner to delete.
    """
    users = users.select("user_id").where("user_id IS NOT NULL").distinct()
    facts = wh.table(SONGPLAYS.name).join(users.withColumn("_gone", F.lit(True)), "user_id", "left")
    unless_gone = lambda column, instead: F.when(F.col("_gone"), F.lit(instead)).otherwise(F.col(column)).alias(column)
    changed = {"user_id": -1, "location": None, "user_agent": None}
    left = []
    # Event staging comes last, since ``users`` may be read from it.
    for spec, rows in (
        (SONGPLAYS, facts.select(*[unless_gone(c, changed[c]) if c in changed else c for c in SONGPLAYS.names])),
        (USERS, wh.table(USERS.name).join(users, "user_id", "left_anti").select(*USERS.names)),
        (LOG_EVENTS_STAGING, wh.table(LOG_EVENTS_STAGING.name).join(users, "user_id", "left_anti").select(*LOG_EVENTS_STAGING.names)),
    ):
        old = wh.location(spec.name)
        wh.replace(spec, rows)
        left.append(old)
    return [folder for folder in left if not wh.discard(folder)]


def erase_departed_users(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Refresh all tables, then erase the users who cancelled; returns songplays."""
    wh = wh or Warehouse.fresh(spark)
    star_jobs.full_refresh(spark, base, wh)
    gone = src.log_events(spark, base).where("page = 'Cancellation Confirmation'").select(user_id_int("user_id").alias("user_id"))
    erase_users(wh, gone)
    return wh.table(SONGPLAYS.name)
