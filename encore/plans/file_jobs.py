"""The refresh from raw files in storage: JSON logs through a JSONPaths file, JSON song files, then the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans import pipeline
from encore.schema import ALL_TABLES
from encore.sources import files, json_logs, json_songs
from encore.warehouse import Warehouse


def star_from_files(
    spark: SparkSession, log_prefix: str, song_prefix: str, jsonpaths_file: str, wh: Warehouse | None = None
) -> DataFrame:
    """Load every file under both prefixes, nested folders included, and build the five star tables; returns songplays.

    The tables are reset first, so a second run gives the same rows.  One bad record in any file
    stops the run before a star table is written.
    """
    wh = wh or Warehouse.fresh(spark)
    paths = files.jsonpaths_of_file(spark, jsonpaths_file)
    wh.reset(ALL_TABLES)
    lines = files.log_records(spark, log_prefix)
    pipeline.append_table(wh, "log_events_staging", json_logs.strict(json_logs.parse_lines(lines, paths)))
    # A task opens few song files, so their texts are gathered first: the table would get a file from each task.
    songs = json_songs.parse_files(files.song_file_texts(spark, song_prefix).hint("rebalance"))
    pipeline.append_table(wh, "songs_staging", json_songs.strict(songs))
    pipeline.build_star(wh, wh.table("log_events_staging"), wh.table("songs_staging"))
    return wh.table("songplays")
