"""Check each append to the dimension tables for keys that are already stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.constraints import union_all
from encore.operators.key_record import KeyRecord
from encore.plans import star
from encore.plans.quality import name_date
from encore.plans.staging import stage_events
from encore.schema import SPECS
from encore.sources import json_songs
from encore.sources import tables as src
from encore.warehouse import Warehouse, checkpoint_root


def appended_keys(spark: SparkSession, base: str) -> DataFrame:
    """(append_date, table_name, key) for every row that the log files and song files add to a dimension.

    Log files are appended by the date in their name, song files by the UTC date of their delivery; each
    delivery of a song file adds its records anew.
    """
    events = stage_events(src.log_events(spark, base), keep=("log_file",), checked=False).withColumn("append_date", name_date("log_file"))
    delivered = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86_400).cast("int"))
    files = src.read(spark, base, "song_deliveries").withColumn("append_date", delivered)
    songs = json_songs.strict(json_songs.parse_files(files, path_col="append_date"), path_col="append_date", keep=("append_date",))
    rows = {"users": star.plays(events), "time": events.withColumnRenamed("ts", "start_time"), "songs": songs, "artists": songs}
    return union_all([
        df.select("append_date", F.lit(name).alias("table_name"), F.col(SPECS[name].primary_key).cast("string").alias("key"))
        for name, df in rows.items()
    ])


def audit_keys_per_append(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """New and already stored keys of every append: first the whole backlog at once, then the latest day as an append of its own."""
    wh = wh or Warehouse.fresh(spark)
    checkpoint_root(spark)
    # The keys are taken from the files once, for both checks.
    rows, record = appended_keys(spark, base).checkpoint(), KeyRecord(spark, wh.new_location("stored_keys"))
    latest = rows.agg(F.max("append_date")).first()[0]
    is_latest = F.coalesce(F.col("append_date") == F.lit(latest), F.lit(False))
    return record.check(rows.where(~is_latest)).union(record.check(rows.where(is_latest)))
