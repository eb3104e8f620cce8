"""Storage layout jobs: co-located fact and time tables, replicated dimensions, sorted files.

* The fact and the time dimension are bucketed on ``start_time`` with the
  same bucket count, so their join reads matching buckets side by side with no
  shuffle.
* The small song and artist dimensions are broadcast to every task of the
  fact join, but only after their size is checked; beyond the limit the join
  falls back to a shuffled join.
* Every stored file is sorted by its table's sort key, so Parquet min/max
  statistics let key-range scans skip row groups.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.frames import literal_rows
from encore.plans import pipeline
from encore.plans.star_jobs import _staged
from encore.schema import SONGPLAYS, SPECS, TIME, Layout
from encore.warehouse import Warehouse

# Bytes assumed per value when sizing a table for broadcast: text is the wide case.
STRING_WIDTH, DECIMAL_WIDTH, OTHER_WIDTH = 64, 16, 8


def estimated_bytes(df: DataFrame) -> int:
    """Row count times an estimated row width (one small count over the stored table)."""
    width = 0
    for f in df.schema.fields:
        name = f.dataType.typeName()
        width += STRING_WIDTH if name == "string" else DECIMAL_WIDTH if name == "decimal" else OTHER_WIDTH
    return df.count() * width


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (``-1`` disables broadcasts)."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", raw)
    if not m:
        return 10 << 20
    return int(m.group(1)) * {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}[m.group(2)]


def replicated(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its estimated size is within ``limit`` bytes."""
    lim = broadcast_limit(df.sparkSession) if limit is None else limit
    return F.broadcast(df) if lim > 0 and estimated_bytes(df) <= lim else df


def with_dimensions(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``fact`` left-joined to each dimension, whose first column equals the fact's column that names it.

    Plays without any of these keys match nothing and stay out of the joins: a join that moves
    rows by key would bring all of them, most of the fact, to one task.
    """
    keyed = F.coalesce(*dimensions).isNotNull()
    joined, unmatched = fact.where(keyed), fact.where(~keyed)
    for key, dimension in dimensions.items():
        own, *others = dimension.columns
        joined = joined.join(dimension, joined[key] == dimension[own], "left").drop(own)
        unmatched = unmatched.select("*", *[F.lit(None).cast(dimension.schema[c].dataType).alias(c) for c in others])
    return joined.unionByName(unmatched)


def songplays_with_calendar(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Fact rows joined to the time dimension on ``start_time`` through co-located buckets."""
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    by_time = Layout(bucket_key="start_time", sort_key="start_time")
    fact = dataclasses.replace(SONGPLAYS, layout=by_time)
    wh.replace(fact, pipeline.star_rows("songplays", ev, so))
    wh.replace(dataclasses.replace(TIME, layout=by_time), pipeline.star_rows("time", ev, so))
    # A sort-merge join over matching buckets: no shuffle at any size, and no
    # broadcast of a time table that grows with the events.
    sp, tm = wh.table("songplays").hint("merge"), wh.table("time")
    return sp.join(tm, "start_time").select(
        "start_time", sp.user_id, sp.song_id, sp.level, "hour", "day", "week", "month", tm.year, "weekday"
    )


def songplays_enriched(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Fact rows left-joined to the replicated songs and artists dimensions."""
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    for name in ("songplays", "songs", "artists"):
        wh.replace(SPECS[name], pipeline.star_rows(name, ev, so))
    sp = wh.table("songplays")
    songs = replicated(wh.table("songs").select(F.col("song_id").alias("_sid"), "title", "duration"))
    artists = replicated(wh.table("artists").select(F.col("artist_id").alias("_aid"), F.col("name").alias("artist_name")))
    return with_dimensions(sp, {"song_id": songs, "artist_id": artists}).select(
        "start_time", "user_id", "song_id", "artist_id", "title", "duration", "artist_name"
    )


def write_sorted_dimensions(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Write the five star tables with every stored file sorted by the table's sort key."""
    wh = wh or Warehouse.fresh(spark)
    ev, so = _staged(spark, base)
    out = []
    for name in pipeline.STAR_ORDER:
        _, n = pipeline.replace_table(wh, name, pipeline.star_rows(name, ev, so))
        out.append((name, SPECS[name].layout.sort_key, n))
    return literal_rows(spark, out, "table_name string, sort_column string, row_count bigint")

