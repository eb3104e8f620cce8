"""Cheap estimates for large play logs: distinct listeners, play-length quantiles, heavy-hitter songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import has_user
from encore.operators.sketches import distinct_estimate, heavy_hitters, quantiles
from encore.plans.events import plays
from encore.sources import tables as src


def approx_distinct_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct listeners per (artist, song) from HLL sketches."""
    p = plays(src.log_events(spark, base)).where(F.col("artist").isNotNull() & F.col("song").isNotNull() & has_user("user_id"))
    return p.groupBy("artist", "song").agg(distinct_estimate("user_id").alias("listeners_est"))


def approx_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile play length per level, with the exact value count."""
    p = plays(src.log_events(spark, base)).where(F.col("length").isNotNull())
    q = p.groupBy("level").agg(F.count(F.lit(1)).alias("n"), quantiles("length", [0.5, 0.9, 0.99]).alias("_q"))
    return q.select("level", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_songs(spark: SparkSession, base: str, share: float = 0.0045) -> DataFrame:
    """Songs with at least about half a percent of all plays (cut between 0.4% and 0.5%)."""
    p = plays(src.log_events(spark, base)).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    return heavy_hitters(p, ["artist", "song"], share).withColumnRenamed("count_est", "plays_est")
