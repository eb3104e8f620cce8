"""Counts per event day, published two days later and kept right as late and re-written log files arrive.

The stream keeps how many rows each version of each file has on each day: far fewer rows than the
logs.  A day's published counts come from the versions written before the day's publication, its current
counts from the last version of every file.  Each micro-batch adds its versions and publishes the days that
they touch again, so a replayed batch repeats nothing and no day is ever recounted from the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources import json_logs
from encore.streaming.core import batch_sink, file_stream, run_available, sink_rows, write_batch

DELIVERIES = "file_path string, modified_at timestamp, line_no int, body string"
COUNTS = ("events_before", "plays_before", "events_after", "plays_after")
DAY_COUNTS = f"event_date date, {', '.join(f'{c} long' for c in COUNTS)}, batch_id long"


def version_counts(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Rows and plays of each file version on each day; every version also has a row without a day."""
    events = json_logs.strict(json_logs.parse_lines(lines, paths, keep=("modified_at",)), keep=("file_path", "modified_at"))
    days = events.where("ts IS NOT NULL").groupBy("file_path", "modified_at", F.to_date("ts").alias("event_date")).agg(
        F.count("*").alias("events"), F.count_if(F.col("page") == "NextSong").alias("plays")
    )
    versions = lines.select("file_path", "modified_at").distinct()
    return days.union(versions.selectExpr("file_path", "modified_at", "CAST(NULL AS DATE)", "0L", "0L"))


def day_counts(counts: DataFrame, publish_after_days: int = 2) -> DataFrame:
    """Each day's rows and plays as published (before) and by the last version of every file (after)."""
    of_file = Window.partitionBy("file_path").orderBy("modified_at")
    versions = counts.select("file_path", "modified_at").distinct().withColumn("next_at", F.lead("modified_at").over(of_file))
    published_at = F.timestamp_seconds((F.unix_date("event_date") + publish_after_days).cast("long") * 86_400)
    before = (F.col("modified_at") < published_at) & (F.col("next_at").isNull() | (F.col("next_at") >= published_at))
    total = lambda of, column: F.coalesce(F.sum(F.when(of, F.col(column))), F.lit(0)).cast("long")
    return counts.where("event_date IS NOT NULL").join(versions, ["file_path", "modified_at"]).groupBy("event_date").agg(*[
        total(of, column).alias(f"{column}_{name}")
        for name, of in (("before", before), ("after", F.col("next_at").isNull())) for column in ("events", "plays")
    ])


def stream_late_rows(spark: SparkSession, landing: str, paths: list[str], out: str, max_files: int = 8) -> DataFrame:
    """Process all log deliveries that have landed; every day's counts as published and as they are now.

    Can be stopped and run again at any time.  A line that doesn't load stops the stream.
    """
    counts_path, days_path = f"{out}/version_counts", f"{out}/published_days"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(version_counts(batch, paths), counts_path, batch_id)
        known = batch_sink(spark, counts_path).read().where(F.col("batch_id") <= batch_id)
        changed_files = known.where(F.col("batch_id") == batch_id).select("file_path").distinct()
        days = known.join(changed_files, "file_path", "left_semi").select("event_date").distinct()
        write_batch(day_counts(known).join(days, "event_date", "left_semi"), days_path, batch_id)

    run_available(file_stream(spark, landing, DELIVERIES, max_files), f"{out}/_checkpoint_late_rows", handle)
    published = sink_rows(spark, days_path, DAY_COUNTS, keep_batch=True)
    last = published.groupBy("event_date").agg(F.max_by(F.struct(*COUNTS), "batch_id").alias("last")).select("event_date", "last.*")
    return last.where("events_before > 0 OR events_after > 0")
