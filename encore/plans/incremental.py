"""Incremental and restartable loads of log files.

* ``append_star_batch`` appends a later batch of log files to an existing fact,
  continuing its ids above the current maximum.
* ``incremental_file_load`` stages only files listed after a watermark; staging
  is partitioned by the date in the file name, and each partition touched by
  new or re-written files gets a new recorded version, so a re-written file
  replaces its earlier rows and nothing else is touched (or deleted).
* ``file_load_exactly_once`` loads files in arrival order in batches.  A
  recorded plan fixes each file's batch, every batch is stored as its own
  recorded version, and readers take one version per batch, so any stop and
  restart stages each file exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.frames import literal_rows
from encore.operators.identity import dense_ids
from encore.plans import pipeline
from encore.plans.quality import name_date
from encore.plans.staging import stage_events, stage_songs
from encore.sources import tables as src
from encore.versioned import VersionedFolder
from encore.warehouse import Warehouse

STAGED_COLS = [
    "artist", "auth", "first_name", "gender", "item_in_session", "last_name", "length", "level", "location",
    "method", "page", "registration", "session_id", "song", "status", "ts", "user_agent", "user_id",
]


def append_star_batch(spark: SparkSession, base: str, wh: Warehouse | None = None, split: str = "2018-12-01") -> DataFrame:
    """Fact from files dated before ``split``, then the later files appended with higher ids."""
    wh = wh or Warehouse.fresh(spark)
    raw = src.log_events(spark, base).withColumn("_fd", name_date("log_file"))
    songs = stage_songs(src.song_records(spark, base), checked=False)
    first = raw.where(F.col("_fd") < F.lit(split)).drop("_fd")
    later = raw.where(~(F.col("_fd") < F.lit(split)) | F.col("_fd").isNull()).drop("_fd")
    for batch in (first, later):
        pipeline.build_one(wh, "songplays", stage_events(batch, checked=False), songs)
    return wh.table("songplays")


# -- watermark-driven loads ---------------------------------------------------------

def _utc(ts: dt.datetime) -> F.Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(ts.timestamp() * 1_000_000)))


def staged_by_file(events: DataFrame) -> DataFrame:
    """Typed staging columns with the source file and its name date (the partition column)."""
    return stage_events(events, keep=("log_file",)).withColumn("file_date", name_date("log_file"))


def incremental_load(spark: SparkSession, events: DataFrame, arrivals: DataFrame, staging: VersionedFolder,
                     after: dt.datetime | None, upto: dt.datetime | None = None) -> tuple[DataFrame, dt.datetime | None]:
    """Stage files listed in (``after``, ``upto``] into date-partitioned staging.

    Every date partition touched by a new or re-written file gets a new
    version: its other files' rows plus the new rows.  Returns the new files'
    list and the new watermark (the latest listing seen).
    """
    window = arrivals
    if after is not None:
        window = window.where(F.col("modified_at") > _utc(after))
    if upto is not None:
        window = window.where(F.col("modified_at") <= _utc(upto))
    new_files = window.select(F.col("file_path").alias("log_file")).distinct()
    rows = staged_by_file(events.join(new_files, "log_file", "left_semi"))
    current = staging.read()
    if current is not None:
        dates = rows.select("file_date").distinct()
        kept = current.join(dates, "file_date", "left_semi").join(new_files, "log_file", "left_anti")
        rows = kept.select(*rows.columns).unionByName(rows)
    staging.write(rows)
    mark = window.agg(F.max("modified_at")).first()[0]
    return new_files, mark


def incremental_file_load(spark: SparkSession, base: str, wh: Warehouse | None = None,
                          watermark: dt.datetime = dt.datetime(2018, 12, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Stage files listed up to the watermark, then load only files listed after it.

    Returns the rows the second load staged (log_file plus the staging columns).
    The watermark reached is recorded in a small progress table beside the data.
    """
    wh = wh or Warehouse.fresh(spark)
    events, arrivals = src.log_events(spark, base), src.file_arrivals(spark, base)
    path = wh.new_location("log_events_by_file")
    staging = VersionedFolder(spark, path, "file_date")
    incremental_load(spark, events, arrivals, staging, None, watermark)
    new_files, mark = incremental_load(spark, events, arrivals, staging, watermark)
    literal_rows(spark, [(watermark, mark)], "previous timestamp, reached timestamp").write.mode("append").parquet(f"{path}/watermarks")
    return staging.read().join(new_files, "log_file", "left_semi").select("log_file", *STAGED_COLS)


# -- exactly-once file loading ----------------------------------------------------------

def file_plan(events: DataFrame, arrivals: DataFrame, batch_files: int) -> DataFrame:
    """Each log file with its arrival order and batch number (files without listings go last)."""
    first = arrivals.groupBy(F.col("file_path").alias("log_file")).agg(F.min("modified_at").alias("first_seen"))
    files = events.select("log_file").distinct().join(first, "log_file", "left")
    order = [F.col("first_seen").asc_nulls_last(), F.col("log_file")]
    seq = dense_ids(files, "seq", order)
    return seq.withColumn("batch", (F.col("seq") / batch_files).cast("long"))


def load_files_in_order(spark: SparkSession, events: DataFrame, arrivals: DataFrame, root: str,
                        batch_files: int = 32, max_batches: int | None = None, batch_limit: int = 256) -> bool:
    """Load pending batches in arrival order into ``root``/staging; True when all are done.

    Batches hold at least ``batch_files`` files, and more when needed to keep
    the number of batches within ``batch_limit`` (each batch is one job).  The
    plan (each file's batch), the landed rows and each staged batch are stored
    as recorded versions, so a restart reuses the plan, skips recorded batches
    and stores a fresh version of an interrupted one.  ``max_batches`` bounds
    one run (a scheduler slot); calling again resumes.
    """
    plan_store = VersionedFolder(spark, f"{root}/plan", "plan_id")
    landing = VersionedFolder(spark, f"{root}/landing", "batch")
    staging = VersionedFolder(spark, f"{root}/staging", "batch")
    plan = plan_store.read()
    if plan is None:
        n_files = events.select("log_file").distinct().count()
        size = max(batch_files, -(-n_files // batch_limit))
        plan_store.write(file_plan(events, arrivals, size).withColumn("plan_id", F.lit(0)), keys=[0])
        plan = plan_store.read()
    # One value per batch: bounded by ``batch_limit``.
    batches = [r[0] for r in plan.select("batch").distinct().orderBy("batch").collect()]
    if len(landing.keys()) < len(batches):
        # The rows of a batch come together first, else every task would add a file to every batch.
        landing.write(events.join(plan.select("log_file", "batch"), "log_file").hint("rebalance", "batch"), keys=batches)
    landed = landing.read()
    done = {int(k) for k in staging.keys()}
    ran = 0
    for b in batches:
        if b in done:
            continue
        if max_batches is not None and ran >= max_batches:
            return False
        rows = landed.where(F.col("batch") == F.lit(b)).drop("batch")
        staging.write(stage_events(rows, keep=("log_file",)).withColumn("batch", F.lit(b)), keys=[b])
        ran += 1
    return True


def file_load_exactly_once(spark: SparkSession, base: str, wh: Warehouse | None = None, step: int = 2) -> DataFrame:
    """Run the ordered file load in bounded steps until done; rows staged per file."""
    wh = wh or Warehouse.fresh(spark)
    root = wh.new_location("file_loads")
    events, arrivals = src.log_events(spark, base), src.file_arrivals(spark, base)
    while not load_files_in_order(spark, events, arrivals, root, max_batches=step):
        pass
    staged = VersionedFolder(spark, f"{root}/staging", "batch").read()
    return staged.groupBy("log_file").agg(F.count(F.lit(1)).alias("staged_rows"))

