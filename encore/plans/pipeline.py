"""The warehouse jobs: reset, staging loads, the star build and the full refresh.

``build_star`` appends the five star tables in order, each as its own
committed write; a failing build stops the run and leaves earlier tables as
written.  ``full_refresh`` resets the schema, stages the inputs (parsed once)
and builds the star from the staging tables.  It keeps a durable progress
record, so a refresh stopped at any point can be restarted with the same run
id: completed steps are skipped and the interrupted step's table is written
again into a fresh folder, never appended twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.frames import literal_rows
from encore.operators.identity import next_id
from encore.plans import star
from encore.plans.staging import stage_events, stage_songs
from encore.schema import ALL_TABLES, LOG_EVENTS_STAGING, SONGS_STAGING, SPECS, STAR_TABLES, TableSpec, with_scale
from encore.warehouse import Warehouse

STAR_ORDER = ("songplays", "users", "songs", "artists", "time")


class BuildFailed(RuntimeError):
    """A star build failed; ``completed`` lists (table, rows_added) written before it."""

    def __init__(self, table: str, completed: list[tuple[str, int]], cause: BaseException):
        super().__init__(f"build of {table} failed after {[t for t, _ in completed]}: {cause}")
        self.table = table
        self.completed = completed


def written_rows(spark: SparkSession, location: str) -> int:
    """Rows stored under a table folder (Parquet footers hold the counts, so no data pages are read)."""
    return spark.read.parquet(location).count()


@dataclass(frozen=True)
class BuildOptions:
    """Opt-in corrections to the star builds; the defaults build exactly the declared tables.

    ``plays_only`` keeps only song plays in the fact; ``ignore_trailing_blanks``
    matches artist and title with trailing spaces removed; ``dedupe`` keeps one
    users row per user (their latest play) and one time row per timestamp.
    """

    plays_only: bool = False
    ignore_trailing_blanks: bool = False
    dedupe: bool = False


DEFAULT_BUILD = BuildOptions()


def star_rows(name: str, staged_events: DataFrame, staged_songs: DataFrame, id_base=0,
              options: BuildOptions = DEFAULT_BUILD) -> DataFrame:
    """The checked rows of one star table, ready to write."""
    if name == "songplays":
        rows = star.songplays_rows(staged_events, staged_songs, options.plays_only, options.ignore_trailing_blanks)
        return star.songplays_guarded(rows, id_base)
    if name == "users":
        rows = star.latest_users_rows(staged_events) if options.dedupe else star.users_rows(staged_events)
        return star.users_guarded(rows)
    if name == "songs":
        return star.songs_guarded(star.songs_rows(staged_songs))
    if name == "artists":
        return star.artists_guarded(star.artists_rows(staged_songs))
    if name == "time":
        rows = star.distinct_time_rows(staged_events) if options.dedupe else star.time_rows(staged_events)
        return star.time_guarded(rows)
    raise KeyError(name)


def append_table(wh: Warehouse, name: str, rows: DataFrame) -> int:
    """Append ``rows``; returns how many were added (the table's count after minus before)."""
    before = wh.row_count(name) if wh.exists(name) else 0
    wh.append(name, rows)
    return wh.row_count(name) - before


def replace_table(wh: Warehouse, name: str, rows: DataFrame, spec: TableSpec | None = None) -> tuple[str, int]:
    """Write ``rows`` as the table's new version; returns its folder and row count."""
    loc = wh.replace(spec or SPECS[name], rows)
    return loc, written_rows(wh.spark, loc)


def build_one(wh: Warehouse, name: str, staged_events: DataFrame, staged_songs: DataFrame,
              options: BuildOptions = DEFAULT_BUILD) -> int:
    """Append one star table; the fact's ids continue above its current maximum.

    Continuing ids this way assumes one writer appends to the fact at a time.
    """
    base = next_id(wh.table("songplays"), "songplay_id") if name == "songplays" and wh.exists("songplays") else 0
    return append_table(wh, name, star_rows(name, staged_events, staged_songs, base, options))


def build_star(wh: Warehouse, staged_events: DataFrame, staged_songs: DataFrame,
               options: BuildOptions = DEFAULT_BUILD) -> list[tuple[str, int]]:
    """Append songplays, users, songs, artists and time in that order, one commit each."""
    done: list[tuple[str, int]] = []
    for name in STAR_ORDER:
        try:
            done.append((name, build_one(wh, name, staged_events, staged_songs, options)))
        except Exception as exc:
            raise BuildFailed(name, done, exc) from exc
    return done


def load_staging(wh: Warehouse, raw_events: DataFrame, raw_songs: DataFrame) -> list[tuple[str, int]]:
    """Append typed events, then songs, to the staging tables (checked, all or nothing each)."""
    ev = append_table(wh, LOG_EVENTS_STAGING.name, stage_events(raw_events))
    so = append_table(wh, SONGS_STAGING.name, stage_songs(raw_songs))
    return [(LOG_EVENTS_STAGING.name, ev), (SONGS_STAGING.name, so)]


# -- resumable full refresh ---------------------------------------------------

REFRESH_STEPS = ("reset", "log_events_staging", "songs_staging", *STAR_ORDER)


class RefreshLog:
    """Durable record of completed refresh steps: a small Parquet table in the warehouse folder.

    The table is attached at a fixed folder, so a new session (after a crash)
    finds the records of earlier attempts.
    """

    SCHEMA = "run_id string, step string, table_name string, location string, row_count bigint, finished_at timestamp"

    def __init__(self, spark: SparkSession, wh: Warehouse, run_id: str):
        self.spark = spark
        self.wh = wh
        self.run_id = run_id
        self.name = wh.qualified("refresh_log")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.SCHEMA}) USING parquet LOCATION '{wh.root}/_refresh_log'")

    def entries(self) -> list:
        # The log holds a handful of rows per run, so bringing them to the driver is bounded.
        return self.spark.table(self.name).where(F.col("run_id") == self.run_id).collect()

    def record(self, step: str, tables: list[tuple[str, str, int]]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(self.run_id, step, t, loc, n, now) for t, loc, n in tables]
        literal_rows(self.spark, rows, self.SCHEMA).write.insertInto(self.name)


def full_refresh(
    spark: SparkSession,
    wh: Warehouse,
    raw_events: DataFrame,
    raw_songs: DataFrame,
    run_id: str | None = None,
    stop_after: str | None = None,
    options: BuildOptions = DEFAULT_BUILD,
    numeric_scale: int = 0,
) -> DataFrame:
    """Reset, stage, build; returns table_name and row_count for all seven tables.

    Restarting with the same ``run_id`` resumes: steps the log marks complete
    are skipped (their tables re-attached from the recorded folders), and any
    other step rewrites its table from scratch.  ``stop_after`` ends the run
    after the named step, leaving it resumable.  ``numeric_scale`` > 0 keeps
    that many decimal places of lengths, durations and coordinates in the
    staging, songs and artists tables instead of whole numbers.
    """
    run_id = run_id or uuid.uuid4().hex
    log = RefreshLog(spark, wh, run_id)
    done = {}
    for e in log.entries():
        done.setdefault(e["step"], []).append(e)
    # Re-attach tables of completed steps (the catalog may be new after a restart).
    for step in REFRESH_STEPS:
        for e in done.get(step, []):
            if not wh.exists(e["table_name"]) or step != "reset":
                if wh.exists(e["table_name"]) and wh.location(e["table_name"]).rstrip("/") == e["location"].rstrip("/"):
                    continue
                wh.drop(e["table_name"])
                wh.create(with_scale(SPECS[e["table_name"]], numeric_scale), e["location"])
    counts = {e["table_name"]: e["row_count"] for step in REFRESH_STEPS if step != "reset" for e in done.get(step, [])}

    for step in REFRESH_STEPS:
        if step in done:
            if step == stop_after:
                break
            continue
        if step == "reset":
            wh.reset(ALL_TABLES)
            log.record("reset", [(t.name, wh.location(t.name), 0) for t in ALL_TABLES])
        elif step == LOG_EVENTS_STAGING.name:
            loc, n = replace_table(wh, step, stage_events(raw_events, scale=numeric_scale), with_scale(SPECS[step], numeric_scale))
            log.record(step, [(step, loc, n)])
            counts[step] = n
        elif step == SONGS_STAGING.name:
            loc, n = replace_table(wh, step, stage_songs(raw_songs, scale=numeric_scale), with_scale(SPECS[step], numeric_scale))
            log.record(step, [(step, loc, n)])
            counts[step] = n
        else:
            ev = wh.table(LOG_EVENTS_STAGING.name)
            so = wh.table(SONGS_STAGING.name)
            loc, n = replace_table(wh, step, star_rows(step, ev, so, 0, options), with_scale(SPECS[step], numeric_scale))
            log.record(step, [(step, loc, n)])
            counts[step] = n
        if step == stop_after:
            break
    rows = [(t.name, int(counts.get(t.name, 0))) for t in ALL_TABLES]
    return literal_rows(spark, rows, "table_name string, row_count bigint")


def table_counts(spark: SparkSession, wh: Warehouse, names=None) -> DataFrame:
    """Current row count of each table (one small aggregation per table)."""
    names = list(names or [t.name for t in ALL_TABLES])
    frames = [wh.table(n).select(F.lit(n).alias("table_name")) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


__all__ = ["build_star", "full_refresh", "load_staging", "BuildFailed", "STAR_TABLES"]
