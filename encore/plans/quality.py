"""Data-quality reports: constraint audits, catalogue conflicts, late and rewritten files.

The warehouse declares keys, required columns and text limits that its
Parquet tables do not enforce; these jobs report where the data breaks them,
plus the delivery problems of the raw log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_millis_to_ts
from encore.operators.constraints import duplicate_keys, length_violations, null_counts, union_all
from encore.operators.identity import sparse_ids
from encore.operators.sequences import consecutive_pairs
from encore.plans import star
from encore.plans.events import distinct_rows
from encore.plans.staging import stage_events, stage_songs
from encore.schema import ALL_TABLES, SPECS
from encore.sources import tables as src
from encore.warehouse import Warehouse


def unchecked_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Rows of all seven tables as the load and builds would produce them, before any check."""
    ev = stage_events(src.log_events(spark, base), checked=False)
    so = stage_songs(src.song_records(spark, base), checked=False)
    return {
        "log_events_staging": ev,
        "songs_staging": so,
        "songplays": sparse_ids(star.songplays_rows(ev, so), "songplay_id"),
        "users": star.users_rows(ev),
        "songs": star.songs_rows(so),
        "artists": star.artists_rows(so),
        "time": star.time_rows(ev),
    }


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of every required column of the seven tables."""
    t = unchecked_tables(spark, base)
    return union_all([null_counts(t[s.name], s.name, s.required) for s in ALL_TABLES])


def check_length(spark: SparkSession, base: str) -> DataFrame:
    """Counts of text values over their declared byte limits, per limited column."""
    t = unchecked_tables(spark, base)
    return union_all([length_violations(t[s.name], s.name, s.limits) for s in ALL_TABLES if s.limits])


def audit_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by two or more rows of users, songs, artists and time."""
    t = unchecked_tables(spark, base)
    return union_all([duplicate_keys(t[n], n, SPECS[n].primary_key) for n in ("users", "songs", "artists", "time")])


def _conflicts(records: DataFrame, key: str, attrs: list[str], listed: str, out_name: str) -> DataFrame:
    variants = records.where(F.col(key).isNotNull()).select(key, *attrs).distinct()
    return (
        variants.groupBy(key)
        .agg(F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_set(listed)).alias(out_name))
        .where(F.col("variant_count") >= 2)
    )


def artist_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    return _conflicts(
        src.song_records(spark, base), "artist_id",
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"], "artist_name", "names",
    )


def song_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Song ids used for records with different title, artist, duration or year."""
    return _conflicts(src.song_records(spark, base), "song_id", ["title", "artist_id", "duration", "year"], "title", "titles")


def ambiguous_song_keys(spark: SparkSession, base: str) -> DataFrame:
    """Artist-and-title pairs that match two or more catalogue song ids (fan-out in the fact join)."""
    r = src.song_records(spark, base).where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
    return (
        r.groupBy("artist_name", "title")
        .agg(F.array_sort(F.collect_set("song_id")).alias("song_ids"), F.count(F.lit(1)).alias("record_count"))
        .where(F.size("song_ids") >= 2)
    )


def dedupe_log_events(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """One copy of each distinct log event row, written as deduplicated event staging."""
    wh = wh or Warehouse.fresh(spark)
    out = distinct_rows(src.log_events(spark, base))
    loc = wh.new_location("log_events_deduped")
    out.write.parquet(loc)
    return spark.read.parquet(loc)


DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def name_date(path_col: str) -> F.Column:
    """The YYYY-MM-DD date in a file name (NULL when there is none, or no such day)."""
    return F.try_to_date(F.regexp_extract(F.col(path_col), DATE_IN_NAME, 1), "yyyy-MM-dd")


def late_event_report(spark: SparkSession, base: str) -> DataFrame:
    """Log files holding events dated before the file's own date, and how late they are."""
    e = src.log_events(spark, base).select("log_file", "ts")
    e = e.withColumn("file_date", name_date("log_file")).withColumn("event_date", F.to_date(epoch_millis_to_ts("ts")))
    late = F.col("event_date") < F.col("file_date")
    return (
        e.groupBy("log_file", "file_date")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max(F.when(late, F.datediff("file_date", "event_date"))).alias("max_days_late"),
        )
        .where(F.col("late_rows") > 0)
        .select("log_file", "file_date", "late_rows", "total_rows", F.col("max_days_late").cast("int"))
    )


def late_file_report(spark: SparkSession, base: str, max_days: int = 2) -> DataFrame:
    """Files first listed more than ``max_days`` after the date in their name (UTC)."""
    a = src.file_arrivals(spark, base).withColumn("file_date", name_date("file_path")).where(F.col("file_date").isNotNull())
    g = a.groupBy("file_path", "file_date").agg(F.min("modified_at").alias("first_seen"), F.count(F.lit(1)).alias("listings"))
    micros_late = F.unix_micros("first_seen") - F.unix_date("file_date").cast("long") * F.lit(86_400_000_000)
    return g.where(micros_late > F.lit(max_days * 86_400_000_000)).select(
        "file_path", "file_date", "first_seen", F.floor(micros_late / F.lit(3_600_000_000)).cast("long").alias("hours_late"), "listings"
    )


def rewritten_files(spark: SparkSession, base: str) -> DataFrame:
    """Files listed with two or more distinct modification times."""
    a = src.file_arrivals(spark, base)
    return (
        a.groupBy("file_path")
        .agg(
            F.countDistinct("modified_at").alias("versions"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            F.max_by("size_bytes", "modified_at").alias("last_size"),
        )
        .where(F.col("versions") >= 2)
    )


def files_under_prefix(spark: SparkSession, base: str, prefix: str = "log_data/2018/12/") -> DataFrame:
    """Distinct files under a literal path prefix, at any depth, with their newest listing."""
    a = src.file_arrivals(spark, base).where(F.col("file_path").startswith(prefix))
    return a.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"), F.max_by("size_bytes", "modified_at").alias("size_bytes")
    )


def out_of_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Sessions where consecutive events (by position, then time) go back in time or repeat a position."""
    e = distinct_rows(src.log_events(spark, base)).where(F.col("ts").isNotNull())
    e = e.withColumn("_row", F.xxhash64(*[F.col(c) for c in e.columns]))
    pairs = consecutive_pairs(e, "session_id", ["item_in_session", "ts", "_row"], [], "item_in_session", 1000)
    inv = F.col("prev_item_in_session").isNotNull() & (
        (F.col("ts") < F.col("prev_ts")) | (F.col("item_in_session") == F.col("prev_item_in_session"))
    )
    return (
        pairs.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(inv).alias("inversions"))
        .where(F.col("inversions") > 0)
    )


def session_user_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Session ids whose events carry two or more distinct user ids."""
    e = src.log_events(spark, base).select("session_id", F.trim("user_id").alias("u")).where(F.col("u") != "")
    per = e.distinct()
    return (
        per.groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("users"), F.array_sort(F.collect_list(F.col("u").try_cast("int"))).alias("user_ids"))
        .where(F.col("users") >= 2)
    )
