"""One-row-per-key dimension variants and catalogue matching variants.

The default dimensions keep one row per source record, repeating keys.  These
jobs build keyed versions with deterministic choices (latest play, majority
attributes), merge new batches into a keyed users table, and match plays to
the catalogue more forgivingly than the exact join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_millis_to_ts
from encore.functions.numeric import truncate_whole
from encore.functions.text import has_user, normal_form, user_id_int
from encore.plans.events import plays
from encore.plans.quality import name_date
from encore.schema import ARTISTS, USERS
from encore.sources import tables as src
from encore.versioned import VersionedFolder
from encore.warehouse import Warehouse

USER_ATTRS = ("first_name", "last_name", "gender", "level")


def latest_per_user(events: DataFrame) -> DataFrame:
    """Per user id: the attributes of the latest play and its order key ``_key``.

    The key is (ts, level, first_name, last_name, gender); struct ordering puts
    NULL lowest.  ``max`` aggregates map-side, so a user with a third of all
    plays costs one row per task before the shuffle.
    """
    p = plays(events).where(has_user("user_id")).withColumn("uid", user_id_int("user_id"))
    key = F.struct("ts", "level", "first_name", "last_name", "gender")
    return p.groupBy("uid").agg(F.max(key).alias("_key")).select(
        F.col("uid").alias("user_id"), *[F.col(f"_key.{a}").alias(a) for a in USER_ATTRS], "_key"
    )


def users_latest(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Users dimension with one row per user, from the user's latest play."""
    wh = wh or Warehouse.fresh(spark)
    rows = latest_per_user(src.log_events(spark, base)).select("user_id", *USER_ATTRS)
    wh.replace(USERS, rows)
    return wh.table("users")


def artists_deduped(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Artists dimension with one row per artist id, from the attribute set most records carry."""
    wh = wh or Warehouse.fresh(spark)
    r = src.song_records(spark, base)
    combos = r.groupBy("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude").agg(
        F.count(F.lit(1)).alias("n")
    )
    pick = combos.groupBy("artist_id").agg(
        F.min_by(
            F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude"),
            F.struct((-F.col("n")).alias("neg"), "artist_name", "artist_location", "artist_latitude", "artist_longitude"),
        ).alias("c")
    )
    rows = pick.select(
        "artist_id",
        F.col("c.artist_name").alias("name"),
        F.col("c.artist_location").alias("location"),
        truncate_whole("c.artist_latitude").alias("latitude"),
        truncate_whole("c.artist_longitude").alias("longitude"),
    )
    wh.replace(ARTISTS, rows)
    return wh.table("artists")


# -- merging a batch into the keyed users table --------------------------------

MERGE_BUCKETS = 16


def _bucketed_users(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(MERGE_BUCKETS)).cast("int"))


def upsert_users(spark: SparkSession, users: VersionedFolder, batch_events: DataFrame) -> None:
    """Merge a batch of events into the keyed users table.

    The table keeps each user's order key and is partitioned by a hash bucket
    of user_id; only buckets holding changed or new users get a new version,
    so other users' files stay untouched.
    """
    stored = users.read()
    incoming = _bucketed_users(latest_per_user(batch_events))
    joined = incoming.alias("n").join(stored.alias("o"), "user_id", "left")
    changed = joined.where(F.col("o._key").isNull() | (F.col("n._key") > F.col("o._key"))).select(
        "user_id", *[F.col(f"n.{a}").alias(a) for a in USER_ATTRS], F.col("n._key").alias("_key"), F.col("n.bucket").alias("bucket")
    ).cache()
    touched = [r[0] for r in changed.select("bucket").distinct().collect()]  # at most MERGE_BUCKETS values
    keep = stored.where(F.col("bucket").isin(touched)).join(changed.select("user_id"), "user_id", "left_anti")
    users.write(keep.select(*changed.columns).unionByName(changed), keys=touched)
    changed.unpersist()


def upsert_users_latest(spark: SparkSession, base: str, wh: Warehouse | None = None, split: str = "2018-12-01") -> DataFrame:
    """Build keyed users from files dated before ``split``, then merge in the later files."""
    wh = wh or Warehouse.fresh(spark)
    ev = src.log_events(spark, base).withColumn("_fd", name_date("log_file"))
    first = ev.where(F.col("_fd") < F.lit(split)).drop("_fd")
    later = ev.where(~(F.col("_fd") < F.lit(split)) | F.col("_fd").isNull()).drop("_fd")
    users = VersionedFolder(spark, wh.new_location("users_keyed"), "bucket")
    users.write(_bucketed_users(latest_per_user(first)))
    upsert_users(spark, users, later)
    return users.read().select("user_id", *USER_ATTRS)


# -- forgiving catalogue matches ---------------------------------------------------

def _normal_map(texts: DataFrame) -> DataFrame:
    """Distinct texts with their normal form; the Python helper runs once per distinct text."""
    return texts.where(F.col("text").isNotNull()).distinct().select("text", normal_form("text").alias("nf"))


def normalized_song_match(spark: SparkSession, base: str) -> DataFrame:
    """Plays matched to catalogue songs ignoring case and white-space differences."""
    ev = plays(src.log_events(spark, base))
    cat = src.song_records(spark, base)
    texts = (
        ev.select(F.col("artist").alias("text"))
        .unionByName(ev.select(F.col("song").alias("text")))
        .unionByName(cat.select(F.col("artist_name").alias("text")))
        .unionByName(cat.select(F.col("title").alias("text")))
    )
    nf = _normal_map(texts)
    nf_a = nf.select(F.col("text").alias("_ta"), F.col("nf").alias("_na"))
    nf_s = nf.select(F.col("text").alias("_ts"), F.col("nf").alias("_ns"))
    keys = (
        cat.where(F.col("song_id").isNotNull())
        .join(nf_a, cat.artist_name == nf_a._ta)
        .join(nf_s, cat.title == nf_s._ts)
        .groupBy(F.col("_na").alias("_ca"), F.col("_ns").alias("_cs"), "song_id")
        .agg(F.min("artist_id").alias("artist_id"))
    )
    p = ev.select(
        epoch_millis_to_ts("ts").alias("start_time"), user_id_int("user_id").alias("user_id"),
        "session_id", "item_in_session", "artist", "song",
    )
    p = p.join(nf_a, p.artist == nf_a._ta, "left").join(nf_s, p.song == nf_s._ts, "left")
    m = p.join(keys, (F.col("_na") == F.col("_ca")) & (F.col("_ns") == F.col("_cs")), "left")
    return m.select("start_time", "user_id", "session_id", "item_in_session", "song_id", "artist_id")


def duration_aware_match(spark: SparkSession, base: str) -> DataFrame:
    """Each play resolved to at most one exact catalogue match: the closest duration, then smallest id."""
    ev = plays(src.log_events(spark, base)).withColumn("_pid", F.monotonically_increasing_id())
    cat = src.song_records(spark, base).where(F.col("song_id").isNotNull()).select(
        F.col("artist_name").alias("_ca"), F.col("title").alias("_ct"), "song_id", "artist_id", "duration"
    )
    j = ev.join(cat, (ev.artist == cat._ca) & (ev.song == cat._ct), "left")
    diff = F.col("duration") - F.col("length")
    order = F.struct(F.coalesce(F.abs(diff), F.lit(float("inf"))).alias("d"), F.col("song_id"))
    best = j.groupBy("_pid", "ts", "user_id", "session_id", "item_in_session").agg(
        F.min_by(F.struct("song_id", "artist_id", diff.alias("length_diff")), order).alias("b")
    )
    return best.select(
        epoch_millis_to_ts("ts").alias("start_time"),
        user_id_int("user_id").alias("user_id"),
        "session_id",
        "item_in_session",
        F.col("b.song_id").alias("song_id"),
        F.col("b.artist_id").alias("artist_id"),
        F.col("b.length_diff").alias("length_diff"),
    )

