"""Matching log events to catalogue songs.

The fact join is a left outer equi-join on two text keys.  Events whose keys
are NULL can never match (non-play pages, about a fifth of all rows), so they
bypass the join and are unioned back with NULL song columns: a shuffled join
would otherwise hash every one of them to a single partition.  Hot songs on
the matched side are left to adaptive execution's skew-join splitting, and
the join strategy (broadcast or sort-merge) to Spark's size estimates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_of(df: DataFrame, name: str) -> Column:
    return F.lit(None).cast(df.schema[name].dataType).alias(name)


def left_join_two_keys(
    events: DataFrame,
    songs: DataFrame,
    event_keys: tuple[str, str] = ("artist", "song"),
    song_keys: tuple[str, str] = ("artist_name", "title"),
    song_cols: tuple[str, ...] = ("song_id", "artist_id"),
    key_fn=None,
) -> DataFrame:
    """Every event, joined to each catalogue row with equal keys; NULL song columns when none.

    ``key_fn`` optionally maps a key column to its comparison form (for
    example trailing blanks removed), applied to both sides.
    """
    kf = key_fn or (lambda c: c)
    ek = [kf(F.col(k)) for k in event_keys]
    keyed_cond = ek[0].isNotNull() & ek[1].isNotNull()
    ev_cols = events.columns
    keyed = events.where(keyed_cond).select(*ev_cols, ek[0].alias("_k1"), ek[1].alias("_k2"))
    unkeyed = events.where(~keyed_cond | keyed_cond.isNull())
    cat = songs.select(
        kf(F.col(song_keys[0])).alias("_c1"), kf(F.col(song_keys[1])).alias("_c2"), *[F.col(c) for c in song_cols]
    ).where(F.col("_c1").isNotNull() & F.col("_c2").isNotNull())
    joined = keyed.join(cat, (F.col("_k1") == F.col("_c1")) & (F.col("_k2") == F.col("_c2")), "left").select(
        *ev_cols, *song_cols
    )
    passthrough = unkeyed.select(*ev_cols, *[_null_of(songs, c) for c in song_cols])
    return joined.unionByName(passthrough)


def rtrim_blanks(c: Column) -> Column:
    """Remove trailing U+0020 spaces only (other white space still counts)."""
    return F.rtrim(c)


def exact_match_flag(events: DataFrame, songs: DataFrame, event_keys=("artist", "song"), song_keys=("artist_name", "title")) -> DataFrame:
    """Events with a boolean ``matched``: some catalogue row has equal keys.

    The catalogue side is reduced to its distinct key pairs first, so each
    event joins at most one row and fan-out cannot inflate counts.
    """
    pairs = songs.select(F.col(song_keys[0]).alias("_c1"), F.col(song_keys[1]).alias("_c2")).where(
        F.col("_c1").isNotNull() & F.col("_c2").isNotNull()
    ).distinct().withColumn("_hit", F.lit(True))
    cond = (F.col(event_keys[0]) == F.col("_c1")) & (F.col(event_keys[1]) == F.col("_c2"))
    return events.join(pairs, cond, "left").select(*events.columns, F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))
