"""Typed staging of loaded log events and catalogue records.

Loaded records keep the app's raw types (epoch-millisecond times, text user
ids, fractional lengths).  Staging converts them to the staging tables' types:
``ts`` to a zone-less timestamp, ``user_id`` to int, and bare ``numeric``
columns truncated toward zero to whole numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.calendar import epoch_millis_to_ts
from encore.functions.numeric import round_scale, truncate_whole, whole_text_to_int
from encore.operators.constraints import guard
from encore.schema import LOG_EVENTS_STAGING, SONGS_STAGING


def _numeric(col: str, scale: int):
    """Bare ``numeric``: truncated to a whole number, or kept to ``scale`` places when asked."""
    return truncate_whole(col) if scale <= 0 else round_scale(col, scale)


def staged_events_with_flags(events: DataFrame, keep: tuple[str, ...] = (), scale: int = 0) -> tuple[DataFrame, dict]:
    """Typed event columns plus the conditions that make a row unloadable."""
    uid, uid_bad = whole_text_to_int("user_id", "int")
    cols = {
        "artist": F.col("artist"),
        "auth": F.col("auth"),
        "first_name": F.col("first_name"),
        "gender": F.col("gender"),
        "item_in_session": F.col("item_in_session").cast("int"),
        "last_name": F.col("last_name"),
        "length": _numeric("length", scale),
        "level": F.col("level"),
        "location": F.col("location"),
        "method": F.col("method"),
        "page": F.col("page"),
        "registration": F.col("registration").cast("long"),
        "session_id": F.col("session_id").cast("int"),
        "song": F.col("song"),
        "status": F.col("status").cast("int"),
        "ts": epoch_millis_to_ts("ts"),
        "user_agent": F.col("user_agent"),
        "user_id": uid,
    }
    out = events.select(*[F.col(k) for k in keep], *[v.alias(k) for k, v in cols.items()], uid_bad.alias("_user_id_bad"))
    return out, {"user_id": F.col("_user_id_bad")}


def stage_events(events: DataFrame, keep: tuple[str, ...] = (), checked: bool = True, scale: int = 0) -> DataFrame:
    """Log events in the 18 staging columns (plus ``keep`` columns first).

    With ``checked``, a job consuming the result fails on a NULL ``auth`` or a
    user id that is not a whole number.  ``scale`` > 0 keeps that many decimal
    places of ``length`` (rounded half away from zero) instead of truncating.
    """
    out, bad = staged_events_with_flags(events, keep, scale)
    if checked:
        out = guard(out, LOG_EVENTS_STAGING.name, not_null=["auth"], bad=bad)
    return out.drop("_user_id_bad")


def stage_songs(records: DataFrame, checked: bool = True, scale: int = 0) -> DataFrame:
    """Catalogue records in the ten staging columns, coordinates and duration truncated (or kept to ``scale`` places)."""
    out = records.select(
        F.col("num_songs").cast("int").alias("num_songs"),
        F.col("artist_id"),
        _numeric("artist_latitude", scale).alias("artist_latitude"),
        _numeric("artist_longitude", scale).alias("artist_longitude"),
        F.col("artist_location"),
        F.col("artist_name"),
        F.col("song_id"),
        F.col("title"),
        _numeric("duration", scale).alias("duration"),
        F.col("year").cast("int").alias("year"),
    )
    if checked:
        out = guard(out, SONGS_STAGING.name, not_null=[c for c in SONGS_STAGING.required])
    return out
