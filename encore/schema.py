"""Table specifications of the music activity warehouse.

Two staging tables hold typed copies of the raw JSON inputs; one fact and four
dimensions form the star schema built from them.  A spec records everything a
job needs to create, check and lay out a table: column order (loads and inserts
bind by position), Spark types, declared byte limits of text columns, required
columns, the declared primary key and the storage layout.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Bare ``numeric`` columns hold whole numbers: precision 18, scale 0.
WHOLE = T.DecimalType(18, 0)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    max_bytes: int | None = None  # declared varchar(n) limit, counted in UTF-8 bytes
    not_null: bool = False  # declared NOT NULL

    @property
    def ddl_type(self) -> str:
        return self.dtype.simpleString()


@dataclass(frozen=True)
class Layout:
    """Storage layout: hash-bucketing key (co-location) and in-file sort key."""

    bucket_key: str | None = None
    sort_key: str | None = None
    replicated: bool = False  # small table meant to be broadcast to every join


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: str | None = None
    identity: str | None = None  # generated id column, filled by the insert
    layout: Layout = field(default_factory=Layout)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def required(self) -> list[str]:
        """Columns that may not hold NULL: declared NOT NULL, plus the primary key."""
        return [c.name for c in self.columns if c.not_null or c.name == self.primary_key]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.max_bytes for c in self.columns if c.max_bytes is not None}

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.ddl_type}" for c in self.columns)


S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()

LOG_EVENTS_STAGING = TableSpec(
    "log_events_staging",
    (
        Col("artist", S, 500),
        Col("auth", S, 25, not_null=True),
        Col("first_name", S, 100),
        Col("gender", S, 10),
        Col("item_in_session", I),
        Col("last_name", S, 100),
        Col("length", WHOLE),
        Col("level", S, 10),
        Col("location", S, 250),
        Col("method", S, 10),
        Col("page", S, 50),
        Col("registration", L),
        Col("session_id", I),
        Col("song", S, 500),
        Col("status", I),
        Col("ts", TS),
        Col("user_agent", S, 250),
        Col("user_id", I),
    ),
)

SONGS_STAGING = TableSpec(
    "songs_staging",
    (
        Col("num_songs", I, not_null=True),
        Col("artist_id", S, 30, not_null=True),
        Col("artist_latitude", WHOLE),
        Col("artist_longitude", WHOLE),
        Col("artist_location", S, 500),
        Col("artist_name", S, 500, not_null=True),
        Col("song_id", S, 30),
        Col("title", S, 500, not_null=True),
        Col("duration", WHOLE, not_null=True),
        Col("year", I),
    ),
)

# The fact's id is widened to bigint so the table can pass 2^31 rows.
SONGPLAYS = TableSpec(
    "songplays",
    (
        Col("songplay_id", L, not_null=True),
        Col("start_time", TS, not_null=True),
        Col("user_id", I, not_null=True),
        Col("level", S, 10),
        Col("song_id", S, 30),
        Col("artist_id", S, 30),
        Col("session_id", I),
        Col("location", S, 250),
        Col("user_agent", S, 250),
    ),
    primary_key="songplay_id",
    identity="songplay_id",
    layout=Layout(bucket_key="start_time", sort_key="user_id"),
)

USERS = TableSpec(
    "users",
    (
        Col("user_id", I),
        Col("first_name", S, 100, not_null=True),
        Col("last_name", S, 100, not_null=True),
        Col("gender", S, 10, not_null=True),
        Col("level", S, 10, not_null=True),
    ),
    primary_key="user_id",
    layout=Layout(sort_key="user_id", replicated=True),
)

SONGS = TableSpec(
    "songs",
    (
        Col("song_id", S, 30),
        Col("title", S, 100, not_null=True),
        Col("artist_id", S, 30, not_null=True),
        Col("year", I),
        Col("duration", WHOLE, not_null=True),
    ),
    primary_key="song_id",
    layout=Layout(sort_key="song_id", replicated=True),
)

ARTISTS = TableSpec(
    "artists",
    (
        Col("artist_id", S, 30),
        Col("name", S, 100, not_null=True),
        Col("location", S, 100),
        Col("latitude", WHOLE),
        Col("longitude", WHOLE),
    ),
    primary_key="artist_id",
    layout=Layout(sort_key="artist_id", replicated=True),
)

TIME = TableSpec(
    "time",
    (
        Col("start_time", TS),
        Col("hour", I),
        Col("day", I),
        Col("week", I),
        Col("month", S),
        Col("year", I),
        Col("weekday", S),
    ),
    primary_key="start_time",
    layout=Layout(bucket_key="start_time", sort_key="start_time"),
)

STAGING_TABLES = (LOG_EVENTS_STAGING, SONGS_STAGING)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {t.name: t for t in ALL_TABLES}


def with_decimal(spec: TableSpec, column: str, dtype: T.DataType) -> TableSpec:
    """A copy of ``spec`` with one column retyped (for fractional variants)."""
    cols = tuple(Col(c.name, dtype, c.max_bytes, c.not_null) if c.name == column else c for c in spec.columns)
    return TableSpec(spec.name, cols, spec.primary_key, spec.identity, spec.layout)


def with_scale(spec: TableSpec, scale: int) -> TableSpec:
    """A copy of ``spec`` whose bare ``numeric`` columns keep ``scale`` decimal places (0: unchanged)."""
    if scale <= 0:
        return spec
    dec = T.DecimalType(18, scale)
    cols = tuple(Col(c.name, dec, c.max_bytes, c.not_null) if c.dtype == WHOLE else c for c in spec.columns)
    return TableSpec(spec.name, cols, spec.primary_key, spec.identity, spec.layout)
