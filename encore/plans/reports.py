"""Listening reports over the raw log events and the catalogue.

Every report is a short chain of built-in aggregations.  Counts of distinct
plays collapse exact repeats first (re-delivered files).  Rankings use a
row-number filter, which Spark turns into a per-partition top-k before the
shuffle, or ``orderBy().limit()`` for a global top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.frames import literal_rows
from encore.functions.calendar import epoch_millis_to_ts, ts_weekday_name, week_start
from encore.functions.text import platform, state_codes
from encore.operators.matching import exact_match_flag
from encore.operators.sequences import gap_sessions, value_runs
from encore.operators.sweep import ends_of, running_counts
from encore.plans.events import distinct_rows, known_user, listener_text, plays, with_time
from encore.sources import tables as src


def exact_sum(x) -> F.Column:
    """Sum of doubles through a wide decimal, so the result does not depend on row order; 0 when empty."""
    c = F.col(x) if isinstance(x, str) else x
    return F.coalesce(F.sum(c.cast("decimal(38,9)")).cast("double"), F.lit(0.0))


def _events(spark, base):
    return src.log_events(spark, base)


def plays_by_hour_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plays by English weekday name and hour of day, with distinct listeners."""
    p = with_time(distinct_rows(plays(_events(spark, base))))
    return p.groupBy(ts_weekday_name("t", pad=0).alias("weekday"), F.hour("t").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(listener_text()).alias("listeners")
    )


def top_songs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most played (artist, song) pairs of each month, ranked from 1."""
    p = with_time(distinct_rows(plays(_events(spark, base)))).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = p.groupBy(F.substring(F.col("t").cast("string"), 1, 7).alias("month"), "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("month").orderBy(F.desc("plays"), "artist", "song")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int"), "artist", "song", "plays"
    )


def top_artists(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` artists with most distinct plays, with their distinct listeners."""
    p = distinct_rows(plays(_events(spark, base))).where(F.col("artist").isNotNull())
    counts = p.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(listener_text()).alias("listeners"))
    top = counts.orderBy(F.desc("plays"), "artist").limit(k)
    # At most k rows remain, so the unpartitioned ranking window is bounded.
    w = Window.orderBy(F.desc("plays"), "artist")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist", "plays", "listeners")


def daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    """Per day: users with any event, with a paid event, and with a play."""
    e = with_time(_events(spark, base)).where(F.trim("user_id") != "")
    per_user = e.groupBy("d", "user_id").agg(
        F.max(F.col("level") == "paid").alias("paid"), F.max(F.col("page") == "NextSong").alias("listened")
    )
    return per_user.groupBy(F.col("d").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("paid")).alias("paid_users"),
        F.count_if(F.col("listened")).alias("listeners"),
    )


def level_share_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plays per day and level, with the level's share of the day."""
    p = with_time(distinct_rows(plays(_events(spark, base))))
    c = p.groupBy(F.col("d").alias("play_date"), "level").agg(F.count(F.lit(1)).alias("plays"))
    return c.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy("play_date")))


def status_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Events per day, method and HTTP status, with the share of the day's events."""
    e = with_time(_events(spark, base))
    c = e.groupBy(F.col("d").alias("event_date"), "method", "status").agg(F.count(F.lit(1)).alias("events"))
    return c.withColumn("share_of_day", F.col("events") / F.sum("events").over(Window.partitionBy("event_date")))


def plays_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plays and listeners per two-letter state code of the location text."""
    p = distinct_rows(plays(_events(spark, base))).where(F.col("location").isNotNull())
    s = p.select(F.explode(state_codes("location")).alias("state"), listener_text().alias("listener"))
    return s.groupBy("state").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("listener").alias("listeners"))


def plays_by_platform(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plays and listeners per device platform read from the agent string."""
    p = distinct_rows(plays(_events(spark, base)))
    return p.groupBy(platform("user_agent").alias("platform")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct(listener_text()).alias("listeners")
    )


def user_minutes_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per user and day: distinct plays and minutes listened."""
    p = with_time(known_user(distinct_rows(plays(_events(spark, base)))))
    return p.groupBy(F.col("uid").alias("user_id"), F.col("d").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), (exact_sum("length") / 60.0).alias("minutes")
    )


def hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct plays by level, gender and hour with every rollup subtotal."""
    p = with_time(distinct_rows(plays(_events(spark, base)))).withColumn("hour", F.hour("t"))
    r = p.rollup("level", "gender", "hour").agg(
        F.count(F.lit(1)).alias("plays"),
        (F.grouping("level") + F.grouping("gender") + F.grouping("hour")).cast("int").alias("grouping_level"),
    )
    return r.select("level", "gender", "hour", "grouping_level", "plays")


def match_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per play date: plays, plays matched exactly by the catalogue, and the rate."""
    p = with_time(plays(_events(spark, base)))
    m = exact_match_flag(p, src.song_records(spark, base))
    return m.groupBy(F.col("d").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("matched").alias("matched")
    ).withColumn("match_rate", F.col("matched") / F.col("plays"))


def unmatched_play_report(spark: SparkSession, base: str) -> DataFrame:
    """Artist and song texts of plays the catalogue does not match, with plays and listeners."""
    m = exact_match_flag(plays(_events(spark, base)), src.song_records(spark, base)).where(~F.col("matched"))
    return m.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(listener_text()).alias("listeners"))


def songs_never_played(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue song ids whose records no play matches exactly."""
    songs = src.song_records(spark, base).where(F.col("song_id").isNotNull())
    pairs = plays(_events(spark, base)).select(F.col("artist").alias("_a"), F.col("song").alias("_s")).distinct()
    played = songs.join(pairs, (F.col("artist_name") == F.col("_a")) & (F.col("title") == F.col("_s")), "left_semi").select("song_id").distinct()
    per_id = songs.groupBy("song_id").agg(F.min("title").alias("title"), F.min("artist_name").alias("artist_name"), F.count(F.lit(1)).alias("records"))
    return per_id.join(played, "song_id", "left_anti")


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per session id: smallest user, time span, events, plays and seconds listened."""
    e = with_time(distinct_rows(_events(spark, base)).where(F.col("ts").isNotNull()))
    e = e.withColumn("uid", F.when(F.trim("user_id") != "", F.trim("user_id").try_cast("int")))
    is_play = F.col("page") == "NextSong"
    return e.groupBy("session_id").agg(
        F.min("uid").alias("user_id"),
        F.min("t").alias("started_at"),
        F.max("t").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_play).alias("plays"),
        exact_sum(F.when(is_play, F.col("length"))).alias("listened_seconds"),
    )


def inactivity_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions re-derived per user: a gap of more than ``gap_minutes`` starts a new one."""
    e = known_user(distinct_rows(_events(spark, base)).where(F.col("ts").isNotNull()))
    s = gap_sessions(e, "uid", "ts", gap_minutes * 60_000)
    return s.select(
        F.col("uid").alias("user_id"), "session_no", epoch_millis_to_ts("start_ms").alias("started_at"),
        epoch_millis_to_ts("end_ms").alias("ended_at"), "events",
    )


def logged_out_session_link(spark: SparkSession, base: str) -> DataFrame:
    """Sessions whose logged-out events belong to exactly one identified user."""
    e = _events(spark, base)
    is_out = F.trim("user_id") == ""
    per = e.groupBy("session_id").agg(
        F.count_if(is_out).alias("linked_events"),
        F.countDistinct(F.when(~is_out, F.trim("user_id"))).alias("_users"),
        F.min(F.when(~is_out, F.trim("user_id"))).alias("_uid"),
    )
    return per.where((F.col("linked_events") > 0) & (F.col("_users") == 1)).select(
        "session_id", F.col("_uid").try_cast("int").alias("user_id"), "linked_events"
    )


def listening_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each user's longest run of consecutive play days, its first day, and active days.

    Distinct (user, day) pairs are formed first; a user has at most one row per
    calendar day, so the per-user window is bounded by the span of the data.
    """
    p = with_time(known_user(plays(_events(spark, base))))
    days = p.select("uid", "d").distinct()
    w = Window.partitionBy("uid").orderBy("d")
    g = days.withColumn("_grp", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    streaks = g.groupBy("uid", "_grp").agg(F.min("d").alias("start"), F.count(F.lit(1)).alias("len"))
    best = streaks.groupBy("uid").agg(
        F.max_by(F.struct(F.col("len"), (-F.unix_date("start")).alias("neg")), F.struct(F.col("len"), (-F.unix_date("start")))).alias("_b"),
        F.sum("len").alias("active_days"),
    )
    return best.select(
        F.col("uid").alias("user_id"),
        F.col("_b.len").cast("int").alias("longest_streak_days"),
        F.date_from_unix_date(-F.col("_b.neg")).alias("streak_start"),
        F.col("active_days").cast("int"),
    )


def weekly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped by the week of their first play; active users per later week."""
    p = with_time(known_user(plays(_events(spark, base))))
    uw = p.select("uid", week_start("d").alias("wk")).distinct()
    first = uw.groupBy("uid").agg(F.min("wk").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = uw.join(first, "uid").withColumn("week_offset", (F.datediff("wk", "cohort_week") / 7).cast("int"))
    c = act.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return c.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_size", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


def churned_users(spark: SparkSession, base: str) -> DataFrame:
    """Users with a cancellation confirmation: when they left, their level then, plays before, first seen."""
    e = known_user(_events(spark, base))
    conf = e.where(F.col("page") == "Cancellation Confirmation").groupBy("uid").agg(
        F.min_by(F.struct("ts", "level"), F.struct(F.col("ts"), F.col("level"))).alias("_c")
    )
    first_seen = e.groupBy("uid").agg(F.min("ts").alias("_first"))
    pl = distinct_rows(plays(_events(spark, base))).where(F.trim("user_id") != "").withColumn("uid", F.trim("user_id").try_cast("int"))
    before = pl.join(conf, "uid").where(F.col("ts") < F.col("_c.ts")).groupBy("uid").agg(F.count(F.lit(1)).alias("plays_before"))
    return conf.join(first_seen, "uid").join(before, "uid", "left").select(
        F.col("uid").alias("user_id"),
        epoch_millis_to_ts("_c.ts").alias("churned_at"),
        F.col("_c.level").alias("level_at_churn"),
        F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
        epoch_millis_to_ts("_first").alias("first_seen"),
    )


FUNNEL = (("Upgrade", "Submit Upgrade"), ("Submit Upgrade", None), ("Downgrade", "Submit Downgrade"), ("Submit Downgrade", None))


def upgrade_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Users and events per upgrade/downgrade page, and users who later submitted."""
    e = _events(spark, base).where(F.trim("user_id") != "")
    pages = [p for p, _ in FUNNEL]
    f = e.where(F.col("page").isin(pages)).select("user_id", "page", "ts")
    per_user = f.groupBy("user_id", "page").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    base_counts = per_user.groupBy("page").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("events"))
    reached = []
    for page, submit in FUNNEL:
        if submit is None:
            continue
        a = per_user.where(F.col("page") == page).select("user_id", F.col("first_ts").alias("_a"))
        b = per_user.where(F.col("page") == submit).select("user_id", F.col("last_ts").alias("_b"))
        reached.append(a.join(b, "user_id").where(F.col("_b") > F.col("_a")).agg(F.count(F.lit(1)).alias("users_reached_after")).select(F.lit(page).alias("page"), "users_reached_after"))
    r = reached[0].unionByName(reached[1])
    all_pages = literal_rows(spark, [(p, i) for i, (p, _) in enumerate(FUNNEL)], "page string, _ord int")
    return all_pages.join(base_counts, "page", "left").join(r, "page", "left").select(
        "page",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.when(F.col("page").isin("Upgrade", "Downgrade"), F.coalesce("users_reached_after", F.lit(0))).cast("long").alias("users_reached_after"),
    )


def song_trend_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly distinct plays per song and the change from the week before."""
    p = with_time(distinct_rows(plays(_events(spark, base)))).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    c = p.groupBy("artist", "song", week_start("d").alias("week_start")).agg(F.count(F.lit(1)).alias("plays"))
    prev = c.select("artist", "song", F.date_add("week_start", 7).alias("week_start"), F.col("plays").alias("prev_plays"))
    out = c.join(prev, ["artist", "song", "week_start"], "left").withColumn("prev_plays", F.coalesce("prev_plays", F.lit(0)).cast("long"))
    return out.select("artist", "song", "week_start", "plays", "prev_plays", (F.col("plays") - F.col("prev_plays")).alias("change"))


def first_last_play_per_user(spark: SparkSession, base: str) -> DataFrame:
    """Each user's earliest and latest play with the artist and song played."""
    p = known_user(plays(_events(spark, base))).where(F.col("ts").isNotNull())
    order = F.struct("ts", "artist", "song")
    a = p.groupBy("uid").agg(F.min(order).alias("_f"), F.max(order).alias("_l"))
    return a.select(
        F.col("uid").alias("user_id"),
        epoch_millis_to_ts("_f.ts").alias("first_play"),
        epoch_millis_to_ts("_l.ts").alias("last_play"),
        F.col("_f.artist").alias("first_artist"),
        F.col("_f.song").alias("first_song"),
        F.col("_l.artist").alias("last_artist"),
        F.col("_l.song").alias("last_song"),
    )


def registration_to_first_play(spark: SparkSession, base: str) -> DataFrame:
    """Per user: registration time, first play, the days between, and distinct registration values."""
    p = known_user(plays(_events(spark, base))).where(F.col("ts").isNotNull() & F.col("registration").isNotNull())
    a = p.groupBy("uid").agg(
        F.min("registration").alias("_reg"), F.min("ts").alias("_first"), F.countDistinct("registration").alias("registration_values")
    )
    return a.select(
        F.col("uid").alias("user_id"),
        epoch_millis_to_ts("_reg").alias("registered_at"),
        epoch_millis_to_ts("_first").alias("first_play"),
        ((F.col("_first") - F.col("_reg")) / 86_400_000.0).alias("days_to_first_play"),
        "registration_values",
    )


def user_level_history(spark: SparkSession, base: str) -> DataFrame:
    """Each user's subscription level as validity intervals (a slowly changing dimension)."""
    e = known_user(distinct_rows(_events(spark, base)).where(F.col("ts").isNotNull()))
    runs = value_runs(e, "uid", "ts", "level")
    return runs.select(
        F.col("uid").alias("user_id"),
        "level",
        epoch_millis_to_ts("start_ms").alias("valid_from"),
        epoch_millis_to_ts("next_start_ms").alias("valid_to"),
        F.col("next_start_ms").isNull().alias("is_current"),
    )


def concurrent_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Users who play in several sessions at once: the greatest number, when it was first reached, and for how long sessions overlapped.

    A play runs for its whole seconds.  Plays of one session are first joined, so each session counts once.
    """
    p = known_user(plays(_events(spark, base))).select("uid", "session_id", "ts", (F.col("length").cast("long") * 1000).alias("ms"))
    p = p.where("uid IS NOT NULL AND ts IS NOT NULL AND ms > 0").withColumn("end", F.col("ts") + F.col("ms"))
    of_session = running_counts(ends_of(p, ["uid", "session_id"], "ts", "end"), ["uid", "session_id"], "at", "change")
    busy = lambda count, least: (F.col(count) >= least).cast("int")
    switches = of_session.withColumn("change", busy("count_after", 1) - busy("count_before", 1))
    of_user = running_counts(switches, ["uid"], "at", "change")
    # Time with two sessions or more: ends of such stretches less their starts.
    shared = F.sum((busy("count_before", 2) - busy("count_after", 2)) * F.col("at"))
    peak = F.max(F.struct("count_after", (-F.col("at")).alias("before")))
    return of_user.groupBy("uid").agg(peak.alias("peak"), shared.alias("ms")).where("peak.count_after > 1").select(
        F.col("uid").alias("user_id"), F.col("peak.count_after").alias("peak_sessions"),
        epoch_millis_to_ts(-F.col("peak.before")).alias("peak_at"), (F.col("ms") / 1000).alias("shared_seconds"),
    )
