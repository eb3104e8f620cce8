"""Star builds: fan-out and ids, failing builds write nothing, appends, and physical plans."""

import pytest
from pyspark.sql import functions as F

from encore.operators.identity import dense_ids, sparse_ids
from encore.plans import pipeline, star, star_jobs
from encore.plans.layout_jobs import songplays_with_calendar
from encore.plans.staging import stage_events, stage_songs
from encore.warehouse import Warehouse
from tests.conftest import data_dir, duck_for
from tests.compare import assert_same
from tests.refusals import must_refuse

FACT_SQL = """
SELECT epoch_ms(e.ts) AS start_time,
       CAST(coalesce(TRY_CAST(NULLIF(trim(e.user_id), '') AS INTEGER), -1) AS INTEGER) AS user_id,
       e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
FROM log_events e LEFT JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title {where}
"""


@pytest.mark.parametrize("ds", ["sf0.001", "odd"])
def test_songplays_rows_and_distinct_ids(spark, ds):
    base = data_dir(ds)
    con = duck_for(base)
    if must_refuse(con, "build_songplays"):
        with pytest.raises(Exception):
            star_jobs.build_songplays(spark, base)
        return
    sp = star_jobs.build_songplays(spark, base)
    assert sp.select("songplay_id").distinct().count() == sp.count()
    assert sp.where(F.col("songplay_id") < 0).count() == 0
    assert_same(sp, con, FACT_SQL.format(where=""), drop=("songplay_id",))


def test_plays_only_and_trailing_blanks(spark):
    base = data_dir("sf0.001")
    con = duck_for(base)
    assert_same(star_jobs.songplays_plays_only(spark, base), con, FACT_SQL.format(where="WHERE e.page = 'NextSong'"), drop=("songplay_id",))
    trimmed = FACT_SQL.replace("e.artist = s.artist_name AND e.song = s.title",
                               "rtrim(e.artist, ' ') = rtrim(s.artist_name, ' ') AND rtrim(e.song, ' ') = rtrim(s.title, ' ')")
    assert_same(star_jobs.match_ignore_trailing_blanks(spark, base), con, trimmed.format(where=""), drop=("songplay_id",))


def _tiny(spark):
    # Made-up catalogue and plays: one key matches two records, one differs only by case.
    songs = spark.createDataFrame(
        [(1, "AR1", None, None, "", "Alpha", "SO1", "One", 218.93, 0), (1, "AR1", None, None, "", "Alpha", "SO2", "One", 220.1, 0),
         (1, "AR2", -33.87, 151.2, "Sydney", "Beta", "SO3", "Two", 99.5, 1999)],
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
        "artist_name string, song_id string, title string, duration double, year int",
    )
    cols = ("artist string, auth string, first_name string, gender string, item_in_session int, last_name string, length double, "
            "level string, location string, method string, page string, registration bigint, session_id int, song string, status int, "
            "ts bigint, user_agent string, user_id string")
    ev = spark.createDataFrame([
        ("Alpha", "Logged In", "A", "F", 0, "B", 218.0, "free", "X, NY", "PUT", "NextSong", 1, 1, "One", 200, 1541105830796, "ua", "7"),
        ("Beta", "Logged In", "A", "F", 1, "B", 99.0, "paid", "X, NY", "PUT", "NextSong", 1, 1, "Two", 200, 1541289600000, "ua", "7"),
        ("beta", "Logged In", "C", "M", 0, "D", 99.0, "free", "Y, CA", "PUT", "NextSong", 1, 2, "Two", 200, 1541289600000, "ua", "8"),
        (None, "Logged Out", None, None, 0, None, None, "free", None, "GET", "Home", None, 3, None, 200, 1546300799999, "ua", ""),
    ], cols)
    return stage_events(ev), stage_songs(songs)


def test_tiny_star(spark):
    ev, so = _tiny(spark)
    wh = Warehouse.fresh(spark)
    done = dict(pipeline.build_star(wh, ev, so))
    assert done == {"songplays": 5, "users": 3, "songs": 3, "artists": 3, "time": 4}
    sp = wh.table("songplays")
    assert sorted(r.songplay_id for r in sp.collect()) == sorted(set(r.songplay_id for r in sp.collect()))
    assert sp.where("user_id = -1 AND song_id IS NULL").count() == 1
    assert [str(r.duration) for r in wh.table("songs").orderBy("song_id").collect()] == ["218", "220", "99"]
    # A second run appends: every table doubles and the fact's new ids are all above the old ones.
    first_max = sp.agg(F.max("songplay_id")).first()[0]
    pipeline.build_star(wh, ev, so)
    assert wh.table("songplays").count() == 10 and wh.table("time").count() == 8
    assert wh.table("songplays").where(F.col("songplay_id") > first_max).count() == 5


def test_failed_build_writes_nothing(spark):
    ev, so = _tiny(spark)
    long_title = so.withColumn("title", F.when(F.col("song_id") == "SO3", F.lit("é" * 51)).otherwise(F.col("title")))
    wh = Warehouse.fresh(spark)
    with pytest.raises(pipeline.BuildFailed) as err:
        pipeline.build_star(wh, ev, long_title)
    assert err.value.table == "songs"
    assert [t for t, _ in err.value.completed] == ["songplays", "users"]
    assert wh.table("songs").count() == 0 if wh.exists("songs") else True
    assert wh.table("songplays").count() == 5


def test_dense_ids_equal_global_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    got = dense_ids(df, "rid", [F.col("a"), F.col("b")], partitions=7)
    rows = got.orderBy("rid").collect()
    assert [r.rid for r in rows] == list(range(5000))
    keys = [(r.a, r.b) for r in rows]
    assert keys == sorted(keys)


def test_sparse_ids_start_at_base(spark):
    got = sparse_ids(spark.range(100).repartition(4), "sid", 1000).collect()
    assert len({r.sid for r in got}) == 100 and min(r.sid for r in got) >= 1000


def test_calendar_join_has_no_shuffle(spark):
    df = songplays_with_calendar(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan
    assert df.count() > 0


def test_page_filter_reaches_scan(spark):
    ev = stage_events(spark.read.parquet(data_dir("sf0.001") + "/log_events.parquet"), checked=False)
    plan = star.users_rows(ev)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
