"""Failure cases, empty inputs, key audits, and independence from partitioning and time zone."""

import pytest
from pyspark.sql import functions as F

from encore.operators.constraints import duplicate_keys
from encore.plans import pipeline, reports, star, star_jobs
from encore.plans.staging import stage_events, stage_songs
from encore.warehouse import Warehouse
from tests.conftest import data_dir
from tests.compare import rows_of_spark
from tests.test_star_and_layout import _tiny


def test_play_without_first_name_fails_users_only(spark):
    ev, so = _tiny(spark)
    broken = ev.withColumn("first_name", F.when(F.col("user_id") == 8, F.lit(None)).otherwise(F.col("first_name")))
    wh = Warehouse.fresh(spark)
    with pytest.raises(pipeline.BuildFailed) as err:
        pipeline.build_star(wh, broken, so)
    assert err.value.table == "users" and [t for t, _ in err.value.completed] == ["songplays"]
    assert wh.table("songplays").count() == 5
    assert not wh.exists("users") or wh.table("users").count() == 0


def test_title_of_101_ascii_characters_fails_songs(spark):
    ev, so = _tiny(spark)
    long_title = so.withColumn("title", F.when(F.col("song_id") == "SO1", F.lit("x" * 101)).otherwise(F.col("title")))
    with pytest.raises(pipeline.BuildFailed) as err:
        pipeline.build_star(Warehouse.fresh(spark), ev, long_title)
    assert err.value.table == "songs"


def test_empty_inputs_build_five_empty_tables(spark):
    ev, so = _tiny(spark)
    wh = Warehouse.fresh(spark)
    done = dict(pipeline.build_star(wh, ev.limit(0), so.limit(0)))
    assert done == {"songplays": 0, "users": 0, "songs": 0, "artists": 0, "time": 0}
    assert all(wh.table(t).count() == 0 for t in done)


def test_reset_empties_every_table(spark):
    ev, so = _tiny(spark)
    wh = Warehouse.fresh(spark)
    pipeline.build_star(wh, ev, so)
    wh.reset()
    assert all(wh.table(t).count() == 0 for t in pipeline.STAR_ORDER)


def test_tiny_key_audit(spark):
    ev, so = _tiny(spark)
    users = star.users_rows(ev)
    artists = star.artists_rows(so)
    time = star.time_rows(ev)
    assert [r.key_value for r in duplicate_keys(users, "users", "user_id").collect()] == ["7"]
    assert [r.key_value for r in duplicate_keys(artists, "artists", "artist_id").collect()] == ["AR1"]
    assert [r.key_value for r in duplicate_keys(time, "time", "start_time").collect()] == ["2018-11-04 00:00:00.000"]


@pytest.mark.parametrize("job", [star_jobs.build_time, star_jobs.assign_identity, reports.inactivity_sessions, reports.top_songs])
def test_results_ignore_partitioning_and_zone(spark, job):
    base = data_dir("sf0.001")
    results = []
    for parts, zone in (("3", "UTC"), ("13", "Pacific/Auckland")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(sorted(rows_of_spark(job(spark, base))[1]))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert results[0] == results[1]


def test_refresh_resumes_after_catalog_loss(spark):
    base = data_dir("sf0.001")
    from encore.sources import tables as src

    ev = src.log_events(spark, base).drop("log_file")
    so = src.song_records(spark, base).drop("song_file")
    wh = Warehouse.fresh(spark)
    pipeline.full_refresh(spark, wh, ev, so, run_id="r1", stop_after="songplays")
    # A new session starts with an empty catalog: drop every entry (the files stay).
    for t in spark.catalog.listTables(wh.database):
        spark.sql(f"DROP TABLE IF EXISTS `{wh.database}`.`{t.name}`")
    again = Warehouse(spark, wh.root, wh.database, wh.buckets)
    resumed = {r.table_name: r.row_count for r in pipeline.full_refresh(spark, again, ev, so, run_id="r1").collect()}
    fresh = {r.table_name: r.row_count for r in pipeline.full_refresh(spark, Warehouse.fresh(spark), ev, so).collect()}
    assert resumed == fresh
    assert {t: again.row_count(t) for t in fresh} == fresh


def test_opt_in_corrections(spark):
    ev, so = _tiny(spark)
    wh = Warehouse.fresh(spark)
    opts = pipeline.BuildOptions(plays_only=True, dedupe=True)
    done = dict(pipeline.build_star(wh, ev, so, opts))
    assert done == {"songplays": 4, "users": 2, "songs": 3, "artists": 3, "time": 3}
    latest = {r.user_id: r.level for r in wh.table("users").collect()}
    assert latest == {7: "paid", 8: "free"}
    default = dict(pipeline.build_star(Warehouse.fresh(spark), ev, so))
    assert default == {"songplays": 5, "users": 3, "songs": 3, "artists": 3, "time": 4}


def test_numeric_scale_keeps_fractions(spark):
    from encore.sources import tables as src
    from tests.compare import assert_same
    from tests.conftest import duck_for

    base = data_dir("sf0.001")
    wh = Warehouse.fresh(spark)
    pipeline.full_refresh(spark, wh, src.log_events(spark, base).drop("log_file"), src.song_records(spark, base).drop("song_file"),
                          numeric_scale=5)
    assert str(wh.table("songs").schema["duration"].dataType) == "DecimalType(18,5)"
    sql = """SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
             CAST(round(CAST(duration AS DECIMAL(38,9)), 5) AS DECIMAL(18,5)) AS duration FROM song_records"""
    assert_same(wh.table("songs"), duck_for(base), sql)
    assert wh.table("log_events_staging").where("length != cast(length as bigint)").count() > 0
