"""Erased users leave no trace in any stored file, and everything else stays as it was."""

import glob

from encore.plans import rebuild, star_jobs
from encore.plans.rebuild import erase_users
from encore.warehouse import Warehouse
from tests.conftest import data_dir

TABLES = ("log_events_staging", "users", "songplays")


def rows(df):
    return sorted(map(str, df.collect()))


def stored_users(spark, wh, table):
    """User ids in any file under the table's folders, those of older versions included."""
    folder = wh.root.removeprefix("file:")
    files = glob.glob(f"{folder}/{table}/**/*.parquet", recursive=True)
    return {r[0] for r in spark.read.parquet(*[f"file:{f}" for f in files]).select("user_id").distinct().collect()}


def copy_of(spark, wh, table, folder):
    wh.table(table).write.parquet(f"{folder}/erasure/{table}")
    return spark.read.parquet(f"{folder}/erasure/{table}")


def test_erased_users_are_gone_from_all_files(spark, scratch_dir):
    wh = Warehouse.fresh(spark)
    star_jobs.full_refresh(spark, data_dir("sf0.001"), wh)
    before = {t: copy_of(spark, wh, t, scratch_dir) for t in TABLES}
    gone = [r[0] for r in before["users"].select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    users = spark.createDataFrame([(u,) for u in [*gone, gone[0], None, 10**8]], "user_id int")
    assert erase_users(wh, users) == []

    kept = {t: df.where(~df.user_id.isin(gone) | df.user_id.isNull()) for t, df in before.items()}
    for t in ("log_events_staging", "users"):
        assert rows(wh.table(t)) == rows(kept[t])
    plays = before["songplays"]
    erased = plays.where(plays.user_id.isin(gone)).selectExpr(
        "songplay_id", "start_time", "-1", "level", "song_id", "artist_id", "session_id", "CAST(NULL AS STRING)", "CAST(NULL AS STRING)"
    )
    assert rows(wh.table("songplays")) == rows(kept["songplays"].union(erased))
    assert not any(stored_users(spark, wh, t) & set(gone) for t in TABLES)

    once = {t: rows(wh.table(t)) for t in TABLES}
    # Another process did not make these folders, so it hands them back instead of deleting them.
    later = Warehouse(spark, wh.root, wh.database)
    assert len(erase_users(later, users)) == 3
    assert {t: rows(later.table(t)) for t in TABLES} == once


def test_users_who_cancelled_are_unknown_afterwards(spark):
    found = rebuild.erase_departed_users(spark, data_dir("sf0.001"))
    whole = star_jobs.build_songplays(spark, data_dir("sf0.001"))
    cancelled = {int(r[0]) for r in spark.read.parquet(f"{data_dir('sf0.001')}/log_events.parquet").where(
        "page = 'Cancellation Confirmation' AND trim(user_id) != ''").select("user_id").distinct().collect()}
    assert cancelled and found.count() == whole.count()
    assert found.where(found.user_id.isin(list(cancelled))).count() == 0
