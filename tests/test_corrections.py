"""Re-written log files replace their own rows and nothing else, however often a correction runs."""

import datetime as dt

import pytest

from encore.plans.corrections import StarByFile
from encore.plans.staging import stage_events, stage_songs
from encore.sources import tables as src
from tests.conftest import data_dir

DAY = dt.datetime(2019, 3, 1)


@pytest.fixture(scope="module")
def songs(spark):
    return stage_songs(src.song_records(spark, data_dir("sf0.001")), checked=False)


@pytest.fixture(scope="module")
def events(spark):
    names = [r[0] for r in src.log_events(spark, data_dir("sf0.001")).select("log_file").distinct().orderBy("log_file").limit(4).collect()]
    staged = stage_events(src.log_events(spark, data_dir("sf0.001")), keep=("log_file",))
    return names, staged.where(staged.log_file.isin(names)).persist()


def files(spark, names, days):
    return spark.createDataFrame([(n, DAY + dt.timedelta(days)) for n in names], "log_file string, modified_at timestamp")


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_new_version_replaces_its_files_rows_only(spark, scratch_dir, events, songs):
    names, staged = events
    store = StarByFile(spark, f"{scratch_dir}/corrected")
    store.correct(files(spark, names, 0), staged, songs)
    assert rows(store.staged_events()) == rows(staged)
    facts = store.songplays().persist()
    assert facts.count() == facts.select("songplay_id").distinct().count()

    shorter = staged.where(staged.log_file == names[1]).limit(5).persist()
    changed = files(spark, names[1:3], 1)  # the second file now has no rows at all
    store.correct(changed, shorter, songs)
    others = ~facts.log_file.isin(names[1:3])
    after = store.songplays()
    assert rows(after.where(~after.log_file.isin(names[1:3]))) == rows(facts.where(others))
    assert rows(store.staged_events()) == sorted([*rows(staged.where(~staged.log_file.isin(names[1:3]))), *rows(shorter)])
    assert after.select("songplay_id").distinct().count() == after.count() >= 5

    once = rows(after)
    store.correct(changed, shorter, songs)
    store.correct(files(spark, names[1:2], 0), staged, songs)  # an old version that arrives again
    assert rows(store.songplays()) == once


def test_a_stopped_correction_can_run_again(spark, scratch_dir, events, songs, monkeypatch):
    names, staged = events
    store = StarByFile(spark, f"{scratch_dir}/stopped")
    store.correct(files(spark, names, 0), staged, songs)
    before = store.songplays().count()
    with monkeypatch.context() as m:
        m.setattr(store.facts, "write", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            store.correct(files(spark, names, 1), staged, songs)
    store.correct(files(spark, names, 1), staged, songs)
    assert rows(store.staged_events()) == rows(staged)
    assert store.songplays().count() == before
