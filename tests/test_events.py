"""Steps that must not gather most rows in one task: collapsing repeated events, and joins of plays without a song."""

from pyspark.sql import functions as F

from encore.plans.events import distinct_rows
from encore.plans.layout_jobs import with_dimensions


def test_rows_are_dealt_out_before_copies_are_looked_for(spark):
    # Made-up rows: each three times, some without a song, and a column name with a dot.
    rows = [(i, f"song {i}" if i % 4 else None) for i in range(100)] * 3
    df = spark.createDataFrame(rows, "ts long, `song.title` string")
    out = distinct_rows(df)
    assert sorted(map(str, out.collect())) == sorted(map(str, spark.createDataFrame(rows[:100], df.schema).collect()))
    plan = distinct_rows(df)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange"):], plan


def test_plays_without_a_song_stay_out_of_the_joins(spark):
    # Made-up plays: one in ten has a song, and the last has an artist only.
    plays = [(i, f"s{i % 30}" if i % 10 == 0 else None, f"a{i % 20}" if i % 10 == 0 or i == 299 else None) for i in range(300)]
    fact = spark.createDataFrame(plays, "n int, song_id string, artist_id string")
    songs = spark.createDataFrame([("s0", "x"), ("s0", "y"), ("s10", "z"), (None, "none")], "_sid string, title string").hint("merge")
    artists = spark.createDataFrame([("a0", "A"), ("a19", "B")], "_aid string, name string").hint("merge")
    got = with_dimensions(fact, {"song_id": songs, "artist_id": artists})
    titles, names = {"s0": ["x", "y"], "s10": ["z"]}, {"a0": "A", "a19": "B"}
    want = [(n, s, a, t, names.get(a)) for n, s, a in plays for t in titles.get(s, [None])]
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in spark.createDataFrame(want, got.schema).collect())
    parts = got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert parts < 270
