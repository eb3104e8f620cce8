"""Block co-occurrence jobs against brute-force pair counts on small data."""

import itertools
from collections import defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from encore.operators.cooccurrence import cooccurrence
from encore.operators.neighbours import nearest_items
from encore.plans import similarity_jobs
from tests.conftest import data_dir, duck_for


def test_cooccurrence_blocks_and_chunks_agree(spark):
    # Made-up memberships: group 0 holds every item (a hot group), others hold a few.
    rows = [(0, f"i{j:03d}") for j in range(40)] + [(g, f"i{(g * 7 + k) % 40:03d}") for g in range(1, 60) for k in range(3)]
    df = spark.createDataFrame(rows, "g int, item string")
    want = defaultdict(int)
    members = defaultdict(set)
    for g, i in rows:
        members[g].add(i)
    for items in members.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    for block, chunk in ((1024, 4096), (7, 5), (3, 1)):
        got = {(r.item_a, r.item_b): r.shared for r in cooccurrence(df, "g", "item", block_size=block, chunk_size=chunk).collect()}
        assert got == dict(want), (block, chunk)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_co_listened_artists_exact(spark, ds):
    base = data_dir(ds)
    sql = """
    WITH l AS (SELECT DISTINCT TRY_CAST(trim(e.user_id) AS INTEGER) AS u, s.artist_id FROM log_events e
               JOIN song_records s ON e.artist = s.artist_name AND e.song = s.title
               WHERE e.page = 'NextSong' AND trim(e.user_id) <> '' AND s.artist_id IS NOT NULL),
    n AS (SELECT artist_id, count(*) AS n FROM l GROUP BY 1),
    p AS (SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared FROM l a JOIN l b ON a.u = b.u AND a.artist_id < b.artist_id GROUP BY 1, 2)
    SELECT artist_a, artist_b, shared, shared / (na.n + nb.n - shared) AS j FROM p JOIN n na ON na.artist_id = artist_a JOIN n nb ON nb.artist_id = artist_b WHERE shared >= 5
    """
    want = {(a, b): (s, j) for a, b, s, j in duck_for(base).execute(sql).fetchall()}
    got = {(r.artist_a, r.artist_b): (r.shared_listeners, r.jaccard) for r in similarity_jobs.co_listened_artists(spark, base).collect()}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12 for k in want)


def _words(title):
    return {w for w in regex.split(r"[^\p{L}\p{N}]+", title.lower()) if w}


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_near_duplicate_titles_bounds(spark, ds):
    base = data_dir(ds)
    rows = duck_for(base).execute(
        "SELECT DISTINCT artist_id, song_id FROM song_records WHERE song_id IS NOT NULL AND artist_id IS NOT NULL").fetchall()
    titles = dict(duck_for(base).execute("SELECT song_id, min(title) FROM song_records WHERE song_id IS NOT NULL GROUP BY 1").fetchall())
    by_artist = defaultdict(list)
    for a, s in rows:
        by_artist[a].append(s)
    exact = {}
    for a, ids in by_artist.items():
        for x, y in itertools.combinations(sorted(ids), 2):
            wx, wy = _words(titles[x]), _words(titles[y])
            if wx | wy:
                exact[(a, x, y)] = len(wx & wy) / len(wx | wy)
    got = {(r.artist_id, r.song_id_a, r.song_id_b): r.jaccard for r in similarity_jobs.near_duplicate_titles(spark, base).collect()}
    assert all(k in got for k, j in exact.items() if j >= 0.9)
    assert all(abs(got[k] - exact[k]) < 1e-12 and exact[k] >= 0.7 for k in got)


def test_recommendations_are_unplayed_and_ranked(spark):
    base = data_dir("sf0.01")
    recs = similarity_jobs.song_recommendations(spark, base)
    played = similarity_jobs.listened(spark, base).select("user_id", "song_id").distinct()
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("song_id").alias("d"), F.max("rank").alias("m"))
    assert per_user.where((F.col("n") > 10) | (F.col("n") != F.col("d")) | (F.col("m") != F.col("n"))).count() == 0
    assert per_user.count() > 0


def test_every_user_gets_ten_recommendations(spark):
    base = data_dir("sf0.001")
    users = duck_for(base).execute("SELECT count(DISTINCT TRY_CAST(trim(user_id) AS INTEGER)) FROM log_events WHERE trim(user_id) <> ''").fetchone()[0]
    songs = duck_for(base).execute("SELECT count(DISTINCT song_id) FROM song_records").fetchone()[0]
    played = {r.user_id: r.n for r in similarity_jobs.listened(spark, base).groupBy("user_id").agg(F.countDistinct("song_id").alias("n")).collect()}
    got = {r.user_id: r.n for r in similarity_jobs.song_recommendations(spark, base).groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(got) == users and all(n == min(10, songs - played.get(u, 0)) for u, n in got.items())


def test_cooccurrence_with_a_least_count_finds_the_same_pairs(spark):
    # Made-up memberships: three wide groups, two of them of one size, and many narrow ones.
    rows = [(g, j) for g in (100, 101, 102) for j in range(40) if g != 102 or j % 2] + [(g, (g * 7 + k * k) % 40) for g in range(60) for k in range(4)]
    df = spark.createDataFrame(rows, "g int, item int")
    want = {(r.item_a, r.item_b): r.shared for r in cooccurrence(df, "g", "item").collect()}
    for least, block in ((2, 10), (3, 10), (4, 10), (5, 10), (4, 1024)):
        got = {(r.item_a, r.item_b): r.shared for r in cooccurrence(df, "g", "item", block_size=block, min_shared=least).collect()}
        assert got == {p: n for p, n in want.items() if n >= least}, (least, block)


def test_long_titles_that_differ_by_a_word(spark, tmp_path):
    words = [f"w{i:02d}" for i in range(12)]
    titles = {"s1": words[:10], "s2": words[1:10], "s3": words[:9] + words[10:11], "s4": words[:10][::-1], "s5": words[:2], "s6": words[:1]}
    rows = [(artist, f"{s}{artist}", " ".join(t)) for s, t in titles.items() for artist in ("A", "B")]
    spark.createDataFrame(rows, "artist_id string, song_id string, title string").write.parquet(f"{tmp_path}/song_records.parquet")
    got = {(r.artist_id, r.song_id_a[:2], r.song_id_b[:2], round(r.jaccard, 6)) for r in similarity_jobs.near_duplicate_titles(spark, str(tmp_path)).collect()}
    assert got == {(a, *p) for a in ("A", "B") for p in (("s1", "s2", 0.9), ("s1", "s4", 1.0), ("s2", "s4", 0.9))}


def test_nearest_items_equal_those_of_all_pairs(spark):
    # Made-up memberships: six wide groups, one of them holding every item, and many narrow ones.
    held = {g: {j for j in range(90) if j % (g - 99) == 0} for g in range(100, 106)} | {g: {(g * 7 + k * k) % 60 for k in range(4)} for g in range(50)}
    holders = {j: {g for g, items in held.items() if j in items} for j in range(90)}
    want = set()
    for a in holders:
        shared = {b: len(holders[a] & holders[b]) / (len(holders[a]) * len(holders[b])) ** 0.5 for b in holders if b != a}
        want |= {(a, b, round(s, 12)) for s, b in sorted(((s, b) for b, s in shared.items() if s), key=lambda x: (-x[0], x[1]))[:5]}
    df = spark.createDataFrame([(g, j) for g, items in held.items() for j in items], "g int, item int")
    for wide in (10, 40, 1000):
        assert {(r.item, r.similar, round(r.similarity, 12)) for r in nearest_items(df, "g", "item", 5, wide=wide).collect()} == want, wide


def test_recommendations_store_no_pairs_of_one_listener(spark, tmp_path):
    # A made-up listener who played all of 3,000 songs, which makes 4.5 million pairs, and one who played two.
    plays = spark.range(3002).selectExpr(
        "'NextSong' AS page", "if(id < 3000, '1', '2') AS user_id", "'A' AS artist", "concat('t', id % 3000) AS song")
    plays.write.parquet(f"{tmp_path}/log_events.parquet")
    spark.range(3000).selectExpr("'A' AS artist_name", "'a' AS artist_id", "concat('t', id) AS title", "concat('s', id) AS song_id").write.parquet(
        f"{tmp_path}/song_records.parquet")
    sent = nearest_items(spark.range(3000).selectExpr("1 AS g", "id AS item"), "g", "item", 20)
    assert sent.count() == 60_000
    got = similarity_jobs.song_recommendations(spark, str(tmp_path)).collect()
    assert {r.user_id for r in got} == {2} and len(got) == 10
