"""Similarity jobs: related artists, near-duplicate titles and song recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import has_user, user_id_int, word_set
from encore.operators.cooccurrence import cooccurrence
from encore.operators.identity import dense_ids
from encore.operators.neighbours import nearest_items
from encore.plans.events import plays
from encore.sources import tables as src

SEP = "\u0000"


def listened(spark: SparkSession, base: str) -> DataFrame:
    """(user_id, artist_id, song_id) for every play of a known user matched exactly to a catalogue row."""
    p = plays(src.log_events(spark, base)).where(has_user("user_id")).select(user_id_int("user_id").alias("user_id"), "artist", "song")
    cat = src.song_records(spark, base).select(F.col("artist_name").alias("_a"), F.col("title").alias("_t"), "artist_id", "song_id")
    return p.join(cat, (p.artist == cat._a) & (p.song == cat._t)).select("user_id", "artist_id", "song_id")


def co_listened_artists(spark: SparkSession, base: str, min_shared: int = 5) -> DataFrame:
    """Artist pairs (a < b) sharing at least ``min_shared`` listeners, with the Jaccard index of their listener sets."""
    la = listened(spark, base).select("user_id", "artist_id").distinct()
    sizes = la.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = cooccurrence(la, "user_id", "artist_id", min_shared=min_shared)
    sa = sizes.select(F.col("artist_id").alias("item_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col("artist_id").alias("item_b"), F.col("n").alias("nb"))
    return pairs.join(sa, "item_a").join(sb, "item_b").select(
        F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"), F.col("shared").alias("shared_listeners"),
        (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
    )


def near_duplicate_titles(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Same-artist song pairs whose title word sets have a Jaccard index of at least ``threshold`` (exact).

    An artist's songs with equal word sets are taken together first.  Two different sets of n words or more that
    are similar enough share one of the few rarest words of each, so only sets that do are compared.
    """
    r = src.song_records(spark, base).where(F.col("song_id").isNotNull())
    titles = r.groupBy("song_id").agg(F.min("title").alias("title"))
    songs = r.where(F.col("artist_id").isNotNull()).select("artist_id", "song_id").distinct().join(titles, "song_id")
    songs = songs.select("artist_id", "song_id", word_set("title").alias("words")).where(F.size("words") > 0)
    songs = songs.withColumn("item", F.concat_ws(SEP, "artist_id", F.concat_ws(" ", "words")))

    # Sets that differ by a word or more need this many words to be similar enough.
    least = threshold / (1 - threshold) - 1e-6 if threshold < 1 else float("inf")
    sets = songs.where(F.size("words") >= least).select("artist_id", "item", "words").distinct()
    words = sets.select("item", F.explode(F.transform("words", lambda word: F.concat_ws(SEP, "artist_id", word))).alias("grp"))
    ranked = words.join(words.groupBy("grp").agg(F.count("*").alias("n")), "grp")
    ranked = ranked.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("n", "grp"))).alias("by_rarity"))
    size = F.size("by_rarity")
    rare = F.slice("by_rarity", F.lit(1), (size - F.ceil(size * F.lit(threshold) - 1e-6) + 1).cast("int"))
    pairs = cooccurrence(ranked.select("item", F.explode(rare["grp"]).alias("grp")), "grp", "item")

    of = lambda side: songs.select(F.col("item").alias(f"item_{side}"), "artist_id", F.col("song_id").alias(side), F.col("words").alias(f"words_{side}"))
    equal = of("a").join(of("b").drop("artist_id"), F.col("item_a") == F.col("item_b")).where("a < b")
    differing = pairs.select("item_a", "item_b").join(of("a"), "item_a").join(of("b").drop("artist_id"), "item_b")
    both = equal.select("artist_id", "a", "b", "words_a", "words_b").unionByName(differing.select("artist_id", "a", "b", "words_a", "words_b"))
    jaccard = F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))
    return both.select(
        "artist_id", F.least("a", "b").alias("song_id_a"), F.greatest("a", "b").alias("song_id_b"), jaccard.alias("jaccard")
    ).where(F.col("jaccard") >= threshold)


def song_recommendations(spark: SparkSession, base: str, k: int = 10, neighbours: int = 20) -> DataFrame:
    """Ten unplayed catalogue songs per user by item-based collaborative filtering on implicit plays.

    Song similarity is the cosine of their listener sets (co-occurrence counts
    over users); each song keeps its ``neighbours`` most similar songs; a user's
    candidates are the neighbours of the songs they played, scored by summed
    similarity weighted by how often they played the source song.  Users with
    fewer than ``k`` candidates, also those who played no catalogue song, go on
    with the songs they haven't played in order of popularity, so only a user
    who leaves fewer than ``k`` songs of the catalogue unplayed gets fewer.
    """
    songs = src.song_records(spark, base).where(F.col("song_id").isNotNull()).select("song_id").distinct()
    songs = dense_ids(songs, "song", [F.col("song_id")])
    plays_by_song = listened(spark, base).groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    plays_by_song = plays_by_song.join(songs, "song_id").select("user_id", "song", "plays").checkpoint()
    played = plays_by_song.select("user_id", "song")
    similar = nearest_items(plays_by_song, "user_id", "song", neighbours)
    cand = plays_by_song.join(similar, F.col("song") == F.col("item")).groupBy("user_id", F.col("similar").alias("song")).agg(
        F.sum(F.col("similarity") * F.log1p("plays")).alias("score")
    )
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), "song")
    best = lambda scored: scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    cand = best(cand.join(played, ["user_id", "song"], "left_anti")).drop("rank").checkpoint()

    listeners = plays_by_song.groupBy("song").agg(F.count(F.lit(1)).alias("n"))
    ranked = songs.join(listeners, "song", "left").select("song", F.coalesce("n", F.lit(0)).alias("n"))
    ranked = dense_ids(ranked, "_pos", [F.desc("n"), F.col("song")]).select("song", "_pos")
    users = src.log_events(spark, base).where(has_user("user_id")).select(user_id_int("user_id").alias("user_id")).where("user_id IS NOT NULL").distinct()
    # Among the first (songs played + k) of all songs, at least k are unplayed.
    short = users.join(cand.groupBy("user_id").agg(F.count(F.lit(1)).alias("_found")), "user_id", "left").where(F.coalesce("_found", F.lit(0)) < k)
    short = short.join(played.groupBy("user_id").agg(F.count(F.lit(1)).alias("_played")), "user_id", "left")
    places = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_played", F.lit(0)) + F.lit(k - 1))).alias("_pos")
    fill = short.select("user_id", places).join(ranked, "_pos").select("user_id", "song", (F.lit(-1.0) - F.col("_pos")).alias("score"))
    fill = fill.join(played, ["user_id", "song"], "left_anti")
    unplayed = cand.unionByName(fill).groupBy("user_id", "song").agg(F.max("score").alias("score"))
    return best(unplayed).join(songs, "song").select("user_id", F.col("rank").cast("int"), "song_id", "score")
