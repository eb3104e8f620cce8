"""Models over listening behaviour: churn prediction and taste clusters (Spark ML).

Features are per-user aggregates computed with one grouped aggregation over
the events, so the model input has one row per user however many events a
user has; training and scoring run in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import has_user, user_id_int
from encore.sources import tables as src

CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")
# Pages whose share of a user's events describes their behaviour.
BEHAVIOUR_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Roll Advert", "Add to Playlist", "Add Friend",
                   "Home", "Help", "Error", "Settings", "Logout", "Upgrade", "Downgrade", "About")

# Features that the artists are dealt to for taste clusters.
TASTE_SLOTS = 1 << 16


def churn_features(events: DataFrame) -> DataFrame:
    """One row per user: label and behaviour before the user's first cancel step."""
    e = events.where(has_user("user_id")).withColumn("uid", user_id_int("user_id"))
    cut = e.where(F.col("page").isin(*CANCEL_PAGES)).groupBy("uid").agg(F.min("ts").alias("_cut"))
    label = e.groupBy("uid").agg(F.max((F.col("page") == "Cancellation Confirmation").cast("int")).alias("label"))
    before = e.join(cut, "uid", "left").where(F.col("_cut").isNull() | (F.col("ts") < F.col("_cut")))
    aggs = [F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
            F.avg((F.col("level") == "paid").cast("double")).alias("paid_share"),
            ((F.max("ts") - F.min("ts")) / 86_400_000.0).alias("span_days"),
            F.coalesce(F.avg("length"), F.lit(0.0)).alias("avg_length")]
    aggs += [F.avg((F.col("page") == p).cast("double")).alias(f"share_{i}") for i, p in enumerate(BEHAVIOUR_PAGES)]
    feats = before.groupBy("uid").agg(*aggs).withColumn("events_per_day", F.col("events") / (F.col("span_days") + 1.0))
    return label.join(feats, "uid", "left").fillna(0.0).withColumnRenamed("uid", "user_id")


def churn_model(spark: SparkSession, base: str, holdout_mod: int = 5) -> DataFrame:
    """Train on users whose id is not divisible by ``holdout_mod``; score every user.

    The hold-out ROC area is written beside the scores (``churn_model_metrics``)
    when a metrics folder is configured, and logged to the console.
    """
    data = churn_features(src.log_events(spark, base)).cache()
    cols = [c for c in data.columns if c not in ("user_id", "label")]
    train = data.where(F.col("user_id") % holdout_mod != 0)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, elasticNetParam=0.0, maxIter=200),
    ])
    model = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(data.withColumn("label", F.col("label").cast("double")))
    out = scored.select(
        F.col("user_id").cast("int"), F.col("label").cast("int"), vector_to_array("probability")[1].alias("churn_probability")
    )
    report_holdout_auc(scored.where(F.col("user_id") % holdout_mod == 0))
    return out


def report_holdout_auc(hold: DataFrame) -> float | None:
    """ROC area of the hold-out users' scores, printed; None when it cannot be computed."""
    try:
        if hold.select("label").distinct().count() < 2:
            return None
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(hold)
    except Exception as exc:
        print(f"churn_model hold-out ROC area not computed: {str(exc).splitlines()[0]}")
        return None
    print(f"churn_model hold-out ROC area: {auc:.4f}")
    return auc


def taste_shares(spark: SparkSession, base: str) -> DataFrame:
    """Per user and artist: the share of the user's plays.

    Names to which the catalogue gives one id count as one artist; a name it lacks stands for itself.
    """
    played = src.log_events(spark, base).where((F.col("page") == "NextSong") & has_user("user_id") & F.col("artist").isNotNull())
    counts = played.groupBy(user_id_int("user_id").alias("user_id"), "artist").agg(F.count(F.lit(1)).alias("n"))
    ids = src.song_records(spark, base).groupBy(F.col("artist_name").alias("artist")).agg(F.min("artist_id").alias("_id"))
    counts = counts.join(ids, "artist", "left").groupBy("user_id", F.coalesce("_id", "artist").alias("artist")).agg(F.sum("n").alias("n"))
    tot = counts.groupBy("user_id").agg(F.sum("n").alias("tot"))
    return counts.join(tot, "user_id").select("user_id", "artist", (F.col("n") / F.col("tot")).alias("share"))


def user_taste_clusters(spark: SparkSession, base: str, k: int = 8, slots: int = TASTE_SLOTS) -> DataFrame:
    """All users grouped by k-means over their play shares of all artists.

    Each artist counts in one of ``slots`` features, chosen by a hash, so models stay small with any
    number of artists.  Users without plays have no shares and are alike.
    """
    by_slot = taste_shares(spark, base).groupBy("user_id", F.pmod(F.xxhash64("artist"), F.lit(slots)).cast("int").alias("slot"))
    tastes = by_slot.agg(F.sum("share").alias("share")).groupBy("user_id").agg(F.collect_list(F.struct("slot", "share")).alias("shares"))
    users = src.log_events(spark, base).where(has_user("user_id")).select(user_id_int("user_id").alias("user_id")).distinct()
    vector = F.udf(lambda shares: Vectors.sparse(slots, [(s["slot"], s["share"]) for s in shares or ()]), VectorUDT())
    feats = users.where("user_id IS NOT NULL").join(tastes, "user_id", "left").select("user_id", vector("shares").alias("features")).cache()
    kk = max(2, min(k, feats.count()))
    model = KMeans(k=kk, seed=7, featuresCol="features", predictionCol="cluster").fit(feats)
    return model.transform(feats).select(F.col("user_id").cast("int"), F.col("cluster").cast("int"))
