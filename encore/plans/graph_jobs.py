"""Artist importance from listening transitions: a damped random walk (PageRank).

Edges count how often one artist's play is followed, in the same session, by
a different artist's play.  Ranks are iterated as DataFrame joins and
aggregations over the edge list, along which only nodes that still change pass
anything on, until none changes by more than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.sequences import consecutive_pairs
from encore.plans.events import distinct_rows, plays
from encore.sources import tables as src
from encore.warehouse import checkpoint_root


def transition_edges(events: DataFrame) -> DataFrame:
    """(src, dst, w): consecutive plays in a session with different artists, counted."""
    p = distinct_rows(plays(events)).where(F.col("artist").isNotNull())
    # The pairs read these rows several times; whole events would be shuffled anew for each.
    checkpoint_root(events.sparkSession)
    p = p.select("session_id", "item_in_session", "ts", "artist", F.xxhash64(*[F.col(c) for c in p.columns]).alias("_row")).checkpoint()
    pairs = consecutive_pairs(p, "session_id", ["item_in_session", "ts", "_row"], ["artist"], "item_in_session", 1000)
    moves = pairs.where(F.col("prev_artist").isNotNull() & (F.col("prev_artist") != F.col("artist")))
    return moves.groupBy(F.col("prev_artist").alias("src"), F.col("artist").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))


def unsettled(tol: float) -> Column:
    """Whether a node has received more than ``tol`` times what it has passed on."""
    return F.col("r") > F.lit(tol) * F.col("x")


def pass_on(state: DataFrame, shares: DataFrame, tol: float) -> DataFrame:
    """One step of the walk: unsettled nodes (id, x, r) send ``r`` along their edges (from, id, p), the others wait."""
    moving = unsettled(tol)
    sent = state.where(moving).select(F.col("id").alias("from"), "r")
    arrived = shares.join(sent, "from").select("id", F.lit(0.0).alias("x"), (F.col("p") * F.col("r")).alias("r"))
    kept = state.select("id", F.when(moving, F.col("x") + F.col("r")).otherwise(F.col("x")).alias("x"),
                        F.when(moving, 0.0).otherwise(F.col("r")).alias("r"))
    return kept.unionByName(arrived).groupBy("id").agg(F.sum("x").alias("x"), F.sum("r").alias("r"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, check_every: int = 10,
             max_iter: int = 2000) -> DataFrame:
    """Stationary ranks (summing to 1) of the damped walk; nodes without out-edges jump uniformly.

    Jumps bring every node the same share, so ranks are proportional to the solution of

        x(v) = 1 + d * sum_u p(u, v) * x(u)

    Each node holds the part of ``x`` that it has passed on and the rest ``r`` that has arrived since.
    A step passes ``r`` along the out-edges of those nodes alone where it exceeds ``tol`` times ``x``:
    most nodes settle in a few steps, and later ones move few rows.  Edges stay where their source
    is; the nodes, far fewer, are checkpointed after each step (cutting lineage).  Every ``check_every``
    steps the walk ends if no node has more to pass on; after ``max_iter`` steps that is an error.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    ids = nodes.select("node", F.monotonically_increasing_id().alias("id")).checkpoint()
    total = edges.groupBy("src").agg(F.sum("w").alias("total_w"))
    source = ids.select(F.col("node").alias("src"), F.col("id").alias("from"))
    target = ids.select(F.col("node").alias("dst"), "id")
    shares = edges.join(total, "src").join(source, "src").join(target, "dst").select(
        "from", "id", (F.lit(damping) * F.col("w") / F.col("total_w")).alias("p")
    ).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "from").persist()
    state = ids.select("id", F.lit(0.0).alias("x"), F.lit(1.0).alias("r"))
    for i in range(1, max_iter + 1):
        state = pass_on(state, shares, tol).checkpoint()
        if i % check_every == 0 and state.where(unsettled(tol)).isEmpty():
            break
    else:
        raise RuntimeError(f"ranks have not converged after {max_iter} steps")
    shares.unpersist()
    whole = F.col("x") + F.col("r")
    norm = state.agg(F.sum(whole)).first()[0] or 1.0
    return ids.join(state, "id").select("node", (whole / F.lit(norm)).alias("rank"))


def artist_graph_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank of every played artist in the graph of what listeners play next."""
    ev = src.log_events(spark, base)
    nodes = plays(ev).where(F.col("artist").isNotNull()).select(F.col("artist").alias("node")).distinct()
    ranks = pagerank(nodes, transition_edges(ev))
    return ranks.select(F.col("node").alias("artist"), "rank")
