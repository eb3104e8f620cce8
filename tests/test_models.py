"""Graph rank against a dense fixed point; models keep hold-out users out and score everyone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.plans import graph_jobs, model_jobs
from encore.sources import tables as src
from tests.conftest import data_dir


def test_graph_rank_matches_dense_fixed_point(spark):
    base = data_dir("sf0.001")
    got = {r.artist: r.rank for r in graph_jobs.artist_graph_rank(spark, base).collect()}
    edges = graph_jobs.transition_edges(src.log_events(spark, base)).collect()
    nodes = sorted(got)
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m, out = np.zeros((n, n)), np.zeros(n)
    for e in edges:
        m[idx[e.dst], idx[e.src]] += e.w
        out[idx[e.src]] += e.w
    p = np.where(out > 0, m / np.where(out > 0, out, 1), 0)
    x = np.full(n, 1 / n)
    for _ in range(3000):
        x = 0.15 / n + 0.85 * (p @ x + x[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[a] - x[idx[a]]) / x[idx[a]] for a in nodes) < 1e-6


def test_graph_rank_without_convergence_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, w double")
    with pytest.raises(RuntimeError, match="not converged"):
        graph_jobs.pagerank(edges.selectExpr("src AS node").distinct(), edges, max_iter=10)


def test_settled_nodes_send_nothing_along_their_edges(spark):
    state = spark.createDataFrame([(1, 2.0, 1e-9), (2, 2.0, 0.5)], "id long, x double, r double")
    shares = spark.createDataFrame([(1, 2, 0.8), (2, 1, 0.4), (2, 3, 0.4)], "`from` long, id long, p double")
    got = {row.id: (row.x, row.r) for row in graph_jobs.pass_on(state, shares, 1e-8).collect()}
    assert got == {1: (2.0, pytest.approx(0.2 + 1e-9)), 2: (2.5, 0.0), 3: (0.0, 0.2)}


def test_churn_model_scores_every_user(spark):
    base = data_dir("sf0.01")
    out = model_jobs.churn_model(spark, base)
    users = src.log_events(spark, base).where(F.trim("user_id") != "").select(F.trim("user_id").cast("int").alias("u")).distinct().count()
    assert out.count() == users == out.select("user_id").distinct().count()
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_taste_clusters_one_row_per_user(spark):
    out = model_jobs.user_taste_clusters(spark, data_dir("sf0.01"))
    assert out.count() == out.select("user_id").distinct().count() > 0


def test_taste_clusters_hold_every_user(spark):
    base = data_dir("sf0.001")
    users = src.log_events(spark, base).where(F.trim("user_id") != "").select(F.trim("user_id").cast("int").alias("user_id")).distinct()
    got = model_jobs.user_taste_clusters(spark, base)
    assert got.count() == users.count() == got.join(users, "user_id").count()
