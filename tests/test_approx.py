"""Sketch-based estimates stay within their stated error against exact answers."""

import pytest

from encore.plans import approx_jobs
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_distinct_listeners_error(spark, ds):
    base = data_dir(ds)
    est = {(r.artist, r.song): r.listeners_est for r in approx_jobs.approx_distinct_listeners(spark, base).collect()}
    exact = dict(((a, s), n) for a, s, n in duck_for(base).execute(
        "SELECT artist, song, count(DISTINCT user_id) FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL "
        "AND song IS NOT NULL AND trim(user_id) <> '' GROUP BY 1, 2").fetchall())
    assert set(est) == set(exact)
    errs = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.9 * len(errs)


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_length_quantiles_rank_error(spark, ds):
    base = data_dir(ds)
    con = duck_for(base)
    for r in approx_jobs.approx_length_quantiles(spark, base).collect():
        vals = sorted(v for (v,) in con.execute(
            "SELECT length FROM log_events WHERE page = 'NextSong' AND length IS NOT NULL AND level IS NOT DISTINCT FROM ?", [r.level]).fetchall())
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert v in vals and below <= q * r.n + 0.01 * r.n and at_or_below >= q * r.n - 0.01 * r.n


@pytest.mark.parametrize("ds", ["sf0.01", "odd"])
def test_top_songs_bounds(spark, ds):
    base = data_dir(ds)
    rows = duck_for(base).execute(
        "SELECT artist, song, count(*) FROM log_events WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2").fetchall()
    n = sum(c for _, _, c in rows)
    exact = {(a, s): c for a, s, c in rows}
    got = {(r.artist, r.song): r.plays_est for r in approx_jobs.approx_top_songs(spark, base).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.005 * n)
    assert all(exact[k] >= 0.004 * n and abs(v - exact[k]) <= 0.0005 * n for k, v in got.items())
