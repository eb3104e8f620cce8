"""Running counts of intervals against a look at every instant."""

import random

from encore.operators.sweep import ends_of, running_counts


def test_running_counts_equal_a_look_at_every_instant(spark):
    pick = random.Random(8)
    made = [("ab"[pick.random() < 0.8], start, start + pick.choice([0, 1, 2, 5, 40])) for start in (pick.randint(-30, 60) for _ in range(120))]
    changes = ends_of(spark.createDataFrame(made, "k string, s long, e long"), ["k"], "s", "e")
    # Slices of 7: most intervals start in one slice and end in another.
    got = {(r.k, r.at): (r.count_before, r.count_after) for r in running_counts(changes, ["k"], "at", "change", slice_size=7).collect()}
    running = lambda k, t: sum(key == k and s <= t < e for key, s, e in made)
    expected = {(k, t): (running(k, t - 1), running(k, t)) for k in "ab" for t in range(-31, 120)}
    assert got == {at: counts for at, counts in expected.items() if counts[0] != counts[1]}
