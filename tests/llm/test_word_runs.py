"""Repeating stretches of words against a search of every start and period."""

from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import word_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


repeated = st.tuples(st.lists(st.sampled_from("abcd"), min_size=1, max_size=5), st.integers(1, 9)).map(lambda x: x[0] * x[1])
texts = st.lists(repeated, max_size=8).map(lambda parts: sum(parts, []))


@settings(max_examples=1500, deadline=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_runs_equal_those_of_a_plain_search(texts):
    found = word_runs.runs_of_texts([[w.encode() for w in t] for t in texts])
    for words, (runs, collapsed) in zip(texts, found, strict=True):
        expected = plain_runs(words)
        assert [tuple(r.values()) for r in runs] == expected
        assert collapsed == plain_collapse(words, expected)


def test_rows_of_all_kinds(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "go " * 300_000), (5, "é\x1cx one two one two one two one two\xa0 one two"), (5, "la la la"), (None, "x y " * 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS `a.b`", "0 AS Runs")
    found = word_runs.find_word_runs(documents)
    got = found.select("doc_id", "`a.b`", "runs", "collapsed", word_runs.strongest("runs").alias("best")).collect()
    tuples = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.best and tuple(r.best)) for r in got]
    assert tuples == [
        (1, [], "", None), (2, [], "", None), (3, [], "", None),
        (4, [(0, 300_000, 1)], "go", (0, 300_000, 1)),
        (5, [], "é\x1cx one two one two one two one two\xa0 one two", None),
        (5, [], "la la la", None), (None, [(0, 8, 2)], "x y", (0, 8, 2)),
    ]
    assert {r["a.b"] for r in got} == {"kept"} and found.where("false").count() == 0


def test_the_strongest_run_repeats_most_often(spark):
    row = spark.createDataFrame([("a b " * 5 + "c " * 10 + "d " * 10 + "e f " * 10,)], "text string")
    [best] = word_runs.find_word_runs(row).select(word_runs.strongest("runs").alias("best")).collect()
    assert tuple(best.best) == (10, 10, 1)
