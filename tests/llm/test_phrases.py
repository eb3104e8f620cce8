"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from encore.llm import phrases


def plain_collocations(rows, least, longest, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    inside = lambda p, q: any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2))
    found = {}
    for p, a in frequent.items():
        if any(len(q) > len(p) and q[0] == p[0] and b >= a and inside(p, q) for q, b in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(p) - 1):
            l, r = f[p[: k + 1]], f[(p[0], *p[k + 1 :])]
            cuts.append((1000 * a * n[p[0]] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return [
        (lang, i, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, all_found in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(all_found)[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    words = ["the", "The", "of", "é", "New", "york", "city", "a", "\x1c", " ", "b.", "c,d", "x\ty", "日本", "hot"]
    made = [(pick.choice(["en", "en", "fr", None, "und"]), " ".join(pick.choices(words, range(15, 0, -1), k=pick.randint(0, 40)))) for _ in range(400)]
    return [*made, *[("en", "hot dog stand by me")] * 30, ("fr", None), (None, ""), ("en", "la " * 3000), ("de", "once only")]


@pytest.mark.parametrize("shard_bytes", [700, 24 << 20])
def test_collocations_equal_plain_counts(spark, rows, shard_bytes):
    docs = spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "phrase long, lang string, text string, n int").repartition(5)
    found = phrases.find_collocations(docs, least_count=12, longest=4, top=40, shard_bytes=shard_bytes)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, 12, 4, 40))


def test_scores_beyond_64_bits_stay_exact(spark, monkeypatch):
    counts = [("en", "", 10**14), ("en", "a", 3 * 10**12), ("en", "b", 7 * 10**12 + 1), ("en", "a b", 2 * 10**12 + 3)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, f long"))
    [row] = phrases.find_collocations(None).collect()
    assert row["score"] == 1000 * (2 * 10**12 + 3) * 10**14 // (3 * 10**12 * (7 * 10**12 + 1))


def test_no_texts_give_no_collocations(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()
