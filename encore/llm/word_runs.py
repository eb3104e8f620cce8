"""Stretches of text that repeat the same few words over and over, such as the loops of a broken generator.

The suffixes of a text are united in classes by decreasing length of the prefix they share, as Kruskal's
method unites the ends of edges.  Each class keeps its positions in order.  When two positions become
neighbours in a class and lie no further apart than their common prefix reaches, the words between them
repeat: they start a run whose period is their distance.

Many texts go through together.  Words are told apart by text, so suffixes of two texts never meet, and
only suffixes whose first words occur again in their text are sorted and united.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import with_batch_results

#: A run has at least this many words, and repeats its period at least this many times.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Texts are taken together until they have so many words; a longer text goes alone.
WORDS_TOGETHER = 500_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def suffix_ranks(words: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    """Ranks of all positions by their first 1, 2, 4, ... words; equal ranks mean equal words.

    ``words`` are numbers, and the last one of each text occurs nowhere else in it.  Positions of
    different texts are never equal.  The last ranks are those of the sorted suffixes.
    """
    levels: list[np.ndarray] = []
    ranks, size = np.zeros(len(words), np.int32), 1
    active, keys = np.arange(len(words)), texts.astype(np.int64) << 32 | words
    while len(active):
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        starts, group = groups_of(keys)
        old_starts, old_group = groups_of(ranks[active])
        # Each group keeps its place among all suffixes, and its parts follow one another there.
        ranks = ranks.copy()
        ranks[active] += (starts[group] - old_starts[old_group]).astype(np.int32)
        levels.append(ranks)
        several = np.diff(np.append(starts, len(active))) > 1
        active = active[several[group]]
        # Equal words never include the last one of a text, so a position follows them.
        keys = ranks[active].astype(np.int64) << 32 | ranks[active + size]
        size *= 2
    return levels


def groups_of(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of equal values starts, and the number of each value's group."""
    new = np.append(True, ordered[1:] != ordered[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def shared_prefixes(words: np.ndarray, texts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours among the sorted suffixes that share ``least`` words or more: both positions, and how many words they share."""
    levels = suffix_ranks(words, texts)
    begun = levels[min(least.bit_length(), len(levels)) - 1]
    again = np.flatnonzero(np.bincount(begun)[begun] > 1)
    ordered = again[np.argsort(levels[-1][again])]
    a, b = ordered[:-1], ordered[1:]
    shared = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        shared += (levels[level][a + shared] == levels[level][b + shared]).astype(np.int64) << level
    enough = shared >= least
    return a[enough], b[enough], shared[enough]


def find_runs(words: np.ndarray, texts: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """All runs as rows of start, length and period, by start, then period; see ``suffix_ranks`` for the input."""
    # Two positions a period apart share all words of a run but those of one period.
    least = min(max(least_words - period, (least_repeats - 1) * period) for period in range(1, least_words + 1))
    a, b, shared = shared_prefixes(words, texts, least)
    order = np.argsort(-shared)
    home: dict[int, list[int]] = {}
    seeds: list[tuple[int, int, int]] = []
    for i, j, common in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist()):
        large, small = home.get(i) or [i], home.get(j) or [j]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            home[large[0]] = large
        furthest, before = common // (least_repeats - 1), -1
        for n, x in enumerate(small, 1):
            at = bisect_left(large, x)
            if at and large[at - 1] != before and x - large[at - 1] <= furthest:
                seeds.append((large[at - 1], common, x - large[at - 1]))
            if at < len(large) and large[at] - x <= furthest and (n == len(small) or small[n] > large[at]):
                seeds.append((x, common, large[at] - x))
            large.insert(at, x)
            home[x] = large
            before = x
    start, length, period = np.array(seeds, np.int64).reshape(-1, 3).T
    length = length + period
    # Each of a run's first positions seeds it; the whole run starts at the one that no word before it extends.
    inner = (start > 0) & (texts[start - 1] == texts[start]) & (words[start - 1] == words[start + period - 1])
    runs = np.stack([start, length, period], axis=1)[~inner & (length >= least_words)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]]) -> list[tuple[list[dict], str]]:
    """For each text its runs, and its words without those that a run repeats."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
    sizes = np.array([len(t) + 1 for t in texts])
    words = np.fromiter((n for t in texts for n in (*map(numbers.__getitem__, t), 0)), np.int64, sizes.sum())
    first = np.cumsum(sizes) - sizes
    own = np.repeat(np.arange(len(texts)), sizes)
    found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for start, length, period in find_runs(words, own).tolist():
        found[own[start]].append((start - int(first[own[start]]), length, period))
    results = []
    for i, text in enumerate(texts):
        runs = found.get(i, [])
        if runs:
            kept = np.ones(len(text), bool)
            for start, length, period in runs:
                kept[start + period : start + length] = False
            text = [text[k] for k in np.flatnonzero(kept).tolist()]
        results.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(text).decode()))
    return results


def find_word_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``runs`` (start, length and period in words, by start, then period) and ``collapsed``.

    A run is a stretch of six words or more that repeats its first ``period`` words at least four times,
    with the smallest period possible, and that no word beside it continues.  ``collapsed`` is the text's words
    joined by spaces, without those behind the first period of a run.  Words are what ASCII white space
    separates.  A NULL text has no words.  Repeated rows and other columns pass through, but columns
    named like a result are replaced.
    """

    def prepare():
        def scan(texts):
            results, waiting, n_words = [], [], 0
            for value in texts:
                waiting.append((value or "").encode().split())
                n_words += len(waiting[-1])
                if n_words >= WORDS_TOGETHER:
                    results += runs_of_texts(waiting)
                    waiting, n_words = [], 0
            return results + runs_of_texts(waiting) if waiting else results

        return scan

    return with_batch_results(documents, text, f"runs {RUNS}, collapsed string", prepare)


def strongest(runs: str) -> Column:
    """The run that repeats most often, the first one of several; NULL if there is none."""
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), more)
