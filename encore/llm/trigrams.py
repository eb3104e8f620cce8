"""Which trigrams a text must hold to match a regular expression, and an index that finds such texts.

A query is a set of alternatives, each a set of trigrams that all have to occur: the text can only match if
one alternative is met in full.  The alternative without trigrams is met by every text.  Trigrams are
three bytes of UTF-8 with the letters A-Z lowered.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from re import _constants as op
from re import _parser as parser

import numpy as np

Query = frozenset[frozenset[bytes]]
ALWAYS: Query = frozenset([frozenset()])
#: Sets of strings that a part of an expression can match are followed up to this size.
MOST_STRINGS = 64
#: Texts are read in slices of so many bytes, whatever their length.
SLICE = 1 << 22
BORDER = b"\xff"


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of ``pattern`` holds; ``ALWAYS`` if none are certain."""
    strings, query = _sequence(parser.parse(pattern))
    return query if strings is None else _spelled(strings)


def _sequence(items: Iterable) -> tuple[set[str] | None, Query]:
    """All strings that the items can match in a row, or ``None`` and what such a match needs."""
    query, run, whole = ALWAYS, {""}, True
    for item in items:
        strings, needed = _item(*item)
        if strings is not None and len(run) * len(strings) <= MOST_STRINGS:
            run = {a + b for a in run for b in strings}
        else:
            query = _both(query, _both(_spelled(run), needed if strings is None else _spelled(strings)))
            run, whole = {""}, False
    return (run, ALWAYS) if whole else (None, _both(query, _spelled(run)))


def _item(kind, value) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value)}, ALWAYS
    if kind is op.IN:
        return _characters(value), ALWAYS
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, ALWAYS
    if kind is op.BRANCH:
        branches = [_sequence(b) for b in value[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*[strings for strings, _ in branches]), ALWAYS
        return None, _simplest(itertools.chain(*[q if s is None else _spelled(s) for s, q in branches]))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, items = value
        strings, needed = _sequence(items)
        if strings is not None and most <= 4 and len(strings) ** most <= MOST_STRINGS:
            return {"".join(s) for n in range(least, most + 1) for s in itertools.product(strings, repeat=n)}, ALWAYS
        return None, (needed if strings is None else _spelled(strings)) if least else ALWAYS
    return None, ALWAYS


def _characters(members: list) -> set[str] | None:
    found: set[str] = set()
    for kind, value in members:
        if kind is op.LITERAL:
            found.add(chr(value))
        elif kind is op.RANGE and value[1] - value[0] < MOST_STRINGS:
            found.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return None
    return found


def _spelled(strings: set[str]) -> Query:
    lowered = [s.encode().lower() for s in strings]
    return _simplest(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in lowered)


def _both(a: Query, b: Query) -> Query:
    """What holds when both do; one alone where there would be too many alternatives."""
    return _simplest(x | y for x in a for y in b) if len(a) * len(b) <= MOST_STRINGS else min(a, b, key=len)


def _simplest(alternatives: Iterable[frozenset[bytes]]) -> Query:
    """Without alternatives that need more than another one does."""
    all_of_them = set(alternatives)
    return frozenset(a for a in all_of_them if not any(b < a for b in all_of_them))


class TrigramIndex:
    """Postings of the trigrams that some queries need: for each trigram, the texts that hold it."""

    def __init__(self, queries: Iterable[Query]):
        self.rows = {t: n for n, t in enumerate(sorted({t for q in queries for a in q for t in a}), 1)}
        self.row_of = np.zeros(1 << 24, np.uint16)
        for trigram, row in self.rows.items():
            self.row_of[int.from_bytes(trigram)] = row

    def postings(self, texts: list[str]) -> np.ndarray:
        """A table of trigrams by texts, true where the text holds the trigram."""
        encoded = [t.encode().lower() for t in texts]
        starts = np.cumsum([0, *[len(t) + 1 for t in encoded]])
        data = np.frombuffer(BORDER.join([*encoded, b""]), np.uint8)
        held = np.zeros((len(self.rows) + 1, len(texts)), bool)
        for start in range(0, len(data), SLICE):
            part = data[start : start + SLICE + 2].astype(np.uint32)
            rows = self.row_of[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
            at = np.flatnonzero(rows)
            held[rows[at], np.searchsorted(starts, at + start, "right") - 1] = True
        return held

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """Numbers of the texts that can match the query's expression."""
        found = np.zeros(postings.shape[1], bool)
        for alternative in query:
            found |= postings[[self.rows[t] for t in alternative]].all(axis=0)
        return np.flatnonzero(found)
