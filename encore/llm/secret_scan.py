"""Secrets in texts: an index of trigrams picks the texts that a rule can match, and its expression checks those.

Every batch of texts gets an inverted index of the trigrams that the rules need.  A rule whose
expression has no certain trigram, such as a run of hexadecimal digits, reads all texts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from encore.llm.columns import with_batch_results
from encore.llm.personal_data import SPANS, mask
from encore.llm.trigrams import TrigramIndex, trigram_query


class Rule(NamedTuple):
    """A kind of secret; a match counts if its last group, or the whole match without groups, has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    flags: int = re.ASCII


#: In the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"://[^\s/:@]+:[^\s/@]+@"),
)
BASE_KINDS = ("assign", "access", "hex")


class Scanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(r, re.compile(r.pattern, r.flags), trigram_query(r.pattern)) for r in rules]
        self.index = TrigramIndex(query for *_, query in self.rules)

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, str]]]:
        """For each text its secrets as (start, end, kind), by start, then in the order of the rules."""
        texts = [t or "" for t in texts]
        found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        postings = self.index.postings(texts)
        for rule, expression, query in self.rules:
            for i in self.index.candidates(query, postings).tolist():
                found[i] += [(*m.span(), rule.kind) for m in expression.finditer(texts[i]) if len(m[m.lastindex or 0]) >= rule.least]
        # Sorting keeps the order of the rules among equal starts.
        return [sorted(spans, key=lambda s: s[0]) for spans in found]


def find_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets`` (start, end and kind of each one, in code points) and ``redacted`` (the text without them).

    Matches of one kind never overlap and are taken from left to right.  A NULL text has no secrets and
    stays NULL; repeated rows and other columns pass through, but columns named like a result are replaced.
    """

    def prepare():
        scanner = Scanner()

        def scan(texts):
            spans = scanner.spans(texts)
            return [([dict(zip(("start", "end", "kind"), s)) for s in own], mask(t, own)) for t, own in zip(texts, spans)]

        return scan

    return with_batch_results(documents, text, f"secrets {SPANS}, redacted string", prepare)
