"""Line-first cleaning: drop bad lines, then reject documents that lose too much of their text.

Every line is judged on its own.  A line goes when it is long enough for a sentence but ends
none, when it is a row of short entries between separators (menus and tables), when
symbols or capitals fill it, or when it holds a phrase of page furniture.  A document is kept when
enough of its words stay and when no count over the whole text rules it out.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from encore.llm.columns import with_results

WORD = re.compile("[^\x20\x09-\x0d]+")
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = (".", "!", "?", ":", ";", "…", '"', "'", "”", "’", "»", ")")
SEPARATORS = {"|", ">", ">>", "»", "›", "·", "•", "/", "-", "–"}
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept cookies", "use of cookies", "enable javascript", "javascript is disabled", "privacy policy",
    "terms of use", "terms of service", "all rights reserved", "sign in to", "log in to", "subscribe to our",
    "skip to content", "share this", "read more", "lorem ipsum",
)

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, n_removed_lines long, n_removed_words long, cleaned string"
)


@dataclass(frozen=True)
class LineRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    sentence_words: int = 8
    max_separator_share: float = 0.2
    max_symbol_share: float = 0.1
    max_shout_share: float = 0.6
    max_lost_share: float = 0.5


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    total = covered = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def bad_line(line: str, words: list[str], rules: LineRules) -> bool:
    """Whether a line with words fails one of the rules."""
    if len(words) >= rules.sentence_words and not line.rstrip().endswith(SENTENCE_ENDS) and ". " not in line:
        return True
    if len(words) >= 3 and sum(w in SEPARATORS for w in words) > rules.max_separator_share * len(words):
        return True
    size = sum(map(len, words))
    if sum(map(line.count, SYMBOLS)) > rules.max_symbol_share * size:
        return True
    if len(words) >= rules.sentence_words and sum(w.isupper() for w in words) > rules.max_shout_share * len(words):
        return True
    low = line.lower()
    return len(words) <= 30 and any(phrase in low for phrase in BOILERPLATE)


def assess(text: str | None, rules: LineRules) -> tuple:
    """All columns of ``SCHEMA`` for one text; a missing text counts as empty and fails."""
    text = text or ""
    words, seen = [], set()
    n_dup = removed_lines = removed_words = 0
    left = []
    for line in text.split("\n"):
        own = WORD.findall(line)
        if own:
            words += own
            n_dup += line in seen
            seen.add(line)
            if bad_line(line, own, rules):
                removed_lines += 1
                removed_words += len(own)
                continue
        left.append(line)
    n_repeat = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * len(words)
    kept = not failed and removed_words <= rules.max_lost_share * len(words)
    return (
        len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), n_dup, n_repeat, failed, kept,
        removed_lines, removed_words, "\n".join(left),
    )


def clean_lines(documents: DataFrame, text: str = "text", rules: LineRules | None = None) -> DataFrame:
    """Adds the measures, the verdict ``kept`` and the text without its bad lines as ``cleaned``.

    Rows are independent of each other: repeated rows and extra columns pass through, and a NULL or
    empty text has no words, fails and keeps an empty ``cleaned``.
    """
    rules = rules or LineRules()
    return with_results(documents, text, SCHEMA, lambda: lambda value: assess(value, rules))
