"""Personal data found from anchors: an automaton finds cues, small parsers expand them to full spans.

One pass of an Aho-Corasick automaton finds at-signs, dots between digits, digits, plus signs, address
schemes and identifier words.  Each hit goes to the parser of its kind, which finds where the value
begins and ends and checks it (parts of an address, check digits, lengths).  Spans of a kind never
overlap and are taken from left to right.
"""

from __future__ import annotations

import re
import string

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import quoted, with_results

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "secret")
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "sftp://")
IBAN_CUES = ("iban",)
ACCOUNT_CUES = ("account", "acct", "ssn", "social security")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api-key")

SPANS = "array<struct<start:int,end:int,kind:string>>"

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DIGITS = frozenset(string.digits)
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: ?(?:no\.?|number|#))?\s?[:=#]?\s?([0-9](?:[ -]?[0-9]){7,16})(?![0-9])", re.IGNORECASE)
SECRET = re.compile(r"""["']?\s?[:=]\s?["']?([A-Za-z0-9_/+.=-]{16,})""")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def cue_automaton() -> ahocorasick.Automaton:
    """Cues with their kinds; words are listed in lower case, capitalised and in capitals."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", "email")
    automaton.add_word("+", "phone")
    for d in string.digits:
        automaton.add_word(d, "card")
        automaton.add_word("." + d, "ip")
    for kind, cues in (("login", SCHEMES), ("iban", IBAN_CUES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in (cue, cue.capitalize(), cue.upper()):
                automaton.add_word(form, kind)
    automaton.make_automaton()
    return automaton


class Finder:
    """Finds the spans of one text; ``done`` holds, for each kind, where its last match ended."""

    def __init__(self):
        self.cues = cue_automaton()

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """Spans as (start, end, kind) by start, then kind, in code points."""
        found: list[tuple[int, int, str]] = []
        done = dict.fromkeys(KINDS, 0)
        for last, kind in self.cues.iter(text or ""):
            if last < done[kind]:
                continue
            match = getattr(self, "_" + kind)(text, last, done[kind])
            if match:
                start, end, valid = match
                done[kind] = end
                if valid:
                    found.append((start, end, kind))
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))

    # Each parser gets the last position of its cue and the end of the kind's previous match, and
    # returns where the value starts and ends and whether it is valid, or None where there is none.

    def _email(self, text, at, floor):
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        return (start, domain.end(), True) if domain and start < at else None

    def _ip(self, text, at, floor):
        start = at - 1
        while start > floor and text[start - 1] in DIGITS:
            start -= 1
        if start == at - 1:
            return None
        match = ADDRESS.match(text, start)
        return match and (start, match.end(), all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in match.groups()))

    def _card(self, text, at, floor):
        match = DIGIT_RUN.match(text, at)
        if not match:
            return None
        digits = match[0].replace(" ", "").replace("-", "")
        return at, match.end(), 14 <= len(digits) <= 19 and luhn(digits)

    def _phone(self, text, at, floor):
        match = PHONE.match(text, at)
        return match and (at, match.end(), 10 <= sum(c in DIGITS for c in match[0]) <= 15)

    def _login(self, text, at, floor):
        match = LOGIN.match(text, at + 1)
        return match and (*match.span(), True)

    def _iban(self, text, at, floor):
        match = IBAN.match(text, at + 1)
        return match and (*match.span(1), valid_iban(match[1]))

    def _account(self, text, at, floor):
        match = ACCOUNT.match(text, at + 1)
        return match and (*match.span(1), True)

    def _secret(self, text, at, floor):
        match = SECRET.match(text, at + 1)
        return match and (*match.span(1), any(c in DIGITS for c in match[1]))


def mask(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by the name of its first kind."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans`` (start, end and kind of each find, in code points) and ``masked`` (the text without them).

    A NULL text has no spans and stays NULL; other columns and repeated rows pass through.
    """

    def prepare():
        finder = Finder()

        def one(value):
            spans = finder.spans(value)
            return [dict(zip(("start", "end", "kind"), s)) for s in spans], mask(value, spans)

        return one

    return with_results(documents, text, f"spans {SPANS}, masked string", prepare)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: str, *kinds: str) -> Column:
    return F.filter(F.col(quoted(spans)), lambda s: s["kind"].isin(*kinds))
