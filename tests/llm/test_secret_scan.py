"""Secrets found through the trigram index against plain patterns; all secrets here are made up for the tests."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import secret_scan, trigrams


def spans_by_pattern(text):
    """The three standard kinds by plain patterns over the whole text."""
    found = []
    word = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    for m in re.finditer(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, m.end()))
    for m in re.finditer("AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 20:
            found.append((m.start(), 1, m.end()))
    for m in re.finditer("[0-9a-f]+", text):
        if len(m[0]) >= 24:
            found.append((m.start(), 2, m.end()))
    return sorted(found)


parts = st.sampled_from(
    ["password", "PassWd", "secret", "Token", "toKen", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH", "01234567", "abcdef", "x", "é", "🎉", "\n", ".", "-"]
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(parts, max_size=14).map("".join), max_size=4))
def test_standard_spans_equal_those_of_plain_patterns(texts):
    kinds = secret_scan.BASE_KINDS
    for text, spans in zip(texts, SCANNER.spans(texts), strict=True):
        assert [(s, kinds.index(k), e) for s, e, k in spans if k in kinds] == spans_by_pattern(text)


SCANNER = secret_scan.Scanner()
EXPRESSIONS = [
    "abc", "ab[cd]e+f", "(?:abca|bcd)x?", "a*bcd(?:ef)+", "(abc)?d", "[a-f]{3}", "ab{2,3}c", "(?:abcd|b*)e", "^bcd$", "a.bcde", "[^a]bcd", "(?=abc)ab", "abcde|cde",
]


@pytest.mark.parametrize("expression", EXPRESSIONS)
def test_no_match_is_lost_by_the_index(expression):
    query = trigrams.trigram_query(expression)
    index = trigrams.TrigramIndex([query])

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text("abcdefx", max_size=12), min_size=1, max_size=20))
    def check(texts):
        chosen = set(index.candidates(query, index.postings(texts)).tolist())
        assert chosen >= {i for i, t in enumerate(texts) if re.search(expression, t)}
        wanted = [i for i, t in enumerate(texts) if any(all(g.decode() in t for g in a) for a in query)]
        assert chosen == set(wanted)

    check()


def test_queries_name_the_certain_trigrams():
    assert trigrams.trigram_query("AKIA[A-Z0-9]+") == {frozenset([b"aki", b"kia"])}
    assert trigrams.trigram_query("(token|tokens)=") == {frozenset([b"tok", b"oke", b"ken", b"en="]), frozenset([b"tok", b"oke", b"ken", b"ens", b"ns="])}
    assert trigrams.trigram_query("[0-9a-f]{24,}") == trigrams.trigram_query("(abc)?") == trigrams.ALWAYS


def test_long_texts_are_indexed_across_slices(monkeypatch):
    monkeypatch.setattr(trigrams, "SLICE", 5)
    query = trigrams.trigram_query("needle")
    index = trigrams.TrigramIndex([query])
    texts = ["." * n + "needle" for n in range(12)] + ["need", "le"]
    assert index.candidates(query, index.postings(texts)).tolist() == list(range(12))


def test_further_kinds_are_found_and_redacted():
    text = "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9 + " sk_test_" + "Zz09" * 5 + " see https://joe:pw1@host.example/x"
    [spans] = SCANNER.spans([text])
    assert [k for *_, k in spans] == ["private_key", "code_host", "payment", "login"]
    assert secret_scan.mask(text, spans) == "[PRIVATE_KEY] [CODE_HOST] [PAYMENT] see https[LOGIN]host.example/x"


def test_odd_rows_pass_through(spark):
    secret = "password = 'hunter2hunter2'"
    rows = [(1, None, "a"), (2, "", "b"), (3, secret, "c"), (3, secret, "c"), (None, "word " * 200_000 + secret, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `a.Redacted b` string").selectExpr("*", "7 AS SECRETS")
    got = secret_scan.find_secrets(documents).orderBy("`a.Redacted b`").collect()
    assert [len(r["secrets"]) for r in got] == [0, 0, 1, 1, 1]
    assert [r["a.Redacted b"] for r in got] == list("abccd") and got[0]["redacted"] is None
    assert got[4]["secrets"][0]["start"] == 1_000_000 and got[2]["redacted"] == "[ASSIGN]'"
    assert secret_scan.find_secrets(documents.where("false")).count() == 0
