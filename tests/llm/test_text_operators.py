"""Operators that look at one text at a time: encoding, personal data, line rules, licences, quality, packing."""

import os
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from encore.llm import bpe, licences, packing, personal_data, quality_classifier, quality_rules

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

ODD_TEXTS = [
    None, "", " ", "\n\t", "word", "a<|endoftext|>b <|startoftext|> <|endoftext", "ΑΣ ΣΑΣ İstanbul ǅ \x1c \x85 x", "aaaa" * 500,
    "!!!???...---" * 40, "é 가 日本語テキスト 🎉🎉👍🏽 ½²", "it's they'LL 'S '' 'd", "a</w> </w> <w>", "x1y2 １２３", "\0a\0 b", "one two " * 5000,
]


@pytest.fixture(scope="module")
def encoder():
    with open(TOKENIZER, encoding="utf-8") as f:
        return bpe.WordBpe(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd texts, one row twice, and columns named like results."""
    rows = [(i, t, "kept", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id here", "kept", 0)], "doc_id long, text string, Score string, row_no int")


def assert_encodes_like(library, encoder, text):
    expected = library.encode(text or "", add_special_tokens=False).ids
    assert encoder.encode(text) == expected
    assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_encodes_odd_texts_like_the_library(library, encoder, text):
    assert_encodes_like(library, encoder, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeiouthnrsdlAT' .,!1é́ü"), max_size=60))
def test_encodes_any_text_like_the_library(library, encoder, text):
    assert_encodes_like(library, encoder, text)


def test_encodes_joined_vocabulary_like_the_library(library, encoder):
    parts = [t.removesuffix("</w>") for t in encoder.vocab]
    pick = random.Random(5)
    for word in ("".join(pick.choices(parts, k=3)) for _ in range(3000)):
        assert encoder.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_encoded_rows_keep_other_columns(library, odd_rows):
    got = bpe.encode_texts(odd_rows, TOKENIZER).collect()
    assert len(got) == odd_rows.count()
    for r in got:
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.token_ids, r.Score) == (len(expected), " ".join(map(str, expected)), "kept")


def spans_by_pattern(text):
    """The four standard kinds by plain patterns over the whole text."""
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        checked = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and checked % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="0123456789..--  ++@@@aZ%()_é\n", max_size=60))
def test_standard_spans_equal_those_of_plain_patterns(text):
    kinds = personal_data.BASE_KINDS
    spans = personal_data.Finder().spans(text)
    assert [(s, kinds.index(k), e) for s, e, k in spans if k in kinds] == spans_by_pattern(text)


def test_cued_values_are_found_and_masked():
    # All values are made up; the account number is a published example with valid check digits.
    text = 'IBAN: GB82 WEST 1234 5698 7654 32, token = "0123456789abcdef0123", see https://joe:pw1@host.example/x or a.b@mail.example.com'
    spans = personal_data.Finder().spans(text)
    assert [k for _, _, k in spans] == ["iban", "secret", "login", "email", "email"]
    masked = personal_data.mask(text, spans)
    assert masked == 'IBAN: [IBAN], token = "[SECRET]", see https://[LOGIN]/x or [EMAIL]'
    assert personal_data.Finder().spans("the account of the token was public, http://host.example/page") == []


def test_personal_data_of_odd_rows(odd_rows):
    got = personal_data.find_personal_data(odd_rows).collect()
    assert len(got) == odd_rows.count()
    assert all(r.spans == [] and r.masked == r.text for r in got)


def repeated_words_by_position(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


@given(st.lists(st.sampled_from("abc"), max_size=30))
def test_repeated_words_equal_marked_positions(words):
    assert quality_rules.repeated_words(words) == repeated_words_by_position(words)


def test_line_rules_remove_page_furniture_and_reject_what_is_mostly_furniture():
    prose = "\n".join(" ".join(f"word{i * 10 + k}" for k in range(10)) + "." for i in range(8))
    menu = "Home | News | Sport | Weather | Travel | More | Contact | About"
    rules = quality_rules.LineRules()
    names = [c.split()[0] for c in quality_rules.SCHEMA.split(", ")]
    good = dict(zip(names, quality_rules.assess(prose + "\n" + menu, rules)))
    assert good["kept"] and good["cleaned"] == prose and good["n_removed_lines"] == 1
    mostly = "\n".join(f"Item{i} | {i * 3} | {i * 5} | {i * 11}" for i in range(12))
    bad = dict(zip(names, quality_rules.assess(mostly + "\nOne line of text is here.", rules)))
    assert not bad["base_failed"] and not bad["kept"]


def test_line_rules_on_odd_rows(odd_rows):
    got = quality_rules.clean_lines(odd_rows).collect()
    assert len(got) == odd_rows.count()
    by_id = {r.doc_id: r for r in got}
    assert (by_id[0].n_words, by_id[0].base_failed, by_id[0].kept, by_id[0].cleaned) == (0, True, False, "")
    assert (by_id[14].n_words, by_id[14].n_repeat_words, by_id[14].base_failed) == (10000, 10000, True)


def test_licence_scan_equals_comparison_with_every_template():
    scanner = licences.Scanner(licences.TEMPLATES, 0.8)
    pick = random.Random(2)
    for name, texts in licences.TEMPLATES.items():
        for text in texts:
            words = text.split()
            for _ in range(10):
                changed = [w for w in words if pick.random() > 0.06] + pick.choices(["extra"], k=pick.randint(0, 2))
                piece = " ".join(changed)
                pairs = licences.word_pairs(piece)
                best = max(licences.dice(pairs, own) for _, own in scanner.templates)
                got = scanner.best(piece) if scanner.may_match(piece) else None
                assert (got[1] if got else 0) == (best if best >= 0.8 else 0)
            assert scanner.scan(f"Some words before. {text}\nAnd after it.")[0][0] == name


def test_notices_are_found_whatever_lines_and_sentences_they_share():
    scanner = licences.Scanner(licences.TEMPLATES, 0.8)
    names = lambda text: [found[0] for found in scanner.scan(text)]
    gpl = licences.TEMPLATES["GPL-3.0"][1].split()
    warranty = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of it."
    lines = [" ".join(gpl[i : i + 11]) for i in range(0, len(gpl), 11)] + [warranty, "See the license for more details."]
    for mark in "#*":
        assert names("\n".join(f"{mark} {line}" for line in lines)) == ["GPL-3.0"]
    apache = licences.TEMPLATES["Apache-2.0"][1]
    assert names(f"Copyright of the people who wrote this file and others {apache} and so on, in a line with many more words") == ["Apache-2.0"]
    assert names("Licensed under the MIT License.") == names("// SPDX-License-Identifier: MIT") == ["MIT"]
    assert names("Licensed under the GNU Lesser General Public License, version 3.") == ["LGPL-3.0"]
    assert names("The license under which free software is given to people matters.") == []


def test_licence_scan_on_odd_rows(odd_rows):
    assert licences.find_licences(odd_rows).where("size(licences) > 0").count() == 0


def quality_rows(spark, n):
    """Made-up prose as good texts and one word over and over as poor ones."""
    pick = random.Random(n)
    syllables = ["ta", "ri", "mo", "len", "dor", "is", "ve", "a"]
    word = lambda: "".join(pick.choices(syllables, k=pick.randint(1, 4)))
    texts = [
        " ".join([word()] * pick.randint(20, 90)) if i % 3 == 0 else " ".join(word() for _ in range(pick.randint(20, 90))) + "."
        for i in range(n)
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return documents, spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(n)], "doc_id long, quality int")


def test_classifier_separates_held_out_texts(spark):
    documents, labels = quality_rows(spark, 300)
    scored = quality_classifier.score_quality(documents, labels, learn=documents.doc_id < 200).collect()
    unseen = [r for r in scored if r.doc_id >= 200]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in unseen) >= 0.97 * len(unseen)


def test_classifier_scores_odd_rows_and_copes_without_labels(spark, odd_rows):
    _, labels = quality_rows(spark, 60)
    documents, _ = quality_rows(spark, 60)
    both = documents.unionByName(odd_rows.selectExpr("doc_id + 1000 AS doc_id", "text"))
    assert all(0 <= r.score <= 1 for r in quality_classifier.score_quality(both, labels).collect())
    none = quality_classifier.score_quality(odd_rows, labels.where("false"))
    assert {r.score for r in none.collect()} == {0.5} and none.count() == odd_rows.count()


@pytest.mark.parametrize("word, tokens", [("é ", 1), ("wörd ", 3)])
def test_packing_places_every_text_whole(spark, odd_rows, library, word, tokens):
    pick = random.Random(4)
    texts = [(100 + i, word * pick.randint(0, 60)) for i in range(300)]
    rows = odd_rows.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    packed = packing.pack_documents(rows, lengths=(16, 32, 64), group_characters=20_000).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    joined = {}
    for r in packed:
        assert r.n_words == sum(p.n_words for p in r.pieces)
        assert r.n_tokens == sum(p.n_tokens for p in r.pieces) <= r.length
        assert r.length == min(n for n in (16, 32, 64) if n >= r.n_tokens)
        for p in r.pieces:
            assert p.n_words == len(p.text.split())
            assert p.n_tokens == len(library.encode(p.text, add_special_tokens=False).ids)
            joined.setdefault(p.id, []).append((p.start, p.text))
    twice = 4
    for r in rows.collect():
        if r.doc_id != twice:
            assert "".join(t for _, t in sorted(joined[r.doc_id])) == (r.text or "")
    assert len(joined[twice]) == 2
    assert len(library.encode(word, add_special_tokens=False).ids) == tokens
    # Words stay whole, so only a multiple of their tokens can be filled.
    assert sum(r.n_tokens for r in packed) >= 0.97 * sum(r.length - r.length % tokens for r in packed)


def test_text_without_white_space_is_cut_to_the_longest_sequence(library, encoder):
    pick = random.Random(9)
    text = "in front " + "".join(pick.choices("abcé語,1", k=3000)) + " and behind"
    found = packing.pieces(text, 64, encoder)
    assert "".join(t for *_, t in found) == text and len(found) > 10
    assert all(n == len(library.encode(t, add_special_tokens=False).ids) <= 64 for _, n, _, t in found)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        bpe.encode_texts(none, TOKENIZER), personal_data.find_personal_data(none), quality_rules.clean_lines(none),
        licences.find_licences(none), quality_classifier.score_quality(none, labels), packing.pack_documents(none),
    ):
        assert result.count() == 0


def test_lengths_are_weighed_against_each_other():
    pick = random.Random(1)
    sizes = [min(4096, int(pick.lognormvariate(6.3, 1))) for _ in range(3000)]
    packed = packing.best_fit(sizes, packing.LENGTHS)
    used = {length: sum(length == n for n, _ in packed) for length in packing.LENGTHS}
    assert all(used.values())
    # The longest sequences only open for texts that need them.
    assert used[4096] == sum(size > 2048 for size in sizes)
    assert sum(sizes) > 0.98 * sum(length for length, _ in packed)
