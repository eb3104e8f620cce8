"""Byte-pair encoding by dynamic programming over the prefixes of each word.

The encoding of every prefix of a word ends in exactly one token.  An automaton over the vocabulary
lists the tokens that end at a position; the right one is the only one that can stand beside the last
token of the prefix before it.  Two tokens can stand side by side when no merge ever joins symbols
across their border.  Following the stored tokens back from the end gives the ids, equal to those of
applying the merges in order, without a merge loop.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable
from hashlib import sha256

import ahocorasick
import regex
from pyspark.sql import DataFrame

from encore.llm.columns import with_results

END = "</w>"
#: Stands for the end of a word inside the automaton; no byte is mapped to it.
MARK = "\0"
#: Bounds of the memory kept between texts: entries, and the longest text that is kept.
CACHED_CHUNKS = 500_000
LONGEST_CACHED = 60
#: Counts kept in each of two generations: for text between white space, and for the words in it.
CHUNK_COUNTS, WORD_COUNTS = 400_000, 100_000
#: Python's split() takes these separators for white space; Unicode's property doesn't.
NOT_SPACE = re.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
NO_WHITE_SPACE = regex.compile(r"\P{White_Space}+")
NEVER = 1 << 60


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """Encoder for a tokenizer file whose BPE marks word ends, lower-cases and drops white space."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError("a BPE vocabulary with word ends is needed")
        self.vocab: dict[str, int] = model["vocab"]
        self.text_of = {i: t for t, i in self.vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of |= {i: t for t, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.find_words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.symbols = byte_symbols()
        self._learn_merges(model["merges"])
        self._index_tokens()
        self.known: dict[str, tuple[int, str, str]] = {}
        self.word_counts = Counts(self._count_word, WORD_COUNTS)
        self.counts = Counts(self._count_chunk, CHUNK_COUNTS)
        self.pairs: dict[tuple[int, int], bool] = {}

    def _learn_merges(self, merges: list) -> None:
        self.rank: dict[tuple[int, int], int] = {}
        self.born = dict.fromkeys(self.vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for r, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.vocab[left], self.vocab[right]
            made = self.vocab[left + right]
            self.rank[pair] = r
            if made not in self.parts:
                self.born[made], self.parts[made] = r, pair

    def _index_tokens(self) -> None:
        """Only tokens that their own text encodes to can occur in an encoding."""
        usable: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in sorted(self.vocab.values(), key=self.born.get):
            if token in self.parts:
                left, right = self.parts[token]
                usable[token] = usable[left] and usable[right] and self.side_by_side(left, right, self.born[token])
            else:
                usable[token] = True
            if usable[token]:
                text = self.text_of[token]
                key = text[: -len(END)] + MARK if text.endswith(END) and text != END else text
                self.automaton.add_word(key, (token, len(key)))
        self.automaton.make_automaton()

    def side_by_side(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether no merge of a rank below ``before`` crosses the border between tokens a and b.

        Walks back in time through the symbols that touched the border.  A symbol of the left token
        that merges leftwards at the same rank does so first; one of the right token does so later.
        """
        a_until = b_until = before
        while True:
            r = self.rank.get((a, b), NEVER)
            if r < a_until and r <= b_until:
                return False
            if self.born[a] > self.born[b]:
                a_until, a = self.born[a], self.parts[a][1]
            elif self.born[b] >= 0:
                b_until, b = self.born[b], self.parts[b][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as text without white space."""
        text = "".join([self.symbols[b] for b in word.encode()]) + MARK
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] is not None:
                continue
            start = end - length
            if start:
                if last[start] is None:
                    continue
                pair = last[start][0], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.side_by_side(*pair)
                if not fits:
                    continue
            last[end] = token, start
        ids, at = [], len(text)
        while at:
            token, at = last[at]
            ids.append(token)
        return ids[::-1]

    def _count_word(self, word: str) -> int:
        """``len(encode_word(word))``, counted along the prefixes instead of followed back."""
        # Printable ASCII stands for itself among the symbols.
        text = (word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])) + MARK
        last, counts = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        known = self.pairs.get
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    fits = known((before, token))
                    if fits is None:
                        fits = self.pairs[before, token] = self.side_by_side(before, token)
                    if not fits:
                        continue
                last[end] = token
                counts[end] = counts[start] + 1
        return counts[-1]

    def _words(self, part: str) -> list[str]:
        if not part.isascii():
            # Letters are lowered one by one, so a sigma at the end of a word stays an ordinary one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
        return self.find_words(part.lower())

    def _encode_chunk(self, chunk: str) -> tuple[int, str, str]:
        """Encodes text without white space: words, marks, single digits and special tokens."""
        ids: list[int] = []
        for part in self.split_special.split(chunk) if "<" in chunk else (chunk,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self._words(part):
                ids += self.encode_word(word)
        return len(ids), " ".join(map(str, ids)), " ".join([self.text_of[i] for i in ids])

    def chunks(self, text: str) -> list[tuple[int, str, str]]:
        """For each run of text between white space: number of ids, the ids and the tokens, both joined by spaces."""
        if len(self.known) >= CACHED_CHUNKS:
            self.known.clear()
        if len(self.pairs) >= CACHED_CHUNKS:
            self.pairs.clear()
        known, out = self.known, []
        for chunk in text.split() if not NOT_SPACE.search(text) else WHITE_SPACE.split(text):
            done = known.get(chunk)
            if done is None:
                done = self._encode_chunk(chunk)
                if len(chunk) <= LONGEST_CACHED:
                    known[chunk] = done
            if done[0]:
                out.append(done)
        return out

    def _count_chunk(self, chunk: str) -> int:
        if "<" in chunk:
            return self._encode_chunk(chunk)[0]
        return sum(map(self.word_counts.__getitem__, self._words(chunk)))

    def chunk_counts(self, text: str) -> list[int]:
        """Number of ids of each run of text between white space; cheaper than the ids themselves."""
        self.counts.age()
        self.word_counts.age()
        if len(self.pairs) >= CACHED_CHUNKS:
            self.pairs.clear()
        return list(map(self.counts.__getitem__, text.split() if not NOT_SPACE.search(text) else NO_WHITE_SPACE.findall(text)))

    def encode(self, text: str | None) -> list[int]:
        return [int(i) for _, ids, _ in self.chunks(text or "") for i in ids.split(" ")]

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by spaces, special ones included, as for a vocabulary without a decoder."""
        return " ".join([self.text_of[i] for i in ids if i in self.text_of])


class Counts(dict):
    """Results of a function by text, kept in two generations unless the text is long.

    When the younger one is full, it becomes the older one, and only what is asked for again moves on.
    """

    def __init__(self, count: Callable[[str], int], generation: int):
        self.count, self.generation = count, generation
        self.older: dict[str, int] = {}

    def __missing__(self, text: str) -> int:
        n = self.older.get(text)
        if n is None:
            n = self.count(text)
        if len(text) <= LONGEST_CACHED:
            self[text] = n
        return n

    def age(self) -> None:
        if len(self) >= self.generation:
            self.older = dict(self)
            self.clear()


_LOADED: dict[str, WordBpe] = {}


def load_once(definition: str) -> WordBpe:
    """One encoder per worker process, so its tables and known words serve all later tasks."""
    key = sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = WordBpe(definition)
    return _LOADED[key]


def default_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(documents: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Adds n_tokens, ``token_ids`` (decimal ids joined by spaces) and ``decoded``, the text the ids stand for.

    Whole texts are encoded, special tokens written in a text count as such, and none are added.  A
    NULL text counts as empty and has no ids.  Other columns and repeated rows pass through.
    The file is read by the driver; its size is that of the vocabulary.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def prepare():
        encoder = load_once(definition.value)

        def one(value):
            known = encoder.chunks(value or "")
            return sum([c[0] for c in known]), " ".join([c[1] for c in known]), " ".join([c[2] for c in known])

        return one

    return with_results(documents, text, "n_tokens long, token_ids string, decoded string", prepare)
