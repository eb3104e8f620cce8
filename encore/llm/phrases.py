"""Phrases whose words stand together more often than chance, mined shard by shard.

A shard is a bounded amount of text that one task holds as arrays of numbers.  Each shard is mined
completely at a local support within its share of the least count: a phrase that it leaves out can't
have occurred there more than once.  The reported counts therefore bound each phrase's count in the
whole corpus from above, and phrases that may reach the least count are candidates.  Those of up to two
words come first, so longer ones are only built from candidates.  A last pass counts all of them exactly.

Candidates are kept as marks in a bitmap of fixed size.  A phrase that shares its mark with a candidate
is counted as well, in every shard, so each count is whole, and the final counts decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.columns import quoted
from encore.llm.lineage import settle

#: Bytes of text in a shard; mining one takes up to about 15 times as much memory.
SHARD_BYTES = 24 << 20
#: Marks of candidates in the bitmap that every task gets (8 MB).
MARKS = 1 << 26
#: Rows in one frame that a task returns.
FRAME_ROWS = 100_000
#: Lists are first cut to their length within so many parts of a language.
PARTS = 32

#: Never occurs in UTF-8, so it can stand for the end of a piece.
BORDER = b"\xff"
ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t" + ENDS, bytes(range(97, 123)) + b" " + BORDER * len(ENDS))


class Shard:
    """The words of one language in a shard, numbered, with 0 between pieces."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[BORDER]
        self.texts: list[np.ndarray] = []

    def add(self, text: bytes) -> None:
        words = text.translate(FOLD).replace(BORDER, b" \xff ").split()
        words.append(BORDER)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))

    def join(self, other: Shard) -> None:
        numbers = np.fromiter(map(self.numbers.__getitem__, other.numbers), np.int32, len(other.numbers))
        self.texts += [numbers[t] for t in other.texts]

    def spelled(self, starts: np.ndarray, length: int) -> list[str]:
        words = list(self.numbers)
        return [b" ".join([words[n] for n in row]).decode() for row in self.words[starts[:, None] + np.arange(length)].tolist()]

    def phrases(self, lang: str, longest: int, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: it, and one start, the count and the hash of each phrase that ``keep`` accepts.

        ``keep`` gets the length, hashes and counts.  Phrases are only built from accepted ones a word shorter.
        """
        words = self.words = np.concatenate(self.texts)
        at = np.flatnonzero(words).astype(np.int32)
        ids = words[at]
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.numbers), np.uint64, len(self.numbers))
        for length in range(1, longest + 1):
            if length > 1:
                pairs = np.flatnonzero(at[1:] == at[:-1] + 1)
                at, keys = at[pairs], ids[pairs].astype(np.int64) << 32 | ids[pairs + 1]
                order = np.argsort(keys)
                keys = keys[order]
                new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
                ids = np.empty(len(keys), np.int32)
                ids[order] = np.cumsum(new, dtype=np.int32) - 1
                pairs = keys[new]
                hashes = mixed(hashes[pairs >> 32], hashes[pairs & 0xFFFFFFFF])
            if not len(at):
                return
            counts = np.bincount(ids, minlength=len(hashes))
            kept = (counts > 0) & keep(length, hashes, counts)
            rows = kept[ids]
            at, ids = at[rows], (np.cumsum(kept, dtype=np.int32) - 1)[ids[rows]]
            hashes, counts = hashes[kept], counts[kept]
            first = np.empty(len(hashes), np.int64)
            first[ids] = at
            yield length, first, counts, hashes


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each pair of hashes."""
    both = left * np.uint64(0x9E3779B97F4A7C15) + (right ^ (right >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def shards(batches: Iterator[pd.DataFrame], shard_bytes: int) -> Iterator[tuple[int, dict[str, Shard]]]:
    """Sizes of the shards in bytes, and their words by language.

    The last texts join the shard before them: almost anything would be frequent in a small shard.
    """
    size, langs = 0, defaultdict(Shard)
    full: tuple[int, dict[str, Shard]] | None = None
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            text = text.encode()
            langs[lang].add(text)
            size += len(text)
            if size >= shard_bytes:
                if full:
                    yield full
                full, size, langs = (size, langs), 0, defaultdict(Shard)
    if full:
        for lang, shard in langs.items():
            full[1][lang].join(shard)
        size, langs = full[0] + size, full[1]
    if langs:
        yield size, langs


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(MARKS)
    return marks[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def candidate_marks(texts: DataFrame, total: int, least_count: int, lengths: range, shorter: np.ndarray, shard_bytes: int) -> np.ndarray:
    """``shorter``, a bitmap in words of 64 marks, with all phrases of the given lengths that may be frequent."""
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def mine(batches):
        for size, langs in shards(batches, shard_bytes):
            # What shards leave out, at most one occurrence in each, adds up to half the least count at most.
            left_out = int(least_count * size >= 2 * total)
            keep = lambda length, hashes, counts: counts > left_out if length in lengths else marked(known.value, hashes)
            for lang, shard in langs.items():
                for length, _, counts, hashes in shard.phrases(lang, lengths[-1], keep):
                    if length in lengths:
                        yield pd.DataFrame({"hash": hashes.view(np.int64), "f": counts - left_out})

    def pack(batches):
        for found in batches:
            yield pd.DataFrame({"slots": [found["slot"].to_numpy().tobytes()], "marks": [found["marks"].to_numpy().tobytes()]})

    reported = texts.mapInPandas(mine, "hash long, f long").groupBy("hash").agg(F.sum("f").alias("f"))
    bit = F.col("hash").bitwiseAND(MARKS - 1)
    slots = reported.where(F.col("f") + least_count // 2 >= least_count).select(
        F.shiftright(bit, 6).cast("int").alias("slot"), F.expr("shiftleft(1L, CAST(hash & 63 AS INT))").alias("mark")
    )
    marks = shorter.copy()
    for row in slots.groupBy("slot").agg(F.bit_or("mark").alias("marks")).mapInPandas(pack, "slots binary, marks binary").collect():
        marks[np.frombuffer(row["slots"], np.int32)] |= np.frombuffer(row["marks"], np.uint64)
    return marks


def phrase_counts(
    documents: DataFrame, text: str = "text", lang: str = "lang", least_count: int = 100, longest: int = 5, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least_count`` times in its language: lang, phrase, f.

    Texts are lower-cased (A-Z) and split into pieces at ``.,;:!?`` and line ends; a phrase lies within
    a piece, overlapping occurrences count, and its words are joined by spaces.  The empty phrase
    stands for all words of the language.  A NULL language is ``und``; a NULL text has no words.
    """
    texts = documents.select(F.coalesce(F.col(quoted(lang)), F.lit("und")).alias("lang"), F.col(quoted(text)).alias("text")).where("text IS NOT NULL")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    texts = texts.coalesce(total // shard_bytes + 1)
    marks = np.zeros(MARKS // 64, np.uint64)
    for lengths in (range(1, 3), range(3, longest + 1)):
        if lengths:
            marks = candidate_marks(texts, total, least_count, lengths, marks, shard_bytes)
    candidates = texts.sparkSession.sparkContext.broadcast(marks)
    keep = lambda length, hashes, counts: marked(candidates.value, hashes)

    def count(batches):
        for _, langs in shards(batches, shard_bytes):
            for name, shard in langs.items():
                for length, first, counts, _ in shard.phrases(name, longest, keep):
                    for start in range(0, len(first), FRAME_ROWS):
                        some = slice(start, start + FRAME_ROWS)
                        yield pd.DataFrame({"lang": name, "phrase": shard.spelled(first[some], length), "f": counts[some]})
                yield pd.DataFrame({"lang": [name], "phrase": [""], "f": [np.count_nonzero(shard.words)]})

    counted = texts.mapInPandas(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least_count)


def find_collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least_count: int = 100, longest: int = 5, top: int = 2000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Each language's strongest phrases of two words or more: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times among ``n`` words is cut in two, whose parts occur ``l`` and ``r``
    times.  Its score is the lowest floor(1000 * a * n / (l * r)) of all cuts, at the first such cut.
    A phrase that occurs only inside one longer phrase is left out.  Equal scores rank by ``a``, then
    by the phrase.  No texts, or none with a frequent phrase, give no rows.
    """
    counts = settle(phrase_counts(documents, text, lang, least_count, longest, shard_bytes))
    words = F.split("phrase", " ")
    phrases = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("f").alias("a"), words.alias("words"), F.size(words).alias("size"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    inside = phrases.where("size > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"), F.col("a").alias("longer")
    )
    whole = phrases.join(inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
    cuts = whole.where("longer IS NULL OR longer < a").select(
        "lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    )
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right"))
    frequency = lambda of, name: counts.select("lang", F.col("phrase").alias(of), F.col("f").alias(name))
    total = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    scored = cuts.join(frequency("left", "l"), ["lang", "left"]).join(frequency("right", "r"), ["lang", "right"]).join(total, "lang")
    # Products may need more than 64 bits.
    score = F.expr("(1000BD * CAST(a AS DECIMAL(19)) * CAST(n AS DECIMAL(15))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))")
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias("best"))
    found = lowest.select("lang", "phrase", "best.*").withColumn("part", F.pmod(F.hash("phrase"), F.lit(PARTS)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    short = found.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= top)
    return short.withColumn("rank", rank("lang")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
