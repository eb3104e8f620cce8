"""Remove passages that an earlier document holds, by content-defined chunks.

A gear hash rolls over the bytes of a text; where it falls below a limit at the end of a word, a chunk
ends.  Borders depend only on the bytes just before them, so a passage is cut the same way wherever it
stands, and an insertion moves no other border.  Windows of consecutive chunks, just long enough to
hold the least number of words, are compared by digest: one that a document with a smaller id holds as
a whole is repeated.  Windows that overlap or touch make up one repeated passage.  Common lines and
phrases stay, also where a text is made of nothing else.

The chunks at both ends of a passage also hold text around it, so what is found is shorter than the
passage by some seven words on average.  With windows of 20 words, less than one passage of 50 words in
a hundred is missed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.columns import free_name, quoted, with_results

MIN_WORDS = 20
#: One word in so many ends a chunk; in text without white space, one byte in so many.
WORDS_PER_CHUNK, BYTES_PER_CHUNK = 4, 24
#: Text counts as having no white space after so many bytes without any.
LONG_WORD = 64
BYTES_PER_WORD = 8


def _gear() -> np.ndarray:
    """256 well-mixed numbers from a multiplicative rule."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(32)).astype(np.uint32)


GEAR = _gear()
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Odd, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end; each byte shifts the hash by two bits, so 16 bytes count."""
    bytes_ = np.frombuffer(data, dtype=np.uint8)
    rolled = GEAR[bytes_]
    for span in (1, 2, 4, 8):
        older = rolled[:-span] << np.uint32(2 * span)
        rolled = rolled.copy()
        rolled[span:] += older
    space = SPACE[bytes_]
    cut = space & (rolled < (1 << 32) // WORDS_PER_CHUNK)
    if len(bytes_) > LONG_WORD:
        at = np.arange(len(bytes_))
        far = at - np.maximum.accumulate(np.where(space, at, -1)) > LONG_WORD
        if far.any():
            whole = np.append((bytes_[1:] & 0xC0) != 0x80, True)
            cut |= far & whole & (rolled < (1 << 32) // BYTES_PER_CHUNK)
    ends = np.flatnonzero(cut) + 1
    return ends if len(ends) and ends[-1] == len(bytes_) else np.append(ends, len(bytes_))


def chunks(text: str | None) -> tuple[bytes, np.ndarray, list[int]]:
    """The text's bytes, where its chunks end, and their digests (0 for white space alone)."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return data, np.zeros(0, dtype=np.int64), []
    ends = chunk_ends(data)
    digests, start = [], 0
    for end in ends.tolist():
        part = data[start:end].rstrip()
        digests.append(xxhash.xxh3_64_intdigest(part) - (1 << 63) if part else 0)
        start = end
    return data, ends, digests


def sizes(data: bytes, ends: np.ndarray) -> np.ndarray:
    """Words up to the end of each chunk, in units of 1 / BYTES_PER_WORD; text without white space counts by its bytes."""
    space = SPACE[np.frombuffer(data, dtype=np.uint8)]
    at = np.arange(len(space))
    since = at - np.maximum.accumulate(np.where(space, at, -1))
    units = BYTES_PER_WORD * (since == 1) + (since > LONG_WORD)
    units[since == LONG_WORD + 1] += LONG_WORD - BYTES_PER_WORD
    return np.cumsum(units)[ends - 1]


def windows(data: bytes, ends: np.ndarray, digests: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First chunk, last chunk and digest of each window: the shortest ones from every chunk on and up to every chunk.

    Chunks of white space alone don't count.  Which windows there are depends only on the text inside them.
    """
    own = np.array(digests, dtype=np.int64)
    chunk = np.flatnonzero(own)
    if not len(chunk):
        return chunk, chunk, own[chunk]
    size, least = np.append(0, sizes(data, ends)[chunk]), min_words * BYTES_PER_WORD
    first, last = np.arange(len(chunk)), np.searchsorted(size, size[:-1] + least)
    first, last = first[last < len(size)], last[last < len(size)]
    up_to = np.arange(1, len(size))
    start = np.searchsorted(size, size[1:] - least, side="right") - 1
    more = (start >= 0) & (size[up_to - 1] - size[start] >= least)  # the others are among those from a chunk on
    first, last = np.append(first, start[more]), np.append(last, up_to[more])
    powers, inverses = (np.cumprod(np.full(len(chunk), x, dtype=np.uint64)) for x in (BASE, INVERSE))
    summed = np.append(np.uint64(0), np.cumsum(own[chunk].view(np.uint64) * powers))
    return chunk[first], chunk[last - 1], ((summed[last] - summed[first]) * inverses[first]).view(np.int64)


def repeated_passages(text: str | None, firsts: dict[int, object], min_words: int) -> list[tuple[int, int, int, object]]:
    """(start, end, words, first document) of each run of repeated windows, in code points.

    The first document is the one that holds most of the run's windows first.
    """
    data, ends, digests = chunks(text)
    starts = [0, *ends.tolist()]
    repeated = [w for w in zip(*(x.tolist() for x in windows(data, ends, digests, min_words))) if w[2] in firsts]
    covered = [d == 0 for d in digests]
    holders: dict[int, list[object]] = defaultdict(list)
    for first, last, digest in repeated:
        covered[first : last + 1] = [True] * (last + 1 - first)
        holders[first].append(firsts[digest])
    found, i = [], 0
    while i < len(digests):
        j = i
        while j < len(digests) and covered[j]:
            j += 1
        if held := Counter(h for k in range(i, j) for h in holders.get(k, ())):
            run = data[starts[i] : starts[j]]
            start = len(data[: starts[i]].decode("utf-8", "surrogatepass"))
            size = len(run.decode("utf-8", "surrogatepass"))
            found.append((start, start + size, len(run.split()), min(held, key=lambda h: (-held[h], h))))
        i = max(j, i + 1)
    return found


def remove_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Adds ``repeats`` (start, end, words and the first document of each passage) and ``deduplicated``.

    A passage stays in the document with the smallest id that holds it; repeats inside one document
    stay.  Rows that share an id count as one document, and rows without an id are left as they are.
    A NULL text stays NULL, and other columns pass through.
    """
    id_type = documents.schema[id].dataType.simpleString()
    key, found = free_name("_id", documents.columns), free_name("_found", documents.columns)
    texts = documents.select(F.col(quoted(id)).alias("id"), F.col(quoted(text)).alias("text")).where("id IS NOT NULL")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(windows(*chunks(t), min_words)[2]) for t in batch["text"]]
            ids = batch["id"].repeat([len(x) for x in own])
            yield pd.DataFrame({"id": ids, "digest": np.concatenate(own) if own else []})

    held = texts.mapInPandas(digests, f"id {id_type}, digest long")
    firsts = held.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeats = (
        held.join(firsts.select("digest", "first"), "digest")
        .where("id > first")
        .groupBy(F.col("id").alias(key))
        .agg(F.collect_list(F.struct("digest", "first")).alias(found))
    )
    joined = documents.join(repeats, documents[id] == F.col(key), "left")
    lists = {n: free_name("_" + n, documents.columns) for n in ("digest", "first")}
    joined = joined.withColumns({alias: F.col(found)[n] for n, alias in lists.items()}).drop(key, found)

    def prepare():
        def one(value, known, first):
            if known is None:
                return [], value
            spans = repeated_passages(value, dict(zip(known.tolist(), first.tolist())), min_words)
            kept, at = [], 0
            for start, end, _, _ in spans:
                kept.append(value[at:start])
                at = end
            return [dict(zip(("start", "end", "words", "first_id"), s)) for s in spans], "".join([*kept, value[at:]])

        return one

    schema = f"repeats array<struct<start:int,end:int,words:int,first_id:{id_type}>>, deduplicated string"
    return with_results(joined, [text, *lists.values()], schema, prepare).drop(*lists.values())
