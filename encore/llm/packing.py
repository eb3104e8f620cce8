"""Pack texts into training sequences of several permitted lengths by best fit.

Lengths are numbers of tokens.  Texts longer than the longest sequence are cut into pieces at word
starts, and inside a run without white space only where that alone is too long.  Pieces are dealt into
groups of bounded size by a hash, and each group is packed on its own, longest pieces first: a piece
goes where it leaves the least room.  When it fits nowhere, a new sequence opens with the length of
least cost per token, given what is left to pack: short sequences waste their fixed cost, long ones
pay for attention.  In the end every sequence shrinks to the smallest
permitted length that holds its contents.  A group leaves few sequences partly filled, so the loss
does not grow with the number of groups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bpe import NO_WHITE_SPACE, WordBpe, default_file, load_once
from encore.llm.columns import quoted

LENGTHS = (1024, 2048, 4096)
#: Each sequence costs as much as so many tokens of padding, whatever its length.
SEQUENCE_COST = 64
#: Attention makes a sequence of n tokens cost n * n / ATTENTION_TOKENS tokens more.
ATTENTION_TOKENS = 1 << 15
GROUP_CHARACTERS = 4_000_000
#: Texts that a worker holds as Python objects at a time; the rest of a batch stays in its Arrow buffers.
TEXTS_AT_ONCE = 256
PIECE = ["id", "start", "n_tokens", "n_words", "text"]


def parts(chunk: str, longest: int, encoder: WordBpe) -> list[tuple[int, int]]:
    """(characters, tokens) of parts of at most ``longest`` tokens, halved until they fit."""
    n, half = sum(encoder.chunk_counts(chunk)), len(chunk) // 2
    if n <= longest:
        return [(len(chunk), n)]
    if not half:
        raise ValueError(f"sequences of {longest} tokens are too short for the character {chunk!r}")
    return parts(chunk[:half], longest, encoder) + parts(chunk[half:], longest, encoder)


def pieces(text: str | None, longest: int, encoder: WordBpe) -> list[tuple[int, int, int, str]]:
    """(start, tokens, words, text) of pieces of at most ``longest`` tokens, which join to the whole text."""
    text = text or ""
    chunks = encoder.chunk_counts(text)
    if (total := sum(chunks)) <= longest:
        return [(0, total, len(text.split()), text)]
    cuts, counts, used = [0], [], 0
    for m, n in zip(NO_WHITE_SPACE.finditer(text), chunks):
        if used + n <= longest:
            used += n
            continue
        at = m.start()
        for i, (size, n) in enumerate(parts(m[0], longest, encoder)):
            # Tokens can cross the border between two parts, so these never share a piece.
            if i or used + n > longest:
                cuts.append(at)
                counts.append(used)
                used = 0
            used += n
            at += size
    counts.append(used)
    return [(a, n, len(text[a:b].split()), text[a:b]) for a, b, n in zip(cuts, [*cuts[1:], len(text)], counts)]


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indexes of their pieces) for pieces none of which exceeds the longest length."""
    lengths = sorted(lengths)
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while a sequence has room for exactly r more tokens
    left = sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            cost = lambda length: (length + SEQUENCE_COST + length * length / ATTENTION_TOKENS) / max(1, min(length, left))
            room = min((length for length in lengths if length >= size), key=cost)
            bin_ = len(bins)
            bins.append([])
        bins[bin_].append(i)
        with_room[room - size].append(bin_)
        rooms |= 1 << (room - size)
        left -= size
    used = [sum(sizes[i] for i in own) for own in bins]
    return [(next(length for length in lengths if length >= n), own) for n, own in zip(used, bins)]


def pack_documents(
    documents: DataFrame, id: str = "doc_id", text: str = "text", lengths: Sequence[int] = LENGTHS,
    group_characters: int = GROUP_CHARACTERS, tokenizer_file: str | None = None,
) -> DataFrame:
    """One row per sequence: sequence_id, length, n_tokens, n_words, and its pieces with id, start, both counts and text.

    Lengths count tokens of the BPE vocabulary in ``tokenizer_file``, by default the one in the folder
    that TOKENIZER_DIR names.  Every row's whole text is in exactly one place; a text without words, or
    a NULL one, is a piece of no tokens.  Repeated rows are packed as often as they occur, and other
    columns are left out.
    """
    with open(tokenizer_file or default_file(), encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    id_type = documents.schema[id].dataType.simpleString()
    texts = documents.select(F.col(quoted(id)).alias("id"), F.col(quoted(text)).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = -(-total // group_characters) or 1
    longest = max(lengths)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_once(definition.value)
        for batch in batches:
            types = [batch.schema.field("id").type, pa.int32(), pa.int32(), pa.int32(), batch.schema.field("text").type]
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, values = (column.to_pylist() for column in batch.slice(start, TEXTS_AT_ONCE).columns)
                rows = [(id_, *piece) for id_, t in zip(ids, values) for piece in pieces(t, longest, encoder)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], PIECE)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "start", "text"], ignore_index=True)
        rows = group[PIECE].to_dict("records")
        packed = best_fit(group["n_tokens"].tolist(), lengths)
        return pd.DataFrame(
            [
                (f"{key[0]}-{n}", length, *(sum(rows[i][c] for i in own) for c in ("n_tokens", "n_words")), [rows[i] for i in own])
                for n, (length, own) in enumerate(packed)
            ],
            columns=["sequence_id", "length", "n_tokens", "n_words", "pieces"],
        )

    piece = f"id:{id_type},start:int,n_tokens:int,n_words:int,text:string"
    return (
        texts.mapInArrow(cut, piece.replace(":", " "))
        .withColumn("group", F.pmod(F.xxhash64("id", "start"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack, f"sequence_id string, length int, n_tokens int, n_words int, pieces array<struct<{piece}>>")
    )
