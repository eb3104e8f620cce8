"""Near-duplicate documents: banded MinHash candidates, odd sketches, and a check on full shingle sets.

Documents are sets of hashed word shingles.  Equal sets form one class from the start, so copies cost
nothing further.  Bands of MinHash values put similar sets into the same buckets.  Every bucket
has a pivot, its set of first rank in a fixed random order.  Each set is compared with the first of its
pivots, and with the others only if they end up in other components, so large groups give about as many
candidates as they have sets.  A larger MinHash sample of each set, the least hash of every bin,
is folded into a bitmap of parities (an odd sketch): the bits in which two bitmaps differ tell how
similar the sets are, which rules most other candidates out.  A second bitmap folds all hashes: two of
those never differ in more bits than the sets do in items, which is sharp for sets of up to about a
thousand.  The rest is confirmed on the full sets.

Sets that share a bucket but ended up in different components might still be linked to each other
rather than to the pivot.  Among the sets of other components that its sketch allows, each is compared
with the nearest and with the first in the random order, which joins most of them.  In the end all pairs
of different components that are left in a bucket are compared, in blocks, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.blocks import dealt_to_blocks, in_groups, whole_groups
from encore.llm.columns import quoted
from encore.llm.components import connected_components, with_more_links
from encore.llm.lineage import settle

#: Two sets of similarity 0.8 share none of 28 bands of 5 values with a probability of 0.00002.
BANDS, ROWS = 28, 5
#: The first bits of a hash choose its bin; each bin gives one MinHash sample to the sketch.
BIN_BITS, SKETCH_BITS = 10, 1024
SKETCH_LONGS = SKETCH_BITS // 64
TEXTS_PER_CHECK = 256


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly (a finaliser of multiplications and shifts)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(n: int, seed: int) -> np.ndarray:
    return _mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


BYTES = _numbers(256, 1)
FACTORS = (_numbers(BANDS * ROWS, 2) | np.uint64(1)).astype(np.uint32)
BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, x in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(size, x, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = steps.cumprod(dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of the whole sequence if there are fewer.

    Words are separated by white space and compared without regard to the case of A to Z.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)  # blank, and tab to carriage return
    inside = np.concatenate([[False], ~space, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), (BYTES[data] * up[:-1]).cumsum(dtype=np.uint64)])
    hashes = _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    size = min(words, len(hashes))
    runs = hashes[: len(hashes) - size + 1]
    for i in range(1, size):
        runs = _mixed(runs * np.uint64(3) + hashes[i : len(hashes) - size + 1 + i])
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def signature(items: np.ndarray) -> np.ndarray:
    """The least value of the set, as 32-bit hashes, under each of the random multiplications."""
    least, short = np.full(len(FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32), items.astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, (FACTORS[:, None] * short[i : i + 1024]).min(1), out=least)
    return least


def bands(signatures: list[np.ndarray]) -> np.ndarray:
    """A row for each signature, with one number for each of its bands."""
    values = np.array(signatures, dtype=np.uint64).reshape(-1, BANDS, ROWS)
    folded = values[:, :, 0]
    for i in range(1, ROWS):
        folded = _mixed(folded * np.uint64(3) + values[:, :, i])
    return folded.view(np.int64)


def odd_sketch(items: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of samples of the sorted set falls on i; as 64-bit numbers."""
    bins = items >> np.uint64(64 - BIN_BITS)
    return parities(items[np.append(True, bins[1:] != bins[:-1])])


def parities(samples: np.ndarray) -> np.ndarray:
    at = (samples % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=SKETCH_BITS) & 1).astype(np.uint8).view(np.int64)


def most_differing_bits(a, b, percent: int, ops=np):
    """Sketches of linked sets of a and b items differ in more bits than this once in millions of pairs.

    The expected number for sets just similar enough, and five standard deviations: for the samples
    that are unequal, and for those that cancel each other in the bitmap.  ``ops`` is the module
    whose ``exp`` and ``sqrt`` fit the sizes: NumPy's, or Spark's for columns.
    """
    s, bins = percent / 100, 1 << BIN_BITS
    filled = lambda n: bins * (1 - ops.exp(-n / bins))
    union = (a + b) / (1 + s)
    unequal = filled(a) + filled(b) - 2 * s * filled(union)
    sampling = 4 * s * (1 - s) * filled(union) * (1 - filled(union) / union)
    left = ops.exp(-2 * unequal / SKETCH_BITS)
    cancelling = SKETCH_BITS / 4 * (1 - left * left * (1 + 4 * unequal / SKETCH_BITS))
    return SKETCH_BITS / 2 * (1 - left) + 5 * ops.sqrt(left * left * sampling + cancelling) + 4


def differing_bits(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """For each row; signed numbers would be counted by their absolute value."""
    return np.bitwise_count((sketches ^ sketch).view(np.uint64)).sum(1)


def few_enough(differing, a, b, percent: int):
    """Whether linked sets of a and b items can differ in so many items."""
    return (100 + percent) * differing <= (100 - percent) * (a + b)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def find_near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``documents``.

    Sets of ``words``-word shingles link when their common part is at least ``percent`` per cent of
    their union.  ``component_id`` is the smallest id that links lead to.  Texts that are NULL or have no words
    link with nothing.  Rows that share an id count as one document, and all of them are kept or none.
    """
    id_type = documents.schema[id].dataType.simpleString()
    texts = documents.select(F.col(quoted(id)).alias("id"), F.col(quoted(text)).alias("text"))

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, digests, signatures, sketches = [], [], [], []
            for value in batch["text"]:
                items = shingles(value, words)
                sizes.append(len(items))
                digests.append(xxhash.xxh3_128_digest(items.tobytes()))
                signatures.append(signature(items))
                sketches.append(np.append(odd_sketch(items), parities(items)) if len(items) else None)
            yield pd.DataFrame(
                {"id": batch["id"], "n_shingles": sizes, "digest": digests, "bands": list(bands(signatures)), "sketch": sketches}
            )

    prints = settle(
        texts.mapInPandas(fingerprint, f"id {id_type}, n_shingles long, digest binary, bands array<long>, sketch array<long>")
    )
    classes = settle(
        prints.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")])
    )
    sets = classes.select("id", "n_shingles", "sketch")
    keys = classes.select("id", F.posexplode("bands").alias("band", "hash"))
    first = F.min(F.struct(F.xxhash64("id").alias("rank"), "id"))["id"]
    buckets = keys.groupBy("band", "hash").agg(first.alias("pivot"), F.count("*").alias("size")).where("size > 1")
    in_buckets = settle(keys.join(buckets, ["band", "hash"]))
    # One pivot for each set comes first: in large groups most sets choose the same one.
    chosen = F.min(F.struct(F.xxhash64("pivot").alias("rank"), "pivot"))["pivot"]
    with_pivots = in_buckets.where("id != pivot").groupBy(F.col("id").alias("b")).agg(chosen.alias("a")).select("a", "b")
    components = settle(connected_components(_confirmed(_similar(with_pivots, sets, percent), texts, words, percent)))
    for every_pair in (False, True):
        pairs = _across_components(in_buckets, components, classes, percent, every_pair)
        components = settle(with_more_links(components, settle(_confirmed(pairs, texts, words, percent))))
    of_class = classes.select("digest", "id").join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    found = prints.where("n_shingles > 0").join(of_class, "digest").select("id", "n_shingles", "component_id")
    alone = prints.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.union(alone).select(
        F.col("id").alias(id), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose set sizes and sketches allow the similarity."""
    for side in "ab":
        own = sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.join(own, side)
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    of_samples, of_items = (
        F.aggregate(F.slice(bits, start, SKETCH_LONGS), F.lit(0), lambda total, n: total + n) for start in (1, 1 + SKETCH_LONGS)
    )
    a, b = F.col("n_a"), F.col("n_b")
    sized = 100 * F.least(a, b) >= percent * F.greatest(a, b)
    near = (of_samples <= most_differing_bits(a, b, percent, F)) & few_enough(of_items, a, b, percent)
    return pairs.where(sized & near).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are linked on their full shingle sets; a's text goes to each group of b's."""
    pairs = settle(pairs)
    if pairs.isEmpty():
        return pairs
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / TEXTS_PER_CHECK).alias("groups"))
    dealt = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), "groups").cast("int").alias("group"), "b")
    wanted = dealt.union(dealt.select("a", "group", F.col("a").alias("b")).distinct())
    id_type = pairs.schema["a"].dataType.simpleString()
    # Rows that share an id count as one document: each of their texts is compared.
    read = wanted.join(texts.withColumnRenamed("id", "b"), "b").select("a", "group", F.expr("a != b").alias("other"), "b", "text")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, ["a", "group"]):
            good = np.zeros(len(rows), dtype=bool)
            for start, end in bounds:
                sets = [shingles(t, words) for t in rows["text"].iloc[start:end]]
                hubs = end - start - int(rows["other"].iloc[start:end].sum())
                good[start + hubs : end] = [any(linked(hub, x, percent) for hub in sets[:hubs]) for x in sets[hubs:]]
            yield rows.loc[good, ["a", "b"]]

    return in_groups(read, ["a", "group"], "other").mapInPandas(check, f"a {id_type}, b {id_type}")


def _across_components(
    in_buckets: DataFrame, components: DataFrame, classes: DataFrame, percent: int, every_pair: bool
) -> DataFrame:
    """Pairs in one bucket but different components that may be linked.

    Only sets outside the pivot's component are compared with the rest of their bucket: with the
    pivot and the nearest and the first one of each block, or with all but the pivot.
    """
    part = lambda id: components.select(F.col("id").alias(id), F.col("component").alias(f"{id}_part"))
    placed = (
        in_buckets.where("id != pivot")
        .join(part("id"), "id", "left")
        .join(part("pivot"), "pivot", "left")
        .withColumns({"part": F.coalesce("id_part", "id"), "stray": F.coalesce("id_part", "id") != F.coalesce("pivot_part", "pivot")})
        .select("band", "hash", "size", "id", "pivot", "part", "stray")
    )
    rows = placed.where("size > 2").join(classes.select("id", "n_shingles", "sketch", "bands", F.xxhash64("id").alias("rank")), "id")
    id_type = components.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, bounds in whole_groups(batches, keys):
            ids, sizes, parts, ranks = (block[c].to_numpy() for c in ("id", "n_shingles", "part", "rank"))
            sketches, signs, on_side_b = np.stack(block["sketch"]), np.stack(block["bands"]), (block["side"] == "b").to_numpy()
            found = []
            for start, end in bounds:
                middle = end - int(on_side_b[start:end].sum())
                others, band = slice(middle, end), block["band"].iloc[start]
                for i in range(start, middle):
                    sized = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
                    at = middle + np.flatnonzero(sized & (parts[others] != parts[i]))
                    if len(at):
                        of_samples, of_items = (
                            differing_bits(sketches[at, half], sketches[i, half])
                            for half in (slice(SKETCH_LONGS), slice(SKETCH_LONGS, None))
                        )
                        near = of_samples <= most_differing_bits(sizes[i], sizes[at], percent)
                        near &= few_enough(of_items.astype(np.int64), sizes[i], sizes[at], percent)
                        at, differing = at[near], (of_samples + of_items)[near]
                    if every_pair:  # a pair that shares several buckets counts in the first one
                        at = at[(signs[at] == signs[i]).argmax(1) == band]
                    elif len(at):
                        at = at[[differing.argmin(), ranks[at].argmin()]]
                    found += [(ids[i], x) for x in ids[at]]
            yield pd.DataFrame(found, columns=["a", "b"])

    keys = ["band", "hash", "block_a", "block_b"]
    dealt = in_groups(dealt_to_blocks(rows, ["band", "hash"], "id", "stray"), keys, "side")
    pairs = dealt.mapInPandas(compare, f"a {id_type}, b {id_type}")
    if not every_pair:
        with_pivots = placed.where("stray").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
        pairs = pairs.union(_similar(with_pivots, classes.select("id", "n_shingles", "sketch"), percent))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
