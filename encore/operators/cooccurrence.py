"""Item co-occurrence counts: how many groups hold both of two items.

For a relation of (group, item) rows, the co-occurrence of items a and b is
the number of groups holding both.  Most groups are narrow, and their pairs are
simply listed.  In a group of more than ``block_size`` items (a listener with a
third of all plays) a list would grow with the square of the group in one task,
so wide groups are counted as a matrix product in blocks:

* items get dense indices and are cut into blocks of ``block_size``;
* groups are cut into chunks of about ``chunk_size`` by hash;
* each (block i, block j, chunk) task builds the two small dense incidence
  matrices of its chunk and multiplies them with NumPy;
* partial counts are summed over chunks, and with the listed pairs, by Spark.

Where only pairs with at least k groups in common are wanted, the k-1 widest
groups are set aside: a wanted pair shares some other group too, and is found
there.  What the pair shares among those set aside is added to its count.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.identity import dense_ids
from encore.warehouse import checkpoint_root

# Ship this module's helpers to Python workers with the UDF itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = "a long, b long, n long"


def _block_product(block_size: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        groups, g_idx = np.unique(pdf["_g"].to_numpy(), return_inverse=True)
        local = pdf["_local"].to_numpy()
        blk = pdf["_blk"].to_numpy()
        xa = np.zeros((len(groups), block_size), dtype=np.float32)
        xb = xa if bi == bj else np.zeros((len(groups), block_size), dtype=np.float32)
        xa[g_idx[blk == bi], local[blk == bi]] = 1.0
        if bi != bj:
            xb[g_idx[blk == bj], local[blk == bj]] = 1.0
        c = xa.T @ xb
        if bi == bj:
            c = np.triu(c, k=1)
        ia, ib = np.nonzero(c)
        return pd.DataFrame({
            "a": ia.astype(np.int64) + bi * block_size,
            "b": ib.astype(np.int64) + bj * block_size,
            "n": np.rint(c[ia, ib]).astype(np.int64),
        })

    return run


def item_index(items: DataFrame, item: str) -> DataFrame:
    """Distinct items with dense indices 0..n-1 in item order."""
    return dense_ids(items.select(item).distinct(), "_idx", [F.col(item)])


def _listed(x: DataFrame) -> DataFrame:
    """(a, b, n) for every two items of a group; for narrow groups."""
    items = x.groupBy("_g").agg(F.collect_list(F.struct("_idx", "_apart")).alias("_items")).where(F.size("_items") > 1)
    firsts = items.select("_items", F.explode("_items").alias("_a"))
    both = firsts.select("_a", F.explode("_items").alias("_b")).where("_a._idx < _b._idx")
    return both.select(
        F.col("_a._idx").alias("a"), F.col("_b._idx").alias("b"), F.lit(1).cast("long").alias("n"),
        F.bit_count(F.col("_a._apart").bitwiseAND(F.col("_b._apart"))).alias("more"),
    )


def _multiplied(x: DataFrame, n_items: int, n_groups: int, block_size: int, chunk_size: int) -> DataFrame:
    """(a, b, n) for every two items of a group, counted in blocks; for wide groups."""
    blocks = -(-n_items // block_size)
    chunks = max(1, -(-n_groups // chunk_size))
    x = x.select(
        F.col("_g").cast("string").alias("_g"),
        (F.col("_idx") / block_size).cast("long").alias("_blk"),
        (F.col("_idx") % block_size).cast("long").alias("_local"),
        F.pmod(F.xxhash64("_g"), F.lit(chunks)).alias("_chunk"),
    )
    # Each row joins every block pair it belongs to: (min, max) of its block and each block.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    x = x.select("*", other.alias("_other"))
    x = x.select("_g", "_blk", "_local", "_chunk", F.least("_blk", "_other").alias("_bi"), F.greatest("_blk", "_other").alias("_bj"))
    return x.groupBy("_bi", "_bj", "_chunk").applyInPandas(_block_product(block_size), PARTIAL_SCHEMA)


def cooccurrence(
    rows: DataFrame, group: str, item: str, block_size: int = 1024, chunk_size: int = 4096, min_shared: int = 1
) -> DataFrame:
    """(item_a, item_b, shared) for item_a < item_b (by index order) sharing at least ``min_shared`` groups."""
    pairs = rows.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    if min_shared > 1:
        often = pairs.groupBy(item).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_shared).select(item)
        pairs = pairs.join(often, item, "left_semi")
    checkpoint_root(rows.sparkSession)
    pairs = pairs.select(F.col(group).alias("_g"), F.col(item).alias("_item")).checkpoint()
    idx = item_index(pairs, "_item")
    sizes = pairs.groupBy("_g").agg(F.count("*").alias("_size"))
    wide = sizes.where(F.col("_size") > block_size)
    # At most one value less than ``min_shared``, and no more than a number has bits.
    apart = [r[0] for r in wide.orderBy(F.desc("_size"), "_g").limit(min(min_shared - 1, 60)).collect()]
    n_wide = wide.count() - len(apart)

    x = pairs.join(idx, "_item")
    if apart:
        bit = F.lit(0).cast("long")
        for i, g in enumerate(apart):
            bit = F.when(F.col("_g") == F.lit(g), F.lit(1 << i).cast("long")).otherwise(bit)
        bits = idx.join(pairs.where(F.col("_g").isin(apart)), "_item", "left").groupBy("_item", "_idx").agg(F.coalesce(F.sum(bit), F.lit(0)).alias("_apart"))
        x = pairs.where(~F.col("_g").isin(apart)).join(bits, "_item")
    else:
        x = x.withColumn("_apart", F.lit(0).cast("long"))
    if n_wide:
        x = x.join(wide.select("_g", F.lit(True).alias("_wide")), "_g", "left")
        found = _listed(x.where("_wide IS NULL"))
        product = _multiplied(x.where("_wide"), idx.count(), n_wide, block_size, chunk_size)
        if apart:
            of = lambda name: bits.select(F.col("_idx").alias(name), F.col("_apart").alias(f"_{name}"))
            product = product.join(of("a"), "a").join(of("b"), "b").withColumn("more", F.bit_count(F.col("_a").bitwiseAND(F.col("_b"))))
        else:
            product = product.withColumn("more", F.lit(0))
        found = found.unionByName(product.select("a", "b", "n", "more"))
    else:
        found = _listed(x)
    counts = found.groupBy("a", "b").agg((F.sum("n") + F.max("more")).alias("shared")).where(F.col("shared") >= min_shared)
    names_a = idx.select(F.col("_idx").alias("a"), F.col("_item").alias("item_a"))
    names_b = idx.select(F.col("_idx").alias("b"), F.col("_item").alias("item_b"))
    return counts.join(names_a, "a").join(names_b, "b").select("item_a", "item_b", F.col("shared").cast("long"))
