"""Each item's most similar items, by the cosine of the sets of groups that hold them.

Pairs are never stored: items are dealt into blocks, every group sends its item list once to each
block that has one of its items, and a task keeps only the best neighbours of the items of its block.

A list of pairs would still grow with the square of the widest groups (a listener who played
half of the catalogue), so a few of these are set aside.  What two items share among them follows
from one bit for each such group.  Of the items with equal bits that share nothing else with an
item, those in the fewest groups are the most similar to it, so the first few of them are enough.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's helpers to Python workers with the UDF itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An item is one long: its number, the count of its groups, and a bit for each group set aside.
APART, NUMBER_AT = 4, 32
SHARED_BITS = np.array([bin(i).count("1") for i in range(1 << APART)])
LINKS_PER_BLOCK = 250_000


def _best_of_block(blocks: int, k: int, firsts: list[int]):
    firsts = np.array(sorted(firsts), dtype=np.int64)
    bits = (1 << APART) - 1
    count = lambda x: (x & ((1 << NUMBER_AT) - 1)) >> APART

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lists = pdf["items"].tolist()
        flat = np.concatenate(lists)
        of_list = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        mine = (flat >> NUMBER_AT) % blocks == pdf["block"].iloc[0]
        flat, of_list = flat[mine], of_list[mine]
        order = np.argsort(flat, kind="stable")
        flat, of_list = flat[order], of_list[order]
        items, starts = np.unique(flat, return_index=True)
        found = []
        for item, holders in zip(items, np.split(of_list, starts[1:])):
            others, shared = np.unique(np.concatenate([firsts, *[lists[i] for i in holders]]), return_counts=True)
            shared[np.searchsorted(others, firsts)] -= 1
            shared += SHARED_BITS[others & item & bits]
            linked = (shared > 0) & (others != item)
            others, shared = others[linked], shared[linked]
            similarity = shared / np.sqrt((count(item) * count(others)).astype(np.float64))
            best = np.argsort(-similarity, kind="stable")[:k]
            found.append((np.full(len(best), item >> NUMBER_AT), others[best] >> NUMBER_AT, similarity[best]))
        item, similar, similarity = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"item": item, "similar": similar, "similarity": similarity})

    return run


def nearest_items(rows: DataFrame, group: str, item: str, k: int, wide: int = 1024) -> DataFrame:
    """(item, similar, similarity): the ``k`` items most similar to each, ties going to the smaller number.

    ``rows`` holds each group and item once; items are whole numbers below 2**31.  Up to four groups of
    more than ``wide`` items are set aside.  ``rows`` is read several times, so it should be stored.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(group).alias("_g"), F.col(item).cast("long").alias("_item"))
    sizes = rows.where("_g IS NOT NULL").groupBy("_g").agg(F.count("*").alias("_size"))
    apart = [r[0] for r in sizes.where(F.col("_size") > wide).orderBy(F.desc("_size"), "_g").limit(APART).collect()]
    bit = F.lit(0).cast("long")
    for i, g in enumerate(apart):
        bit = F.when(F.col("_g") == F.lit(g), F.lit(1 << i).cast("long")).otherwise(bit)
    items = rows.groupBy("_item").agg(F.count("*").alias("_n"), F.bit_or(bit).alias("_bits"))
    code = F.shiftleft("_item", NUMBER_AT) + F.shiftleft("_n", APART) + F.col("_bits")
    items = items.select("_item", "_n", "_bits", code.alias("_code"))

    rarest = F.row_number().over(Window.partitionBy("_bits").orderBy("_n", "_item"))
    # One more than ``k``, as an item may itself be among them.
    firsts = [r[0] for r in items.where("_bits > 0").withColumn("_r", rarest).where(F.col("_r") <= k + 1).select("_code").collect()] if apart else []

    narrow = rows.where("_g IS NOT NULL")
    if apart:
        narrow = narrow.where(~F.col("_g").isin(apart))
    lists = narrow.join(items, "_item").groupBy("_g").agg(F.collect_list("_code").alias("items")).select("items")
    # A list of its own for each item, so that those held only by groups set aside are there too.
    lists = lists.unionByName(items.select(F.array("_code").alias("items")))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // LINKS_PER_BLOCK)
    held = F.array_distinct(F.transform("items", lambda code: F.shiftright(code, NUMBER_AT) % blocks))
    return lists.select("items", F.explode(held).alias("block")).groupBy("block").applyInPandas(
        _best_of_block(blocks, k, firsts), "item long, similar long, similarity double"
    )
