"""Bring chosen rows of a group together with all its rows, in blocks of bounded size, and walk through many small groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def dealt_to_blocks(rows: DataFrame, group: list[str], id: str, chosen: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Copies of ``rows`` with ``block_a``, ``block_b`` and ``side``, to be grouped by ``group`` and both blocks.

    In exactly one block of its group, each row for which ``chosen`` holds (side a) meets each row
    (side b).  Both sides of a block hold about ``block_rows`` rows at most, however large a group is.
    Groups without a chosen row are left out.
    """
    counts = rows.groupBy(group).agg(
        F.ceil(F.count_if(chosen) / block_rows).cast("int").alias("blocks_a"), F.ceil(F.count("*") / block_rows).cast("int").alias("blocks_b")
    )
    own_a = F.pmod(F.xxhash64(id, F.lit("a")), "blocks_a").cast("int")
    own_b = F.pmod(F.xxhash64(id, F.lit("b")), "blocks_b").cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    places = F.concat(
        F.when(F.col(chosen), F.transform(every("blocks_b"), lambda j: F.struct(own_a.alias("block_a"), j.alias("block_b"), F.lit("a").alias("side")))).otherwise(F.array()),
        F.transform(every("blocks_a"), lambda i: F.struct(i.alias("block_a"), own_b.alias("block_b"), F.lit("b").alias("side"))),
    )
    return rows.join(counts.where("blocks_a > 0"), group).select(*rows.columns, F.inline(places))


def in_groups(rows: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """``rows`` with those of equal keys next to each other, in the given order, for ``whole_groups``."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Frames of whole groups and where each group starts and ends, from batches of sorted rows.

    Many small groups come in one frame, which costs far less than a frame for each.
    """
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            values = [rows[k].to_numpy() for k in keys]
            starts = np.append(0, 1 + np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0))).tolist()
            if len(starts) > 1:
                yield rows.iloc[: starts[-1]], list(zip(starts, starts[1:]))
            rest = rows.iloc[starts[-1] :]
    if rest is not None:
        yield rest.reset_index(drop=True), [(0, len(rest))]
