"""Approximate aggregates built on Spark's mergeable sketches.

Sketches aggregate partially on every task and merge after the shuffle, so a
key with a third of all rows still costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL with 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14


def distinct_estimate(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct count of ``col`` (NULLs ignored) from an HLL sketch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def quantiles(col: Column | str, qs: list[float], accuracy: int = 10_000) -> Column:
    """Values of ``col`` at the quantiles ``qs``; rank error at most about 1/accuracy of the count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, qs, accuracy)


def heavy_hitters(df: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Counts come from a grouped count that combines on every task before the
    shuffle, so they are exact; the total is one more aggregation.
    """
    total = df.count()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(total * share)).select(*keys, F.col("_c").cast("double").alias("count_est"))
