"""How many things run at once: a sweep over the starts and ends of intervals.

A running total over a key's changes would sort all of a hot key's rows in one task.  Here it runs
within slices of time, and each slice starts from the sum of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_counts(changes: DataFrame, keys: list[str], at: str, change: str, slice_size: int = 86_400_000) -> DataFrame:
    """For each key and value of ``at`` with a lasting change: keys, ``at``, ``count_before`` and ``count_after``.

    All changes of one instant apply together, so what ends and starts there doesn't overlap.
    """
    sliced = (
        changes.groupBy(*keys, at).agg(F.sum(change).alias("_change")).where("_change != 0")
        .withColumn("_slice", F.floor(F.col(at) / slice_size))
    )
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "_slice").agg(F.sum("_change").alias("_sum"))
    carried = slices.select(*keys, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy(*keys, "_slice").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    after = (F.col("_carried") + F.col("_running")).cast("long")
    return (
        sliced.withColumn("_running", F.sum("_change").over(within)).join(carried, [*keys, "_slice"])
        .select(*keys, at, (after - F.col("_change")).alias("count_before"), after.alias("count_after"))
    )


def ends_of(intervals: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Two rows for each interval: +1 at its start and -1 at its end, which is not part of it."""
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    return intervals.select(*keys, F.inline(ends))
