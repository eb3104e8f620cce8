"""Generated row ids for the fact table.

``sparse_ids`` gives unique, non-negative ids above a base in one pass with no
shuffle: Spark's partition-indexed increasing id.  Appends pass the table's
current maximum plus one as the base, so ids are never reused.

``dense_ids`` gives ids 0..n-1 in a fixed order over the given columns without
funnelling rows through one task: rows are range-partitioned on the order
(plus a random tie-break, so even a key held by a third of all rows spreads
over many tasks), sorted within each range, materialised once, and then offset
by the row counts of the ranges before them.  The counts, one per range, are
bounded by the partition count and travel to the tasks as a literal array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.warehouse import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def sparse_ids(df: DataFrame, name: str, base: int | Column = 0) -> DataFrame:
    """Prepend ``name``: distinct non-negative ids, all at least ``base``."""
    b = base if isinstance(base, Column) else F.lit(int(base))
    return df.select((b + F.monotonically_increasing_id()).alias(name), *df.columns)


def compact_ids(df: DataFrame, name: str, base: int = 0) -> tuple[DataFrame, int]:
    """Prepend ``name``: ids ``base .. base+n-1`` with no gaps (which row gets which is open).

    One pass counts the rows of each partition (a list as long as the partition
    count, so bounded); the second adds each partition's offset to the row's
    position within its partition.  Returns the rows and n.  The rows are
    checkpointed first, so both passes see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    counts = dict(tagged.groupBy(F.shiftright("_mid", 33).alias("p")).count().collect())
    offsets, total = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return df.select(F.lit(None).cast("long").alias(name), *df.columns).limit(0), 0
    table = F.array(*[F.lit(o) for o in offsets])
    part = F.shiftright("_mid", 33).cast("int")
    ids = F.lit(int(base)) + F.element_at(table, part + 1) + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return tagged.select(ids.alias(name), *df.columns), total


def next_id(df: DataFrame, name: str) -> int:
    """One more than the largest id in ``df`` (0 when empty)."""
    row = df.agg(F.max(name)).first()
    return 0 if row is None or row[0] is None else int(row[0]) + 1


def dense_ids(df: DataFrame, name: str, order: list[Column], partitions: int | None = None, base: int = 0) -> DataFrame:
    """Prepend ``name``: the row's position from ``base`` when sorted by ``order``.

    Rows equal in every ordering column are interchangeable.  The result is
    materialised (checkpointed), so later actions see the same ids.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    cols = df.columns
    keyed = df.withColumn("_tie", F.rand(17))
    full_order = [*order, F.col("_tie")]
    ranged = (
        keyed.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One count per range: a list as long as the partition count, so bounded.
    counts = dict(ranged.groupBy(F.shiftright("_mid", 33).alias("p")).count().collect())
    offsets, total = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(total)
        total += counts.get(p, 0)
    if not offsets:
        return ranged.select(F.lit(None).cast("long").alias(name), *cols)
    part = F.shiftright("_mid", 33).cast("int")
    before = F.element_at(F.array(*[F.lit(o) for o in offsets]), part + 1)
    return ranged.select((F.lit(base) + before + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))).alias(name), *cols)
