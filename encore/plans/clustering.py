"""One stored copy of songplays that serves reads by day and reads by user.

The rows lie in blocks, the cells of a grid: stretches of days by ranges of user ids, both cut so that each
stretch holds about the same number of rows.  A day or a user with a larger share gets a stretch of its
own.  An index keeps the least and greatest time and user of every block, and a read takes only the
blocks that can hold what it looks for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import star
from encore.plans.star_jobs import _staged
from encore.schema import SONGPLAYS
from encore.warehouse import Warehouse

STRETCHES = 16


def day_of_start() -> Column:
    return F.to_date("start_time")


def borders(rows: DataFrame, columns: dict[str, Column], stretches: int) -> dict[str, list[int]]:
    """For each whole-number column, the values at which a new stretch begins; at most two per stretch."""
    shares = F.array(*[F.lit(i / stretches) for i in range(1, stretches)])
    found = rows.agg(*[F.percentile_approx(c, shares, 100 * stretches).alias(name) for name, c in columns.items()]).first()
    cuts = {}
    for name in columns:
        at = found[name] or []
        # A value that fills a stretch is cut off from the ones after it.
        cuts[name] = sorted({*at, *(a + 1 for a, b in zip(at, at[1:]) if a == b)})
    return cuts


def stretch(value: Column, cuts: list[int]) -> Column:
    """The number of the stretch that holds ``value``."""
    return sum([(value >= c).cast("int") for c in cuts], F.lit(0))


class ClusteredSongplays:
    """Songplays under ``root``/rows, with the index of its blocks under ``root``/blocks."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows_path, self.index_path = spark, f"{root}/rows", f"{root}/blocks"

    def write(self, facts: DataFrame, stretches: int = STRETCHES) -> None:
        """Store ``facts``, the rows of songplays without ids; a row that the table refuses fails the write."""
        keys = {"days": F.unix_date(day_of_start()), "users": F.col("user_id")}
        cuts = borders(facts, keys, stretches)
        placed = star.songplays_guarded(facts).withColumns({name: stretch(key, cuts[name]) for name, key in keys.items()})
        # Small blocks share a task, and a large one is dealt to several.
        placed = placed.hint("rebalance", "days", "users").sortWithinPartitions("days", "users", "start_time")
        placed.write.partitionBy("days", "users").parquet(self.rows_path)
        of_block = self.rows().groupBy("days", "users").agg(
            F.min("start_time").alias("first_time"), F.max("start_time").alias("last_time"),
            F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"), F.count("*").alias("n_rows"),
        )
        of_block.write.parquet(self.index_path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(f"{SONGPLAYS.ddl()}, days int, users int").parquet(self.rows_path)

    def blocks(self) -> DataFrame:
        return self.spark.read.parquet(self.index_path)

    def of_day(self, day: dt.date) -> DataFrame:
        """The fact rows of one day, from the blocks that can hold some."""
        return self._from(F.lit(day).between(F.to_date("first_time"), F.to_date("last_time"))).where(day_of_start() == F.lit(day))

    def of_user(self, user_id: int) -> DataFrame:
        """The fact rows of one user, from the blocks that can hold some."""
        return self._from(F.lit(user_id).between(F.col("first_user"), F.col("last_user"))).where(F.col("user_id") == user_id)

    def _from(self, chosen: Column) -> DataFrame:
        # At most one entry for each cell of the grid.  Constants let the scan skip the folders of other blocks.
        found = [r[0] for r in self.blocks().where(chosen).select(F.concat_ws("/", "days", "users")).collect()]
        return self.rows().where(F.concat_ws("/", "days", "users").isin(found)).select(*SONGPLAYS.names)

    def rows_read(self) -> DataFrame:
        """For every day and user: read_by, value, matching_rows, and rows_read from the blocks that are taken."""
        reads = []
        for name, key, stretches, first, last in (
            ("day", day_of_start(), "days", F.to_date("first_time"), F.to_date("last_time")),
            ("user", F.col("user_id"), "users", F.col("first_user"), F.col("last_user")),
        ):
            # Stretches don't overlap, so only blocks of the same one can hold a value.
            values = self.rows().groupBy(stretches, key.alias("value")).agg(F.count("*").alias("matching_rows"))
            index = self.blocks().select(stretches, first.alias("first"), last.alias("last"), "n_rows")
            taken = values.join(index, stretches).where("value BETWEEN first AND last")
            of_value = taken.groupBy("value", "matching_rows").agg(F.sum("n_rows").alias("rows_read"))
            reads.append(of_value.select(F.lit(name).alias("read_by"), F.col("value").cast("string").alias("value"), "matching_rows", "rows_read"))
        return reads[0].union(reads[1])


def songplays_clustered(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Store songplays in blocks by day and user; how many rows each day's and each user's read takes."""
    wh = wh or Warehouse.fresh(spark)
    stored = ClusteredSongplays(spark, wh.new_location("songplays_clustered"))
    stored.write(star.songplays_rows(*_staged(spark, base)))
    return stored.rows_read()
