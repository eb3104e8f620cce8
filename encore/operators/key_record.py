"""A lasting record of the keys that tables hold, so that new rows are checked without reading old ones.

The record has one row per table and key, with the day of the append that first brought it.  Checking
an append reads the keys of the record and the rows of the append.  An append that runs again after a
stop finds its own keys recorded under its own day, and so gives the same report.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.warehouse import checkpoint_root

RECORD = "table_name string, key string, day int"
#: Stands for the day of rows without a date, which come before all others.
UNDATED = -(1 << 31)


class KeyRecord:
    """Keys stored so far, kept as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(RECORD).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.range(0).selectExpr("'' AS table_name", "'' AS key", "0 AS day")

    def check(self, rows: DataFrame) -> DataFrame:
        """Record the keys of new ``rows`` (append_date, table_name, key) and report on each append and table.

        ``rows`` may hold several appends; none may be older than what is recorded.  Result: append_date,
        table_name, rows_added, null_keys (rows without a key), new_keys (distinct keys that no earlier append
        has) and stored_keys (distinct keys that one has).
        """
        checkpoint_root(self.spark)
        day = F.coalesce(F.unix_date("append_date"), F.lit(UNDATED)).alias("day")
        # Counting first leaves one row for each key and append, however often a key is repeated.
        added = rows.groupBy("table_name", "key", day).agg(F.count("*").alias("n"))
        held = self.read().select("table_name", "key", "day", F.lit(0).cast("long").alias("n"))
        of_key = Window.partitionBy("table_name", "key")
        # Rows without a key need no comparison; a part of their own keeps them out of the keys' groups.
        seen = added.where("key IS NOT NULL").union(held).select(
            "*", F.min("day").over(of_key).alias("first"), F.min("n").over(of_key).alias("least")
        )
        nulls = added.where("key IS NULL").select("*", "day", F.lit(None).cast("long"))
        marked = seen.where("n > 0").union(nulls).checkpoint()
        new = marked.where("key IS NOT NULL AND least > 0 AND day = first")
        new.select("table_name", "key", "day").write.mode("append").parquet(self.path)
        report = marked.groupBy("day", "table_name").agg(
            F.sum("n").alias("rows_added"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.expr("key IS NOT NULL AND day = first")).alias("new_keys"),
            F.count_if(F.expr("key IS NOT NULL AND day > first")).alias("stored_keys"),
        )
        date = F.when(F.col("day") != UNDATED, F.date_from_unix_date("day")).alias("append_date")
        return report.select(date, "table_name", "rows_added", "null_keys", "new_keys", "stored_keys")
