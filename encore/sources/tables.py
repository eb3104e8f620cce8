"""Reading the warehouse's raw input tables.

Inputs are Parquet datasets named ``<name>.parquet`` under a base folder (any
Hadoop-compatible URI).  Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("log_events", "log_lines", "song_records", "song_lines", "file_arrivals", "log_jsonpaths")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table of ``base``."""
    return spark.read.parquet(table_path(base, name))


def log_events(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "log_events")


def song_records(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "song_records")


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "log_lines")


def song_lines(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "song_lines")


def file_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "file_arrivals")


def log_jsonpaths(spark: SparkSession, base: str) -> DataFrame:
    return read(spark, base, "log_jsonpaths")


def latest_versions(deliveries: DataFrame, path: str) -> DataFrame:
    """The rows of the last written version of each file; ``path`` names the file column."""
    last = deliveries.groupBy(path).agg(F.max("modified_at").alias("modified_at"))
    return deliveries.join(last, [path, "modified_at"])
