"""Raw JSON files in storage, read into the shapes the loaders take.

Log files hold one JSON object per line; song files hold one or more objects,
possibly over several lines.  Both are read with Spark's text source over a
prefix, recursing into year and month folders.  A prefix that does not end in
``/`` also matches files and folders whose names merely start with it.
Log files are read by line, so tasks share large ones; a song file is small and
comes as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.schema import LOG_EVENTS_STAGING, TableSpec


def _paths(prefix: str) -> str:
    return prefix if prefix.endswith("/") else prefix + "*"


def _whole_files(spark: SparkSession, prefix: str) -> DataFrame:
    return (
        spark.read.option("recursiveFileLookup", "true").text(_paths(prefix), wholetext=True)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("_text"))
    )


def _relative(path: Column, root: str | None) -> Column:
    if not root:
        return path
    r = root.rstrip("/") + "/"
    return F.when(path.startswith(r), F.expr(f"substring(_path, {len(r) + 1})")).otherwise(path)


def log_records(spark: SparkSession, prefix: str) -> DataFrame:
    """Every line under ``prefix`` as file_path and body, with a NULL line_no: loads need no numbers."""
    lines = spark.read.option("recursiveFileLookup", "true").text(_paths(prefix))
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("body"))


def log_file_lines(spark: SparkSession, prefix: str, root: str | None = None) -> DataFrame:
    """One row per line of every file under ``prefix``: file_path (relative to ``root``), line_no from 1, body.

    Tasks read large files in blocks.  Lines are numbered within their block, and the lines of the
    blocks before it are added, so no file is ever held as a whole.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(_paths(prefix)).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("body"),
    )
    blocks = lines.groupBy("_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return lines.join(blocks, ["_path", "_block"]).select(
        _relative(F.col("_path"), root).alias("file_path"), (F.col("_id") + F.col("_offset")).cast("int").alias("line_no"), "body"
    )


def jsonpaths_of_file(spark: SparkSession, uri: str, spec: TableSpec = LOG_EVENTS_STAGING) -> list[str]:
    """The paths that a JSONPaths file, ``{"jsonpaths": [...]}``, lists: one for each staging column, in order."""
    paths = F.from_json("value", "jsonpaths array<string>", {"mode": "FAILFAST"})["jsonpaths"]
    found = spark.read.text(uri, wholetext=True).select(paths).first()
    if found is None or found[0] is None or len(found[0]) != len(spec.columns) or None in found[0]:
        raise ValueError(f"{uri} must list {len(spec.columns)} JSONPaths")
    return found[0]


def song_file_texts(spark: SparkSession, prefix: str, root: str | None = None) -> DataFrame:
    """One row per file under ``prefix``: song_file (relative to ``root``) and its whole text as body."""
    return _whole_files(spark, prefix).select(_relative(F.col("_path"), root).alias("song_file"), F.col("_text").alias("body"))
