"""Staged events and facts that stay right when log files are written again.

Every stored row knows the file it came from, and both tables are kept in one part per file date.  A new
version of some files replaces their rows in the parts that hold them; all other rows, and their ids,
are carried over as they are.  A correction is noted only after both tables hold it, so a stopped one
is simply run again: rows are replaced, never added twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.identity import next_id
from encore.plans import star
from encore.plans.quality import name_date
from encore.plans.staging import stage_songs
from encore.schema import LOG_EVENTS_STAGING, SONGPLAYS
from encore.sources import json_logs
from encore.sources import tables as src
from encore.versioned import VersionedFolder
from encore.warehouse import Warehouse

SOURCE = "log_file string, modified_at timestamp"


class StarByFile:
    """Event staging and songplays under ``root``, both with ``log_file`` and ``file_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.staging = VersionedFolder(spark, f"{root}/log_events_staging", "file_date")
        self.facts = VersionedFolder(spark, f"{root}/songplays", "file_date")
        self.applied_path = f"{root}/applied_files"

    def applied(self) -> DataFrame:
        """The file versions that both tables hold or have held."""
        try:
            return self.spark.read.schema(SOURCE).parquet(self.applied_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.range(0).selectExpr("CAST(NULL AS STRING) AS log_file", "CAST(NULL AS TIMESTAMP) AS modified_at")

    def staged_events(self) -> DataFrame:
        return self.staging.read().select("log_file", *LOG_EVENTS_STAGING.names)

    def songplays(self) -> DataFrame:
        return self.facts.read().select("log_file", *SONGPLAYS.names)

    def correct(self, files: DataFrame, events: DataFrame, songs: DataFrame) -> None:
        """Let ``events`` replace all earlier rows of ``files``.

        ``files`` has one row (log_file, modified_at) per file; versions no newer than an applied one are
        passed over.  ``events`` holds the staged rows of these versions, with their log_file.
        """
        held = self.applied().select("log_file", F.col("modified_at").alias("held_at"))
        newer = (files.log_file == held.log_file) & (held.held_at >= files.modified_at)
        files = files.join(held, newer, "left_anti").withColumn("file_date", name_date("log_file"))
        # One value per day with a changed file.
        dates = [r[0] for r in files.select("file_date").distinct().collect()]
        if not dates:
            return
        events = events.join(files.select("log_file", "file_date"), "log_file")
        self._replace(self.staging, dates, files, events)
        current = self.facts.read()
        base = 0 if current is None else next_id(current, "songplay_id")
        rows = star.songplays_rows(events, songs, keep=("log_file", "file_date"))
        self._replace(self.facts, dates, files, star.songplays_guarded(rows, base))
        files.select("log_file", "modified_at").write.mode("append").parquet(self.applied_path)

    def _replace(self, table: VersionedFolder, dates: list, files: DataFrame, rows: DataFrame) -> None:
        current = table.read()
        if current is not None:
            touched = F.coalesce(F.col("file_date").cast("date").isin([d for d in dates if d]), F.lit(None in dates))
            kept = current.withColumn("file_date", F.col("file_date").cast("date")).where(touched)
            rows = rows.unionByName(kept.join(files, "log_file", "left_anti").select(*rows.columns))
        table.write(rows.hint("rebalance", "file_date"), keys=dates)


def numbered_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of each file: log_file, modified_at, ``version`` from 1 and how many ``versions`` there are."""
    found = deliveries.select(F.col("file_path").alias("log_file"), "modified_at").distinct()
    of_file = Window.partitionBy("log_file")
    return found.select(
        "*", F.row_number().over(of_file.orderBy("modified_at")).alias("version"), F.count("*").over(of_file).alias("versions")
    )


def changes_per_file(events: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of each file's first and last version, and how many of them have no equal in the other one.

    Rows are equal when all staging columns are; repeated rows pair off one to one.
    """
    sides = events.join(files.where("version = 1 OR version = versions"), ["log_file", "version"])
    counts = sides.groupBy("log_file", *LOG_EVENTS_STAGING.names).agg(
        F.count_if(F.col("version") == 1).alias("before"), F.count_if(F.col("version") > 1).alias("after")
    )
    return counts.groupBy("log_file").agg(
        F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.sum(F.greatest(F.lit(0), F.expr("before - after"))).alias("rows_removed"),
        F.sum(F.greatest(F.lit(0), F.expr("after - before"))).alias("rows_added"),
    )


def correct_rewritten_files(spark: SparkSession, base: str, wh: Warehouse | None = None) -> DataFrame:
    """Load every log file as first written, then let each later version replace it; what changed per re-written file."""
    wh = wh or Warehouse.fresh(spark)
    root = wh.new_location("star_by_file")
    deliveries = src.read(spark, base, "log_deliveries")
    paths = json_logs.jsonpath_list(src.log_jsonpaths(spark, base))
    numbered_versions(deliveries).write.parquet(f"{root}/versions")
    versions = spark.read.parquet(f"{root}/versions")
    lines = deliveries.withColumnRenamed("file_path", "log_file").join(versions, ["log_file", "modified_at"])
    parsed = json_logs.parse_lines(lines.withColumnRenamed("log_file", "file_path"), paths, keep=("version",))
    staged = json_logs.strict(parsed, keep=("file_path", "version")).withColumnRenamed("file_path", "log_file")
    staged.write.partitionBy("version").parquet(f"{root}/landed")
    landed = spark.read.parquet(f"{root}/landed")

    store, songs = StarByFile(spark, root), stage_songs(src.song_records(spark, base), checked=False)
    for version in range(1, (versions.agg(F.max("version")).first()[0] or 0) + 1):
        of_version = F.col("version") == version
        store.correct(versions.where(of_version).select("log_file", "modified_at"), landed.where(of_version).drop("version"), songs)

    rewritten = versions.where("versions > 1")
    facts = store.songplays().groupBy("log_file").agg(F.count("*").alias("fact_rows"))
    report = (
        rewritten.where("version = 1").select("log_file", "versions")
        .join(changes_per_file(landed, rewritten), "log_file", "left").join(facts, "log_file", "left")
    )
    return report.select(
        F.col("log_file").alias("file_path"), "versions",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after", "rows_removed", "rows_added", "fact_rows")],
    )
