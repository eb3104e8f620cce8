"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and aggregations from runtime sizes: it
converts a sort-merge join to a broadcast when one side turns out small,
splits skewed partitions (hot songs, a user with a tenth of all events) and
coalesces small shuffle partitions.  The UI server stays off for batch runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app: str = "encore", master: str | None = None, conf: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
