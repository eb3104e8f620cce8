"""Catalog tables of the warehouse: create, drop, append, replace.

Tables are Parquet tables in a Spark catalog database, each stored in its own
versioned folder under the warehouse root.  Dropping a table removes only the
catalog entry; a reset points a new, empty version at a fresh folder, so no
job ever deletes files it did not write in the same run.

Appends bind columns by position, as ``INSERT ... SELECT`` does.  Layout
follows each table's spec: the fact and the time dimension are hash-bucketed
on ``start_time`` with one shared bucket count (their join needs no shuffle),
and every stored file is sorted by the table's sort key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schema import SPECS, TableSpec


def default_root(spark: SparkSession) -> str:
    """The session's warehouse folder (a shared store on a cluster)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is set for it,
    so that ``DataFrame.checkpoint`` and progress records have a shared home.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = default_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def _token() -> str:
    return uuid.uuid4().hex[:12]


class Warehouse:
    """A catalog database whose tables live under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "music", buckets: int | None = None):
        self.spark = spark
        self.root = (root or f"{default_root(spark)}/{database}").rstrip("/")
        self.database = database
        self._made: set[tuple[str, str]] = set()
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "music", buckets: int | None = None) -> "Warehouse":
        """A new, empty database with its own folder under the session's warehouse."""
        name = f"{prefix}_{_token()}"
        return cls(spark, f"{default_root(spark)}/{name}", name, buckets)

    # -- names and locations -------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def new_location(self, name: str) -> str:
        version = f"v-{_token()}"
        self._made.add((name, version))
        return f"{self.root}/{name}/{version}"

    def discard(self, location: str) -> bool:
        """Delete a table folder if this object made it; returns whether it did."""
        if tuple(location.rstrip("/").split("/")[-2:]) not in self._made:
            return False
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
        for r in rows:
            if r[0] == "Location":
                return r[1]
        raise KeyError(name)

    # -- DDL ------------------------------------------------------------------
    def create(self, spec: TableSpec, location: str | None = None) -> str:
        """Create the table unless it exists; returns its folder."""
        loc = location or self.new_location(spec.name)
        clauses = ""
        lay = spec.layout
        if lay.bucket_key:
            sort = f" SORTED BY (`{lay.sort_key}`)" if lay.sort_key else ""
            clauses = f" CLUSTERED BY (`{lay.bucket_key}`){sort} INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl()}) USING parquet{clauses} LOCATION '{loc}'"
        )
        return loc

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def reset(self, specs=None) -> None:
        """Drop, then recreate empty, every table in ``specs`` (all seven by default)."""
        specs = list(specs or SPECS.values())
        for s in specs:
            self.drop(s.name)
        for s in specs:
            self.create(s)

    # -- writes ---------------------------------------------------------------
    def _shaped(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Bind by position, cast to the table's types, and apply its layout."""
        if len(df.columns) != len(spec.columns):
            raise ValueError(f"{spec.name}: expected {len(spec.columns)} columns, got {len(df.columns)}")
        out = df.select(*[F.col(f"`{src}`").cast(c.dtype).alias(c.name) for src, c in zip(df.columns, spec.columns)])
        lay = spec.layout
        if lay.bucket_key:
            # One task per bucket, so each bucket is one sorted file per write.
            out = out.repartition(self.buckets, lay.bucket_key)
        if lay.sort_key:
            out = out.sortWithinPartitions(lay.sort_key)
        return out

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; the table is created first if missing."""
        spec = SPECS.get(name) if not isinstance(name, TableSpec) else name
        if spec is None:
            raise KeyError(name)
        if not self.exists(spec.name):
            self.create(spec)
        self._shaped(spec, df).write.insertInto(self.qualified(spec.name))

    def replace(self, spec: TableSpec, df: DataFrame) -> str:
        """Write ``df`` as the table's whole content, in a fresh folder.

        The old version's folder is left as it is; the catalog entry moves to
        the new folder only after its rows are written.
        """
        loc = self.new_location(spec.name)
        staging_name = f"{spec.name}__{_token()}"
        tmp = TableSpec(staging_name, spec.columns, spec.primary_key, spec.identity, spec.layout)
        self.create(tmp, loc)
        try:
            self._shaped(spec, df).write.insertInto(self.qualified(staging_name))
        finally:
            self.drop(staging_name)
        self.drop(spec.name)
        self.create(spec, loc)
        return loc

    def row_count(self, name: str) -> int:
        return self.table(name).count()
