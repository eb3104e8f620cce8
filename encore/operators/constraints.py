"""Column constraints that Parquet tables do not enforce.

Two ways to use them:

* ``guard`` wraps checked columns so that the first bad value aborts the job
  that writes them.  The check runs in the same pass as the write, and the
  file commit protocol publishes output only when every task succeeded, so a
  failing build writes nothing to its table.
* ``null_counts``, ``length_violations`` and ``duplicate_keys`` report
  violations as DataFrames, computed with one aggregation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintViolation(RuntimeError):
    """A job refused to write rows that break a declared constraint."""


def byte_length(col: Column) -> Column:
    """Length in UTF-8 bytes (``varchar(n)`` limits count bytes, not characters)."""
    return F.octet_length(col)


def guard(
    df: DataFrame,
    table: str,
    not_null: list[str] = (),
    max_bytes: dict[str, int] | None = None,
    bad: dict[str, Column] | None = None,
) -> DataFrame:
    """Abort the consuming job on the first row that breaks a rule.

    ``bad`` maps a column to an extra condition that marks its value invalid
    (for example text that is not a whole number).  Guards sit on the checked
    columns themselves, so column pruning cannot drop them from a write.
    """
    max_bytes = max_bytes or {}
    bad = bad or {}
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        conds = []
        if f.name in not_null:
            conds.append((c.isNull(), f"NULL in required column {table}.{f.name}"))
        if f.name in max_bytes:
            n = max_bytes[f.name]
            conds.append((F.coalesce(byte_length(c) > n, F.lit(False)), f"{table}.{f.name} longer than {n} bytes"))
        if f.name in bad:
            conds.append((F.coalesce(bad[f.name], F.lit(False)), f"value of {table}.{f.name} cannot be converted"))
        if not conds:
            exprs.append(c)
            continue
        guarded = None
        for cond, msg in conds:
            guarded = F.when(cond, F.raise_error(F.lit(msg))) if guarded is None else guarded.when(cond, F.raise_error(F.lit(msg)))
        exprs.append(guarded.otherwise(c).cast(f.dataType).alias(f.name))
    return df.select(*exprs)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_count."""
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "table_name string, column_name string, null_count bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {pairs}) as (column_name, null_count)"),
    ).select("table_name", "column_name", F.col("null_count").cast("long"))


def length_violations(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """One row per limited column: table_name, column_name, max_bytes, over_count."""
    spark = df.sparkSession
    if not limits:
        return spark.createDataFrame([], "table_name string, column_name string, max_bytes int, over_count bigint")
    agg = df.agg(*[F.count_if(byte_length(F.col(c)) > n).alias(c) for c, n in limits.items()])
    pairs = ", ".join(f"'{c}', {n}, `{c}`" for c, n in limits.items())
    return agg.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(limits)}, {pairs}) as (column_name, max_bytes, over_count)"),
    ).select("table_name", "column_name", F.col("max_bytes").cast("int"), F.col("over_count").cast("long"))


def key_text(col: Column, dtype: T.DataType) -> Column:
    """A key value as text: integers in decimal, timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    if isinstance(dtype, T.TimestampNTZType):
        # Formatting would pass through the session's time zone; the plain text form doesn't.
        text = col.cast("string")
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.regexp_extract(text, r"\.([0-9]{1,3})", 1), 3, "0"))
    if isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSS")
    return col.cast("string")


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-NULL key values held by two or more rows: table_name, key_value, occurrences.

    A plain ``groupBy`` aggregates partially on every map task before the
    shuffle, so even a key held by a third of all rows costs one row per task.
    """
    dtype = df.schema[key].dataType
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            key_text(F.col(key), dtype).alias("key_value"),
            F.col("occurrences").cast("long"),
        )
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
