"""Small literal tables built inside the JVM.

Result summaries and progress records have a handful of rows.  Building them
from literals keeps them out of Python workers, which a DataFrame made from a
Python list would need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lit(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[_lit(v, dtype.elementType) for v in value])
    if isinstance(dtype, T.TimestampType) and isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    return F.lit(value).cast(dtype)


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` (a short list of tuples) with the given schema."""
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [F.struct(*[_lit(v, f.dataType).alias(f.name) for v, f in zip(r, st.fields)]) for r in rows]
    out = spark.range(1).select(F.inline(F.array(*structs)))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
