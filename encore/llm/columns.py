"""Run a Python function over one column in Arrow batches and keep every other column of the frame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_results(df: DataFrame, columns: str | list[str], schema: str, prepare: Callable[[], Callable]) -> DataFrame:
    """Adds the fields of ``schema``, computed from each row's values of ``columns``.

    ``prepare`` runs once per task and returns the function for one row, which gets ``None`` for a
    NULL and returns a tuple in schema order.  A column of the same name as a result is replaced.
    """

    def prepare_rows():
        one = prepare()
        return lambda *values: [one(*row) for row in zip(*values)]

    return with_batch_results(df, columns, schema, prepare_rows)


def with_batch_results(df: DataFrame, columns: str | list[str], schema: str, prepare: Callable[[], Callable]) -> DataFrame:
    """Like ``with_results``, for a function that gets the columns of many rows and returns a tuple for each row."""
    columns = [columns] if isinstance(columns, str) else columns
    struct = T._parse_datatype_string(schema)
    names = struct.fieldNames()

    @F.pandas_udf(struct)
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        compute = prepare()
        for values in batches:
            rows = compute(*values[:-1])
            yield pd.DataFrame({n: pd.Series([r[i] for r in rows], dtype=object) for i, n in enumerate(names)})

    results = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in results]
    result = free_name("_result", df.columns)
    # The last argument makes a batch a tuple of series for one column, too.
    given = [*[F.col(quoted(c)) for c in columns], F.lit(True)]
    return df.withColumn(result, run(*given)).select(
        *[quoted(c) for c in kept], *[F.col(result)[n].alias(n) for n in names]
    )


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def free_name(base: str, taken: Iterable[str]) -> str:
    """``base``, lengthened until no column has that name (names differ by more than case)."""
    used = {c.lower() for c in taken}
    while base.lower() in used:
        base += "_"
    return base
