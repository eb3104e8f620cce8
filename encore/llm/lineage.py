"""Intermediate results that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.warehouse import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Computes the frame once and keeps it in the shared checkpoint folder, which cuts its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
