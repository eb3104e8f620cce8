"""Prepare a document corpus for training: from raw documents to packed sequences.

    quality         poor texts go
    near_duplicates one document of each group of near duplicates stays
    repeats         passages that an earlier document holds are cut out
    personal_data   personal data is replaced by the name of its kind
    packing         texts are packed into sequences

Each stage is a function of (spark, docs, base), where ``docs`` is what the stage before it returned
and ``base`` the folder with the labels.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.jobs import held_out, table
from encore.llm.near_dedup import find_near_duplicates
from encore.llm.packing import pack_documents
from encore.llm.personal_data import find_personal_data
from encore.llm.quality_classifier import score_quality
from encore.llm.substring_dedup import remove_repeats
from encore.warehouse import checkpoint_root


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that the classifier takes for poor."""
    scored = score_quality(docs, table(spark, base, "labels"), learn=~held_out(F.col("doc_id")))
    return scored.where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the document with the smallest id of each group."""
    dropped = find_near_duplicates(docs, words=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return with_text(docs, remove_repeats(docs), "deduplicated")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return with_text(docs, find_personal_data(docs), "masked")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pack_documents(docs)


def with_text(docs: DataFrame, changed: DataFrame, column: str) -> DataFrame:
    """The columns of ``docs`` with the text in ``column`` and its length."""
    new = {"text": F.col(column), "n_chars": F.length(column).cast("long")}
    return changed.select(*[new[c].alias(c) if c in new else c for c in docs.columns])


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is written to the shared checkpoint folder and read again."""
    docs, folder = table(spark, base, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES[:-1]:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, base)
