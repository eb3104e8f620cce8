"""Corpus jobs over a folder of Parquet tables, each given as (spark, base)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    chat, embedding_dedup, licences, near_dedup, packing, personal_data, quality_classifier, quality_rules, secret_scan, substring_dedup,
)
from encore.llm.bpe import default_file, encode_texts
from encore.llm.personal_data import listed, of_kinds
from encore.llm.phrases import find_collocations
from encore.llm.word_runs import find_word_runs, strongest


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def held_out(id: Column) -> Column:
    """A fifth of all documents, chosen by a checksum of the id."""
    return F.crc32(id.cast("string").cast("binary")) % 5 == 0


def encoded_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    encoded = encode_texts(table(spark, base, "documents").select("doc_id", "text"), default_file(tokenizer_dir))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and a list of these passages."""
    return substring_dedup.remove_repeats(table(spark, base, "documents").select("doc_id", "text")).drop("text")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that are not held out."""
    documents = table(spark, base, "documents").select("doc_id", "text")
    scored = quality_classifier.score_quality(documents, table(spark, base, "labels"), learn=~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def span_columns(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    """A count for each of ``kinds``, a digest of their spans, and all spans as text."""
    counts = [F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(listed(of_kinds(spans, *kinds)), 256).alias("base_sha256"), listed(F.col(spans)).alias("spans")]


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the standard kinds."""
    found = personal_data.find_personal_data(table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", *span_columns("spans", personal_data.BASE_KINDS))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of three lengths."""
    return packing.pack_documents(table(spark, base, "documents"))


def formatted_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Logged conversations rendered for training, without snapshots and copies."""
    return chat.format_conversations(table(spark, base, "conversations"))


def line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether it stays after line-by-line cleaning."""
    return quality_rules.clean_lines(table(spark, base, "documents").select("doc_id", "text")).drop("text", "cleaned")


def licence_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in documents, one row each."""
    return licences.find_licences(table(spark, base, "documents").select("doc_id", "text")).select("doc_id", F.inline("licences"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates of every document by its pairs of words."""
    return near_dedup.find_near_duplicates(table(spark, base, "documents").select("doc_id", "text"), words=2, percent=80)


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates of every vector among those of its label."""
    return embedding_dedup.link_vectors(table(spark, base, "embeddings"), least_cosine=0.93)


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return find_collocations(table(spark, base, "documents"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the standard kinds."""
    found = secret_scan.find_secrets(table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", *span_columns("secrets", secret_scan.BASE_KINDS))


def run_report(documents: DataFrame) -> DataFrame:
    """Repeating stretches of words in every document: their number, the strongest one, and digests of all runs and of the rest."""
    found = find_word_runs(documents.select("doc_id", "text")).withColumn("best", strongest("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
