"""The operators applied to whole tables: each query takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (
    decontaminate,
    embedding_neighbours,
    minhash,
    packing,
    periodic_runs,
    quality_rules,
    suffix_dedup,
    warc,
)
from vitrine.llm.expressions import plain
from vitrine.session import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, and the counts behind the verdict."""
    judged = quality_rules.assess(table(spark, folder, "documents"))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontaminate.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group to keep."""
    groups = minhash.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors, and the one of each group to keep."""
    groups = embedding_neighbours.near_embeddings(table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4,096 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages, written to WARC archives and read back through their index."""
    return warc.archive(table(spark, folder, "pages")).drop("url")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the strings of 200 bytes that occur twice or more."""
    docs = table(spark, folder, "documents").select("doc_id", plain("text").alias("text"))
    left = suffix_dedup.remove_repeats(docs).withColumn("digest", F.sha2("kept", 256)).drop("kept")
    keyed = docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.unhex(F.md5("text")).alias("key"),
        F.sha2("text", 256).alias("whole"),
    )
    return keyed.join(stored(left, "unrepeated-texts"), "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """How much each document repeats itself: its runs, the longest of them, and what stays without them.

    Of runs of equal length the first, then the one of the smallest period, is the longest.
    """
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"), (-r["period"]).alias("less")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["back"]).alias("start"),
        longest["length"].alias("length"),
        (-longest["less"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["less"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
