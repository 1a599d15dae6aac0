"""The corpus operators with their production parameters, over stored tables.

Each function takes a session and the folder of stored Parquet tables and
returns one row per document, page or piece, with text results as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm import (
    classifier, copies, mixing, near_duplicates, overlaps, packing, quality, secrets, sharding, substrings, urls,
)
from admitlake.llm.text import word_count
from admitlake.session import shared_dir, table_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(table_path(tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    return (substrings.remove_repeated_passages(_documents(spark, tables_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents linked by 85 % equal three-word shingles that each belongs to."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), size=3, percent=85)


def overlapping_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents linked by 80 % equal five-word shingles that each belongs to."""
    return overlaps.overlapping_documents(_documents(spark, tables_dir))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts and the one that stays of it."""
    return copies.exact_copies(_documents(spark, tables_dir))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    The vocabulary is read from the folder named by TOKENIZER_DIR.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed_sequences(_documents(spark, tables_dir), ranks)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document by its id, and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mix = mixing.mix_sources(_documents(spark, tables_dir), word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
                      "source", "times", "finish")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: known shapes, and random strings besides."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(_documents(spark, tables_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, and the counts they judge by."""
    return quality.apply_rules(_documents(spark, tables_dir)).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "n_host_lines")])


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages their address allows."""
    shared_dir(spark)
    return urls.judge_pages(spark.read.parquet(table_path(tables_dir, "pages")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from the labelled ones."""
    return classifier.score_quality(_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))
