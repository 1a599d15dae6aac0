"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of
stored tables.  All but the last return the columns of ``documents``; each result is
written as Parquet to the shared folder and read again, so a lost executor costs a
re-read and never an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.llm import copies, mixing, near_duplicates, packing, quality
from admitlake.llm.text import word_count
from admitlake.session import fresh_dir, shared_dir, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rejected documents, and from the others the lines their whole host repeats."""
    shared_dir(spark)
    kept = quality.apply_rules(docs, verdict="__verdict").where("__verdict.kept").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``__row``, a number that no two rows share, as ids may be null or repeated.

    It is made of a row's file and place there, so each pass over ``docs`` finds the
    same.  Rows that do not come straight from Parquet files are written to some first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        path = fresh_dir(spark, "pipeline-rows")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    place = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    # One row per file, so the window is small.
    files = place.select("__file").distinct().withColumn("__number", F.row_number().over(Window.orderBy("__file"))).checkpoint()
    return (place.join(F.broadcast(files), "__file")
            .select(*docs.columns, (F.shiftleft(F.col("__number").cast("long"), 33) + F.col("__at")).alias("__row")))


def _without_copies(rows: DataFrame, judged: DataFrame, group: str, largest: bool) -> DataFrame:
    """``rows`` with one of each ``group``, that of the largest or smallest id; null ids come last."""
    groups = judged.select(F.col("doc_id").alias("__row"), F.col(group).alias("__group"))
    known = groups.join(rows.select("__row", "doc_id"), "__row").checkpoint()
    best = (F.max(F.struct("doc_id", "__row")) if largest else
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")))
    stay = known.groupBy("__group").agg(best.alias("best")).select("best.__row")
    return rows.join(known.join(stay, "__row", "left_anti").select("__row"), "__row", "left_anti").drop("__row")


def _by_row(rows: DataFrame) -> DataFrame:
    """``rows`` with their keys in place of their ids."""
    return rows.withColumn("doc_id", F.col("__row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    shared_dir(spark)
    rows = _with_row_keys(spark, docs)
    return _without_copies(rows, copies.exact_copies(_by_row(rows)), "keep_id", largest=True).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    shared_dir(spark)
    rows = _with_row_keys(spark, docs)
    return _without_copies(rows, near_duplicates.near_duplicates(_by_row(rows)), "component_id", largest=False).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix in its order; a document comes as often as the mix takes it."""
    shared_dir(spark)
    rows = _with_row_keys(spark, docs)
    shuffled = _by_row(rows.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))))
    plan = mixing.mix_sources(shuffled, word_count(F.col("text")), shuffle_by="__id").where("times > 0").select(
        F.col("doc_id").alias("__row"), F.posexplode(F.transform(F.sequence(F.lit(0), F.col("times") - 1),
                                           lambda i: F.col("finish") + i * F.col("source_size") / F.col("target")))
        .alias("__turn", "__finish"))
    return rows.join(plan, "__row").orderBy("__finish", "doc_id", "__row").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of the mix lies in the packed sequences.

    The vocabulary is read from the folder named by TOKENIZER_DIR.
    """
    shared_dir(spark)
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
