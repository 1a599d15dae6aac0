"""Name standardization jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.text import strip_ws
from admitlake.operators import curation, evaluation
from admitlake.operators import names as N
from admitlake.plans.jobs import payload_records, raw_entries, read
from admitlake.schemas import CLEAN_COLUMNS, ENRICHED_KEYS
from admitlake.session import fresh_dir, shared_dir
from admitlake.sources import json_records as JR
from admitlake.sources.tables import materialize


def vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.read_vocabulary(read(spark, tables_dir, "canon_names"))


def read_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Program and university vocabularies from the canonical-name lines."""
    return vocab(spark, tables_dir)


def split_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule split of every distinct program text sent to the model."""
    return N.split_names(read(spark, tables_dir, "name_replies"), "program_text")


def fuzzy_match(spark: SparkSession, tables_dir: str, cutoff: float = N.UNIVERSITY_CUTOFF) -> DataFrame:
    """Closest vocabulary university for each distinct raw university spelling."""
    names = raw_entries(spark, tables_dir).select(
        F.coalesce(strip_ws(F.col("university_name")), F.lit("")).alias("name"))
    return N.fuzzy_match(names, N.vocabulary(vocab(spark, tables_dir), "university"), cutoff)


def standardize_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized program for each distinct raw program name."""
    return N.standardize_programs(raw_entries(spark, tables_dir),
                                  N.vocabulary(vocab(spark, tables_dir), "program"))


def standardize_universities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized university for each distinct raw university name."""
    return N.standardize_universities(raw_entries(spark, tables_dir),
                                      N.vocabulary(vocab(spark, tables_dir), "university"))


def resolve_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names read from stored model replies, rule split where unreadable."""
    return N.resolve_replies(read(spark, tables_dir, "name_replies"))


def infer_names(spark: SparkSession, tables_dir: str, load_predictor=N.comma_predictor) -> DataFrame:
    """Model replies, and the names read from them, per distinct program text.

    Without a configured model a stand-in answers, so the prompt,
    batching and reply parsing run end to end.
    """
    replies = N.infer_names(read(spark, tables_dir, "name_replies"), load_predictor)
    resolved = N.resolve_replies(replies.withColumn("reply_key", F.col("program_text")),
                                 id_col="reply_key")
    return replies.join(resolved.withColumnRenamed("reply_key", "program_text"), "program_text")


def enrich_entries(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add both standardized names to every payload record and write the output.

    Under ``target``, appends the enriched records as JSON lines and replaces the
    JSON array of the full result.
    """
    records = payload_records(spark, tables_dir)
    enriched = materialize(spark, N.enrich_entries(records, vocab(spark, tables_dir)),
                           "stage/enriched")
    target = target or fresh_dir(spark, "enriched")
    JR.write_json_lines(enriched, f"{target}/lines", ENRICHED_KEYS)
    JR.write_json_array(enriched, f"{target}/array", ENRICHED_KEYS)
    return enriched.select("payload_id", "position", *CLEAN_COLUMNS,
                           "llm_generated_program", "llm_generated_university")


def enrich_from_replies(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Payload records with the names that stored model replies give them.

    Under ``target``, writes the records as JSON lines and the program texts without a
    reply, each once, for the next run of the model.
    """
    enriched = materialize(spark, N.enrich_from_replies(
        payload_records(spark, tables_dir), read(spark, tables_dir, "name_replies"), vocab(spark, tables_dir)), "stage/replied")
    target = target or fresh_dir(spark, "replied")
    JR.write_json_lines(enriched, f"{target}/lines", ENRICHED_KEYS)
    N.unanswered(enriched).write.mode("append").parquet(f"{target}/unanswered")
    return enriched


def compare_name_sources(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Names from stored model replies beside those of the rule split.

    Under ``target``, also writes the percent of replies per verdict as JSON lines.
    """
    compared = materialize(spark, evaluation.compare_name_sources(read(spark, tables_dir, "name_replies"), vocab(spark, tables_dir)),
                           "stage/compared")
    evaluation.verdict_shares(compared).write.mode("append").json(f"{target or fresh_dir(spark, 'compared')}/shares")
    return compared


def late_entries(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Late and missed entries per scrape pull and university."""
    return curation.late_entries(raw_entries(spark, tables_dir), vocab(spark, tables_dir), late_days)


def unmatched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized names of raw entries that reach no vocabulary entry."""
    shared_dir(spark)
    return N.unmatched_names(raw_entries(spark, tables_dir), vocab(spark, tables_dir))


def university_alias_clusters(spark: SparkSession, tables_dir: str,
                              cutoff: float = N.UNIVERSITY_CUTOFF) -> DataFrame:
    """Clusters of similar unmatched university spellings."""
    shared_dir(spark)
    return N.university_alias_clusters(raw_entries(spark, tables_dir), vocab(spark, tables_dir),
                                       cutoff)
