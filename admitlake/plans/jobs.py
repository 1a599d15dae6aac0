"""Cleaning, source and sink jobs over a folder of stored tables.

Each function takes a session and the folder holding the stored Parquet
tables, reads what it needs, and returns its result as a DataFrame.  Jobs
that write put their files in a new folder under the session's shared
folder (``spark.checkpoint.dir``), never into the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.frames import spread
from admitlake.operators import cleaning as C
from admitlake.operators import curation
from admitlake.schemas import CLEAN_KEYS, ENRICHED_KEYS, RAW_KEYS
from admitlake.session import fresh_dir, shared_dir, table_path
from admitlake.sources import json_records as JR
from admitlake.sources.tables import append_table as _append
from admitlake.sources.tables import materialize
from admitlake.sources.tables import scan_table as _scan


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored input table, spread over the cores when it is small (the
    jobs reading it parse HTML, JSON and free text row by row)."""
    return spread(spark.read.parquet(table_path(tables_dir, name)))


def raw_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "scraped_entries")


def payload_records(spark: SparkSession, tables_dir: str,
                    keys: list[tuple[str, str]] = CLEAN_KEYS) -> DataFrame:
    return JR.read_json_records(read(spark, tables_dir, "entry_payloads"), keys=keys)[0]


def earlier_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return JR.read_jsonl_records(read(spark, tables_dir, "output_lines"))[0]


# ---- cleaning ------------------------------------------------------------

def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw entry columns with null as empty, references decoded, stripped."""
    return C.normalize_text(raw_entries(spark, tables_dir))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added-on dates as ISO text."""
    return C.normalize_dates(raw_entries(spark, tables_dir))


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms as Season YYYY."""
    return C.normalize_terms(raw_entries(spark, tables_dir))


def validate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score texts with implausible values blanked."""
    return C.validate_metrics(raw_entries(spark, tables_dir))


def decision_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance and rejection dates from the status text."""
    return C.decision_dates(raw_entries(spark, tables_dir))


def decision_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between decision and added-on dates."""
    return C.decision_lag(raw_entries(spark, tables_dir))


def pull_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pull arrivals, badge-less rows and late rows."""
    return C.pull_completeness(raw_entries(spark, tables_dir))


def clean_entries(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean every raw entry and write the cleaned array files.

    The files replace those in ``target`` and carry the cleaned keys as written
    by the scraper's tools; the returned rows add ``entry_id``.
    """
    cleaned = materialize(spark, C.clean_entries(raw_entries(spark, tables_dir)), "stage/cleaned")
    JR.write_json_array(cleaned, target or fresh_dir(spark, "cleaned"), CLEAN_KEYS)
    return cleaned


def strip_comment_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored comments without tags."""
    return C.strip_comment_markup(_scan(spark, table_path(tables_dir, "applicants")))


def type_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed applicant columns of the stored payload records."""
    return C.type_applicants(payload_records(spark, tables_dir, ENRICHED_KEYS))


# ---- sources and sinks ---------------------------------------------------

def read_json_records(spark: SparkSession, tables_dir: str,
                      quarantine_to: str | None = None) -> DataFrame:
    """Records of stored payloads; payloads without records are quarantined."""
    shared_dir(spark)
    parsed = JR.parse_payloads(read(spark, tables_dir, "entry_payloads")).checkpoint()
    records, quarantine = JR.split_payloads(parsed)
    quarantine.write.mode("append").parquet(quarantine_to or fresh_dir(spark, "quarantine/payloads"))
    return records


def read_jsonl_records(spark: SparkSession, tables_dir: str,
                       quarantine_to: str | None = None) -> DataFrame:
    """Good lines of earlier output; bad lines are quarantined."""
    shared_dir(spark)
    parsed = JR.parse_lines(read(spark, tables_dir, "output_lines")).checkpoint()
    records, bad = JR.split_lines(parsed)
    bad.write.mode("append").parquet(quarantine_to or fresh_dir(spark, "quarantine/lines"))
    return records


def read_output_files(spark: SparkSession, tables_dir: str,
                      quarantine_to: str | None = None) -> DataFrame:
    """Records of earlier standardizer output files, in whichever form each is stored.

    Bad lines and files without records are quarantined with a reason.
    """
    shared_dir(spark)
    parsed = JR.parse_output_files(read(spark, tables_dir, "output_files")).checkpoint()
    parsed.where("reason is not null").select("file_id", "position", "reason").write.mode("append").parquet(
        quarantine_to or fresh_dir(spark, "quarantine/files"))
    return parsed.where("reason is null").drop("reason")


def curate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One analysis-ready row per result, from its latest pull."""
    return curation.curate_entries(raw_entries(spark, tables_dir))


def write_json_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write raw entries as JSON array files and read them back."""
    raw = raw_entries(spark, tables_dir)
    keys = [("entry_id", "entry_id")] + [(k, k) for k in RAW_KEYS]
    target = target or fresh_dir(spark, "scraped")
    JR.write_json_array(raw.select("entry_id", *RAW_KEYS), target, keys)
    back = JR.read_json_array(spark, target, keys)
    return back.select(F.col("entry_id").cast("long"), *RAW_KEYS)


def write_jsonl_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the good earlier-output records as JSON lines and read them back."""
    target = target or fresh_dir(spark, "output-lines")
    JR.write_json_lines(earlier_output(spark, tables_dir), target, ENRICHED_KEYS)
    return JR.read_json_lines(spark, target, ENRICHED_KEYS)


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored applicants table with its fixed schema."""
    return _scan(spark, table_path(tables_dir, "applicants"))


def append_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the stored applicants as one batch to a new table; read it back."""
    target = target or fresh_dir(spark, "tables/applicants")
    _append(spark, scan_table(spark, tables_dir), target)
    return _scan(spark, target)
