"""Cleaning and typing: raw scraped entries to cleaned text, text to types.

All steps are projections and filters built from JVM expressions (see
``admitlake.functions``), so they run row for row inside whole-stage codegen
with no shuffle; only HTML character-reference decoding crosses to Python, in
Arrow batches, and only for texts that contain ``&``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.functions.dates import first_year, strict_date, with_decision_date, with_iso_date
from admitlake.functions.frames import keep_where
from admitlake.functions.metrics import first_number, validate_metric
from admitlake.functions.terms import normalize_term
from admitlake.functions.text import normalize_text as norm
from admitlake.functions.text import strip_tags
from admitlake.schemas import RAW_KEYS, SCORE_COLUMNS

SCORE_KINDS = ["gre", "gre_v", "gre_aw", "gpa"]


def normalize_text(raw: DataFrame, columns: list[str] = RAW_KEYS,
                   keep: list[str] = ("entry_id",)) -> DataFrame:
    """Null to empty, decode character references once, strip white space."""
    return raw.select(*keep, *[norm(F.col(c)).alias(c) for c in columns])


def normalize_dates(raw: DataFrame, fallback_year: str | None = None) -> DataFrame:
    """entry_id, added_on (normalized text) and its ISO form ``date_iso``."""
    txt = normalize_text(raw, ["added_on"])
    return with_iso_date(txt, F.col("added_on"), "date_iso", fallback_year)


def normalize_terms(raw: DataFrame) -> DataFrame:
    """entry_id, term (normalized text) and ``term_norm`` as Season YYYY."""
    txt = normalize_text(raw, ["term"])
    return txt.select("entry_id", "term", normalize_term(F.col("term")).alias("term_norm"))


def validate_metrics(raw: DataFrame) -> DataFrame:
    """entry_id and the four score texts, implausible values blanked."""
    txt = normalize_text(raw, SCORE_KINDS)
    return txt.select("entry_id", *[validate_metric(F.col(k), k).alias(k) for k in SCORE_KINDS])


def _with_decisions(txt: DataFrame) -> DataFrame:
    fy = first_year(F.col("added_on"))
    out = with_decision_date(txt, F.col("status"), "accepted", "accepted_on", fy)
    return with_decision_date(out, F.col("status"), "rejected", "rejected_on", fy)


def decision_dates(raw: DataFrame) -> DataFrame:
    """Acceptance and rejection dates read from the status text.

    The year, when the status gives none, is the first 19xx/20xx of the
    added-on text.
    """
    txt = normalize_text(raw, ["status", "added_on"])
    return _with_decisions(txt).select("entry_id", "accepted_on", "rejected_on")


def decision_lag(raw: DataFrame) -> DataFrame:
    """Days from the decision date to the added-on date, per decided entry."""
    txt = normalize_text(raw, ["status", "added_on"])
    dated = _with_decisions(with_iso_date(txt, F.col("added_on"), "added_iso"))
    dated = dated.select("entry_id", strict_date(F.col("added_iso")).alias("added"),
                         "accepted_on", "rejected_on")
    decision = F.when(F.col("accepted_on") != "", F.lit("accepted")).when(
        F.col("rejected_on") != "", F.lit("rejected"))
    decided_text = F.when(F.col("accepted_on") != "", F.col("accepted_on")).otherwise(
        F.col("rejected_on"))
    out = dated.select("entry_id", decision.alias("decision"),
                       strict_date(decided_text).alias("decided"), "added")
    out = keep_where(out, F.col("decision").isNotNull() & F.col("decided").isNotNull()
                     & F.col("added").isNotNull())
    return out.select("entry_id", "decision", "decided",
                      F.datediff("added", "decided").cast("int").alias("lag_days"))


def clean_entries(raw: DataFrame, keep: list[str] = ("entry_id",)) -> DataFrame:
    """Raw entries to the twelve cleaned text columns, row for row.

    ``program`` is the program name, ``", "`` and the university name; the
    date is ISO text without a fallback year, the term ``Season YYYY`` and
    implausible scores blank.  Missing values are always ``""``.
    """
    t = with_iso_date(normalize_text(raw, RAW_KEYS, keep=list(keep)),
                      F.col("added_on"), "date_iso")
    return t.select(
        *keep,
        F.concat(F.col("program_name"), F.lit(", "), F.col("university_name")).alias("program"),
        F.col("masters_phd").alias("degree"),
        F.col("date_iso").alias("date_added"),
        "status",
        F.col("applicant_url").alias("url"),
        normalize_term(F.col("term")).alias("term"),
        F.col("student_type").alias("us_or_international"),
        *[validate_metric(F.col(k), k).alias(k) for k in SCORE_KINDS],
        "comments",
    )


TEXT_COLUMNS = ["program", "comments", "url", "status", "term", "us_or_international",
                "degree", "llm_generated_program", "llm_generated_university"]


def type_applicants(records: DataFrame, keep: list[str] = ("payload_id", "position")) -> DataFrame:
    """Cleaned or enriched text records to typed applicant columns.

    Text columns are copied (null or absent as ``""``); each score is the
    first signed number as a double; the date is read strictly as
    ``yyyy-MM-dd`` (anything else, or an impossible date, is null).
    """
    def text(c: str):
        return F.coalesce(F.col(c), F.lit("")) if c in records.columns else F.lit("")

    def opt(c: str):
        return F.col(c) if c in records.columns else F.lit(None).cast("string")

    return records.select(
        *keep,
        text("program").alias("program"),
        text("comments").alias("comments"),
        strict_date(opt("date_added")).alias("date_added"),
        text("url").alias("url"),
        text("status").alias("status"),
        text("term").alias("term"),
        text("us_or_international").alias("us_or_international"),
        *[first_number(opt(c)).alias(c) for c in SCORE_COLUMNS],
        text("degree").alias("degree"),
        text("llm_generated_program").alias("llm_generated_program"),
        text("llm_generated_university").alias("llm_generated_university"),
    )


def strip_comment_markup(applicants: DataFrame) -> DataFrame:
    """p_id and the comment with tags removed and white space standardized."""
    return applicants.select("p_id", strip_tags(F.col("comments")).alias("comments"))


def pull_completeness(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per scrape pull: rows, rows without a badge row, late rows, time span.

    A row is late when its added-on date (read as ISO, a real date) lies more
    than ``late_days`` before the UTC date of ``scraped_at``.
    """
    rows = with_iso_date(raw.select("pull_id", "scraped_at", "term",
                                    norm(F.col("added_on")).alias("added_on")),
                         F.col("added_on"), "added_iso")
    added = strict_date(F.col("added_iso"))
    scraped_day = F.to_date(F.to_utc_timestamp(F.col("scraped_at"), F.current_timezone()))
    late = added.isNotNull() & (F.datediff(scraped_day, added) > late_days)
    return rows.groupBy("pull_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("term").isNull()).cast("long").alias("no_badges"),
        F.count_if(late).cast("long").alias("late"),
        F.min("scraped_at").alias("first_at"),
        F.max("scraped_at").alias("last_at"),
    )
