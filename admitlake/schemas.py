"""Fixed schemas of the stored tables and of the JSON records."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen keys of a raw scraped entry, in the order the scraper emits them.
RAW_KEYS = [
    "university_name", "program_name", "masters_phd", "added_on", "status",
    "applicant_url", "term", "student_type", "gre", "gre_v", "gre_aw", "gpa",
    "comments",
]

# Cleaned-entry keys: (column name, JSON key as written in files).
CLEAN_KEYS = [
    ("program", "program"),
    ("degree", "Degree"),
    ("date_added", "date_added"),
    ("status", "status"),
    ("url", "url"),
    ("term", "term"),
    ("us_or_international", "US/International"),
    ("gre", "gre"),
    ("gre_v", "gre_v"),
    ("gre_aw", "gre_aw"),
    ("gpa", "GPA"),
    ("comments", "comments"),
]

# The two standardized-name keys added by enrichment.
NAME_KEYS = [
    ("llm_generated_program", "llm-generated-program"),
    ("llm_generated_university", "llm-generated-university"),
]

ENRICHED_KEYS = CLEAN_KEYS + NAME_KEYS
CLEAN_COLUMNS = [c for c, _ in CLEAN_KEYS]
ENRICHED_COLUMNS = [c for c, _ in ENRICHED_KEYS]

APPLICANTS = T.StructType([
    T.StructField("p_id", T.LongType()),
    T.StructField("program", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("date_added", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("us_or_international", T.StringType()),
    T.StructField("gpa", T.DoubleType()),
    T.StructField("gre", T.DoubleType()),
    T.StructField("gre_v", T.DoubleType()),
    T.StructField("gre_aw", T.DoubleType()),
    T.StructField("degree", T.StringType()),
    T.StructField("llm_generated_program", T.StringType()),
    T.StructField("llm_generated_university", T.StringType()),
])
APPLICANT_COLUMNS = [f.name for f in APPLICANTS.fields]
SCORE_COLUMNS = ["gpa", "gre", "gre_v", "gre_aw"]

RAW_ENTRY = T.StructType(
    [T.StructField("entry_id", T.LongType())]
    + [T.StructField(k, T.StringType()) for k in RAW_KEYS])
