"""Admissions questions as jobs over a folder of stored tables.

Each function takes a session and the folder that holds ``applicants.parquet``
and returns the answer as a DataFrame, with the question's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import analytics as A
from admitlake.operators import outcomes
from admitlake.plans import report
from admitlake.session import shared_dir, table_path
from admitlake.sources.tables import scan_table


def applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "applicants"))


def term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entered for fall 2024."""
    return A.term_count(applicants(spark, tables_dir))


def international_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of all rows whose origin is international."""
    return A.international_share(applicants(spark, tables_dir))


def score_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GPA, GRE, GRE verbal and GRE writing over all rows."""
    return A.score_averages(applicants(spark, tables_dir))


def bounded_score_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean scores with GPA above 5.0 and GRE above 400 treated as missing."""
    return A.bounded_score_averages(applicants(spark, tables_dir))


def origin_term_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GPA of American applicants for fall 2024."""
    return A.origin_term_gpa(applicants(spark, tables_dir))


def acceptance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of fall 2024 rows that are acceptances."""
    return A.acceptance_rate(applicants(spark, tables_dir))


def accepted_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GPA of accepted fall 2024 applicants."""
    return A.accepted_gpa(applicants(spark, tables_dir))


def program_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master's applications to Hopkins for computer science, any term."""
    return A.program_applications(applicants(spark, tables_dir))


def program_acceptances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted PhD applicants to Georgetown for computer science in 2024."""
    return A.program_acceptances(applicants(spark, tables_dir))


def latest_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent admission year and its busiest season."""
    return A.latest_term_report(applicants(spark, tables_dir))


def top_universities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five universities with the most rows in the latest term."""
    df = applicants(spark, tables_dir)
    return A.top_universities(df, A.latest_term_value(df))


def top_university_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPA count and mean of the latest term's top five universities."""
    df = applicants(spark, tables_dir)
    return A.top_university_gpa(df, A.latest_term_value(df))


def outcome_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision categories of the latest term's rows."""
    df = applicants(spark, tables_dir)
    return A.outcome_mix(df, A.latest_term_value(df))


def degree_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree groups of the latest term's rows."""
    df = applicants(spark, tables_dir)
    return A.degree_mix(df, A.latest_term_value(df))


def top_accepting_universities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five universities with the most 2025 acceptances."""
    return A.top_accepting_universities(applicants(spark, tables_dir))


def gre_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean GRE per decision category for entries dated in 2025."""
    return A.gre_by_status(applicants(spark, tables_dir))


def acceptance_rate_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications, acceptances and percent per season and year."""
    return A.acceptance_rate_by_term(applicants(spark, tables_dir))


def acceptance_rate_by_university(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance percent and mean GPA per university for fall 2024."""
    return A.acceptance_rate_by_university(applicants(spark, tables_dir))


def origin_mix_by_university(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin shares per university for fall 2024."""
    return A.origin_mix_by_university(applicants(spark, tables_dir))


def program_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most applied-to programs per admission year."""
    return A.program_popularity(applicants(spark, tables_dir))


def decision_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions per standardized program and admission year."""
    return A.decision_funnel(applicants(spark, tables_dir))


def weekly_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rows, acceptances and running total."""
    return A.weekly_submissions(applicants(spark, tables_dir))


def approx_gpa_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPA quartiles per university."""
    return A.approx_gpa_quantiles(applicants(spark, tables_dir))


def score_quartiles_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPA and GRE quartiles per decision category and degree group."""
    return A.score_quartiles_by_outcome(applicants(spark, tables_dir))


def approx_distinct_programs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct standardized programs per university."""
    return A.approx_distinct_programs(applicants(spark, tables_dir))


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-answer report."""
    return report.analysis_report(spark, applicants(spark, tables_dir))


def decision_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, median and last decision dates per university, program and year."""
    return outcomes.decision_calendar(applicants(spark, tables_dir))


def acceptance_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant's modelled chance of acceptance."""
    shared_dir(spark)
    return outcomes.acceptance_chance(applicants(spark, tables_dir))
