"""Rankings and rates over five applicants, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from admitlake.operators import analytics as A
from admitlake.plans import questions as Q
from admitlake.schemas import APPLICANTS

# Applicants made up for the test.
NAMES = ("p_id", "program", "llm_generated_university", "llm_generated_program", "status", "term", "date_added",
         "gpa", "gre", "gre_v", "us_or_international", "degree")
ROWS = [
    (1, "Physics, Alpha", "Alpha", "Physics", "Accepted on 1 Mar", "Fall 2025", dt.date(2025, 3, 3), 4.0, 320.0, 160.0, "International", "PhD"),
    (2, "Physics, Alpha", "Alpha", "Physics", "Accepted", "Fall 2025", dt.date(2025, 3, 9), 9.2, 330.0, None, "American", "Masters"),
    (3, "Physics, Beta", "Beta", "Physics", "accepted", "Spring 2025", dt.date(2025, 3, 10), 3.0, 700.0, None, "international", "PhD"),
    (4, "History, Beta", "Beta", "History", "Rejected", "Fall 2025", dt.date(2025, 3, 12), None, 310.0, None, "American", "Master of Arts"),
    (5, "Gamma - Math", None, "", "Wait listed", "Fall 2024", dt.date(2024, 1, 2), 2.0, None, None, "American", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("worked"))
    rows = [tuple(dict(zip(NAMES, row)).get(field.name) for field in APPLICANTS) for row in ROWS]
    spark.createDataFrame(rows, APPLICANTS).write.parquet(f"{path}/applicants.parquet")
    return path


@pytest.mark.parametrize("query, columns, expected", [
    (Q.top_accepting_universities, "rank university n", {(1, "Alpha", 2), (2, "Beta", 1)}),
    (Q.gre_by_status, "category n avg_gre", {("Accepted", 2, 325.0), ("accepted", 1, 700.0), ("Rejected", 1, 310.0)}),
    (Q.bounded_score_averages, "avg_gpa avg_gre avg_gre_v avg_gre_aw", {(3.0, 320.0, 160.0, None)}),
    (Q.acceptance_rate_by_term, "season year n accepted pct",
     {("Fall", 2025, 3, 2, 66.67), ("Spring", 2025, 1, 1, 100.0), ("Fall", 2024, 1, 0, 0.0)}),
    (Q.program_popularity, "year rank program n", {(2025, 1, "Physics", 3), (2025, 2, "History", 1)}),
    (Q.weekly_submissions, "week n accepted cumulative",
     {(dt.date(2024, 1, 1), 1, 0, 1), (dt.date(2025, 3, 3), 2, 2, 3), (dt.date(2025, 3, 10), 2, 1, 5)}),
    (Q.decision_funnel, "program year n accepted rejected wait interview pct_accepted",
     {("Physics", 2025, 3, 3, 0, 0, 0, 100.0), ("History", 2025, 1, 0, 1, 0, 0, 0.0)}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_answers(spark, folder, query, columns, expected):
    rows = query(spark, folder).select(*columns.split()).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


@pytest.mark.parametrize("question, expected", [
    (A.term_count, (1,)),
    (A.international_share, (40.0,)),
    (A.score_averages, (4.55, 415.0, 160.0, None)),
    (lambda rows: A.origin_term_gpa(rows, "fall", 2025), (9.2,)),
    (lambda rows: A.acceptance_rate(rows, "fall", 2025), (66.67,)),
    (lambda rows: A.accepted_gpa(rows, "fall", 2025), (6.6,)),
    (lambda rows: A.program_applications(rows, "ALPHA", "physics", "master"), (1,)),
    (lambda rows: A.program_acceptances(rows, "alpha", "physics", "phd", 2025), (1,)),
], ids=["term_count", "international_share", "score_averages", "origin_term_gpa", "acceptance_rate", "accepted_gpa",
        "program_applications", "program_acceptances"])
def test_single_answers(spark, folder, question, expected):
    rows = question(Q.applicants(spark, folder)).collect()
    assert len(rows) == 1 and tuple(rows[0]) == pytest.approx(expected, nan_ok=True)


# The latest term is fall 2025, with applicants 1, 2 and 4.
@pytest.mark.parametrize("question, expected", [
    (Q.top_universities, [(1, "Alpha", 2), (2, "Beta", 1)]),
    (Q.outcome_mix, [(1, "Accepted", 2, 66.67), (2, "Rejected", 1, 33.33)]),
    (Q.degree_mix, [(1, "Masters", 2, 66.67), (2, "PhD", 1, 33.33)]),
    (Q.top_university_gpa, [(1, "Alpha", 2, 6.6), (2, "Beta", 0, None)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_rankings_of_the_latest_term(spark, folder, question, expected):
    assert sorted(map(tuple, question(spark, folder).collect())) == expected


def test_report(spark, folder):
    # Questions 1 and 4 to 6 are about fall 2024, for which only applicant 5 applied.
    assert [r.answer.removeprefix("Answer: ") for r in Q.analysis_report(spark, folder).orderBy("position").collect()] == [
        "1", "40.00%", "GPA 4.55, GRE 415.00, GRE V 160.00, GRE AW NA", "2.00", "0.00%", "NA", "0", "0",
        "1) Alpha — 2; 2) Beta — 1",
        "Accepted — 66.67% (2/3); Rejected — 33.33% (1/3)",
        "Masters — 66.67% (2/3); PhD — 33.33% (1/3)",
        "1) Alpha — Avg GPA 6.60 (n=2); 2) Beta — Avg GPA NA (n=0)"]
