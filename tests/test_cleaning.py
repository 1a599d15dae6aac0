"""Cleaning operators over made-up entries with the values they must give."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from admitlake.functions.dates import iso_date
from admitlake.operators import cleaning as C
from admitlake.schemas import RAW_ENTRY, RAW_KEYS

DATES = {
    "March 31, 2024": "2024-03-31", "31 March 2024": "2024-03-31", "3/31/24": "2024-03-31", "2024-03-31": "2024-03-31",
    "March 31st, 2024": "2024-03-31", "Sept 9": "2022-09-09", "Added on 3 Apr": "", "13/1/2025": "", "": "",
    "Marvel 3, 2024": "2024-03-03", "Foo 3, 2024": "", "2/3/2025": "2025-02-03",
}
TERMS = {
    "f25": "Fall 2025", "SP-26": "Spring 2026", "Win.26": "Winter 2026", "SU25": "Summer 2025", "S 2025": "Spring 2025",
    "fall2024": "Fall 2024", "September 2024": "Spring 2024", "Autumn 2025": "Autumn 2025", "2025": "2025", "": "",
    "Fall '25": "Fall '25",
}
SCORES = {
    "gre": {"GRE 325": "GRE 325", "GRE 150": "GRE 150", "GRE 900": "", "GRE 180": "", "": ""},
    "gre_v": {"GRE V 171": "", "GRE V 130": "GRE V 130"},
    "gre_aw": {"GRE AW 6.5": "", "GRE AW 4.5": "GRE AW 4.5"},
    "gpa": {"GPA 3,76": "GPA 3,76", "GPA 95%": "", "GPA n/a": "GPA n/a", "gpa 10.0": "gpa 10.0"},
}


def mapped(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return {r["t"]: r["x"] for r in df.select("t", expression(F.col("t")).alias("x")).collect()}


def entries(spark, **columns):
    """One entry per value; the keys not named are empty."""
    n = len(next(iter(columns.values())))
    rows = [(i, *[columns[k][i] if k in columns else "" for k in RAW_KEYS]) for i in range(n)]
    return spark.createDataFrame(rows, RAW_ENTRY)


def test_dates(spark):
    assert mapped(spark, DATES, lambda t: iso_date(t, "2022")) == DATES


def test_normalize_text(spark):
    df = entries(spark, program_name=[" &amp;Hopkins&nbsp;", None, "fine&#x1F642;"])
    got = C.normalize_text(df).orderBy("entry_id").collect()
    assert [r["program_name"] for r in got] == ["&Hopkins", "", "fine\U0001F642"]


def test_decision_dates_and_lag(spark):
    df = entries(spark, status=["Accepted on 1 Mar", " accepted on 5 Feb 2023", "Rejected on 2/3/2025", "Wait listed on 3 Apr"],
                 added_on=["March 31, 2024", "", "March 1, 2025", "April 4, 2024"])
    got = C.decision_dates(df).orderBy("entry_id").collect()
    assert [(r["accepted_on"], r["rejected_on"]) for r in got] == [
        ("2024-03-01", ""), ("2023-02-05", ""), ("", "2025-02-03"), ("", "")]
    lags = C.decision_lag(df).orderBy("entry_id").collect()
    assert [(r["decision"], r["decided"], r["lag_days"]) for r in lags] == [
        ("accepted", dt.date(2024, 3, 1), 30), ("rejected", dt.date(2025, 2, 3), 26)]


def test_clean_entries(spark):
    df = entries(spark, program_name=["CS"], university_name=["Hopkins&amp;Co"], masters_phd=["PhD"], added_on=["3/31/24"],
                 term=["f25"], gpa=["GPA 95%"], comments=[None])
    row = C.clean_entries(df).first()
    assert (row["program"], row["degree"], row["date_added"], row["term"], row["gpa"], row["comments"]) == (
        "CS, Hopkins&Co", "PhD", "2024-03-31", "Fall 2025", "", "")


def test_type_applicants(spark):
    records = spark.createDataFrame(
        [(1, 0, "CS, X", "2024-02-30", "GPA 3,76", "-3.5", None, "x 325 y"),
         (1, 1, None, "2024-02-29", "", "+4", "abc", None),
         (2, 0, "P", "24-02-01", "3.9", ".5", "1.", "0")],
        "payload_id long, position int, program string, date_added string, gpa string,"
        " gre string, gre_v string, gre_aw string")
    got = {(r["payload_id"], r["position"]): r for r in C.type_applicants(records).collect()}
    assert got[(1, 0)]["date_added"] is None
    assert str(got[(1, 1)]["date_added"]) == "2024-02-29"
    assert got[(2, 0)]["date_added"] is None
    assert got[(1, 0)]["gpa"] == 3.0 and got[(1, 0)]["gre"] == -3.5 and got[(1, 0)]["gre_aw"] == 325.0
    assert got[(1, 1)]["program"] == "" and got[(1, 1)]["gre"] == 4.0 and got[(1, 1)]["gre_v"] is None
    assert got[(2, 0)]["gre"] == 5.0 and got[(2, 0)]["gre_v"] == 1.0
    assert got[(1, 1)]["llm_generated_university"] == ""


def test_pull_completeness(spark):
    df = entries(spark, added_on=["March 1, 2024", "March 30, 2024", "", "April 1, 2024"], term=["f25", None, None, "f25"])
    df = df.withColumns({"pull_id": F.when(F.col("entry_id") < 3, 1).otherwise(2).cast("long"),
                         "scraped_at": F.lit("2024-04-02 10:00:00").cast("timestamp")})
    got = {r["pull_id"]: (r["n"], r["no_badges"], r["late"]) for r in C.pull_completeness(df).collect()}
    assert got == {1: (3, 2, 1), 2: (1, 0, 0)}
