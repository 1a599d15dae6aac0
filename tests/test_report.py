"""The twelve-answer report agrees with the individual questions, which the
reference SQL tests pin down."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from admitlake.plans import questions as Q


def f2(x) -> str:
    if x is None:
        return "NA"
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_report_matches_questions(spark, root, folder):
    d = str(root / folder)
    got = {r["position"]: r["answer"] for r in Q.analysis_report(spark, d).collect()}
    assert sorted(got) == list(range(1, 13))
    assert all(a.startswith("Answer: ") for a in got.values())

    def one(fn):
        return fn(spark, d).first()

    assert got[1] == f"Answer: {one(Q.term_count)['n']}"
    assert got[2] == f"Answer: {f2(one(Q.international_share)['pct'])}%"
    s = one(Q.score_averages)
    assert got[3] == (f"Answer: GPA {f2(s['avg_gpa'])}, GRE {f2(s['avg_gre'])}, "
                      f"GRE V {f2(s['avg_gre_v'])}, GRE AW {f2(s['avg_gre_aw'])}")
    assert got[4] == f"Answer: {f2(one(Q.origin_term_gpa)['avg_gpa'])}"
    assert got[5] == f"Answer: {f2(one(Q.acceptance_rate)['pct'])}%"
    assert got[6] == f"Answer: {f2(one(Q.accepted_gpa)['avg_gpa'])}"
    assert got[7] == f"Answer: {one(Q.program_applications)['n']}"
    assert got[8] == f"Answer: {one(Q.program_acceptances)['n']}"
    top = Q.top_universities(spark, d).orderBy("rank").collect()
    if top:
        assert got[9] == "Answer: " + "; ".join(f"{r['rank']}) {r['university']} — {r['n']}" for r in top)
    gpa = Q.top_university_gpa(spark, d).orderBy("rank").collect()
    if gpa:
        assert got[12] == "Answer: " + "; ".join(
            f"{r['rank']}) {r['university']} — Avg GPA {f2(r['avg_gpa'])} (n={r['n_gpa']})" for r in gpa)
    for pos, fn, name in ((10, Q.outcome_mix, "category"), (11, Q.degree_mix, "degree")):
        rows = fn(spark, d).orderBy("rank").collect()
        total = sum(r["n"] for r in rows)
        if rows:
            assert got[pos] == "Answer: " + "; ".join(
                f"{r[name]} — {f2(r['pct'])}% ({r['n']}/{total})" for r in rows)


def test_report_on_empty_table(spark, tmp_path):
    from admitlake.plans.report import analysis_report
    from admitlake.schemas import APPLICANTS
    empty = spark.createDataFrame([], APPLICANTS)
    got = analysis_report(spark, empty).collect()
    assert [r["position"] for r in got] == list(range(1, 13))
    assert got[0]["answer"] == "Answer: 0"
    assert got[1]["answer"] == "Answer: 0.00%"
    assert got[3]["answer"] == "Answer: NA"
    assert "entire dataset" in got[8]["answer"]


def test_latest_term_from_terms_when_no_dates(spark):
    from admitlake.operators import analytics as A
    from admitlake.schemas import APPLICANTS
    # Made-up rows without dates: the year comes from the terms.
    rows = [(1, None, None, None, None, None, t, None, None, None, None, None, None, None, None)
            for t in ("Fall 2023", "Spring 2024", "spring 2024 ", "x20251y", "Fall 20245", None)]
    df = spark.createDataFrame(rows, APPLICANTS)
    r = A.latest_term_report(df).first()
    assert (r["season"], r["year"], r["label"], r["rows"]) == ("Spring", 2024, "Spring 2024", 2)
