"""Name sources compared, extraction health and updated applicants, with answers worked out by hand.

All names, replies, pages and applicants are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json

from admitlake.operators.cleaning import type_applicants
from admitlake.operators.evaluation import compare_name_sources, extraction_health, verdict_shares
from admitlake.operators.updates import update_applicants
from admitlake.schemas import APPLICANTS, CLEAN_COLUMNS, RAW_KEYS


def test_name_sources(spark):
    vocab = spark.createDataFrame([("university", "Alpha University"), ("university", "Beta College"), ("program", "Physics")],
                                  "kind string, name string")
    reply = lambda program, university: json.dumps({"standardized_program": program, "standardized_university": university})
    rows = [("Stone Carving, Alpha University", reply("Physics", "Alpha University"))] * 2 + [
        ("Stone Carving,  Alpha University", reply("Physics", "Alpha University")),
        ("Physics, Nowhere Institute", reply("Magic Tricks", "Gamma Place")),
        ("Physics, Beta College", "I cannot tell")]
    compared = compare_name_sources(spark.createDataFrame(rows, "program_text string, reply string"), vocab)
    assert sorted(tuple(r) for r in compared.collect()) == [
        ("program", "Physics", "Magic Tricks", "rule", 1, 1), ("program", "Physics", "Physics", "unreadable", 1, 1),
        ("program", "Stone Carving", "Physics", "model", 3, 2),
        ("university", "Alpha University", "Alpha University", "same", 3, 2),
        ("university", "Beta College", "Beta College", "unreadable", 1, 1),
        ("university", "Nowhere Institute", "Gamma Place", "open", 1, 1)]
    assert {(r.kind, r.verdict): r.pct for r in verdict_shares(compared).collect()} == {
        ("program", "rule"): 20.0, ("program", "unreadable"): 20.0, ("program", "model"): 60.0,
        ("university", "same"): 60.0, ("university", "unreadable"): 20.0, ("university", "open"): 20.0}


HEAD = ("<tr><td><div><div>Alpha University</div></div></td><td><div><span>Physics</span><span>PhD</span></div></td>"
        "<td>March 1, 2025</td><td><div>Accepted on 1 Mar</div></td><td><dl><dt><a href='/result/7'>See</a></dt></dl></td></tr>")
BADGES = ("<tr class='tw-border-none'><td><div><div>Accepted</div><div>Fall 2025</div><div>International</div>"
          "<div>GPA 3.9</div></div></td></tr>")


def test_extraction_health(spark):
    pages = [(1, dt.datetime(2025, 3, 3), f"<table>{HEAD}{BADGES}{HEAD}</table>"), (2, dt.datetime(2025, 3, 9, 23, 59), ""),
             (3, dt.datetime(2025, 3, 12), "<p>No results</p>"), (4, dt.datetime(2025, 3, 17), f"<table>{HEAD}{BADGES}</table>")]
    got = {(r.week.day, r.field): tuple(r)[2:] for r in extraction_health(
        spark.createDataFrame(pages, "page_id long, fetched_at timestamp, html string")).collect()}
    assert len(got) == 3 * len(RAW_KEYS)
    for field, first, last in (("gpa", 1, 1), ("university_name", 2, 1), ("applicant_url", 2, 1), ("gre", 0, 0), ("comments", 0, 0)):
        assert got[3, field] == (2, 2, first, 50.0 * first, None)
        assert got[10, field] == (1, 0, 0, None, None)
        assert got[17, field] == (1, 1, last, 100.0 * last, 100.0 * last - 50.0 * first)


def test_edited_results_are_updated(spark):
    stored = [dict.fromkeys(APPLICANTS.names) | {"p_id": i, "url": url, "status": "Interview", "gpa": 3.5, "comments": "first"}
              for i, url in enumerate(["/result/7", "/result/7?again", "/result/8", None, "/nothing"])]
    applicants = spark.createDataFrame([tuple(r.values()) for r in stored], APPLICANTS)
    edits = [(1, 0, "/result/7", "Rejected", "3.9", "old"), (2, 0, "/result/7", "Rejected", "", "no"),
             (2, 1, "https://site/result/7", "Accepted on 1 Mar", "n/a", ""), (3, 0, "/nothing", "Accepted", "4", "x"),
             (3, 1, "/result/9", "Accepted", "4", "x")]
    rows = [(f, p, *[{"url": u, "status": s, "gpa": g, "comments": c, "program": "other"}.get(k) for k in CLEAN_COLUMNS])
            for f, p, u, s, g, c in edits]
    records = spark.createDataFrame(rows, "file_id long, position int, " + ", ".join(f"{c} string" for c in CLEAN_COLUMNS))
    order = ("file_id", "position")
    typed = type_applicants(records, keep=list(order))
    want = [r | ({"status": "Accepted on 1 Mar"} if r["p_id"] < 2 else {}) for r in stored]
    updated = update_applicants(applicants, typed, order)
    assert sorted((r.asDict() for r in updated.collect()), key=lambda r: r["p_id"]) == want
    assert sorted((r.asDict() for r in update_applicants(updated, typed, order).collect()), key=lambda r: r["p_id"]) == want
    assert update_applicants(applicants.where("false"), typed, order).count() == 0
