"""Queries without reference SQL: sketches against exact answers, the model
path with a stand-in predictor, and vocabulary gaps by brute force."""

from __future__ import annotations

import collections
import json
import math

import pytest
from admitlake.plans import questions as Q


def key_of(r):
    u = (r["llm_generated_university"] or "").strip(" ")
    if not u:
        if r["program"] is None:
            return None
        u = r["program"].split(" - ")[0].strip(" ")
    return u or None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gpa_quantiles_within_rank_error(spark, root, folder):
    d = str(root / folder)
    rows = spark.read.parquet(f"{d}/applicants.parquet").collect()
    per = collections.defaultdict(list)
    for r in rows:
        k = key_of(r)
        if k is not None and r["gpa"] is not None:
            per[k].append(r["gpa"])
    got = {r["university"]: r for r in Q.approx_gpa_quantiles(spark, d).collect()}
    assert set(got) == set(per)
    for k, vals in per.items():
        vals.sort()
        n = len(vals)
        assert got[k]["n_gpa"] == n
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = max(1, math.ceil(q * n))
            slack = max(1, math.ceil(0.01 * n))
            lo, hi = vals[max(0, exact - 1 - slack)], vals[min(n - 1, exact - 1 + slack)]
            assert lo <= got[k][col] <= hi, (k, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_programs_exact(spark, root, folder):
    d = str(root / folder)
    rows = spark.read.parquet(f"{d}/applicants.parquet").collect()
    n, progs = collections.Counter(), collections.defaultdict(set)
    for r in rows:
        k = key_of(r)
        if k is None:
            continue
        n[k] += 1
        if r["llm_generated_program"]:
            progs[k].add(r["llm_generated_program"])
    got = {r["university"]: (r["n"], r["programs"]) for r in Q.approx_distinct_programs(spark, d).collect()}
    assert got == {k: (n[k], len(progs[k])) for k in n}


def _within(vals, got, q):
    n = len(vals)
    exact = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    return vals[max(0, exact - 1 - slack)] <= got <= vals[min(n - 1, exact - 1 + slack)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quartiles_by_outcome(spark, root, folder):
    d = str(root / folder)
    rows = spark.read.parquet(f"{d}/applicants.parquet").collect()
    groups = collections.defaultdict(lambda: {"n": 0, "gpa": [], "gre": []})
    for r in rows:
        if r["status"] is None:
            continue
        cat = r["status"].strip(" ").split(" ")[0]
        deg = r["degree"] or ""
        low = deg.lower()
        grp = ("PhD" if "phd" in low else "Masters" if "master" in low
               else deg.strip(" ") if deg.strip(" ") else "Other")
        g = groups[(cat, grp)]
        g["n"] += 1
        for s in ("gpa", "gre"):
            if r[s] is not None:
                g[s].append(r[s])
    got = {(r["category"], r["degree"]): r for r in Q.score_quartiles_by_outcome(spark, d).collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        assert got[k]["n"] == g["n"]
        for s in ("gpa", "gre"):
            vals = sorted(g[s])
            assert got[k][f"n_{s}"] == len(vals)
            for q in (0.25, 0.5, 0.75):
                value = got[k][f"{s}_q{int(q * 100)}"]
                assert (value is None) if not vals else _within(vals, value, q), (k, s, q)
