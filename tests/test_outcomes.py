"""Decision dates and chances of acceptance over applicants made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from admitlake.operators.outcomes import PENALTY, acceptance_chance, decision_calendar
from admitlake.schemas import APPLICANTS


def table(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in APPLICANTS) for r in rows], APPLICANTS)


def test_calendar(spark):
    rng = random.Random(1)
    rows, groups = [], defaultdict(list)
    for i in range(300):
        word, day = rng.choice(["Accepted", "rejected"]), dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(90))
        uni = rng.choice(["Alpha", "Alpha", "Beta"])
        rows.append({"p_id": i, "llm_generated_university": f" {uni}", "llm_generated_program": "Physics ", "date_added": dt.date(2025, 12, 1),
                     "status": f"{word} on {day.day} {day:%b}"})
        groups[uni, "Physics", word.lower(), 2025].append(day)
    blank = {"llm_generated_university": "Alpha", "llm_generated_program": "Physics"}
    rows += [blank | {"status": "Accepted on 30 Feb 2025"}, blank | {"status": "Accepted on 1 Mar"}, blank | {"status": None},
             blank | {"llm_generated_program": " ", "status": "Accepted on 1 Mar 2025"},
             blank | {"status": "Accepted on 31 Feb 2024, rejected on 5 Mar 2024"}]
    groups["Alpha", "Physics", "rejected", 2024].append(dt.date(2024, 3, 5))
    want = {(*key, len(days), min(days), sorted(days)[(len(days) + 1) // 2 - 1], max(days)) for key, days in groups.items()}
    assert set(map(tuple, decision_calendar(table(spark, rows)).collect())) == want


def dense_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients by Newton's method on the whole matrix; the first column is the intercept."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 2 * PENALTY * len(y))
    ridge[0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
    return w


def test_chance_is_that_of_a_dense_fit(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        uni = rng.choice(["Alpha", "Beta", "Gamma", None])
        gpa, abroad, phd = rng.choice([2.5, 3.0, 3.5, 3.9]), rng.random() < 0.4, rng.random() < 0.5
        luck = rng.random() < 0.2 + 0.2 * (gpa - 2) + 0.2 * (uni == "Beta") - 0.1 * phd or uni == "Gamma"
        rows.append({"p_id": i, "gpa": gpa, "us_or_international": " International" if abroad else None, "degree": "PhD" if phd else "Masters",
                     "llm_generated_university": uni, "status": "Accepted on 1 Mar" if luck else "rejected"})
    others = [{"p_id": 900, "gpa": 3.0, "status": "Interview", "llm_generated_university": "New"},
              {"p_id": 901, "gpa": 4.5, "status": "Accepted"}, {"p_id": 902, "status": "Accepted"}]
    got = {r.p_id: r.chance for r in acceptance_chance(table(spark, rows + others)).collect()}
    x = np.array([[1, r["gpa"], r["us_or_international"] is not None, r["degree"] == "PhD",
                   *[r["llm_generated_university"] == u for u in ("Alpha", "Beta", "Gamma")]] for r in rows], dtype=float)
    y = np.array([r["status"].startswith("A") for r in rows], dtype=float)
    w = dense_fit(x, y)
    want = dict(enumerate(1 / (1 + np.exp(-x @ w)))) | {900: 1 / (1 + np.exp(-np.array([1, 3.0, 0, 0, 0, 0, 0]) @ w))}
    assert got.keys() == want.keys()
    assert all(abs(got[i] - want[i]) < 1e-6 for i in want)
    assert abs(np.mean([got[i] for i in range(400)]) - y.mean()) < 1e-9


def test_no_chance_without_both_outcomes(spark):
    rows = [{"p_id": 1, "gpa": 3.0, "status": "Accepted"}, {"p_id": 2, "gpa": 4.0, "status": None}]
    assert {tuple(r) for r in acceptance_chance(table(spark, rows)).collect()} == {(1, None), (2, None)}
    assert acceptance_chance(table(spark, [])).count() == 0
