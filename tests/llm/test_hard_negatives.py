"""Hard negatives against ranking every row for every anchor."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from admitlake.llm.negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, rank string"


def expected(rows, is_anchor, n=5, low=80, high=100):
    fine = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        one = (label, [math.floor(256 * x) for x in vector])
        fine[vec_id] = min(one, fine.get(vec_id, one))
    for anchor in filter(is_anchor, fine):
        label, vector = fine[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in fine.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:n]:
            inside = [(i, s) for s, i, own in ranked if own != label and low * -score <= 100 * -s <= high * -score][:n]
            for rank, (i, s) in enumerate(inside, 1):
                yield anchor, positive, rank, i, -score, -s


def made_up_rows(big: float = 1.0):
    rng = random.Random(3)
    single = lambda: rng.randint(-128, 128) / 256 * big
    centres = [[single() for _ in range(24)] for _ in range(3)]
    rows = []
    for i in range(400):
        vector = [x + rng.randint(-40, 40) / 256 * big for x in rng.choice(centres)]
        rows.append((i - 50, rng.randrange(3), vector, "x", "y"))
    rows += [(1000 + i, i % 3, centres[0], "x", "y") for i in range(60)]          # ties
    odd = [(None, 1, centres[0]), (2000, None, centres[0]), (2001, 1, None), (2002, 1, [None] * 24), (2003, 1, [float("nan")] * 24),
           (2004, 1, [float("inf")] * 24), (2005, 1, []), (2006, 0, centres[1][:7]), (0, 2, centres[2]), (0, 1, centres[2]), (5, 1, centres[1])]
    return rows + [(*r, "x", "y") for r in odd] + rows[:20]


@pytest.mark.parametrize("big", [1.0, 1000.0, 2.0 ** 22])
def test_same_as_ranking_every_row(spark, big):
    rows = made_up_rows(big)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_rows=100)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = list(expected(rows, lambda i: i % 10 == 0))
    assert len(want) > 200
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_empty_table_and_no_anchor(spark):
    rows = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(rows, F.lit(False)).count() == 0
