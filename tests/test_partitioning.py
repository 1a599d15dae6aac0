"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from admitlake.plans import load, questions
from row_checks import assert_same_rows

QUERIES = [questions.top_universities, questions.outcome_mix, questions.degree_mix,
           questions.acceptance_rate_by_term, questions.program_popularity,
           questions.weekly_submissions, questions.analysis_report, load.assign_ids,
           load.dedupe_applicants]


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_same_result_for_any_partition_count(spark, root, fn):
    d = str(root / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(fn(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1])
