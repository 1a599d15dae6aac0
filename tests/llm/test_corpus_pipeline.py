"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(name: str) -> str:
    return " ".join(f"{name}{k}" for k in range(40))


def after(spark, stage, rows) -> Counter:
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).repartition(3)
    return Counter((r.doc_id, r.text) for r in stage(spark, docs, "").collect())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_of_each_group_stays(spark, stage):
    a, b, c, d, e = map(text, "abcde")
    # Id 1 has two texts, of which one is a copy; c is a whole row twice; d and e lack ids.
    low, high = (1, a), (2, a)
    rows = [low, high, (1, b), (2, e), (3, c), (3, c), (None, d), (None, d), (None, e)]
    stays = high if stage is corpus_pipeline.drop_exact_copies else low
    assert after(spark, stage, rows) == Counter([stays, (1, b), (2, e), (3, c), (None, d)])


def test_exact_copies_leave_partitions_of_several_batches(spark):
    docs = spark.range(0, 30_000, 1, 2).selectExpr("id AS doc_id", "concat('t', id % 20000) AS text", "'en' AS lang", "'a' AS source", "3L AS n_chars")
    stay = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert (stay.count(), stay.agg({"doc_id": "min"}).first()[0]) == (20_000, 10_000)


def test_mix_takes_rows_without_or_with_repeated_ids(spark):
    rows = [(None, text("a")), (None, text("b")), (3, text("c")), (3, text("c")), (3, text("d")), (4, text("e"))]
    taken = after(spark, corpus_pipeline.mix_sources, rows)
    # One and a half times six equal texts, none more than twice as often as it is there.
    assert sum(taken.values()) == 9
    assert all(1 <= taken[row] / n <= 2 for row, n in Counter(rows).items())
