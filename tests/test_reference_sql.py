"""Each query that has reference SQL returns what the SQL returns, on the
small, medium and odd copies of the stored tables."""

from __future__ import annotations

import pytest

from admitlake.plans import jobs, load, questions, reference_sql, reference_sql_names
from row_checks import assert_same_rows, duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def plan(name: str):
    for module in (questions, jobs, load):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_every_sql_file_names_a_query():
    assert reference_sql_names()
    for name in reference_sql_names():
        assert callable(plan(name))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, root, folder, name):
    tables = root / folder
    df = plan(name)(spark, str(tables))
    got = df.collect()
    con = duck(tables)
    res = con.execute(reference_sql(name))
    cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert df.columns == cols
    ordered = name in ("top_universities", "top_accepting_universities", "top_university_gpa")
    assert_same_rows(got, want, ordered=ordered)
