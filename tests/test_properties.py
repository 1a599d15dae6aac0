"""Property tests of the text expressions against Python's standard library,
on generated strings."""

from __future__ import annotations

import html

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitlake.functions.text import normalize_text, title_case

ALPHABET = st.sampled_from(list("abcXYZ éÉüÜßñİ '-.,&;#x0123456789()/\t 中文ªǆΣσ"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(TEXTS)
def test_title_case_matches_str_title(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(title_case(F.col("t"))).collect()]
    assert got == [t.title() for t in texts]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab &;#x0123456789amplgtnbsp")), max_size=30),
                min_size=1, max_size=40))
def test_normalize_text_matches_unescape_and_strip(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(normalize_text(F.col("t"))).collect()]
    assert got == [html.unescape(t).strip() for t in texts]


DATE_PARTS = st.sampled_from(["March", "mar", "Sept", "31", "1", "13", "2024", "24", "/", "-", ",",
                              " ", "st", "th", "Added on", "0", "12", "Febr", "dec", "99999"])
TERM_PARTS = st.sampled_from(["Fall", "f", "SP", "Su", "win", "W", ".", "-", "_", " ", "25", "2025",
                              "Autumn", "September", "'", "x", "202", "20251"])
SCORE_PARTS = st.sampled_from(["GRE", "GPA", " ", "3", ".", ",", "76", "800", "170", "-", "%", "n/a", "0"])


def joined(parts):
    return st.lists(st.lists(parts, max_size=7).map("".join), min_size=1, max_size=40)


RULE_LINES = st.sampled_from([
    "User-agent: *", "User-agent: BoardBot", "user-agent: mozilla", "USER-AGENT: other",
    "Disallow: /survey/", "Disallow:", "disallow: /survey/?page=2", "Allow: /survey/?page=1",
    "ALLOW: /", "Disallow: /", "# note", "Crawl-delay: 2", "", "Disallow: /survey # tail",
    "Sitemap: https://x.example/s.xml", "nonsense line"])
PATHS = ["/survey/?page=1", "/survey/?page=2", "/survey/?page=3", "/", "/result/5", "/survey"]


LINK_PARTS = st.sampled_from(["/", "result", "5", "..", ".", "a", "?x=1", "#f", "//", "https://o.example",
                              "b/"])


NAME_PARTS = st.sampled_from(["Physics", "computer science", ",", " at ", " @ ", "  ", "mcg", "McGill.",
                              "UBC", "u.b.c.", "University Of Toronto", "of", "Ecole d'Art", "-", "\t"])


# Made-up model replies: fragments of JSON, prose and code fences.
REPLY_PARTS = st.sampled_from(['{"standardized_program": "Physics"', ', "standardized_university": "X U"',
                               ', "standardized_university": null', ', "standardized_university": 3', "}",
                               "{}", "Sure: ", "```json\n", "\n```", "{'a': 1}", '{"x": {"y": 1}}', " ",
                               '"standardized_program": ""', "{", "}{"])


# Made-up payload bodies: arrays, envelopes, scalars and broken JSON.
BODY_PARTS = st.sampled_from(["[", "]", '{"program": "P", "GPA": 3.5}', '{"Degree": null}', ",", '{"rows": ',
                              "}", '"text"', "0", " ", '{"gpa": "x", "US/International": true}', "[]", "null"])


@SETTINGS
@given(st.lists(st.lists(BODY_PARTS, max_size=6).map("".join), min_size=1, max_size=40))
def test_payload_records_match_python(spark, bodies):
    from admitlake.schemas import CLEAN_KEYS
    from admitlake.sources.json_records import read_json_records
    from test_sources import py_payload_records, text
    df = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    records, _ = read_json_records(df)
    got = {(r["payload_id"], r["position"]): r for r in records.collect()}
    want = {(i, pos): e for i, b in enumerate(bodies) for pos, e in py_payload_records(b)}
    assert set(got) == set(want)
    for k, e in want.items():
        for col, key in CLEAN_KEYS:
            assert got[k][col] == text(e.get(key)), (bodies[k[0]], key)


WORDS = st.sampled_from(["Uni", "Univ", "versity", " of ", "North", "Nort", "field", "ab", "ba", "a", ""])


SPACES = st.sampled_from(list("ab \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u200a\u200b"
                              "\u2028\u2029\u202f\u205f\u3000\ufeff&;nbsp#x20"))


@SETTINGS
@given(st.lists(st.text(alphabet=SPACES, max_size=16), min_size=1, max_size=40))
def test_strip_matches_python(spark, texts):
    from admitlake.functions.text import collapse_ws, strip_ws
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(strip_ws(F.col("t")).alias("s"), normalize_text(F.col("t")).alias("n"),
                    strip_ws(collapse_ws(F.col("t"))).alias("c")).collect()
    for t, r in zip(texts, got):
        assert r["s"] == t.strip(), repr(t)
        assert r["n"] == html.unescape(t).strip(), repr(t)
        assert r["c"] == " ".join(t.split()), repr(t)


STATUS_PARTS = st.sampled_from(["Accepted", "accepted", "Rejected", " on ", "  on ", "ON", "1", "31", "Mar",
                                "March", ",", "2024", "/", "2", "st", "via E-mail", "Wait listed", "-"])


TAG_PARTS = st.sampled_from(["<b>", "</b>", "<br>", "<!-- c -->", "< notatag>", "<3", "a", " ", "\n", ">",
                             "<p class='x'>", "&amp;", "<1>", "<"])


@SETTINGS
@given(st.lists(st.lists(TAG_PARTS, max_size=8).map("".join), min_size=1, max_size=40))
def test_strip_tags_matches_rule(spark, texts):
    import re
    from admitlake.functions.text import strip_tags
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_tags(F.col("t"))).collect()]
    want = [" ".join(re.sub(r"<[A-Za-z/!][^>]*>", "", t).split()) for t in texts]
    assert got == want


LINE_PARTS = st.sampled_from(['{"program": "P"', ', "GPA": 3.9', ', "llm-generated-university": null', "}",
                              "None", " ", "[1]", '{"Degree": "PhD"}', "{", "\t"])


@SETTINGS
@given(st.lists(st.lists(LINE_PARTS, max_size=5).map("".join), min_size=1, max_size=40))
def test_jsonl_lines_match_python(spark, lines):
    import json
    from admitlake.schemas import ENRICHED_KEYS
    from admitlake.sources.json_records import read_jsonl_records
    from test_sources import text
    df = spark.createDataFrame([(i, 1, i, ln) for i, ln in enumerate(lines)],
                               "line_id long, run_id long, line_no int, line string")
    records, bad = read_jsonl_records(df)
    got = {r["line_id"]: r for r in records.collect()}
    bad_ids = {r["line_id"] for r in bad.collect()}
    for i, ln in enumerate(lines):
        s = ln.strip()
        if not s:
            assert i not in got and i not in bad_ids
            continue
        try:
            v = json.loads(s)
        except ValueError:
            v = None
        if isinstance(v, dict):
            assert i in got
            for col, key in ENRICHED_KEYS:
                assert got[i][col] == text(v.get(key)), (ln, key)
        else:
            assert i in bad_ids and i not in got, ln
