"""JSON readers against Python's json module; writers by exact round trip."""

from __future__ import annotations

import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from admitlake.plans import jobs
from admitlake.schemas import CLEAN_KEYS, ENRICHED_KEYS
from admitlake.sources import json_records as JR


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def py_payload_records(body):
    try:
        v = json.loads(body)
    except ValueError:
        return []
    if isinstance(v, dict):
        v = v.get("rows")
    if not isinstance(v, list):
        return []
    return [(i, e) for i, e in enumerate(v) if isinstance(e, dict)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_json_records_equals_python(spark, root, folder):
    payloads = spark.read.parquet(str(root / folder / "entry_payloads.parquet"))
    records, quarantine = JR.read_json_records(payloads)
    got = {(r["payload_id"], r["position"]): r for r in records.collect()}
    want, empty = {}, set()
    for p in payloads.collect():
        recs = py_payload_records(p["body"])
        if not recs:
            empty.add(p["payload_id"])
        for i, e in recs:
            want[(p["payload_id"], i)] = e
    assert set(got) == set(want)
    for k, e in want.items():
        for col, key in CLEAN_KEYS:
            assert got[k][col] == text(e.get(key)), (k, key)
    assert {r["payload_id"] for r in quarantine.collect()} == empty


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_jsonl_records_equals_python(spark, root, folder):
    lines = spark.read.parquet(str(root / folder / "output_lines.parquet"))
    records, bad = JR.read_jsonl_records(lines)
    got = {r["line_id"]: r for r in records.collect()}
    want, bad_want = {}, set()
    for r in lines.collect():
        s = r["line"].strip()
        if not s:
            continue
        try:
            v = json.loads(s)
        except ValueError:
            v = None
        if isinstance(v, dict):
            want[r["line_id"]] = v
        else:
            bad_want.add(r["line_id"])
    assert set(got) == set(want)
    for k, v in want.items():
        for col, key in ENRICHED_KEYS:
            assert got[k][col] == text(v.get(key)), (k, key)
    assert {r["line_id"] for r in bad.collect()} == bad_want


def test_write_json_records_round_trip(spark, root):
    d = str(root / "odd")
    target = tempfile.mkdtemp(prefix="arrays-")
    back = jobs.write_json_records(spark, d, target)
    raw = jobs.raw_entries(spark, d).select(*back.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    # Writing again replaces what any reader sees instead of adding to it.
    again = jobs.write_json_records(spark, d, target)
    assert again.count() == raw.count() == spark.read.option("multiLine", "true").json(target).count()
    files = glob.glob(f"{target}/part-*")
    assert files
    for f in files:
        assert isinstance(json.load(open(f, encoding="utf-8")), list)


def test_write_jsonl_records_round_trip(spark, root):
    d = str(root / "odd")
    back = jobs.write_jsonl_records(spark, d, tempfile.mkdtemp(prefix="lines-") + "/out")
    good = jobs.earlier_output(spark, d).select(*back.columns)
    assert back.exceptAll(good).count() == 0 and good.exceptAll(back).count() == 0


def test_loads_copy_standardized_names(spark, tmp_path):
    from admitlake.plans import jobs

    # A payload made up for the test that already holds both standardized names.
    body = '[{"program": "cs, ex u", "llm-generated-program": "Computer Science", "llm-generated-university": "Example U"}]'
    spark.createDataFrame([(1, body)], "payload_id long, body string").write.parquet(str(tmp_path / "entry_payloads.parquet"))
    row = jobs.type_applicants(spark, str(tmp_path)).first()
    assert (row["llm_generated_program"], row["llm_generated_university"]) == ("Computer Science", "Example U")


def test_payload_numbers_and_repeated_keys(spark):
    # Payloads made up for the test: numbers in unusual writing, a key named twice, half a surrogate pair.
    bodies = [
        '[{"gre": 4.0, "gpa": 1, "GPA": 1e3, "gre_v": 12345678901234567890123456789012345678901234567, "comments": [1.50, {"a": true}]}]',
        '{"rows": [{"term": "F24", "term": "F25"}, {"term": "S25"}, 7]}',
        '[{"comments": "\\ud83d"}]', '[{"gre": NaN}]', "[" * 100_000, None,
    ]
    payloads = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    records, quarantine = JR.read_json_records(payloads)
    first, second, third, half = records.orderBy("payload_id", "position").collect()
    assert (first["gre"], first["gpa"], first["gre_v"]) == ("4.0", "1e3", "12345678901234567890123456789012345678901234567")
    assert first["comments"] == '[1.50,{"a":true}]'
    assert (second["term"], third["term"], half["comments"]) == ("F25", "S25", "\ufffd")
    assert {r["payload_id"]: r["reason"] for r in quarantine.collect()} == dict.fromkeys((3, 4, 5), "not one JSON value")


def test_values_above_128_mb_are_read_whole():
    from admitlake.functions.json_values import read_value

    # A payload made up for the test: 140 records with a note of a million letters each.
    record = '{"program": "p", "note": "' + "x" * 1_000_000 + '"}'
    assert len(read_value("[" + ",".join([record] * 140) + "]")) == 140


def test_json_arrays_are_read_once(spark):
    folder = tempfile.mkdtemp(prefix="arrays-") + "/a"
    keys = [("a", "a"), ("b", "b")]
    rows = spark.range(30_000).selectExpr("cast(id AS string) AS a", "if(id % 2 = 0, null, 'é\\n\"') AS b").coalesce(1)
    JR.write_json_array(rows, folder, keys)
    back = JR.read_json_array(spark, folder, keys)
    assert back.exceptAll(rows).isEmpty() and back.count() == 30_000
    # The reader of JSON over several lines goes over a large array again and again.
    assert "Format: JSON" not in back._jdf.queryExecution().executedPlan().toString()
