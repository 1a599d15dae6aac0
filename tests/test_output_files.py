"""Earlier standardizer output in its three forms, and loading it.  All records are made up for the tests."""

from __future__ import annotations

import json

import pytest
from admitlake.schemas import ENRICHED_KEYS
from admitlake.sources import json_records as JR

RECORDS = [
    '{"program": "CS, Alpha", "Degree": "PhD", "date_added": "2025-02-03", "url": "/result/1", "GPA": "GPA 3.9", "gre": 320,'
    ' "llm-generated-program": "Computer Science", "llm-generated-university": "Alpha"}',
    '{"program": "CS, Alpha", "program": "Übung \\u00e9, Beta", "url": null, "date_added": "2025-02-30", "GPA": 0}',
    '{"program": "CS, Alpha", "date_added": "2025-02-03", "url": "/result/1", "comments": "the same entry again"}',
]


def files(spark, rows):
    return spark.createDataFrame([(i, name, body) for i, (name, body) in enumerate(rows)], "file_id long, file_name string, body string")


def test_a_record_reads_the_same_in_every_form(spark):
    array = f"[{', '.join(RECORDS)}]"
    parsed = JR.parse_output_files(files(spark, [
        ("a.json", array), ("b.txt", f'{{"rows": {array}, "more": 1}}'), ("c.JSONL", "\n".join(RECORDS))])).collect()
    by_file = [[tuple(r)[1:] for r in parsed if r.file_id == i] for i in range(3)]
    assert by_file[0] == by_file[1] == by_file[2]
    first, second, _ = by_file[0]
    value = dict(zip(["position", "reason", *[c for c, _ in ENRICHED_KEYS]], first))
    assert (value["gre"], value["llm_generated_program"], value["status"]) == ("320", "Computer Science", None)
    value = dict(zip(["position", "reason", *[c for c, _ in ENRICHED_KEYS]], second))
    assert (value["program"], value["gpa"], value["url"]) == ("Übung é, Beta", "0", None)


def test_faults_hide_no_good_record(spark):
    lines = f"\n{RECORDS[0]}\r\n  \n[1]\n{RECORDS[1][:20]}\n{RECORDS[2]}"
    found = JR.parse_output_files(files(spark, [
        ("a.jsonl", lines), ("b.json", f"[{RECORDS[0]}, 7, {RECORDS[1]}]"), ("c.json", "[]"), ("d.json", RECORDS[0]),
        ("e.json", f"[{RECORDS[0]}"), ("f.jsonl", ""), ("g", None)])).collect()
    assert [(r.file_id, r.position) for r in found if r.reason is None] == [(0, 1), (0, 5), (1, 0), (1, 2)]
    assert [(r.file_id, r.position, r.reason) for r in found if r.reason] == [
        (0, 3, "line is not one JSON object"), (0, 4, "line is not one JSON object"), (2, None, "empty array"),
        (3, None, "not an array or rows envelope"), (4, None, "not one JSON value"), (6, None, "not one JSON value")]
