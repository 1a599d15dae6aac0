"""Conversation repair against trying every edit.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from admitlake.llm.conversations import RoleParser, repair_reports, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, old_role string, Cost string"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, str]:
    """Least (cost, audit) over all edits, and the initials of the result.  Turns are (initial, must go, cut off)."""
    inserts = ["", "u", "a", "ua", "au"]
    options = []
    for initial, must_go, cut_off in turns:
        stay = [] if must_go else [("K", initial, cut_off), ("R", "u", 2 + cut_off), ("R", "a", 2 + cut_off)]
        options += [[("I" * len(x), x, 2 * len(x)) for x in inserts], [("D", "", 3), *stay]]
    options.append([("I" * len(x), x, 2 * len(x)) for x in inserts])
    found = []
    for choice in itertools.product(*options):
        result = "".join(c[1] for c in choice)
        if LEGAL.fullmatch(result):
            found.append((sum(c[2] for c in choice), "".join(c[0] for c in choice), result))
    return min(found)


def test_finds_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(250):
        turns = [(rng.choice("suuaaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 3))]
        parser = RoleParser()
        assert not any(parser.read(*turn) for turn in turns)
        assert parser.finish() == cheapest(turns)[:2]


def test_long_conversations_are_settled_in_parts():
    rng = random.Random(2)
    turns = [rng.choice("ua") for _ in range(3000)]
    parser = RoleParser()
    settled = [parser.read(role) for role in turns]
    cost, rest = parser.finish()
    audit = "".join(settled) + rest
    assert max(map(len, settled)) < 200 and len(rest) < 200
    result, at = "", 0
    for edit in audit:
        result += {"K": turns[min(at, len(turns) - 1)], "D": ""}.get(edit, "a" if result[-1:] == "u" else "u")
        at += edit != "I"
    assert at == len(turns) and LEGAL.fullmatch(result)
    assert cost == sum({"K": 0, "R": 2, "D": 3, "I": 2}[edit] for edit in audit)


CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "assistant", "  \n"), (4, "assistant", "So it ends")],
    3: [(None, None, None), (7, "assistant", "Yes.")],
    4: [(5, "user", "One?"), (2, "user", "Two?"), (2, "tool", "Three.")],
    None: [(0, "user", "Who?"), (1, "assistant", "Me." * 50_000)],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, *t, "x", "y") for c, turns in CONVERSATIONS.items() for t in turns]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_reports(turns):
    got = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert got.keys() == CONVERSATIONS.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    facts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert facts(got[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert got[1].repaired_sha256 == digest("system:Be brief.\nuser:Hi!\nassistant:Hello.")
    assert facts(got[2]) == (2, 1, 1, 1, 2, 7, "KDDK")
    assert facts(got[3]) == (0, 1, 0, 0, 1, 5, "DIK")
    assert got[3].repaired_sha256 == digest("user:\nassistant:Yes.")
    # Equal numbers: by role.  The tool's turn becomes the user's, the next the assistant's.
    assert facts(got[4]) == (2, 0, 0, 0, 2, 5, "DKR")
    assert got[None].cost == 0


def test_turns_rebuild_the_reported_conversation(turns):
    found = repair_turns(turns).withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()
    reports = {r.conv_id: r for r in repair_reports(turns).collect()}
    for conv_id, report in reports.items():
        own = [r for r in found if r.conv_id == conv_id]
        assert "".join(r.edit for r in own) == report.audit
        text = "\n".join(f"{r.role}:{r.text}" for r in own if r.edit != "D")
        assert hashlib.sha256(text.encode()).hexdigest() == report.repaired_sha256


def test_empty_table(turns):
    assert repair_turns(turns.limit(0)).count() == 0
    assert repair_reports(turns.limit(0)).count() == 0
