"""Repairing the turn structure of conversations.

A conversation should be an optional system turn followed by pairs of a user and an
assistant turn.  A generalised LR parser reads the turns in order.  Where a turn does
not fit, or has to go, every edit that leads on is followed at once: the parser's stacks
form a graph, and stacks with equal tops merge into the one with the least (cost, audit).
So the cheapest repair is found in one pass, with at most six stacks alive.

Turns stream through the parser and leave it as soon as all live stacks agree on their
edits, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Costs of edits; keeping a turn is free.  A cut-off turn that stays costs more by one.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: The parser's tables for the role grammar  C -> (nothing) | T | s T,  T -> u a | T u a.
#: State after reading a role's initial in a state.
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 4, (5, "u"): 4, (2, "a"): 6, (4, "a"): 7}
#: States that complete a T, and how many stack entries it takes up.
_REDUCE = {6: 2, 7: 3}
#: State after a T, by the state below it.
_AFTER_TURNS = {0: 3, 1: 5}
_ACCEPT = (0, 3, 5)

_ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\x0b\x0c\r"
_COMMIT = 64
_BATCH_ROWS, _BATCH_CHARS = 10_000, 8 << 20


class _Top(NamedTuple):
    """Top of a stack: its state, the entry below, and the cheapest edits that lead here."""

    state: int
    below: "_Top | None"
    cost: int
    audit: str


class RoleParser:
    """Finds the cheapest edits of a sequence of turns; of equally cheap ones, the first in ASCII order.

    Edits are K (keep), R (give the role that fits), D (delete) and I (insert a turn).
    ``read`` and ``finish`` return those that are settled by now.
    """

    def __init__(self) -> None:
        self.tops: dict[int, _Top] = {}
        self._offer(0, None, 0, "")
        self._insert()

    def _offer(self, state: int, below: _Top | None, cost: int, audit: str) -> bool:
        best = self.tops.get(state)
        if best is not None and (best.cost, best.audit) <= (cost, audit):
            return False
        self.tops[state] = _Top(state, below, cost, audit)
        return True

    def _shift(self, top: _Top, initial: str, cost: int, edit: str) -> bool:
        state, below = _SHIFT.get((top.state, initial)), top
        if state is None:
            return False
        if state in _REDUCE:
            for _ in range(_REDUCE[state] - 1):
                below = below.below
            state = _AFTER_TURNS[below.state]
        return self._offer(state, below, top.cost + cost, top.audit + edit)

    def _insert(self) -> None:
        while any([self._shift(top, role, INSERT, "I") for top in list(self.tops.values()) for role in _ROLES]):
            pass

    def read(self, initial: str, must_go: bool = False, cut_off: bool = False) -> str:
        before, self.tops = self.tops.values(), {}
        stay = CUT_OFF if cut_off else 0
        for top in before:
            self._offer(top.state, top.below, top.cost + DELETE, top.audit + "D")
            if not must_go:
                self._shift(top, initial, stay, "K")
                for role in _ROLES:
                    self._shift(top, role, REROLE + stay, "R")
        self._insert()
        # What follows the dearest stack follows the cheapest as well, after one turn more and one less.
        limit = min(top.cost for top in self.tops.values()) + INSERT + DELETE
        self.tops = {s: top for s, top in self.tops.items() if top.cost <= limit}
        if len(next(iter(self.tops.values())).audit) < _COMMIT:
            return ""
        settled = os.path.commonprefix([top.audit for top in self.tops.values()])
        self.tops = {s: top._replace(audit=top.audit[len(settled):]) for s, top in self.tops.items()}
        return settled

    def finish(self) -> tuple[int, str]:
        best = min((self.tops[s] for s in _ACCEPT if s in self.tops), key=lambda top: (top.cost, top.audit))
        return best.cost, best.audit


class _Turn(NamedTuple):
    """A turn after repair; ``old_role`` and ``turn`` are null for an inserted one."""

    conv_id: object
    turn: int | None
    old_role: str | None
    fault: str | None
    edit: str
    role: str | None
    text: str | None


def _fault(role: str, text: str, seen: set[bytes]) -> str | None:
    rest = text.rstrip(_WHITE)
    if not rest:
        return "blank"
    mark = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    if mark in seen:
        return "duplicate"
    seen.add(mark)
    return None if rest[-1] in ".!?" else "truncated"


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[_Turn | int]:
    """Turns after repair, and behind each conversation's last one its cost.

    Rows come by conversation and in order.
    """
    conversation = parser = None

    def apply(edits: str) -> Iterator[_Turn]:
        nonlocal expects, at
        for edit in edits:
            turn, role, fault, text = (None, None, None, "") if edit == "I" else waiting[at]
            at += edit != "I"
            new = _ROLES[expects] if edit in "IR" else role
            if edit != "D":
                expects = "a" if new[:1] == "u" else "u"
            yield _Turn(conversation[0], turn, role, fault, edit, new, text)
        del waiting[:at]
        at = 0

    def finish() -> Iterator[_Turn | int]:
        cost, edits = parser.finish()
        yield from apply(edits)
        yield cost

    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if conversation != (conv_id,):
                if parser:
                    yield from finish()
                conversation, parser, seen, waiting, expects, at = (conv_id,), RoleParser(), set(), [], "u", 0
            role, text = role or "", text or ""
            fault = _fault(role, text, seen)
            waiting.append((turn, role, fault, text))
            settled = parser.read(role[:1], fault in ("blank", "duplicate"), fault == "truncated")
            if settled:
                yield from apply(settled)
    if parser:
        yield from finish()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _summaries(turns: Iterator[_Turn | int]) -> Iterator[tuple]:
    start = lambda: (hashlib.sha256(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, None, None, 0, 0, None, True)
    digest, audit, faults, low, high, numbers, illegal, last, first = start()
    for turn in turns:
        if isinstance(turn, int):       # the cost, behind the last turn
            gaps = high - low + 1 - numbers if numbers else 0
            yield (conv_id, gaps, *faults.values(), illegal, turn, digest.hexdigest(), "".join(audit))
            digest, audit, faults, low, high, numbers, illegal, last, first = start()
            continue
        conv_id = turn.conv_id
        audit.append(turn.edit)
        if turn.edit != "D":
            digest.update(f"{'' if first else chr(10)}{turn.role}:{turn.text}".encode("utf-8", "surrogatepass"))
            first = False
        if turn.edit != "I":
            if turn.fault:
                faults[turn.fault] += 1
            if turn.turn is not None and turn.turn != high:
                low, high, numbers = turn.turn if low is None else low, turn.turn, numbers + 1
            illegal += last is not None and last + turn.old_role[:1] not in ("su", "ua", "au")
            last = turn.old_role[:1]


def _in_order(turns: DataFrame) -> DataFrame:
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def _apply(turns: DataFrame, rows, columns: list[tuple[str, type]]) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([turns.schema["conv_id"]] + [StructField(name, kind()) for name, kind in columns])
    arrow = to_arrow_schema(schema)
    return _in_order(turns).mapInArrow(lambda batches: _batches(rows(batches), arrow), schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that makes its conversation well-formed at the least cost.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A conversation's turns are taken by ``turn``, null first, then by role and text.  Returns
    ``conv_id``, ``turn``, ``old_role``, ``fault`` (the first that holds: blank, duplicate
    of an earlier turn, truncated, or null), ``edit`` (K, R, D, or I for a new turn without
    text), ``role`` and ``text``, in order inside each partition.  Turns with edit D are not
    part of the repaired conversation; blank and duplicate ones always get it.  Roles are
    told by their initials.  Null roles and texts count as empty, a null ``conv_id`` as a
    conversation of its own.  An empty table gives an empty one.
    """
    rows = lambda batches: (turn for turn in _repaired(batches) if not isinstance(turn, int))
    return _apply(turns, rows, [("turn", LongType), *((c, StringType) for c in ("old_role", "fault", "edit", "role", "text"))])


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation about the repair that ``repair_turns`` makes of the same table.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate``, ``truncated`` (turns with that fault), ``illegal`` (neighbours
    that must not follow each other), ``cost``, ``repaired_sha256`` (of the repaired turns as
    lines of role, colon and text) and ``audit`` (the edits in order).
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return _apply(turns, lambda batches: _summaries(_repaired(batches)),
                  [*((c, LongType) for c in counts), ("repaired_sha256", StringType), ("audit", StringType)])
