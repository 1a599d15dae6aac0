"""Removing passages that already stand earlier in the corpus.

A passage is any run of ``size`` consecutive words.  Chunks of documents first
learn from merged count-min sketches which of their runs may stand in another
chunk as well.  Only those are then compared exactly, by 96-bit hashes, and a
chunk is told which of them an earlier chunk holds.  Repeats inside a chunk are
found on the spot, so a passage shared by a third of all documents is sent once
per chunk and never gathered per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm import repeats
from admitlake.llm.repeats import CHUNK, Layout
from admitlake.llm.words import SEQUENCE_BASES, U64, Words, sequence_hashes, words_of

WINDOW_WORDS = 20

_CANDIDATES = f"part int, {CHUNK} int, runs binary, checks binary, places binary"
_SEEN = f"{CHUNK} int, part int, places binary"
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def _runs(chunk: pa.Table, size: int, check: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, check hash and first word (counted over the chunk) of every run."""
    runs, checks, places, before = [], [], [], 0
    for piece in repeats.slices(chunk):
        words = words_of(piece["text"])
        hashes = words.hashes()
        at, run = sequence_hashes(words, hashes, size, SEQUENCE_BASES[0])
        runs.append(run)
        if check:
            checks.append((sequence_hashes(words, hashes, size, SEQUENCE_BASES[1])[1] >> U64(32)).astype(np.uint32))
            places.append((at + before).astype(np.uint32))
        before += len(hashes)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(runs, U64), join(checks, np.uint32), join(places, np.uint32)


def _in_order(chunk: pa.Table) -> pa.Table:
    """Rows by id, null first; rows that share an id by their text."""
    return chunk.take(pc.sort_indices(
        chunk, sort_keys=[("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))


def _firsts(runs: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the runs by hash and place, and which of them, in that order,
    are the first of their kind in the chunk."""
    order = np.argsort(runs, kind="stable")
    r, c = runs[order], checks[order]
    same, differs = r[1:] == r[:-1], c[1:] != c[:-1]
    if (same & differs).any():        # one hash for two runs: rare, so sort by both only then
        order = np.lexsort((checks, runs))
        r, c = runs[order], checks[order]
        same, differs = r[1:] == r[:-1], c[1:] != c[:-1]
    first = np.ones(len(r), dtype=bool)
    first[1:] = ~same | differs
    return order, first


def _without(words: Words, offsets: np.ndarray, removed: np.ndarray) -> pa.Array:
    """Each text's remaining words, joined by one space."""
    start, end, text = words.start[~removed], words.end[~removed], words.text[~removed]
    data = np.append(words.data, np.uint8(0x20))
    turn = np.zeros(len(data) + 1, dtype=np.int8)
    turn[start] += 1
    turn[end] -= 1
    stay = np.cumsum(turn[:-1], dtype=np.int8).astype(bool)
    gap = end[:-1][text[1:] == text[:-1]]     # after every word but a text's last
    data[gap], stay[gap] = 0x20, True
    ends = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(stay, out=ends[1:])
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(ends[offsets])), pa.py_buffer(np.ascontiguousarray(data[stay]))])


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS,
                             chunk_bytes: int = repeats.CHUNK_BYTES) -> DataFrame:
    """Remove every word covered by a run of ``size`` words that also starts earlier.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Earlier means a smaller ``doc_id``, or the same document and an earlier start.
    Runs are judged on the input, not on what is left.  Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the remaining
    words joined by one space.  A null text counts as empty; a text shorter than a
    run loses nothing; a null id comes before all others; rows that share an id
    count as documents in the order of their texts.  An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chunks, layout = repeats.in_chunks(docs, "doc_id", "text", chunk_bytes)

    answers = repeats.answers(chunks, lambda chunk: np.sort(_runs(chunk, size, check=False)[0]), layout)
    candidates = (chunks.groupBy(CHUNK).cogroup(answers.groupBy(CHUNK))
                  .applyInArrow(lambda chunk, answer: _candidates(chunk, answer, size, layout), _CANDIDATES))
    seen = candidates.groupBy("part").applyInArrow(_seen_earlier, _SEEN)
    return (chunks.groupBy(CHUNK).cogroup(seen.groupBy(CHUNK))
            .applyInArrow(lambda chunk, told: _remove(chunk, told, size), _KEPT))


def _candidates(chunk: pa.Table, answer: pa.Table, size: int, layout: Layout) -> pa.Table:
    """First occurrences in this chunk of the runs that other chunks may hold."""
    runs, checks, places = _runs(_in_order(chunk), size)
    order, first = _firsts(runs, checks)
    order = order[first]
    order = order[repeats.estimated_repeated(runs[order], answer, layout)]
    runs, checks, places = runs[order], checks[order], places[order]
    bounds = np.searchsorted(layout.part_of(runs), np.arange(layout.chunks + 1))
    number = chunk[CHUNK][0].as_py() if chunk.num_rows else 0
    rows = [(part, number, *(x[bounds[part]:bounds[part + 1]].tobytes() for x in (runs, checks, places)))
            for part in np.flatnonzero(np.diff(bounds))]
    return repeats._table(rows, ["part", CHUNK, "runs", "checks", "places"],
                          [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()])


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Per chunk, the places of runs that a chunk before it holds."""
    table = table.sort_by(CHUNK)
    column = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
    runs, checks, places = column("runs", U64), column("checks", np.uint32), column("places", np.uint32)
    ends = np.cumsum([len(x.as_buffer()) // 4 for x in table["places"]])
    order, first = _firsts(runs, checks)
    seen = np.ones(len(runs), dtype=bool)
    seen[order[first]] = False
    found = [p[s].tobytes() for p, s in zip(np.split(places, ends[:-1]), np.split(seen, ends[:-1]))]
    return pa.table([table[CHUNK], table["part"], pa.array(found, pa.binary())], names=[CHUNK, "part", "places"])


def _remove(chunk: pa.Table, told: pa.Table, size: int) -> pa.Table:
    chunk = _in_order(chunk)
    runs, checks, places = _runs(chunk, size)
    order, first = _firsts(runs, checks)
    known = [np.frombuffer(x.as_buffer(), np.uint32) for x in told["places"]]
    starts = np.concatenate([places[order[~first]], *known]).astype(np.int64)
    pieces, before = [], 0
    for piece in repeats.slices(chunk):
        words = words_of(piece["text"])
        n = len(words.start)
        own = starts[(starts >= before) & (starts < before + n)] - before
        cover = np.zeros(n + size + 1, dtype=np.int32)
        cover[own] += 1               # places are distinct
        cover[own + size] -= 1
        removed = np.cumsum(cover)[:n] > 0
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(piece["text"]).to_numpy(), dtype=np.int64)])
        sums = np.concatenate([[0], np.cumsum(removed)])
        pieces.append(pa.table([piece["doc_id"], pa.array(np.diff(words.first)), pa.array(np.diff(sums[words.first])),
                                _without(words, offsets, removed).cast(pa.string())],
                               names=["doc_id", "n_words", "n_removed", "kept_text"]))
        before += n
    return pa.concat_tables(pieces)
