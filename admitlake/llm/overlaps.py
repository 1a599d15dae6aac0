"""Documents linked by overlapping n-grams, found exactly by adaptive prefixes.

Every document's shingles are put in one common order, rare ones first.  Two sets that
overlap enough must share some of their first shingles, their prefixes.  With a prefix
longer by some shingles, they must share as many more.  So each document takes the prefix
that is cheapest by the estimated number of holders: a longer one costs more to read, but
leaves fewer candidates to verify.  No link is missed, whatever the lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm import repeats
from admitlake.llm.links import linked
from admitlake.llm.repeats import CHUNK, Layout
from admitlake.llm.shingles import shingle_sets
from admitlake.llm.words import U64, scramble

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Most shared shingles that a prefix may require.
MATCHES = 8
#: Cost of verifying a candidate, in entries read of a shingle's holders.
VERIFY_COST = 16

_SETS = "doc_id long, n_shingles long, set_a long, set_b long, shared array<long>, first int, matches int"


def _prefixes(holders: np.ndarray, starts: np.ndarray, shared: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of each set's cheapest prefix, and the shingles it has to share.

    ``holders`` are the estimated holders of each shingle, set after set from ``starts``;
    ``shared`` of them may be in other sets, of which a similar one has at least ``need``.
    """
    read = np.append(0, np.cumsum(holders))
    best, matches = np.full(len(starts), np.inf), np.ones(len(starts), np.int64)
    for n in range(1, MATCHES + 1):
        ends = starts + np.minimum(shared - need + n, shared)
        # A candidate takes up at least n of the entries read.
        cost = (read[ends] - read[starts]) * (1 + VERIFY_COST / n)
        better = (cost < best) & (n <= need)
        best[better], matches[better] = cost[better], n
    return shared - need + matches, matches


def _ordered_sets(chunk: pa.Table, answer: pa.Table, size: int, percent: int, layout: Layout) -> pa.Table:
    sets = shingle_sets(chunk, size)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    every = np.concatenate(sets)
    order = np.argsort(every)
    holders = np.empty(len(every))
    holders[order] = repeats.estimated_counts(every[order], answer, layout)
    sums = lambda x: np.diff(np.append(U64(0), np.cumsum(x))[np.append(0, np.cumsum(sizes))])
    shared = np.bincount(owner[holders > 1], minlength=len(sets))
    need = -(-percent * sizes // 100)
    able = (sizes > 0) & (shared >= need)
    held = np.flatnonzero((holders > 1) & able[owner])
    held = held[np.lexsort((every[held], holders[held], owner[held]))]
    counts = np.where(able, shared, 0)
    starts = np.cumsum(counts) - counts
    first, matches = _prefixes(holders[held], starts[able], shared[able], need[able])

    def spread(values: np.ndarray) -> pa.Array:
        out = np.zeros(len(sets), np.int32)
        out[able] = values
        return pa.array(out, mask=~able)

    offsets = pa.array(np.append(starts, counts.sum()).astype(np.int32), mask=np.append(~able, False))
    return pa.table([
        chunk["doc_id"], pa.array(sizes.astype(np.int64)),
        pa.array(sums(scramble(every)).view(np.int64)), pa.array(sums(scramble(every ^ U64(0x5555))).view(np.int64)),
        pa.ListArray.from_arrays(offsets, pa.array(every[held].view(np.int64))), spread(first), spread(matches),
    ], names=["doc_id", "n_shingles", "set_a", "set_b", "shared", "first", "matches"])


def overlapping_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                          chunk_bytes: int = repeats.CHUNK_BYTES) -> DataFrame:
    """Group documents that are linked by similar sets of word n-grams; every link counts.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  A
    document's set holds its distinct runs of ``size`` words, A-Z lower-cased; a shorter
    text is one as a whole.  Two documents are linked if the intersection has at least
    ``percent`` of the union's size.  Returns one row per input row: ``doc_id``,
    ``n_shingles`` (the set's size) and ``component_id`` (the smallest id that links reach,
    its own included).  Texts that are null or without words are linked with nothing.
    Rows that share an id count as one document with the links of each; a row without an
    id takes its group's.  An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chunks, layout = repeats.in_chunks(docs, "doc_id", "text", chunk_bytes)
    answers = repeats.answers(chunks, lambda chunk: np.sort(np.concatenate(shingle_sets(chunk, size))), layout, counted=True)
    sets = (chunks.groupBy(CHUNK).cogroup(answers.groupBy(CHUNK))
            .applyInArrow(lambda chunk, answer: _ordered_sets(chunk, answer, size, percent, layout), _SETS).checkpoint())

    # Documents with equal sets are one node, named by the smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    nodes = (sets.where("shared is not null").join(classes.withColumnRenamed("id", "doc_id"), [*same, "doc_id"])
             .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.size("shared").alias("c"),
                     "shared", "first", "matches").checkpoint())
    holders = nodes.select(F.explode(F.slice("shared", F.lit(1), F.col("first"))).alias("key"), "id", "n", "c")
    labels = linked(holders, nodes, percent)
    return (sets.join(classes, same, "left").join(labels, F.col("id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))
