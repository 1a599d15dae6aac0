"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys, each a few combined minhashes, are paired
into table keys: ten half keys a side give a hundred tables for twenty half keys'
minhashes.  Only documents that could reach the similarity at all take part:
shingles that no other document holds cannot be in an intersection, and a
document with too few others is alone.  Each link between members of a bucket is
confirmed on the full shingle sets.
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
#: Half keys on each side; their square is the number of tables.
HALF_KEYS = 10
#: Minhashes in a half key.  At a similarity of 0.8 a pair shares a bucket with
#: probability (1 - (1 - 0.8 ** 3) ** 10) ** 2 = 0.998, at 0.85 with 0.9999.
KEY_HASHES = 3

_FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, shared array<long>, halves array<long>"


def _half_keys(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per set, both sides' half keys; ``starts`` are the sets' first values."""
    rng = np.random.default_rng(20)
    keys = []
    for _ in range(2 * HALF_KEYS):
        key = np.zeros(len(starts), dtype=U64)
        for _ in range(KEY_HASHES):
            mask, factor = (U64(x) for x in rng.integers(1, 1 << 63, 2))
            key = scramble(key + np.minimum.reduceat((values ^ mask) * (factor | U64(1)), starts))
        keys.append(key)
    return np.array(keys).T.astype(np.int64)


def _features(chunk: pa.Table, answer: pa.Table, size: int, percent: int, layout: Layout) -> pa.Table:
    sets = shingle_sets(chunk, size)
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    order = np.argsort(every)
    keys = every[order]
    again = np.zeros(len(keys), dtype=bool)
    again[1:] = keys[1:] == keys[:-1]
    again[:-1] |= again[1:]
    shared = np.zeros(len(keys), dtype=bool)
    shared[order] = again | repeats.estimated_repeated(keys, answer, layout)
    ends = np.cumsum(sizes)
    sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])].astype(x.dtype))
    n_shared = sums(shared.astype(np.int64))
    able = (sizes > 0) & (100 * n_shared >= percent * sizes)
    held = every[shared & np.repeat(able, sizes)]
    counts = np.where(able, n_shared, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    halves = _half_keys(held, starts[:-1][able]) if able.any() else np.zeros((0, 2 * HALF_KEYS), np.int64)

    def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32),
                           mask=np.append(~able, False))
        return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))

    return pa.table([
        chunk["doc_id"], pa.array(sizes.astype(np.int64)),
        pa.array(sums(scramble(every)).view(np.int64)), pa.array(sums(scramble(every ^ U64(0x5555))).view(np.int64)),
        lists(held, counts), lists(halves.ravel(), np.where(able, 2 * HALF_KEYS, 0)),
    ], names=["doc_id", "n_shingles", "set_a", "set_b", "shared", "halves"])


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    chunk_bytes: int = repeats.CHUNK_BYTES) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    A document's set holds its distinct runs of ``size`` words, A-Z lower-cased; a
    shorter text is one shingle as a whole.  Two documents are linked if the
    intersection has at least ``percent`` of the union's size.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether that is the row's own).  Texts that are null
    or without words are linked with nothing.  Rows that share an id count as one
    document with the links of each; a row without an id takes its group's.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chunks, layout = repeats.in_chunks(docs, "doc_id", "text", chunk_bytes)
    answers = repeats.answers(chunks, lambda chunk: np.sort(np.concatenate(shingle_sets(chunk, size))), layout)
    features = (chunks.groupBy(CHUNK).cogroup(answers.groupBy(CHUNK))
                .applyInArrow(lambda chunk, answer: _features(chunk, answer, size, percent, layout), _FEATURES)
                .checkpoint())

    # Documents with equal sets are one node, named by the smallest id.
    same = ["n_shingles", "set_a", "set_b"]
    classes = features.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    nodes = (features.where("shared is not null").join(classes.withColumnRenamed("id", "doc_id"), [*same, "doc_id"])
             .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.size("shared").alias("c"),
                     "shared", "halves").checkpoint())
    halves = lambda side: F.slice("halves", 1 + side * HALF_KEYS, HALF_KEYS)
    buckets = (nodes.select("id", "n", "c", "halves", F.posexplode(halves(0)).alias("i", "x"))
               .select("id", "n", "c", "i", "x", F.posexplode(halves(1)).alias("j", "y"))
               .select(F.xxhash64("i", "x", "j", "y").alias("key"), "id", "n", "c"))
    whole = nodes.select("id", "n", "c", "shared", F.col("c").alias("first"), F.lit(1).alias("matches"))
    labels = linked(buckets, whole, percent)

    return (features.join(classes, same, "left").join(labels, F.col("id") == F.col("node"), "left")
            .withColumn("component_id", F.coalesce("component", "id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
