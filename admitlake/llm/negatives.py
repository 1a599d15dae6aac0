"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own label's.

Vectors are stored by dimension in blocks.  A block is scanned for each anchor one group
of dimensions at a time, those in which the anchor is largest first.  What the remaining
dimensions can still add, at least and at most, follows from each one's range in the
block, so most rows are ruled out after a few dimensions; only rows that may still be
among the wanted ones are read further (BOND).  What is left has exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A vector's components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Range of a negative's score, in percent of the positive's.
FROM_PERCENT, TO_PERCENT = 80, 100

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 2048
#: Dimensions read before rows are ruled out for the first time; each step doubles them.
FIRST_DIMENSIONS = 8

_POSITIVES = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES = "anchor_id long, positive_score long, negative_id long, negative_score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per dimension; shorter vectors end in zeros."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = lists.value_lengths().to_numpy()
    found = np.zeros((len(lists), width))
    found[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return np.ascontiguousarray(found.T)


class _Block:
    """Rows of a block by dimension, with the range of each."""

    def __init__(self, table: pa.Table, width: int, most: float):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        columns = _matrix(table["vector"], width)
        size = most * np.abs(columns).max(initial=0) * width
        # Integers add up without rounding below these sizes.
        self.kind = np.float32 if size < 1 << 24 else np.float64 if size < 1 << 53 else object
        self.columns = columns.astype(self.kind) if self.kind is not object else _whole(columns)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``alive`` that ``keep`` leaves, and their exact scores.

        ``keep`` is given the least and the most that each row's score can be.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        anchor = anchor[order]
        ends = anchor * self.low[order], anchor * self.high[order]
        rest = [np.append(np.cumsum(f(*ends)[::-1])[::-1], 0) for f in (np.minimum, np.maximum)]
        score, at, step = np.zeros(len(alive), self.kind), 0, FIRST_DIMENSIONS
        while at < len(order) and len(alive):
            dims = order[at:at + step]
            read = self.columns[dims] if len(alive) == len(self.ids) else self.columns[np.ix_(dims, alive)]
            score = score + anchor[at:at + step] @ read
            at, step = min(at + step, len(order)), 2 * step
            stay = keep(score + rest[0][at], score + rest[1][at])
            if not stay.all():
                alive, score = alive[stay], score[stay]
        return alive, score


def _whole(values: np.ndarray) -> np.ndarray:
    """Python integers, for numbers too large to add up exactly in floating point."""
    return np.array([int(x) for x in values.ravel()], dtype=object).reshape(values.shape)


def _first(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores; of equal ones, the smaller id comes first."""
    return np.lexsort((ids, -scores))[:n]


def _largest(values: np.ndarray, n: int):
    """The ``n``-th largest value, or none if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else None


def _at_least_as_good(n: int) -> Callable:
    """Whether a row may be among the first ``n``."""
    def keep(least, most):
        limit = _largest(least, n)
        return np.ones(len(least), bool) if limit is None else most >= limit
    return keep


def _in_windows(positives: list, n: int, low: int, high: int) -> Callable:
    """Whether a row may be among the first ``n`` in the window of some positive."""
    def keep(least, most):
        stay = np.zeros(len(least), bool)
        for score in positives:
            may = (100 * most >= low * score) & (100 * least <= high * score)
            sure = may & (100 * least >= low * score) & (100 * most <= high * score)
            limit = _largest(least[sure], n)
            stay |= may if limit is None else may & (most >= limit)
        return stay
    return keep


def _prepared(rows: pa.Table, anchors: pa.Table) -> tuple[_Block, np.ndarray]:
    ids = rows["vec_id"].to_numpy()
    if len(np.unique(ids)) < len(ids):          # of rows that share an id, the least one counts
        values = list(zip(ids.tolist(), rows["label"].to_pylist(), rows["vector"].to_pylist()))
        order = sorted(range(len(ids)), key=values.__getitem__)
        rows = rows.take([i for i, before in zip(order, [None, *order]) if before is None or ids[i] != ids[before]])
    width = max(1, *(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(), initial=0)) for t in (rows, anchors)))
    vectors = _matrix(anchors["vector"], width).T
    block = _Block(rows, width, np.abs(vectors).max(initial=0))
    return block, vectors.astype(block.kind) if block.kind is not object else _whole(vectors)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [c.split()[0] for c in schema.split(", ")]
    long = lambda column: [min(max(int(x), -(1 << 63)), (1 << 63) - 1) for x in column]
    return pa.table([pa.array(long(c), pa.int64()) for c in (zip(*rows) if rows else [()] * len(names))], names=names)


def _blockwise(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int, find, schema: str) -> DataFrame:
    """``find`` applied to each block of anchors with each block of rows."""
    if not anchor_blocks:
        return anchors.sparkSession.createDataFrame([], schema)
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("*", deal("vec_id", row_blocks).alias("r"), every(anchor_blocks).alias("a"))
    anchors = anchors.select("*", deal("vec_id", anchor_blocks).alias("a"), every(row_blocks).alias("r"))

    def each(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _table(list(find(rows, anchors)) if rows.num_rows and anchors.num_rows else [], schema)

    # A number of its own keeps small blocks apart: they take long for their size.
    dealt = lambda df: df.repartition(row_blocks * anchor_blocks, "r", "a").groupBy("r", "a")
    return dealt(rows).cogroup(dealt(anchors)).applyInArrow(each, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = FROM_PERCENT, high: int = TO_PERCENT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest others of other labels.

    ``vectors`` needs ``vec_id``, ``label`` (integers) and ``embedding``; other columns are
    ignored.  Closeness is the inner product of the components times ``SCALE``, rounded
    down; of equally close rows, the smaller id comes first.  An anchor's positives are its
    first ``positives`` other rows with its label.  For each, the first ``negatives`` rows
    of other labels with ``low`` to ``high`` percent of its score are returned:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  All pairs of an anchor and a row are considered.

    Rows without an id, label or vector, or with a null or non-finite component, take no
    part.  Shorter vectors count as ending in zeros.  Of rows that share an id, the one with
    the least label and vector counts.  Scores beyond 64 bits are returned as the largest or
    smallest such number.  An empty table gives an empty one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = (vectors.withColumn("__anchor", is_anchor)
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector"), "__anchor"))
    anchors = (rows.where("__anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least"))
               .select("vec_id", "least.*").checkpoint())
    rows = rows.drop("__anchor")
    blocks = math.ceil(rows.count() / block_rows) or 1, math.ceil(anchors.count() / BLOCK_ANCHORS)

    def same_label(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
        block, vectors = _prepared(rows, anchors)
        for anchor, label, vector in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), vectors):
            own = np.flatnonzero((block.labels == label) & (block.ids != anchor))
            found, scores = block.scan(vector, own, _at_least_as_good(positives))
            for i in _first(block.ids[found], scores, positives):
                yield anchor, block.ids[found[i]], scores[i]

    def other_labels(rows: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
        block, vectors = _prepared(rows, anchors)
        for anchor, label, vector, wanted in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), vectors,
                                                 anchors["scores"].to_pylist()):
            others = np.flatnonzero(block.labels != label)
            found, scores = block.scan(vector, others, _in_windows(wanted, negatives, low, high))
            for score in wanted:
                inside = np.flatnonzero((100 * scores >= low * score) & (100 * scores <= high * score))
                for i in inside[_first(block.ids[found[inside]], scores[inside], negatives)]:
                    yield anchor, score, block.ids[found[i]], scores[i]

    def best(found: DataFrame, of: list[str], score: str, row: str, n: int) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc(score), row)      # at most n rows from each block
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = best(_blockwise(rows, anchors, *blocks, same_label, _POSITIVES), ["anchor_id"],
                "positive_score", "positive_id", positives).drop("rank").checkpoint()
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    mined = best(_blockwise(rows, anchors.join(wanted, "vec_id"), *blocks, other_labels, _NEGATIVES),
                 ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(mined, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
