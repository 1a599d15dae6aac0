"""Which hashed keys of a corpus occur in more than one chunk of it.

A chunk is a range of document ids of roughly ``CHUNK_BYTES`` of text, handled
by one task.  Every chunk counts its keys in a count-min sketch: one very wide
row of counters, of which only those above zero are stored, as sorted gaps of
one to two bytes.  The sketches are cut into counter ranges and merged per range,
each in a task of its own, and every chunk is told, with one bit per counter,
which of its counters another chunk has raised too.  Different keys may share a
counter, so an answer may call a unique key repeated but never the reverse.
Counted sketches keep what each counter adds up to; a chunk is then told the sums.
No sketch is ever held whole: its width follows the corpus, its ranges fit a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
#: Above this many chunks, chunks grow with the square root of the corpus, so
#: that the number of messages between chunks and ranges grows only in proportion.
FIXED_CHUNKS = 4096
#: Counters per byte of text: about twenty for each word.
COUNTERS_PER_BYTE = 4

CHUNK = "__chunk"
ANSWER_SCHEMA = f"{CHUNK} int, part int, bits binary"
_SKETCH_SCHEMA = f"part int, {CHUNK} int, cells long, gaps binary, counts binary"
#: Steps of a sum's logarithm to base 2 in one byte.
_STEPS = 12


@dataclass(frozen=True)
class Layout:
    """How a corpus is cut: chunks of documents, and ranges of ``bits``-wide counters."""

    chunks: int
    bits: int

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        """The counter range, one per chunk, that each 64-bit key belongs to."""
        return ((keys >> np.uint64(32)) * np.uint64(self.chunks)) >> np.uint64(32)

    def cells_of(self, keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(64 - self.bits)


def in_chunks(docs: DataFrame, key: str, text: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, Layout]:
    """Add the chunk of each document: chunks are ranges of ``key``, in order.

    A null key belongs to the first chunk.
    """
    points = [i / 1024 for i in range(1025)]
    size, ids = docs.agg(F.sum(F.octet_length(text)), F.percentile_approx(key, points, 20_000)).first()
    size = size or 0
    n = math.ceil(size / chunk_bytes) or 1
    if n > FIXED_CHUNKS:
        n = math.ceil(math.sqrt(n * FIXED_CHUNKS))
    layout = Layout(n, min(56, max(24, math.ceil(math.log2(size * COUNTERS_PER_BYTE + 1)))))
    cuts = np.unique(np.interp(np.arange(1, n) / n, points, ids)) if n > 1 and ids else []
    at = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    if not len(cuts):
        return docs.withColumn(CHUNK, F.lit(0)), layout
    cut = Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="__at", outputCol="__in")
    return (cut.transform(docs.withColumn("__at", at)).withColumn(CHUNK, F.col("__in").cast("int"))
            .drop("__at", "__in"), layout)


def slices(table: pa.Table, size: int = 4 << 20, column: str = "text"):
    """A chunk in pieces of a few MB of text, which array passes handle in cache."""
    rows = max(1, int(table.num_rows * size / max(1, table.column(column).nbytes)))
    for a in range(0, table.num_rows, rows):
        yield table.slice(a, rows)


def sketch_of(chunk: int, keys: np.ndarray, layout: Layout, counted: bool = False) -> pa.Table:
    """The raised counters of one chunk, by counter range; ``keys`` are sorted."""
    cells, bounds = _cells(keys, layout)
    if counted:
        counts = np.diff(np.searchsorted(layout.cells_of(keys), cells), append=len(keys))
    rows = []
    for part in np.flatnonzero(np.diff(bounds)):
        a, b = bounds[part], bounds[part + 1]
        gaps = np.diff(cells[a:b], prepend=np.uint64(0))
        rows.append((part, chunk, b - a, _packed(gaps), _packed(counts[a:b]) if counted else None))
    return _table(rows, ["part", CHUNK, "cells", "gaps", "counts"],
                  [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()])


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: most have seven empty ones."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), n * 8, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _cells(keys: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Distinct counters of sorted keys, and where each range's counters begin.

    A counter belongs to the range of its lowest possible key.
    """
    cells = layout.cells_of(keys)
    cells = cells[np.diff(cells, prepend=~cells[:1]) != 0]
    parts = layout.part_of(cells << np.uint64(64 - layout.bits))
    return cells, np.searchsorted(parts, np.arange(layout.chunks + 1))


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


def _merge(table: pa.Table) -> pa.Table:
    """Add up the sketches of one counter range and answer each chunk."""
    sizes = table["cells"].to_pylist()
    sketches = [np.cumsum(_unpacked(gaps, n), dtype=np.uint64) for n, gaps in zip(sizes, table["gaps"])]
    if table["counts"].null_count:
        every = np.sort(np.concatenate(sketches))
        repeated = every[1:][every[1:] == every[:-1]]
        replies = []
        for cells in sketches:
            at = np.searchsorted(repeated, cells)
            found = repeated[np.minimum(at, len(repeated) - 1)] == cells if len(repeated) else np.zeros(len(cells), bool)
            replies.append(np.packbits(found).tobytes())
    else:
        every, at = np.unique(np.concatenate(sketches), return_inverse=True)
        counts = np.concatenate([_unpacked(counts, n) for n, counts in zip(sizes, table["counts"])])
        logs = np.minimum(255, _STEPS * np.log2(np.bincount(at, weights=counts))).astype(np.uint8)
        replies = [pa.compress(part, "zstd", asbytes=True) for part in np.split(logs[at], np.cumsum(sizes)[:-1])]
    return pa.table([table[CHUNK], table["part"], pa.array(replies, pa.binary())], names=[CHUNK, "part", "bits"])


def answers(chunks: DataFrame, keys_of, layout: Layout, counted: bool = False) -> DataFrame:
    """Per chunk and counter range, which counters other chunks have raised too, or their sums.

    ``keys_of`` turns a chunk's Arrow table into its sorted keys.
    """
    def sketch(table: pa.Table) -> pa.Table:
        return sketch_of(table[CHUNK][0].as_py(), keys_of(table), layout, counted)

    return (chunks.groupBy(CHUNK).applyInArrow(sketch, _SKETCH_SCHEMA)
            .groupBy("part").applyInArrow(_merge, ANSWER_SCHEMA))


def estimated_repeated(keys: np.ndarray, answer: pa.Table, layout: Layout) -> np.ndarray:
    """Per sorted key, whether another chunk may hold it, by the chunk's answers."""
    cells, bounds = _cells(keys, layout)
    known = np.zeros(len(cells), dtype=bool)
    for part, bits in zip(answer["part"].to_pylist(), answer["bits"]):
        a, b = bounds[part], bounds[part + 1]
        known[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=b - a)
    return known[np.searchsorted(cells, layout.cells_of(keys))]


def estimated_counts(keys: np.ndarray, answer: pa.Table, layout: Layout) -> np.ndarray:
    """Per sorted key, how often it occurs in all chunks: exactly 1, or roughly and seldom less.

    Every chunk finds the same number for the same key.
    """
    cells, bounds = _cells(keys, layout)
    logs = np.zeros(len(cells))
    for part, packed in zip(answer["part"].to_pylist(), answer["bits"]):
        a, b = bounds[part], bounds[part + 1]
        logs[a:b] = np.frombuffer(pa.decompress(packed.as_buffer(), b - a, "zstd"), np.uint8)
    return 2 ** (logs[np.searchsorted(cells, layout.cells_of(keys))] / _STEPS)
