"""Packing tokenised documents into training sequences with little padding.

Documents are tokenised whole and cut into pieces of at most ``PIECE_TOKENS``.
Groups of pieces, dealt out at random, are then divided into windows by the
largest differencing method for many ways (Karmarkar and Karp): partial
partitions with the greatest spread merge first, the fullest window of one with
the emptiest of the other, which leaves windows of nearly equal load.  If one
exceeds the sequence length, the group is divided into more windows.
"""

from __future__ import annotations

import base64
import functools
import heapq
import math
import os
import sys
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
#: A document longer than a sequence fills whole ones first; the rest is cut into
#: pieces of at most this many tokens, small enough to even out the windows.
PIECE_TOKENS = 512
#: Windows that one group of pieces is expected to fill.
GROUP_WINDOWS = 64
END_OF_TEXT = 1
#: Text that the vocabulary holds as one token, never split.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

#: How the vocabulary's training split text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACED = _PIECES + ", sequence_id long, offset long"


@functools.cache
def _encoding(ranks: str):
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)


@functools.cache
def _slow_tokenizer(ranks: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")


def token_ids(text: str, ranks: str) -> list[int]:
    """Ids of a text.  Very long white space, which the fast library refuses, is left to a slower one."""
    try:
        return _encoding(ranks).encode(text, allowed_special="all")
    except ValueError:
        return _slow_tokenizer(ranks).encode(text, add_special_tokens=False).ids


def _cuts(tokens: int, sequence: int, piece: int) -> list[int]:
    """Where a document of ``tokens`` ids is cut, both ends included: whole
    sequences first, then near-equal pieces."""
    whole = tokens // sequence * sequence
    parts = math.ceil((tokens - whole) / piece)
    return [*range(0, whole, sequence), *(whole + (tokens - whole) * i // parts for i in range(parts)), tokens]


def tokenised_pieces(docs: DataFrame, ranks: str, sequence: int = SEQUENCE_TOKENS,
                     piece: int = PIECE_TOKENS) -> DataFrame:
    """Pieces of all documents with the checksum of their ids."""
    def tokenise(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = array("I", token_ids(text.as_py() or "", ranks))
                ids.append(END_OF_TEXT)
                if sys.byteorder == "big":
                    ids.byteswap()
                data, cuts = memoryview(ids).cast("B"), _cuts(len(ids), sequence, piece)
                rows += [(doc_id, a, b - a, zlib.crc32(data[4 * a:4 * b]), len(ids)) for a, b in zip(cuts, cuts[1:])]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                  names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(tokenise, _PIECES)


def even_windows(sizes: np.ndarray, ways: int) -> np.ndarray:
    """Divide items into ``ways`` windows of nearly equal load; the window of each."""
    n = len(sizes)
    children: list[tuple[int, int]] = []        # node n + i joins two nodes
    heap = []
    for i in np.argsort(-sizes, kind="stable"):
        heap.append((-int(sizes[i]), len(heap), np.array([sizes[i]]), np.array([i])))
    heapq.heapify(heap)
    order = n
    while len(heap) > 1:
        # Loads are kept in falling order and without empty windows.
        _, _, load_a, node_a = heapq.heappop(heap)
        _, _, load_b, node_b = heapq.heappop(heap)
        both = len(load_a) + len(load_b) - ways
        if both > 0:                            # the fullest of one onto the emptiest of the other
            load = np.concatenate([load_a, load_b[:len(load_b) - both]])
            node = np.concatenate([node_a, node_b[:len(node_b) - both]])
            load[len(load_a) - both:len(load_a)] += load_b[len(load_b) - both:][::-1]
            for i, other in zip(range(len(load_a) - both, len(load_a)), node_b[len(node_b) - both:][::-1]):
                children.append((node[i], other))
                node[i] = n + len(children) - 1
        else:
            load, node = np.concatenate([load_a, load_b]), np.concatenate([node_a, node_b])
        rank = np.argsort(-load, kind="stable")
        load, node = load[rank], node[rank]
        spread = load[0] - (load[-1] if len(load) == ways else 0)
        heapq.heappush(heap, (-int(spread), order, load, node))
        order += 1
    window = np.zeros(n, dtype=np.int64)
    for number, top in enumerate(heap[0][3] if heap else []):
        below = [top]
        while below:
            node = below.pop()
            if node < n:
                window[node] = number
            else:
                below += children[node - n]
    return window


def fitting_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Windows of nearly equal load, as few as keep all within ``capacity``."""
    ways = max(1, math.ceil(sizes.sum() / (0.997 * capacity)))
    while True:
        window = even_windows(sizes, ways)
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window
        ways += 1


def packed_sequences(docs: DataFrame, ranks: str, sequence: int = SEQUENCE_TOKENS, piece: int = PIECE_TOKENS,
                     group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Tokenise every document and place all its ids in sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``ranks`` is
    the path of the vocabulary's rank file, readable on every machine, with its JSON form
    (same name, ending in .json) beside it for texts with very long white space.  A document's
    ids end with the end-of-text id, so a null or empty text is that one id.  Returns
    one row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the sequence's ids before it).
    Repeated rows are packed as often as they come.  An empty table gives an empty one.
    """
    pieces = tokenised_pieces(docs, ranks, sequence, piece).checkpoint()
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (sequence * group_windows)))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        length = group["length"].to_numpy()
        full = length == sequence
        window = np.zeros(len(length), dtype=np.int64)
        window[full] = np.arange(full.sum())
        if not full.all():
            window[~full] = full.sum() + fitting_windows(length[~full], sequence)
        order = np.argsort(window, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        opens = np.diff(window[order], prepend=-1) != 0
        offset = np.empty_like(length)
        offset[order] = before - before[opens][np.cumsum(opens) - 1]
        first = group["group"][0].as_py() << 32
        return (group.drop_columns("group").append_column("sequence_id", pa.array(window + first))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, _PLACED)
