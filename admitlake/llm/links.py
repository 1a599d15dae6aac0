"""Which documents are linked, directly or through others, by similar sets.

Candidates are members of a common group: a bucket, or the holders of a rare shingle.  A
group may hold a third of all documents, so its pairs are never listed.  First, every
member is compared with the group's most central one, which links most groups of copies.
Groups whose members are still apart then form clusters.  The sets of a cluster are sent
to one task, or, above ``BLOCK_SHINGLES``, in blocks to one task for each two blocks,
where lists of the holders of each shingle count what any two sets have in common.  Only
links between parts not linked yet leave the task.  So no candidate is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.frames import broadcast_if_small
from admitlake.llm.components import connected_components

#: Shingles of a cluster, or of a block of it, that one task holds (8 bytes each).
BLOCK_SHINGLES = 2_000_000
#: Most bytes of candidates' ids to broadcast.  The driver builds their table first, in many times that memory.
TELL_BYTES = 4 << 20


def _may_link(n_a: str, c_a: str, n_b: str, c_b: str, percent: int) -> Column:
    """Whether sets of ``n`` shingles, ``c`` of them shared with any others, could be similar enough."""
    most = F.least(c_a, c_b)
    return 100 * most >= percent * (F.col(n_a) + F.col(n_b) - most)


def _confirmed(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough.

    Shingles outside ``shared`` are in one document only, so they count for the
    union's size and never for the intersection's.
    """
    # Only the sets of these pairs are moved, unless the pairs are too many to tell everyone.
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    nodes = nodes.join(broadcast_if_small(ids, TELL_BYTES), "id", "left_semi")
    side = lambda x: nodes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"set_{x}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
            .select("a", "b"))


class _Holders:
    """For each shingle of some sets, the sets that hold it."""

    def __init__(self, shingles: np.ndarray, owners: np.ndarray, size: int):
        order = np.argsort(shingles, kind="stable")
        self.owners = owners[order]
        self.starts = np.searchsorted(shingles[order], np.arange(size + 1))

    def common(self, shingles: np.ndarray, sets: int) -> np.ndarray:
        """How many of ``shingles`` each set holds."""
        a, b = self.starts[shingles], self.starts[shingles + 1]
        ends = np.cumsum(b - a)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(b - ends, b - a)
        return np.bincount(self.owners[at], minlength=sets)


def _missing_links(group: pa.Table, percent: int) -> Iterator[tuple[int, int]]:
    """Links between parts of the group that no other link found so far connects."""
    ids, part, n, block = (group[c].to_numpy() for c in ("id", "part", "n", "block"))
    first, matches = group["first"].to_numpy(), group["matches"].to_numpy()
    lists = group["shared"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    every, shingles = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    owners = np.repeat(np.arange(len(ids)), lengths)
    held = _Holders(shingles, owners, len(every))
    leading = np.arange(len(shingles)) - starts[owners] < first[owners]
    led = _Holders(shingles[leading], owners[leading], len(every))
    numbers, part, sizes = np.unique(part, return_inverse=True, return_counts=True)
    blocks = len(np.unique(block))
    # Links inside a part are of no use, so members of the largest need no search of their own.
    for x in np.flatnonzero(part != np.argmax(sizes)):
        own = shingles[starts[x]:starts[x] + lengths[x]]
        may = (led.common(own[:first[x]], len(ids)) >= np.minimum(matches, matches[x])) & (part != part[x])
        may &= 100 * np.minimum(n, n[x]) >= percent * np.maximum(n, n[x])
        if blocks > 1:
            may &= block != block[x]        # equal blocks meet in a task of their own
        if not may.any():
            continue
        common = held.common(own, len(ids))
        for y in np.flatnonzero(may & (100 * common >= percent * (n + n[x] - common))):
            if part[y] != part[x]:
                yield int(ids[x]), int(ids[y])
                part[part == part[y]] = part[x]


def _in_clusters(apart: DataFrame, nodes: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """All missing links among members (``id``, ``part``) of groups (``key``) that hold several parts."""
    parts = apart.join(apart.groupBy("key").agg(F.min("part").alias("least")), "key")
    clusters = connected_components(parts.where("part != least").select(F.col("part").alias("a"), F.col("least").alias("b")).distinct())
    members = (parts.select("id", "part").distinct().join(clusters.withColumnRenamed("node", "part"), "part")
               .join(nodes.select("id", "c"), "id").checkpoint())
    size = members.groupBy("component").agg(F.sum("c").alias("shingles"))
    total = size.agg(F.sum("shingles")).first()[0] or 0
    # Small clusters share tasks; the lists find no links between them that are not there.
    cut = size.withColumn("blocks", F.ceil(F.col("shingles") / block_shingles).cast("int")).withColumn("task", F.when(
        F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(total // block_shingles + 1))).otherwise(F.col("component")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(cut.select("component", "task", "blocks"), "component")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("other", other)
             .select("id", "part", "blocks", "task", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def search(group: pa.Table) -> pa.Table:
        found = list(_missing_links(group, percent))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], []))], names=["a", "b"])

    return (dealt.join(nodes, "id").withColumn("large", F.col("blocks") > 1)
            .groupBy("large", "task", "low", "high").applyInArrow(search, "a long, b long"))


def linked(groups: DataFrame, nodes: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``node`` and ``component``, the smallest id that links reach, for every linked node.

    ``nodes`` has ``id``, ``n`` (the set's size), ``shared`` (the shingles that others may
    hold too), ``c`` (their number), and ``first`` and ``matches``: two similar sets have
    the lesser ``matches`` of both in common among the ``first`` of ``shared`` of each.
    ``groups`` has ``key``, ``id``, ``n`` and ``c``; any two similar sets have a key in common.
    """
    central = F.struct((F.col("c") / F.col("n")).alias("share"), "id", "n", "c")
    # Similar documents meet in many groups: of groups with the same members, one is enough.
    kept = (groups.groupBy("key").agg(F.max(central).alias("hub"), F.count("*").alias("members"),
                                      F.bit_xor(F.xxhash64("id")).alias("mark"))
            .where("members > 1").groupBy("members", "mark", "hub").agg(F.min("key").alias("key"))
            .select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n"), F.col("hub.c").alias("hub_c")))
    groups = groups.join(kept, "key").checkpoint()
    pairs = (groups.where((F.col("id") != F.col("hub")) & _may_link("n", "c", "hub_n", "hub_c", percent))
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct().checkpoint())
    edges = _confirmed(pairs, nodes, percent).checkpoint()
    labels = connected_components(edges)
    parts = (groups.select("key", "id").join(labels, F.col("id") == F.col("node"), "left")
             .select("key", "id", F.coalesce("component", "id").alias("part")))
    mixed = parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("key")
    apart = parts.join(mixed, "key").checkpoint()
    if apart.isEmpty():
        return labels
    missing = _in_clusters(apart, nodes, percent, block_shingles).checkpoint()
    return labels if missing.isEmpty() else connected_components(edges.union(missing))
