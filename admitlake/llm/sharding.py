"""Assigning documents to shards by jump consistent hashing.

A key starts in shard 0 and jumps ahead with every draw of a random sequence that
the key seeds; its shard is the last one reached below the number of shards.  One
more shard takes its fair part of all keys and moves no other key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 8


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, that ``key`` jumps to.

    From shard b the next jump goes to ``floor((b + 1) / r)``, with r drawn evenly
    from (0, 1] by the key and b, so that a key leaves b for shard n at the moment
    n + 1 shards exist with probability 1 / (n + 1).
    """
    def step(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        ahead = F.floor(F.least((at + 1) / draw, F.lit(float(shards)))).cast("int")
        return F.when(ahead < shards, ahead).otherwise(at)

    # The draw depends on the shard alone, so a key that has arrived stays.  Jumps
    # number log(shards) on average; the rare key that needs more goes on.
    jumps = min(shards, 16 + 4 * math.ceil(math.log2(shards)))
    near = F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), F.lit(0), step)
    if jumps == shards:
        return near
    return F.when(step(near, near) == near, near).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(shards)), near, step))


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot``, a gapless
    number from 0 within the shard, to every row.

    Only the key and the number of shards decide on the shard.  Equal keys share a
    shard, null being a key like others.  Columns of these names are replaced.  An
    empty table gives an empty one.
    """
    docs = docs.drop("shard", "grown_shard", "slot")
    placed = docs.withColumns({"shard": jump_hash(F.col(key), shards), "grown_shard": jump_hash(F.col(key), shards + 1)})
    # Slots: rows are numbered within ranges of hashed keys, after all earlier ranges'
    # rows.  The counts need only the keys, and no task numbers a whole shard.
    rows = docs.count()
    ranges = max(1, rows // 100_000)
    lot = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(ranges)).alias("lot")
    counts = (docs.select(jump_hash(F.col(key), shards).alias("shard"), lot).groupBy("shard", "lot").count()
              .withColumn("before", F.coalesce(F.sum("count").over(
                  Window.partitionBy("shard").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("count"))
    within = F.row_number().over(Window.partitionBy("shard", "lot").orderBy(key)) - 1
    return (placed.withColumn("lot", lot).withColumn("within", within).join(counts, ["shard", "lot"])
            .withColumn("slot", F.col("before") + F.col("within")).drop("lot", "within", "before"))
