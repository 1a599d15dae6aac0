"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue up in shuffled order, once per pass.  A document's
virtual finish time is the number of its source's tokens up to its end, divided by
the source's target.  Sorted by it over all sources, every prefix of the mix holds
the sources in proportion, and the mix ends where the total budget is reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.ordering import prefix_sum

SOURCE_WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all documents' size.
MIX_SHARE = 1.5
#: How often a document may be taken, and so how far a source's target may go.
PASSES = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                   passes: int = PASSES) -> DataFrame:
    """Tokens wanted of each source: ``source``, ``source_size`` and ``target``.

    Sources take the weights in turn, in code-point order with null last, and share
    the budget by them.  A target stops at ``passes`` times its source's size, and
    the excess goes to the others by weight until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on: these windows are as small as the list of weights.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    limits = totals.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn),
        "limit": F.col("source_size") * F.lit(float(passes))})
    # Sources reach their limits in the order of limit / weight.  Before each, what is
    # left of the budget by weight says whether it reaches its own.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.col("limit") <= level * F.col("weight")
    filled = limits.withColumns({"level": level, "full": full})
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source", "level"))).over(everything)
    return filled.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", common["level"] * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = SOURCE_WEIGHTS,
                share: float = MIX_SHARE, passes: int = PASSES, shuffle_by: str = "doc_id") -> DataFrame:
    """Decide how often each document is taken into the mix, and when.

    ``docs`` needs ``doc_id`` (unique) and ``source``; ``size`` gives a document's tokens (null
    counts as 0).  Returns one row per input row: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``times`` (passes that take it) and ``finish`` (its
    virtual finish time in the first pass; later ones follow at ``source_size / target``
    each).  The shuffle depends on the long column ``shuffle_by`` alone, so reruns agree.  Documents without
    tokens are never taken; null is a source of its own; an empty table gives an empty mix.
    """
    sizes = docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(shuffle_by, F.lit("mix")).alias("shuffled"))
    queues = prefix_sum(sizes, ["source", "shuffled", "doc_id"], F.col("size"), "before").checkpoint()
    targets = source_targets(queues, weights, share, passes)
    starts = queues.groupBy("source").agg(F.min("before").alias("queue_start"))
    known = targets.join(starts, targets["source"].eqNullSafe(starts["source"])).drop(starts["source"])
    queued = (queues.join(known.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("end", F.col("before") - F.col("queue_start") + F.col("size")).drop("of"))

    finish = lambda turn: (F.col("end") + turn * F.col("source_size")) / F.nullif("target", F.lit(0.0))
    entries = (queued.where("size > 0 and target > 0")
               .select("doc_id", "size", "source", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("turn"),
                       "end", "source_size", "target")
               .select("doc_id", "source", "size", "turn", finish(F.col("turn")).alias("finish")))
    budget = F.lit(share) * F.lit(queues.agg(F.sum("size")).first()[0] or 0)
    in_mix = prefix_sum(entries, ["finish", "source", "doc_id", "turn"], F.col("size"), "mixed").where(
        F.col("mixed") + F.col("size") / 2 <= budget)
    last = in_mix.agg(F.max(F.struct("finish", "source", "doc_id", "turn"))).first()[0]
    if last is None:
        taken = F.lit(0)
    else:       # an entry is taken if it comes no later than the last one
        cut = F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in zip(
            ("finish", "source", "doc_id", "turn"), last, ("double", "string", "long", "int"))])
        taken = sum((F.when(F.struct(finish(F.lit(i)).alias("finish"), F.col("source"), F.col("doc_id").cast("long"),
                                     F.lit(i).alias("turn")) <= cut, 1).otherwise(0) for i in range(passes)), F.lit(0))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.when((F.col("size") > 0) & (F.col("target") > 0), taken).otherwise(0).alias("times"),
                         finish(F.lit(0)).alias("finish"))
