"""Running sums and row numbers in a global order, without a single-task window.

A window with no ``partitionBy`` moves every row into one task, and ranges
of a leading column are no better when one value of it holds a large share
of the rows.  Here the rows are sorted by the full (unique) order, so Spark's
range partitioning splits even a hot leading value across tasks; the sorted
partitions are checkpointed to the shared folder so their membership and
order stay fixed, and ``monotonically_increasing_id`` then carries each
row's partition and position.  Partition offsets come from per-partition
totals - one row per partition, a proven bound for the broadcast - and
running sums inside a partition from a window over that partition alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def _sorted_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows sorted by ``order`` with ``__part`` (sorted partition) and
    ``__pos`` (position inside it), lineage cut by a reliable checkpoint."""
    from admitlake.session import shared_dir

    shared_dir(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()).checkpoint()
    return (ranked.withColumn("__part", F.shiftright("__mid", _POS_BITS))
            .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
            .drop("__mid"))


def _offsets(staged: DataFrame, values: list[str]) -> DataFrame:
    """Per sorted partition, the totals of ``values`` over all earlier partitions."""
    totals = staged.groupBy("__part").agg(*[F.sum(v).alias(f"__t{i}") for i, v in enumerate(values)])
    # One row per partition: the unpartitioned window is bounded by the
    # partition count.
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(
        "__part", *[F.coalesce(F.sum(f"__t{i}").over(earlier), F.lit(0)).alias(f"__off{i}")
                    for i in range(len(values))]))


def prefix_sums(df: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add one column per ``values`` entry (name -> value): the sum of that
    value over all rows strictly before each row in ``order`` (the order
    must be unique).  All sums share one sort."""
    names = list(values)
    staged = df
    for i, name in enumerate(names):
        staged = staged.withColumn(f"__v{i}", values[name])
    staged = _sorted_positions(staged, order)
    vs = [f"__v{i}" for i in range(len(names))]
    within = Window.partitionBy("__part").orderBy("__pos").rowsBetween(
        Window.unboundedPreceding, -1)
    out = staged.join(_offsets(staged, vs), "__part")
    for i, name in enumerate(names):
        out = out.withColumn(
            name, (F.col(f"__off{i}") + F.coalesce(F.sum(f"__v{i}").over(within), F.lit(0))).cast("long"))
    return out.drop("__part", "__pos", *vs, *[f"__off{i}" for i in range(len(names))])


def prefix_sum(df: DataFrame, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows strictly before each
    row in ``order`` (the order must be unique)."""
    return prefix_sums(df, order, {out: value})


def row_index(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``."""
    staged = _sorted_positions(df, order).withColumn("__v", F.lit(1).cast("long"))
    joined = staged.join(_offsets(staged, ["__v"]), "__part")
    return joined.withColumn(out, (F.col("__off0") + F.col("__pos") + 1).cast("long")).drop(
        "__part", "__pos", "__v", "__off0")
