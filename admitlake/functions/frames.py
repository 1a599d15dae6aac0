"""DataFrame helpers that shape the physical plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` is true, as a generator instead of a filter.

    A filter over columns derived by large expressions (date shapes, decoded
    text) is pushed below the projections that compute them, so the optimizer
    copies those expressions, and any Python UDF beneath them, into the filter
    and evaluates them twice.  Emitting each kept row from ``inline`` keeps the
    test above the projections, where it reads the computed columns.
    """
    cols = df.columns
    keep = "__keep"
    flagged = df.withColumn(keep, F.coalesce(cond, F.lit(False)))
    row = F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))
    return flagged.select(F.inline(F.when(F.col(keep), row)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over every core before CPU-heavy per-row work.

    A stored table smaller than one file split is read by a single task, so
    parsing it would use one core however large the cluster.  When the input
    has fewer partitions than the cluster has cores, rows are spread
    round-robin (a deterministic shuffle, safe to retry); inputs that already
    span enough splits - any table at scale - are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Largest size that broadcast_if_small sends to every executor, some of whose memory it takes.
BROADCAST_MAX_BYTES = 32 << 20


def _bytes_of(field: StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(field.dataType, ArrayType):
        return 32 + 8 * F.greatest(F.size(column), F.lit(0))
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its rows are measured to take at most
    ``max_bytes``, else unchanged (the optimizer then shuffles both sides,
    with adaptive skew handling).  Columns are numbers, texts or arrays of numbers.

    For lookup sides such as vocabularies and per-host crawl verdicts, which
    the other side joins on a few hot values (one site, one name length): a
    broadcast keeps those rows where they are instead of sending all rows
    with the hot value to one task.
    """
    size = df.agg(F.sum(sum((_bytes_of(f) for f in df.schema), F.lit(8)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
