"""Exact duplicates by a tree of merged digest runs.

Every partition turns its documents into a run of digests, sorted and with one row
per digest.  In rounds, the partitions of a group exchange slices of their runs,
each task merging one slice of up to ``FAN_IN`` runs, until one group is left.  At
every level equal digests become one row with the identifier that stays and the
number of copies, so copies that fill a third of the corpus travel as one row per
run.  The answers go back down by run and digest, never by digest alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 16

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RUN = "run int, digest binary, size long, id long, copies long"


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased and nothing else."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _merge_sorted(largest: bool):
    """Reduce rows sorted by run, digest and size to one for each, batch by batch."""
    def merge(batches):
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Columns of any nullability, so that what is held of the last batch fits this one.
            rows = pa.Table.from_arrays(batch.columns, names=batch.schema.names)
            if held is not None:
                rows = pa.concat_tables([held, rows])
            new = np.ones(rows.num_rows, dtype=bool)
            new[1:] = False
            for part in (rows["run"].to_numpy(), rows["size"].to_numpy(),
                         np.frombuffer(b"".join(rows["digest"].to_pylist()), dtype="V32")):
                new[1:] |= part[1:] != part[:-1]
            starts = np.flatnonzero(new)
            worst = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max
            ids = (np.maximum if largest else np.minimum).reduceat(rows["id"].fill_null(worst).to_numpy(), starts)
            merged = rows.take(pa.array(starts)).select(["run", "digest", "size"])
            merged = merged.append_column("id", pa.array(ids, mask=ids == worst))
            merged = merged.append_column("copies", pa.array(np.add.reduceat(rows["copies"].to_numpy(), starts)))
            held = merged.slice(merged.num_rows - 1)      # the next batch may go on with it
            yield from merged.slice(0, merged.num_rows - 1).to_batches()
        if held is not None:
            yield from held.to_batches()
    return merge


def exact_copies(docs: DataFrame, largest: bool = True, fan_in: int = FAN_IN) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest or
    smallest id), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts
    as empty.  A null id never stays before another; a group without any id has a
    null ``keep_id`` and keeps all its rows, as do rows that repeat the kept id.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = docs.select(
        F.spark_partition_id().alias("run"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"), F.col("doc_id").cast("long").alias("id"),
        F.lit(1).cast("long").alias("copies")).checkpoint()

    key = ["run", "digest", "size"]
    merge = _merge_sorted(largest)
    runs = first = rows.sortWithinPartitions(*key).mapInArrow(merge, _RUN).checkpoint()
    # A group of n runs is cut into n slices, so tasks stay as large as a first run.
    left, slices = rows.rdd.getNumPartitions(), 1
    while left > 1:
        left, slices = -(-left // fan_in), slices * fan_in
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .repartition("run", F.pmod(F.xxhash64("digest"), F.lit(slices)))
                .sortWithinPartitions(*key).mapInArrow(merge, _RUN))

    kept = runs.select("digest", "size", F.col("id").alias("keep_id"), F.col("copies").alias("group_size"))
    answers = first.select(*key).join(kept, ["digest", "size"])
    return rows.join(answers, key).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
