"""Restartable stream jobs: running outcome counts, batch enrichment, refresh.

Each job reads a folder (or file) of Parquet as a file stream, records its
progress in a checkpoint under the shared folder, and writes every
micro-batch so that a replayed batch (after a stop between the write and the
commit of the progress) leaves the output unchanged:

* batch outputs go to ``<out>/batch=<id>/attempt=<uuid>``; a batch already
  written completely is skipped, and readers take one complete attempt per
  batch id;
* table appends record the batch id in a commit log next to the table once
  the append has committed, and a logged batch is not appended again.

``trigger(availableNow=True)`` drains what has arrived and stops, so the same
job serves scheduled and continuous runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.operators import analytics as A
from admitlake.operators import names as N
from admitlake.sources import json_records as JR
from admitlake.sources.tables import TableRef, _fs_path, path_exists, writer_lock


#: Bytes of new files in a micro-batch.  A batch costs seconds however small it is, so small files share one.
BATCH_BYTES = 256 << 20


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: folders as they are, a single file as
    a one-file glob (file streams need a folder or a pattern)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def _batch_folders(spark: SparkSession, out: str) -> list[str]:
    """One complete attempt folder per batch id, batch order."""
    fs, hpath = _fs_path(spark, out)
    if not fs.exists(hpath):
        return []
    picked = []
    batches = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                     if st.isDirectory() and st.getPath().getName().startswith("batch="))
    for b in batches:
        bdir = f"{out.rstrip('/')}/{b}"
        f2, p2 = _fs_path(spark, bdir)
        attempts = sorted(st.getPath().getName() for st in f2.listStatus(p2) if st.isDirectory())
        for a in attempts:
            if _complete(spark, f"{bdir}/{a}"):
                picked.append(f"{bdir}/{a}")
                break
    return picked


def write_batch_once(spark: SparkSession, df: DataFrame, out: str, batch_id: int) -> None:
    """Write a micro-batch's rows unless a complete attempt of it exists."""
    bdir = f"{out.rstrip('/')}/batch={batch_id:012d}"
    if path_exists(spark, bdir):
        f2, p2 = _fs_path(spark, bdir)
        if any(_complete(spark, f"{bdir}/{st.getPath().getName()}") for st in f2.listStatus(p2)):
            return
    df.write.parquet(f"{bdir}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    folders = _batch_folders(spark, out)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _run(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# --------------------------------------------------------------------------
# Running outcome counts
# --------------------------------------------------------------------------

def stream_outcome_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          schema) -> DataFrame:
    """Counts per decision category over applicant rows arriving as a stream.

    The aggregation state lives in the checkpoint, so each row counts once
    across restarts; after each batch the whole running result is written as
    that batch's output.  Returns the latest complete result.
    """
    rows = spark.readStream.schema(schema).parquet(stream_path(spark, source))
    counts = (rows.filter(F.col("status").isNotNull())
              .groupBy(A.status_category().alias("category")).agg(F.count(F.lit(1)).alias("n")))

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_once(spark, df.select("category", F.col("n").cast("long")), out, batch_id)

    _run(counts, write, checkpoint, "complete")
    folders = _batch_folders(spark, out)
    if not folders:
        return spark.createDataFrame([], "category string, n bigint")
    return spark.read.parquet(folders[-1])


# --------------------------------------------------------------------------
# Resumable enrichment
# --------------------------------------------------------------------------

def resume_enrichment(spark: SparkSession, source: str, vocab: DataFrame, out: str,
                      checkpoint: str, schema, batch_bytes: int | None = None) -> DataFrame:
    """Enrich payload records micro-batch by micro-batch; a stopped run
    resumes from its checkpoint without losing or repeating records."""
    payloads = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
                .parquet(stream_path(spark, source)))

    def write(df: DataFrame, batch_id: int) -> None:
        records, _ = JR.read_json_records(df)
        enriched = N.enrich_entries(records, vocab)
        write_batch_once(spark, enriched, out, batch_id)

    _run(payloads, write, checkpoint)
    return read_batches(spark, out, _enriched_schema())


def _enriched_schema():
    from pyspark.sql import types as T
    from admitlake.schemas import CLEAN_COLUMNS
    return T.StructType(
        [T.StructField("payload_id", T.LongType()), T.StructField("position", T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in CLEAN_COLUMNS]
        + [T.StructField("llm_generated_program", T.StringType()),
           T.StructField("llm_generated_university", T.StringType())])


# --------------------------------------------------------------------------
# Continuous refresh
# --------------------------------------------------------------------------

def _logged(spark: SparkSession, log: str, batch_id: int) -> bool:
    bdir = f"{log.rstrip('/')}/batch={batch_id:012d}"
    if not path_exists(spark, bdir):
        return False
    f2, p2 = _fs_path(spark, bdir)
    return any(_complete(spark, f"{bdir}/{st.getPath().getName()}") for st in f2.listStatus(p2))


_LOG_SCHEMA = "batch_id long, state string"


def _log(spark: SparkSession, log: str, batch_id: int, state: str | None = None) -> None:
    """Record a committed batch and the job state after it."""
    write_batch_once(spark, spark.createDataFrame([(batch_id, state)], _LOG_SCHEMA), log, batch_id)


def _last_state(spark: SparkSession, log: str, batch_id: int) -> str | None:
    """State recorded by the latest committed batch before ``batch_id``
    (the log holds one row per batch)."""
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("state", T.StringType())])
    row = (read_batches(spark, log, schema).filter(F.col("batch_id") < batch_id)
           .orderBy(F.col("batch_id").desc()).limit(1).collect())
    return row[0]["state"] if row else None


def stream_refresh(spark: SparkSession, source: str, page_schema, table: TableRef,
                   refresh, checkpoint: str, batch_bytes: int | None = None) -> DataFrame:
    """Refresh ``table`` from listing pages arriving as a stream.

    ``refresh(pages, base, table, locked, state, stage_at)`` turns one batch
    of pages into appended rows (staged in ``stage_at``, a folder owned by
    the batch) and returns the job's state after it (text, for
    example a crawl budget's progress), which is recorded with the batch and
    handed to the next one.  Entries are compared with the table as it was
    before the stream began (its read-only part), so the stream appends what
    one refresh over all pages would, while ids keep growing past everything
    stored.  Returns all rows the stream has appended.
    """
    pages = (spark.readStream.schema(page_schema).option("maxBytesPerTrigger", batch_bytes or BATCH_BYTES)
             .parquet(stream_path(spark, source)))
    log = f"{table.write_path}_batches"
    base = TableRef(table.write_path + "_none", table.read_only)

    def write(df: DataFrame, batch_id: int) -> None:
        with writer_lock(spark, table.write_path, owner=checkpoint):
            if _logged(spark, log, batch_id):
                return
            # The batch's rows are staged in a folder of its own, so a replay
            # after a stop between the append and the log appends nothing twice.
            stage_at = f"{table.write_path}_staged/batch={batch_id:012d}"
            state = refresh(df, base, table, True, _last_state(spark, log, batch_id), stage_at)
            _log(spark, log, batch_id, state)

    _run(pages, write, checkpoint)
    return table_rows_written(spark, table)


def table_rows_written(spark: SparkSession, table: TableRef) -> DataFrame:
    return TableRef(table.write_path).scan(spark)
