"""The stored ``applicants`` table: scan, append and a one-writer lock.

A table is a folder of Parquet files.  Appends go through Spark's file
committer, so a batch becomes visible in one job commit or not at all.  A
lock file created with the Hadoop file system's atomic ``createNewFile``
keeps writers to one at a time on any shared file system Spark can write.
"""

from __future__ import annotations

import contextlib
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.schemas import APPLICANTS, APPLICANT_COLUMNS


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a committed Parquet table."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS"))) or any(
        st.getPath().getName().endswith(".parquet") for st in fs.listStatus(hpath))


def conform(df: DataFrame) -> DataFrame:
    """Select the fifteen applicant columns with their stored types."""
    cols = []
    for f in APPLICANTS.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored applicants table with its fixed schema.

    An absent table reads as empty, so questions over a new installation
    still answer.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], APPLICANTS)
    return conform(spark.read.schema(APPLICANTS).parquet(path))


def replace_files(spark: SparkSession, target: str, write: Callable[[str], None]) -> None:
    """Replace what readers find in the folder ``target`` by what ``write(folder)`` writes.

    The new files are complete before any takes its place.  Earlier ones are not deleted:
    they move to a folder ``_replaced-...`` inside, which Spark's readers skip, so a wrong
    write can be undone.  Its owner may remove it at any time.
    """
    run = uuid.uuid4().hex
    fs, folder = _fs_path(spark, target)
    inside = lambda name: _fs_path(spark, f"{target.rstrip('/')}/{name}")[1]
    seen = lambda path: [st.getPath() for st in fs.listStatus(path) if st.getPath().getName()[0] not in "._"]
    write(f"{target.rstrip('/')}/_new-{run}")
    earlier = seen(folder)
    if earlier:
        fs.mkdirs(inside(f"_replaced-{run}"))
    for path, aside in [(p, f"_replaced-{run}/{p.getName()}") for p in earlier] + [
            (p, p.getName()) for p in seen(inside(f"_new-{run}"))]:
        if not fs.rename(path, inside(aside)):
            raise OSError(f"cannot move {path} to {aside}")
    fs.delete(inside(f"_new-{run}"), True)      # only Spark's marker is left in it


def replace_table(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Replace the stored applicants table ``table`` by ``rows``, which may be read from it."""
    with writer_lock(spark, table):
        replace_files(spark, table, conform(rows).write.parquet)
    return scan_table(spark, table)


def _lock_owner(fs, lock) -> str | None:
    """The owner named in a lock file; None if it is gone or not yet written."""
    try:
        content = fs.open(lock)
    except Py4JJavaError:
        return None
    try:
        return content.readUTF() if content.available() else None
    finally:
        content.close()


@contextlib.contextmanager
def writer_lock(spark: SparkSession, table: str, wait_s: float = 600.0, owner: str | None = None):
    """Hold the table's lock file for the duration of a write.

    The lock is a file next to the table that names its owner.  A job that never
    runs twice at a time, such as a stream with its checkpoint, passes an ``owner``
    of its own: if it was stopped while it held the lock, it takes it up again.
    Others wait until the holder removes it.
    """
    fs, lock = _fs_path(spark, table.rstrip("/") + ".lock")
    deadline = time.monotonic() + wait_s
    while not fs.createNewFile(lock):
        if owner is not None and _lock_owner(fs, lock) == owner:
            break
        if time.monotonic() > deadline:
            raise TimeoutError(f"table {table} is locked by another writer")
        time.sleep(0.5)
    out = fs.create(lock, True)
    out.writeUTF(owner or uuid.uuid4().hex)
    out.close()
    try:
        yield
    finally:
        fs.delete(lock, False)


def append_table(spark: SparkSession, batch: DataFrame, table: str,
                 locked: bool = False) -> DataFrame:
    """Create the table when absent and append every batch row in one commit.

    Returns the batch as written (conformed to the table schema).
    """
    rows = conform(batch)
    if locked:
        rows.write.mode("append").parquet(table)
    else:
        with writer_lock(spark, table):
            rows.write.mode("append").parquet(table)
    return rows


def max_id(stored: DataFrame) -> DataFrame:
    """One row with ``m``, the greatest stored ``p_id`` or 0."""
    return stored.agg(F.coalesce(F.max("p_id"), F.lit(0)).cast("long").alias("m"))


__all__ = ["scan_table", "append_table", "replace_files", "replace_table", "writer_lock", "conform", "max_id",
           "table_exists", "path_exists", "APPLICANT_COLUMNS"]


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and
    read it back.

    Cuts the lineage of a result that feeds several writes or actions, so it
    is computed once and a lost executor costs a re-read, not a recompute.
    """
    from admitlake.session import fresh_dir

    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


class TableRef:
    """An applicants table: one folder new rows are appended to, plus any
    earlier folders or files that belong to it but are never written.

    Keeping stored history read-only lets a job add to a table whose earlier
    part lives where it has no write access, without copying it.
    """

    def __init__(self, write_path: str, read_only: tuple[str, ...] = ()):
        self.write_path = write_path.rstrip("/")
        self.read_only = tuple(read_only)

    def scan(self, spark: SparkSession) -> DataFrame:
        parts = [p for p in self.read_only if path_exists(spark, p)]
        if table_exists(spark, self.write_path):
            parts.append(self.write_path)
        if not parts:
            return spark.createDataFrame([], APPLICANTS)
        return conform(spark.read.schema(APPLICANTS).parquet(*parts))

    def append(self, spark: SparkSession, batch: DataFrame, locked: bool = False) -> DataFrame:
        return append_table(spark, batch, self.write_path, locked=locked)
