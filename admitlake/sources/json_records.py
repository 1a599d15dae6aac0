"""JSON payloads and JSON-lines output: readers with quarantine, and writers.

Readers work on tables whose rows hold JSON text (one payload or one line per
row), so parsing is spread over all tasks; bad input is returned beside the
good records instead of failing the job or hiding good rows.

Writers produce files other tools read: JSON arrays (one array per file,
each bounded in size) and JSON lines.  A JSON-array target is replaced: any
reader of the folder finds the latest write only (``tables.replace_files``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.functions import json_values as J
from admitlake.functions.frames import keep_where
from admitlake.functions.text import strip_ws
from admitlake.schemas import CLEAN_KEYS, ENRICHED_KEYS
from admitlake.sources.tables import path_exists, replace_files

# Largest number of objects written into one JSON array file.
ARRAY_CHUNK_ROWS = 20000
# Records handed to Spark at a time.
BATCH_ROWS = 10000


def _records(body: str | None) -> tuple[list[tuple[int, dict]], str | None]:
    """The objects of a payload with their positions, or why there are none."""
    try:
        value = J.read_value(body)
    except ValueError:
        return [], "not one JSON value"
    items = value.get("rows") if isinstance(value, dict) else value
    if not isinstance(items, list):
        return [], "not an array or rows envelope"
    found = [(i, item) for i, item in enumerate(items) if isinstance(item, dict)]
    return found, None if found else "no object elements" if items else "empty array"


def _parse(texts: DataFrame, id_name: str, keys: list[tuple[str, str]],
           records_of: Callable[..., Iterator[tuple[int | None, dict | str]]]) -> DataFrame:
    """One row per record or fault of JSON texts, in bounded batches.

    ``texts`` has an id and the columns that ``records_of`` takes; that yields positions
    with objects, or with the reason why there is none.  Columns: the id, ``position``,
    ``reason`` and one text per key.
    """
    names = [id_name, "position", "reason", *[col for col, _ in keys]]
    types = [pa.int64(), pa.int32()] + [pa.string()] * (len(names) - 2)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for received in batches:
            for text_id, *columns in zip(*received.columns):
                for position, item in records_of(*[c.as_py() for c in columns]):
                    reason, item = (item, {}) if isinstance(item, str) else (None, item)
                    rows.append((text_id.as_py(), position, reason, *[J.as_text(item.get(key)) for _, key in keys]))
                    if len(rows) >= BATCH_ROWS:
                        yield batch(rows)
                        rows = []
        if rows:
            yield batch(rows)

    schema = f"{id_name} long, position int, " + ", ".join(f"`{name}` string" for name in names[2:])
    return texts.mapInArrow(parse, schema)


def _of_value(body: str | None) -> Iterator[tuple[int | None, dict | str]]:
    found, reason = _records(body)
    yield from [(None, reason)] if reason else found


def _of_file(name: str, body: str | None) -> Iterator[tuple[int | None, dict | str]]:
    """Objects of a file of JSON lines, or of one JSON value, by its name."""
    if not name.lower().endswith(".jsonl"):
        yield from _of_value(body)
        return
    body, number, start = body or "", 0, 0
    while start <= len(body):
        end = body.find("\n", start)
        end = len(body) if end < 0 else end
        line = body[start:end].strip()
        if line:
            try:
                value = J.read_value(line)
            except ValueError:
                value = None
            yield number, value if isinstance(value, dict) else "line is not one JSON object"
        number, start = number + 1, end + 1


def parse_payloads(payloads: DataFrame, id_col: str = "payload_id", body_col: str = "body",
                   keys: list[tuple[str, str]] = CLEAN_KEYS) -> DataFrame:
    """One row per record, and one with a ``reason`` per payload without records.

    Columns: ``payload_id``, ``position``, ``reason`` and one text per key.  A body is
    read whole, whatever its length, and its records leave in bounded batches.
    """
    return _parse(payloads.select(F.col(id_col).cast("long"), body_col), "payload_id", keys, _of_value)


def parse_output_files(files: DataFrame, keys: list[tuple[str, str]] = ENRICHED_KEYS) -> DataFrame:
    """One row per record of earlier standardizer output, and one with a ``reason`` per fault.

    ``files`` has ``file_id``, ``file_name`` and ``body``.  Names ending in ``.jsonl`` hold
    one object per line, others an array or a ``rows`` envelope; ``position`` is the line's
    or the element's number from 0.  A record has the same texts in every form.
    """
    return _parse(files.select(F.col("file_id").cast("long"), "file_name", "body"), "file_id", keys, _of_file)


def split_payloads(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of ``parse_payloads``, and its payloads without any."""
    return (parsed.where("reason is null").drop("reason"),
            parsed.where("reason is not null").select("payload_id", "reason"))


def read_json_records(payloads: DataFrame, id_col: str = "payload_id",
                      body_col: str = "body",
                      keys: list[tuple[str, str]] = CLEAN_KEYS) -> tuple[DataFrame, DataFrame]:
    """Records of JSON payloads, and the payloads that yield none.

    A body yields records when it is one JSON array, or one object whose
    ``rows`` key holds an array; each object element is one record (position
    is its index in the array).  Returns ``(records, quarantine)`` where the
    quarantine has ``payload_id`` and ``reason``.
    """
    return split_payloads(parse_payloads(payloads, id_col, body_col, keys))


def parse_lines(lines: DataFrame, keys: list[tuple[str, str]] = ENRICHED_KEYS) -> DataFrame:
    """The non-blank lines of JSON-lines output: ``line_id``, ``run_id``, ``line_no``,
    ``line`` (null if good) and ``fields``, the object's texts."""
    stripped = strip_ws(F.col("line"))
    return (lines.where(stripped != "")
            .select("line_id", "run_id", F.col("line_no").cast("int").alias("line_no"), "line",
                    J.object_fields(stripped, keys).alias("fields"))
            .withColumn("line", F.when(~F.col("fields.is_object"), F.col("line"))))


def split_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records of ``parse_lines``, and its bad lines."""
    # Generator-based filters keep each line parsed once (a plain filter
    # would be pushed below the parse and repeat it).
    good = keep_where(parsed, F.col("fields.is_object")).select("line_id", "run_id", "line_no", "fields.*")
    return good.drop("is_object"), keep_where(parsed, ~F.col("fields.is_object")).select("line_id", "line")


def read_jsonl_records(lines: DataFrame,
                       keys: list[tuple[str, str]] = ENRICHED_KEYS) -> tuple[DataFrame, DataFrame]:
    """Good records of JSON-lines output, and the bad non-blank lines.

    Blank lines are skipped.  A line is good when, stripped, it is exactly
    one JSON object.  Returns ``(records, bad)``; ``bad`` has ``line_id`` and
    the raw ``line``.
    """
    return split_lines(parse_lines(lines, keys))


# --------------------------------------------------------------------------
# Writers
# --------------------------------------------------------------------------

def write_json_array(df: DataFrame, target: str, keys: list[tuple[str, str]],
                     chunk_rows: int = ARRAY_CHUNK_ROWS) -> None:
    """Replace the files of ``target`` by the rows as UTF-8 JSON arrays.

    Objects are serialized in the JVM (``to_json``, nulls kept, non-ASCII as
    characters).  Each partition folds its objects into arrays of at most
    ``chunk_rows`` elements, and ``maxRecordsPerFile=1`` puts every array in a
    file of its own.
    """
    objs = df.select(J.to_json_object(keys).alias("o"))

    def fold(batches):
        import pandas as pd
        buf: list[str] = []
        for b in batches:
            for o in b["o"]:
                buf.append(o)
                if len(buf) >= chunk_rows:
                    yield pd.DataFrame({"value": ["[" + ",".join(buf) + "]"]})
                    buf = []
        if buf:
            yield pd.DataFrame({"value": ["[" + ",".join(buf) + "]"]})

    arrays = objs.mapInPandas(fold, "value string")
    replace_files(df.sparkSession, target, arrays.write.option("maxRecordsPerFile", 1).text)


def read_json_array(spark: SparkSession, target: str,
                    keys: list[tuple[str, str]]) -> DataFrame:
    """Read a folder of JSON array files back as text columns; an absent one has no rows."""
    schema = T.StructType([T.StructField(key, T.StringType()) for _, key in keys])
    if not path_exists(spark, target):
        return spark.createDataFrame([], T.StructType(
            [T.StructField(col, T.StringType()) for col, _ in keys]))
    # Spark's reader of JSON over several lines reads many times the size of large arrays.
    arrays = spark.read.option("wholetext", "true").text(target)
    df = arrays.select(F.inline(F.from_json("value", T.ArrayType(schema))))
    return df.select(*[F.col(f"`{key}`").alias(col) for col, key in keys])


def write_json_lines(df: DataFrame, target: str, keys: list[tuple[str, str]]) -> None:
    """Append rows as JSON lines (one object per line, nulls written)."""
    df.select(J.to_json_object(keys).alias("value")).write.mode("append").text(target)


def read_json_lines(spark: SparkSession, target: str,
                    keys: list[tuple[str, str]]) -> DataFrame:
    """Read a JSON-lines folder back as text columns."""
    schema = T.StructType([T.StructField(key, T.StringType()) for _, key in keys])
    df = spark.read.schema(schema).json(target)
    return df.select(*[F.col(f"`{key}`").alias(col) for col, key in keys])
