"""Loading and incremental jobs over a folder of stored tables.

The stored ``applicants`` file of the folder is treated as the read-only
part of the table; rows these jobs append go to a new folder under the
session's shared folder (or to ``target``), which scans of the table include.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.frames import broadcast_if_small
from admitlake.operators import cleaning as C
from admitlake.operators import loading as L
from admitlake.operators import names as N
from admitlake.operators import extraction as X
from admitlake.operators import updates
from admitlake.plans import extract, standardize
from admitlake.streaming import jobs as SJ
from admitlake.plans.jobs import earlier_output, payload_records, read, read_output_files
from admitlake.schemas import APPLICANTS, CLEAN_COLUMNS, ENRICHED_KEYS, RAW_KEYS
from admitlake.session import fresh_dir, table_path
from admitlake.sources import json_records as JR
from admitlake.sources.tables import TableRef, materialize, replace_table, scan_table


def applicants_table(spark: SparkSession, tables_dir: str, target: str | None = None) -> TableRef:
    """The folder's applicants as the read-only part of a table appended to
    ``target`` (a new folder under the shared folder by default)."""
    return TableRef(target or fresh_dir(spark, "tables/applicants"),
                    (table_path(tables_dir, "applicants"),))


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, table_path(tables_dir, "applicants"))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for the payload records, continuing after the stored maximum."""
    records = payload_records(spark, tables_dir).select("payload_id", "position")
    return L.assign_ids(records, stored(spark, tables_dir), ["payload_id", "position"]).select(
        "payload_id", "position", "p_id")


def load_applicants(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append every payload record, typed and numbered, to the applicants table."""
    table = applicants_table(spark, tables_dir, target)
    return L.load_applicants(spark, payload_records(spark, tables_dir, ENRICHED_KEYS), table)


def load_output_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Append the entries of earlier standardizer output files that are not stored yet."""
    table = applicants_table(spark, tables_dir, target)
    return L.load_new_entries(spark, read_output_files(spark, tables_dir), table)


def restandardize_applicants(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The applicants table with mended standardized names, written in place of ``target``."""
    mended = N.restandardize(stored(spark, tables_dir), standardize.vocab(spark, tables_dir))
    return replace_table(spark, mended, target or fresh_dir(spark, "tables/restandardized"))


def update_applicants(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The applicants table with results edited since they were loaded, written in place of ``target``."""
    order = ("written_at", "file_id", "position")
    files = broadcast_if_small(read(spark, tables_dir, "output_files").select(F.col("file_id").cast("long"), "written_at"))
    records = C.type_applicants(read_output_files(spark, tables_dir).join(files, "file_id"), keep=list(order))
    return replace_table(spark, updates.update_applicants(stored(spark, tables_dir), records, order),
                         target or fresh_dir(spark, "tables/updated"))


def _idempotent(spark: SparkSession, tables_dir: str, target: str | None):
    table = applicants_table(spark, tables_dir, target)
    audit_to = f"{table.write_path}_audit"
    return L.idempotent_load(spark, payload_records(spark, tables_dir, ENRICHED_KEYS), table, audit_to)


def idempotent_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Insert payload records keyed by the id in their URL, skipping known ids."""
    return _idempotent(spark, tables_dir, target)[0]


def load_audit(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The audit row of one idempotent load of the payload records."""
    return _idempotent(spark, tables_dir, target)[1]


def dedupe_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored applicants with re-inserted copies of an entry removed."""
    return L.dedupe_applicants(stored(spark, tables_dir))


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry keys stored more than once."""
    return L.duplicate_loads(stored(spark, tables_dir))


def only_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload records not yet in the earlier standardizer output."""
    new = L.only_new(payload_records(spark, tables_dir), earlier_output(spark, tables_dir))
    return new.select("payload_id", "position")


def merge_increment(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Earlier output followed by the standardized new records, written as one array."""
    earlier = earlier_output(spark, tables_dir)
    new = L.only_new(payload_records(spark, tables_dir), earlier)
    enriched = N.enrich_entries(new, standardize.vocab(spark, tables_dir))
    names = ["llm_generated_program", "llm_generated_university"]
    old = earlier.select(F.lit("earlier").alias("origin"), F.col("line_id").alias("source_id"),
                         F.lit(None).cast("int").alias("position"), *CLEAN_COLUMNS, *names)
    fresh = enriched.select(F.lit("new").alias("origin"), F.col("payload_id").alias("source_id"),
                            F.col("position").cast("int"), *CLEAN_COLUMNS, *names)
    merged = materialize(spark, old.unionByName(fresh), "stage/merged")
    JR.write_json_array(merged, target or fresh_dir(spark, "merged"), ENRICHED_KEYS)
    return merged


def refresh_batch(spark: SparkSession, entries: DataFrame, vocab: DataFrame, table: TableRef,
                  base: TableRef | None = None, locked: bool = False,
                  stage_at: str | None = None) -> DataFrame:
    """Clean, standardize and type raw entries (page_id, entry_no, raw keys),
    drop those already stored (in ``base``, by default the whole table),
    number the rest in page order after the table's maximum and append them
    (exactly once per ``stage_at`` folder, see ``loading.load_batch``)."""
    keep = ["page_id", "entry_no"]
    cleaned = C.clean_entries(entries.select(*keep, *RAW_KEYS), keep=keep)
    enriched = N.enrich_entries(cleaned, vocab)
    typed = C.type_applicants(enriched, keep=keep)

    def build(stored_rows: DataFrame) -> DataFrame:
        known = stored_rows if base is None else base.scan(spark)
        new = L.not_stored(typed, known)
        return L.assign_ids(new, stored_rows, keep)

    return L.load_batch(spark, table, build, "refresh", locked, stage_at)


def refresh_applicants(spark: SparkSession, tables_dir: str, target: str | None = None,
                       budget: int | None = None) -> DataFrame:
    """Stored pages to new typed applicant rows appended to the table; with a
    ``budget``, only the first pages that hold so many entries."""
    table = applicants_table(spark, tables_dir, target)
    entries = extract.scrape_entries(spark, tables_dir, budget=budget)
    return refresh_batch(spark, entries, standardize.vocab(spark, tables_dir), table)


def stream_outcome_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running decision-category counts over the applicants table read as a stream."""
    work = work or fresh_dir(spark, "streams/outcome-counts")
    return SJ.stream_outcome_counts(spark, table_path(tables_dir, "applicants"), f"{work}/out",
                                    f"{work}/checkpoint", APPLICANTS)


def resume_enrichment(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Payload records enriched micro-batch by micro-batch, resumable."""
    work = work or fresh_dir(spark, "streams/enrichment")
    schema = spark.read.parquet(table_path(tables_dir, "entry_payloads")).schema
    return SJ.resume_enrichment(spark, table_path(tables_dir, "entry_payloads"),
                                standardize.vocab(spark, tables_dir), f"{work}/out",
                                f"{work}/checkpoint", schema)


def stream_refresh_applicants(spark: SparkSession, tables_dir: str, work: str | None = None,
                              budget: int | None = None, source: str | None = None) -> DataFrame:
    """The applicants table refreshed from listing pages read as a stream
    (the stored pages, or the folder ``source`` new page files arrive in);
    a budget, if given, spans all micro-batches."""
    work = work or fresh_dir(spark, "streams/refresh")
    table = applicants_table(spark, tables_dir, f"{work}/table")
    rules = extract.crawl_rules(spark, tables_dir)
    vocab = standardize.vocab(spark, tables_dir)
    schema = spark.read.parquet(table_path(tables_dir, "listing_pages")).schema

    def refresh(pages: DataFrame, base: TableRef, tbl: TableRef, locked: bool,
                state: str | None, stage_at: str) -> str:
        stage = lambda df: materialize(spark, df, "stage/stream-pages")
        if budget is None:
            refresh_batch(spark, X.scrape(pages, rules, budget=None, stage=stage), vocab, tbl, base, locked, stage_at)
            return json.dumps({"entries": 0, "stopped": False})
        # The page budget carries over from batch to batch, so pages arriving
        # in page order are capped as one refresh over all of them would be.
        start = X.BudgetState(**json.loads(state)) if state else X.BudgetState()
        entries, after = X.scrape_continued(
            pages, rules, start, budget=budget, stage=stage)
        refresh_batch(spark, entries, vocab, tbl, base, locked, stage_at)
        return json.dumps({"entries": after.entries, "stopped": after.stopped})

    return SJ.stream_refresh(spark, source or table_path(tables_dir, "listing_pages"), schema, table,
                             refresh, f"{work}/checkpoint")
