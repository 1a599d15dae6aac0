"""Loading: dense ids in input order, idempotent reruns, audits, duplicates
and increments."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from admitlake.plans import load
from admitlake.plans.jobs import earlier_output, payload_records
from admitlake.sources.tables import scan_table


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix) + "/t"


def test_assign_ids_dense_in_order(spark, root):
    tables = str(root / "sf0.01")
    got = load.assign_ids(spark, tables).collect()
    stored_max = spark.read.parquet(f"{tables}/applicants.parquet").agg(F.max("p_id")).first()[0]
    ordered = sorted(got, key=lambda r: (r["payload_id"], r["position"]))
    assert [r["p_id"] for r in ordered] == list(range(stored_max + 1, stored_max + 1 + len(got)))


def test_load_applicants_appends_every_record(spark, root):
    tables = str(root / "sf0.01")
    target = fresh("load-")
    out = load.load_applicants(spark, tables, target)
    n = payload_records(spark, tables).count()
    assert out.count() == n
    assert scan_table(spark, target).count() == n


def test_idempotent_load_rerun_inserts_nothing(spark, root):
    tables = str(root / "odd")
    target = fresh("idem-")
    first = load.idempotent_load(spark, tables, target).collect()
    second = load.idempotent_load(spark, tables, target).collect()
    assert first and not second
    ids = [r["p_id"] for r in first]
    assert len(ids) == len(set(ids))
    stored = {r["p_id"] for r in spark.read.parquet(f"{tables}/applicants.parquet").collect()}
    assert not stored & set(ids)


def test_load_audit_adds_up(spark, root):
    tables = str(root / "odd")
    a = load.load_audit(spark, tables, fresh("audit-")).first()
    assert a["read"] == a["inserted"] + a["skipped_no_id"] + a["skipped_stored"] + a["skipped_repeat"]
    assert a["read"] == payload_records(spark, tables).count()
    assert a["first_ids"] == sorted(a["first_ids"]) and len(a["first_ids"]) == min(5, a["inserted"])


def test_dedupe_and_duplicates_agree(spark, root):
    tables = str(root / "odd")
    stored = spark.read.parquet(f"{tables}/applicants.parquet")
    kept = load.dedupe_applicants(spark, tables)
    dups = load.duplicate_loads(spark, tables).collect()
    assert stored.count() - kept.count() == sum(r["copies"] - 1 for r in dups)
    kept_ids = {r["p_id"] for r in kept.collect()}
    for r in dups:
        assert r["p_ids"][0] in kept_ids and not set(r["p_ids"][1:]) & kept_ids


def test_only_new_and_merge(spark, root):
    tables = str(root / "sf0.01")
    new = load.only_new(spark, tables).count()
    merged = load.merge_increment(spark, tables, fresh("merge-"))
    assert merged.filter("origin = 'new'").count() == new
    assert merged.filter("origin = 'earlier'").count() == earlier_output(spark, tables).count()


def _strip(v):
    return (v or "").strip()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_new_by_brute_force(spark, root, folder):
    tables = str(root / folder)
    incoming = payload_records(spark, tables).collect()
    earlier = earlier_output(spark, tables).collect()
    keys = {(_strip(r["url"]), _strip(r["date_added"]), _strip(r["program"])) for r in earlier}
    want = sorted((r["payload_id"], r["position"]) for r in incoming
                  if (_strip(r["url"]), _strip(r["date_added"]), _strip(r["program"])) not in keys)
    got = sorted((r["payload_id"], r["position"]) for r in load.only_new(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_loads_by_brute_force(spark, root, folder):
    import collections
    tables = str(root / folder)
    rows = spark.read.parquet(f"{tables}/applicants.parquet").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[(r["url"], r["date_added"], r["program"])].append(r)
    others = [c for c in rows[0].asDict() if c not in ("p_id", "url", "date_added", "program")]
    want = {}
    for k, g in groups.items():
        if len(g) >= 2:
            differing = len({tuple(r[c] for c in others) for r in g}) > 1
            want[tuple(sorted(r["p_id"] for r in g))] = (k, len(g), differing)
    got = {tuple(r["p_ids"]): ((r["url"], r["date_added"], r["program"]), r["copies"], r["differing"])
           for r in load.duplicate_loads(spark, tables).collect()}
    assert got == want


def test_append_then_scan_round_trip(spark, root):
    from admitlake.plans import jobs
    tables = str(root / "odd")
    back = jobs.append_table(spark, tables, fresh("append-"))
    stored = jobs.scan_table(spark, tables)
    assert back.schema == stored.schema
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
