"""Stream jobs: a run resumed after more input arrives equals one batch run,
and a rerun adds nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from admitlake.operators import analytics as A
from admitlake.plans import load, standardize
from admitlake.schemas import APPLICANTS
from admitlake.sources.tables import writer_lock
from admitlake.streaming import jobs as SJ


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_outcome_counts_equal_batch(spark, root):
    tables = str(root / "odd")
    work = tempfile.mkdtemp(prefix="counts-")
    got = SJ.stream_outcome_counts(spark, f"{tables}/applicants.parquet", f"{work}/out",
                                   f"{work}/checkpoint", APPLICANTS)
    rows = spark.read.parquet(f"{tables}/applicants.parquet").filter(F.col("status").isNotNull())
    want = rows.groupBy(A.status_category().alias("category")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    assert same(got, want)
    again = SJ.stream_outcome_counts(spark, f"{tables}/applicants.parquet", f"{work}/out",
                                     f"{work}/checkpoint", APPLICANTS)
    assert same(again, want)


def test_stream_refresh_equals_one_refresh(spark, root):
    tables = str(root / "sf0.001")
    work = tempfile.mkdtemp(prefix="srefresh-")
    streamed = load.stream_refresh_applicants(spark, tables, work)
    once = load.refresh_applicants(spark, tables, tempfile.mkdtemp(prefix="refresh-") + "/t")
    cols = [c for c in once.columns if c != "p_id"]
    assert same(streamed.select(*cols), once.select(*cols))
    stored_max = spark.read.parquet(f"{tables}/applicants.parquet").agg(F.max("p_id")).first()[0]
    ids = [r["p_id"] for r in streamed.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > stored_max
    rerun = load.stream_refresh_applicants(spark, tables, work)
    assert rerun.count() == streamed.count()


def test_stream_refresh_goes_on_after_a_stop_inside_a_batch(spark, root):
    tables = str(root / "sf0.001")
    work = tempfile.mkdtemp(prefix="stopped-")
    left = writer_lock(spark, f"{work}/table", owner=f"{work}/checkpoint")
    left.__enter__()        # never left, as by a driver that was killed
    with pytest.raises(TimeoutError), writer_lock(spark, f"{work}/table", wait_s=0, owner="another"):
        pass
    rows = load.stream_refresh_applicants(spark, tables, work)
    once = load.refresh_applicants(spark, tables, tempfile.mkdtemp(prefix="refresh-") + "/t")
    assert once.count() > 0 and same(rows.drop("p_id"), once.drop("p_id"))
    with writer_lock(spark, f"{work}/table", wait_s=0):
        pass                # the stream has freed the lock


def test_small_files_share_a_batch(spark, root):
    tables = str(root / "sf0.001")
    payloads = spark.read.parquet(f"{tables}/entry_payloads.parquet")
    work = tempfile.mkdtemp(prefix="shared-")
    payloads.repartition(3).write.parquet(f"{work}/source")
    SJ.resume_enrichment(spark, f"{work}/source", standardize.vocab(spark, tables), f"{work}/out",
                         f"{work}/checkpoint", payloads.schema)
    assert len(SJ._batch_folders(spark, f"{work}/out")) == 1
