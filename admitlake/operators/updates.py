"""Bringing stored applicants up to date with results that were edited later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.operators.loading import result_id

#: What an applicant may edit.  The other columns tell entries apart and never change.
EDITED = ["status", "comments", "term", "us_or_international", "degree", "gpa", "gre", "gre_v", "gre_aw"]


def update_applicants(applicants: DataFrame, records: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """``applicants`` with the edited columns of the newest record of the same result.

    ``records`` are typed applicant rows with the columns of ``order``, by which the
    greatest is the newest.  Results are told by the id in their URL; rows without one stay
    as they are.  A value that is null or empty in the newest record leaves the stored one.
    """
    newest = (records.withColumn("__result", result_id(F.col("url"))).where("__result is not null")
              .groupBy("__result").agg(F.max(F.struct(*order, *EDITED)).alias("__new")))
    # Rows without a result match nothing; keys of their own below zero spread them over the tasks.
    apart = -1 - F.pmod(F.xxhash64("p_id"), F.lit(1 << 62))
    rows = applicants.withColumn("__result", F.coalesce(result_id(F.col("url")), apart)).join(newest, "__result", "left")
    texts = {name for name, kind in applicants.dtypes if kind == "string"}
    filled = lambda c: F.nullif(F.col(f"__new.{c}"), F.lit("")) if c in texts else F.col(f"__new.{c}")
    return rows.select(*[F.coalesce(filled(c), F.col(c)).alias(c) if c in EDITED else F.col(c) for c in applicants.columns])
