"""Judging the jobs by their own data: is the model worth running, does extraction still work?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.frames import broadcast_if_small
from admitlake.functions.text import normalize_text as norm
from admitlake.operators import extraction as X
from admitlake.operators import names as N
from admitlake.operators.analytics import pct
from admitlake.schemas import RAW_KEYS
from admitlake.session import shared_dir


def _standard_names(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """``kind``, ``raw``, its standardized ``name``, and whether that is ``known`` to the vocabulary."""
    found = None
    for kind, standardize in (("program", N.standardize_programs), ("university", N.standardize_universities)):
        entries = N.vocabulary(vocab, kind)
        names = standardize(raw.where(F.col("kind") == kind), entries, col="raw").select(
            "raw", F.col(f"standardized_{kind}").alias("name"))
        names = names.join(entries.withColumn("known", F.lit(True)), "name", "left").select(
            F.lit(kind).alias("kind"), "raw", "name", F.coalesce("known", F.lit(False)).alias("known"))
        found = names if found is None else found.union(names)
    return found


def compare_name_sources(replies: DataFrame, vocab: DataFrame) -> DataFrame:
    """How the names read from model replies differ from those of the rule split.

    Per kind, pair of standardized names and verdict: ``n`` replies to ``texts`` distinct
    program texts.  The verdict is ``unreadable`` (the reply gave no names), ``same``,
    ``model`` or ``rule`` (only that name is in the vocabulary), or ``open``.
    """
    shared_dir(replies.sparkSession)
    # Equal replies to a text are read once.
    asked = replies.groupBy("program_text", "reply").agg(F.count("*").alias("n")).withColumn("asked", F.struct("program_text", "n"))
    text = F.col("asked.program_text")
    both = F.array(
        F.struct(F.lit("program").alias("kind"), F.col("program").alias("model"), N.split_program(text).alias("rule")),
        F.struct(F.lit("university").alias("kind"), F.col("university").alias("model"), N.split_university(text).alias("rule")))
    rows = N.resolve_replies(asked, id_col="asked").select("asked.*", "fallback", F.inline(both)).checkpoint()

    raw = rows.select("kind", F.explode(F.array("model", "rule")).alias("raw")).distinct()
    names = broadcast_if_small(_standard_names(raw, vocab).checkpoint())
    for side in ("model", "rule"):
        rows = rows.join(names.toDF("kind", side, f"{side}_name", f"{side}_known"), ["kind", side])
    verdict = (F.when(F.col("fallback"), "unreadable").when(F.col("model_name") == F.col("rule_name"), "same")
               .when(F.col("model_known") & ~F.col("rule_known"), "model")
               .when(F.col("rule_known") & ~F.col("model_known"), "rule").otherwise("open"))
    group = ["kind", "rule_name", "model_name", "verdict"]
    by_text = rows.withColumn("verdict", verdict).groupBy(*group, "program_text").agg(F.sum("n").alias("n"))
    return by_text.groupBy(*group).agg(F.sum("n").alias("n"), F.count("*").alias("texts"))


def verdict_shares(compared: DataFrame) -> DataFrame:
    """Percent of the replies per kind and verdict."""
    counts = compared.groupBy("kind", "verdict").agg(F.sum("n").alias("n"))
    total = counts.withColumn("total", F.sum("n").over(Window.partitionBy("kind")))
    return total.select("kind", "verdict", "n", pct("n", "total").alias("pct"))


def extraction_health(pages: DataFrame) -> DataFrame:
    """Per week of fetching and raw field, the share of entries that have it filled.

    ``change`` is the difference to the latest earlier week with entries: a sudden fall
    shows that the site's markup changed.  Weeks start on Monday, in UTC.
    """
    entries = X.stitch_entries(X.stitched(X.page_rows(pages))).withColumnRenamed("link", "applicant_url")
    entries = entries.withColumns(dict(zip(X.BADGE_FIELDS, X.badge_columns(F.col("badges")))))
    per_page = entries.groupBy("page_id").agg(
        F.count("*").alias("entries"), *[F.count_if(norm(F.col(k)) != "").alias(k) for k in RAW_KEYS])
    day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    weekly = (pages.select("page_id", F.trunc(day, "week").alias("week")).join(per_page, "page_id", "left")
              .groupBy("week").agg(F.count("*").alias("pages"), total("entries"), *[total(k) for k in RAW_KEYS]))
    fields = F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).alias("filled")) for k in RAW_KEYS])
    rows = weekly.select("week", "pages", "entries", F.inline(fields)).withColumn(
        "pct", F.when(F.col("entries") > 0, pct("filled", "entries")))
    earlier = Window.partitionBy("field").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    change = F.round(F.col("pct") - F.last("pct", ignorenulls=True).over(earlier), 2)
    return rows.select("week", "field", "pages", "entries", "filled", "pct", change.alias("change"))
