"""Judging pages by address: host rules, and trust that spreads over the link graph.

Pages that no rule fits are judged by their host.  Trust starts at hosts with allowed
pages and follows links; distrust starts at hosts with blocked pages and goes against
links, to those that point there.  Both are personalised PageRanks over host edges.  A
host is also linked, both ways, with the domain above it, whose owner it shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.frames import broadcast_if_small
from admitlake.llm.copies import lower_ascii

#: Host and path that a rule covers, and its verdict.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
FOLLOW = 0.85
#: Scores are final when a pass moves less than this share of them and reaches no new host.
TOLERANCE = 0.002
#: A host is blocked if distrust is more than this share of what reaches it.
BLOCK_SHARE = 0.5

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that covers the address, as ``rule`` and ``verdict``, or null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits)


def host_edges(pages: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``weight``: pages of host a that link to host b, and domains.

    ``pages`` has ``host`` and ``links``, the distinct hosts that the page links to.
    """
    links = (pages.select(F.col("host").alias("a"), F.explode("links").alias("b"))
             .groupBy("a", "b").agg(F.count("*").cast("double").alias("weight")))
    hosts = links.select("a").union(links.select("b")).union(pages.select("host")).where("a != ''").distinct()
    labels = F.split("a", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = (hosts.where(F.size(labels) > 2).select(F.explode(F.arrays_zip(
        F.slice(above, F.lit(1), F.size(above) - 1).alias("a"), F.slice(above, F.lit(2), F.size(above)).alias("b"))).alias("x"))
        .select("x.a", "x.b").where("b is not null").distinct())
    family = steps.union(steps.select("b", "a")).withColumn("weight", F.lit(1.0))
    return links.where("a != '' and a != b").union(family).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def host_scores(pages: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, each adding up to at most 1 over all hosts.

    ``pages`` has ``host``, ``links`` and ``verdict`` (null where no rule fits).
    """
    edges = host_edges(pages).checkpoint()
    both = edges.select(F.lit("allow").alias("kind"), "a", "b", "weight").union(
        edges.select(F.lit("block"), F.col("b"), F.col("a"), "weight"))
    out = both.groupBy("kind", "a").agg(F.sum("weight").alias("out"))
    moves = both.join(out, ["kind", "a"]).select("kind", "a", "b", (follow * F.col("weight") / F.col("out")).alias("part")).checkpoint()
    seeds = pages.where("verdict is not null").groupBy(F.col("verdict").alias("kind"), F.col("host").alias("a")).count()
    total = seeds.groupBy("kind").agg(F.sum("count").alias("total"))
    seeds = seeds.join(total, "kind").select("kind", "a", (F.col("count") / F.col("total")).alias("seed")).checkpoint()
    # What has just arrived at a host adds to its rank and moves on in the next pass.  A move
    # without a part keeps the rank where it is, so that a pass is one join and one shuffle.
    # Each shuffle or broadcast takes memory on the driver for a while.
    ranks = seeds.select("kind", "a", ((1 - follow) * F.col("seed")).alias("rank"), ((1 - follow) * F.col("seed")).alias("fresh"))
    hosts = moves.select("kind", "a").union(moves.select("kind", "b")).union(seeds.select("kind", "a")).distinct()
    moves = moves.union(hosts.select("kind", "a", "a", F.lit(None).cast("double"))).checkpoint()
    while True:
        for _ in range(3):
            ranks = (moves.join(ranks.hint("merge"), ["kind", "a"])
                     .select("kind", F.col("b").alias("a"), F.when(F.col("part").isNull(), F.col("rank")).alias("rank"),
                             F.coalesce(F.col("part") * F.col("fresh"), F.lit(0.0)).alias("fresh"))
                     .groupBy("kind", "a").agg(F.sum("rank").alias("before"), F.sum("fresh").alias("fresh"))
                     .select("kind", "a", (F.coalesce("before", F.lit(0.0)) + F.col("fresh")).alias("rank"), "fresh",
                             F.col("before").isNull().alias("new")))
        ranks = ranks.checkpoint()
        moved, new = ranks.agg(F.sum("fresh"), F.count_if("new")).first()
        if (moved or 0) < tolerance and not new:
            break
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy(F.col("a").alias("host")).agg(score("allow").alias("trust"), score("block").alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
                block_share: float = BLOCK_SHARE) -> DataFrame:
    """Allow or block every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    or null), ``verdict``, ``trust`` and ``distrust``.  A url that is null or without
    ``://`` has an empty host.  Hosts that neither score reaches are allowed.  Repeated rows
    weigh as often as they come.  An empty table gives an empty one.
    """
    linked = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        F.array_distinct(F.transform(linked, lower_ascii)).alias("links"))
    read = read.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).checkpoint()
    scores = broadcast_if_small(host_scores(read.select("host", "links", "fit.verdict")).checkpoint()).withColumnRenamed("host", "of")
    by_host = F.when(F.col("distrust") > block_share * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return read.join(scores, F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", by_host).alias("verdict"), "trust", "distrust")
