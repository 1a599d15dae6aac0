"""Quality rules: repetition inside a document, and lines that recur all over a host.

Menus, notices and footers stand on many of a host's documents.  Lines are
normalised and hashed, and the distinct texts that hold each are counted per host.
Lines above the limits are removed, and a document that they made up is rejected.
A popular text comes in many near copies, whose lines are as frequent.  They stay: a
line is removed only if most of the texts that hold it differ in the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.frames import broadcast_if_small
from admitlake.llm.text import _WHITE, GAP, WORD, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: A line belongs to the host if at least so many of its texts hold it, and this share of them.
LINE_TEXTS = 10
LINE_SHARE = 0.02
#: A line of fewer characters, normalised, may end many sentences by chance: it needs a greater share.
LINE_CHARS = 25
SHORT_LINE_SHARE = 0.2


def _lines(text: Column) -> Column:
    """Lines with at least one word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_WHITE)) != "")


def _line_hashes(lines: Column) -> Column:
    """Equal for lines that differ in case, digits or white space only; odd for long lines, null for blank ones."""
    plain = F.transform(lines, lambda x: F.regexp_replace(F.lower(F.btrim(x, F.lit(_WHITE))), r"[\x20\x09-\x0D]+|\d+", "0"))
    return F.transform(plain, lambda x: F.when(x != "", F.shiftleft(F.xxhash64(x), 1) + (F.length(x) >= LINE_CHARS).cast("long")))


def with_repeated_words(df: DataFrame, found: str, out: str, size: int = REPEAT_WINDOW) -> DataFrame:
    """Add the number of words inside runs of ``size`` words that a text holds twice or more.

    ``found`` names the column of words.  Each step is a column, so that it is computed once.
    """
    after = lambda items: F.slice(items, F.lit(2), F.greatest(F.size(items), F.lit(1)))
    runs = F.when(F.size(found) >= size, F.transform(
        F.sequence(F.lit(1), F.size(found) - size + 1), lambda i: F.xxhash64(F.slice(found, i, F.lit(size)))))
    # Most texts repeat nothing.  In the others, equal runs are neighbours in hash order.
    ranked = F.when(F.size(F.array_distinct("__runs")) < F.size("__runs"), F.sort_array(
        F.transform("__runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))))
    pairs = F.zip_with("__ranked", after(F.col("__ranked")), lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    covered = F.aggregate(F.zip_with("__starts", after(F.col("__starts")), lambda a, b: F.least(
        F.coalesce(b - a, F.lit(size)), F.lit(size))), F.lit(0), lambda total, x: total + x)
    return (df.withColumn("__runs", runs).withColumn("__ranked", ranked).withColumn("__starts", starts)
            .withColumn(out, F.coalesce(covered, F.lit(0)).cast("long")).drop("__runs", "__ranked", "__starts"))


def _sketch(text: Column) -> Column:
    """The least hash of two neighbouring words: equal for most near copies, and for few other texts."""
    hashes = F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))
    # As an array's item, the hashes stand once in the plan and are computed once.
    return F.transform(F.array(hashes), lambda h: F.array_min(
        F.zip_with(h, F.slice(h, F.lit(2), F.greatest(F.size(h), F.lit(1))), lambda a, b: F.xxhash64(a, b))))[0]


def host_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Where each text has lines above the limits, if it has any.

    Returns ``host`` and ``copy`` (hashes of the host and the text) and ``common`` (the
    lines' places from 0), one row for all copies of a text in a host.  Copies count once.
    """
    texts = docs.select(F.xxhash64(host).alias("host"), F.xxhash64("text").alias("copy"), _sketch(F.col("text")).alias("sketch"),
                        _line_hashes(F.split(F.coalesce("text", F.lit("")), "\n")).alias("lines")).checkpoint()
    # A null line stands for the text itself, so that one pass counts lines and texts.
    held = texts.select("host", "copy", "sketch", F.explode(F.concat(
        F.array_distinct(F.filter("lines", lambda x: x.isNotNull())), F.array(F.lit(None).cast("long")))).alias("line")).distinct()
    counts = (held.groupBy("host", "line", "sketch").count().groupBy("host", "line")
              .agg(F.sum("count").alias("count"), F.max("count").alias("alike")).where(F.col("count") >= LINE_TEXTS))
    every = counts.where("line is null").select("host", F.col("count").alias("texts"))
    share = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, LINE_SHARE).otherwise(SHORT_LINE_SHARE)
    frequent = (counts.where("line is not null and 2 * alike <= count").join(every, "host")
                .where(F.col("count") >= share * F.col("texts")).select("host", "line").checkpoint())
    return (texts.select("host", "copy", F.posexplode("lines").alias("at", "line"))
            .join(broadcast_if_small(frequent), ["host", "line"], "left_semi")
            .groupBy("host", "copy").agg(F.collect_set("at").alias("common")))


def apply_rules(docs: DataFrame, host: str = "source", verdict: str = "quality") -> DataFrame:
    """Judge every document and remove its host's recurring lines.

    ``docs`` needs ``text`` and the ``host`` column.  Returns all rows and columns with
    those lines gone from ``text``, and a column named ``verdict`` (replaced if there is one)
    with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    and ``base_failed`` of the text as it was, ``n_host_lines`` removed from it and
    ``kept``: false for fewer than ``MIN_WORDS`` words, before or after, or too many
    repeated ones.  A null text has no words and fails.  Null is a host like others.
    Each of several equal rows is judged alike.  An empty table gives an empty one.
    """
    lists = broadcast_if_small(host_lines(docs, host).toDF("__host", "__copy", "__common").checkpoint())
    text = F.coalesce("text", F.lit(""))
    common = F.coalesce("__common", F.array().cast("array<int>"))
    own = lambda line, at: ~F.array_contains("__common", at)
    rest = F.when(F.size(common) == 0, F.col("text")).otherwise(F.array_join(F.filter(F.split(text, "\n"), own), "\n"))
    judged = (docs.drop(verdict).withColumns({"__key": F.xxhash64(host), "__text": F.xxhash64("text")})
              .join(lists, (F.col("__key") == F.col("__host")) & (F.col("__text") == F.col("__copy")), "left")
              .withColumns({"__words": words(F.col("text")), "__lines": _lines(F.col("text")), "__rest": rest}))
    length = lambda chars: F.length(F.translate(text, chars, "")).cast("long")
    judged = with_repeated_words(judged, "__words", "__repeat").withColumns({
        "__n": F.size("__words").cast("long"), "__left": F.size(F.split("__rest", "\n"))})
    failed = (F.col("__n") < MIN_WORDS) | (100 * F.col("__repeat") > MAX_REPEAT_PERCENT * F.col("__n"))
    removed = F.size(F.split(text, "\n")) - F.coalesce("__left", F.lit(1))
    depleted = (removed > 0) & ~F.rlike(F.coalesce("__rest", F.lit("")), F.lit(f"^(?:{GAP})?+(?:{WORD}+{GAP}+){{{MIN_WORDS - 1}}}{WORD}"))
    # Emitted by a generator, the verdict is computed once: filters on it stay above,
    # instead of being copied, with all that they are made of, below.
    found = F.explode(F.array(F.struct(
        F.col("__n").alias("n_words"), length(_WHITE).alias("word_chars"),
        (F.length(text) - length(SYMBOLS)).alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.col("__repeat").alias("n_repeat_words"), failed.alias("base_failed"),
        removed.cast("long").alias("n_host_lines"), (~failed & ~depleted).alias("kept"),
    ))).alias(verdict)
    return judged.select(*[F.col("__rest").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.drop(verdict).columns], found)
