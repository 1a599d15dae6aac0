"""Text expressions: stripping, HTML character references, title case."""

from __future__ import annotations

import functools
import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Unicode white space as Python's str.strip sees it (Java's Unicode \s plus
# the four ASCII separator controls).
WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{WS}+|{WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends (Python ``str.strip``)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def collapse_ws(c: Column) -> Column:
    """Turn every run of Unicode white space into one space."""
    return F.regexp_replace(c, rf"(?U){WS}+", " ")


@pandas_udf(T.StringType())
def _unescape_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def unescape_html(c: Column) -> Column:
    """Decode named, decimal and hex character references by HTML5 rules.

    HTML5 defines over two thousand named references, so decoding runs as an
    Arrow-batched pandas UDF.  Spark evaluates such a UDF for every row even
    inside a condition, so only texts containing ``&`` are handed to it; the
    rest travel as nulls, which cost next to nothing in an Arrow batch.
    """
    return F.coalesce(_unescape_batch(F.when(c.contains("&"), c)), c)


def normalize_text(c: Column) -> Column:
    """Null to empty, decode character references once, then strip."""
    return strip_ws(unescape_html(F.coalesce(c, F.lit(""))))


# Python's "cased" characters: upper-case, lower-case and title-case letters.
# Other letters (CJK, Arabic, ...) behave like punctuation in title casing.
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"


@functools.cache
def _title_exceptions() -> dict[str, str]:
    """Characters whose title case is not their upper case (for example
    ``ß`` -> ``Ss``, ``ǆ`` -> ``ǅ``), derived from Python's Unicode tables."""
    out = {}
    for code in range(0x110000):
        if 0xD800 <= code < 0xE000:
            continue
        ch = chr(code)
        if ch.title() != ch.upper():
            out[ch] = ch.title()
    return out


def title_case(c: Column) -> Column:
    """Python ``str.title``: a cased letter after a non-cased character is
    title-cased, later ones lower-cased.

    The text is cut into runs of cased letters and runs of anything else.
    Each cased run gets its first letter's title case (its upper case but
    for the few letters whose title case differs) and then the matching
    stretch of the whole text lower-cased, so context rules such as the
    Greek final sigma see the whole text.  Lower-casing keeps positions for
    every letter but ``İ``, which grows; a text holding it lower-cases each
    run on its own instead.

    The text and its lower case are bound once (a one-element array), and
    the runs are folded left to right carrying their start position, so
    each row is scanned a fixed number of times.
    """
    exceptions = F.create_map(*[F.lit(x) for kv in _title_exceptions().items() for x in kv])

    def titled(s: Column) -> Column:
        t, low, table = s["t"], s["low"], s["ex"]

        def head(p: Column) -> Column:
            first = F.substring(p, 1, 1)
            return F.coalesce(F.try_element_at(table, first), F.upper(first))

        aligned = ~t.contains("\u0130")
        pieces = F.regexp_extract_all(t, F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)

        def step(acc: Column, p: Column) -> Column:
            rest = F.when(aligned, F.substring(low, acc["pos"] + 1, F.length(p) - 1)).otherwise(
                F.substring(F.lower(p), F.length(F.lower(F.substring(p, 1, 1))) + 1, 1 << 30))
            piece = F.when(p.rlike(f"^[{_CASED}]"), F.concat(head(p), rest)).otherwise(p)
            return F.struct((acc["pos"] + F.length(p)).alias("pos"),
                            F.concat(acc["out"], piece).alias("out"))

        start = F.struct(F.lit(1).alias("pos"), F.lit("").alias("out"))
        return F.aggregate(pieces, start, step)["out"]

    def ascii_titled(t: Column) -> Column:
        # Plain ASCII has no uncased letters, special title cases or
        # context rules: upper-case the first letter of each letter run.
        runs = F.regexp_extract_all(t, F.lit("([A-Za-z]+|[^A-Za-z]+)"), 1)
        return F.array_join(F.transform(runs, lambda p: F.when(
            p.rlike("^[A-Za-z]"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))).otherwise(p)), "")

    def either(s: Column) -> Column:
        t = s["t"]
        return F.when(t.rlike("^[\\x00-\\x7f]*$"), ascii_titled(t)).otherwise(titled(s))

    bound = F.array(F.struct(c.alias("t"), F.lower(c).alias("low"), exceptions.alias("ex")))
    return F.get(F.transform(bound, either), 0)


def lower_word_of(c: Column) -> Column:
    """Change the whole word ``Of`` to ``of`` (for university names)."""
    return F.regexp_replace(c, r"\bOf\b", "of")


def strip_tags(c: Column) -> Column:
    """Remove HTML tags (``<`` then a letter, ``/`` or ``!``, up to ``>``) and
    standardize white space; null stays null."""
    no_tags = F.regexp_replace(c, r"<[A-Za-z/!][^>]*>", "")
    return strip_ws(collapse_ws(no_tags))
