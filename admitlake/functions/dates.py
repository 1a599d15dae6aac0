"""Mixed-format date text to ISO ``yyyy-mm-dd`` text, as JVM expressions.

Accepted shapes, each filling the whole (already stripped) text:

1. ``yyyy-mm-dd`` - returned as it is, unchecked;
2. ``m/d/y`` with a 2-4 digit year, two digits meaning 20yy;
3. ``Month d`` optionally followed by a comma and ``yyyy``;
4. ``d Month`` optionally followed by white space and ``yyyy``.

A month word has 3-12 ASCII letters, any case; only its first three count.
Shapes 2-4 need month 1-12 and day 1-31, not a real calendar date.  A missing
year takes the fallback year, else the result is empty; so is any other text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode white space (Python's ``\s``), written without the Unicode flag so
# that digit classes stay ASCII.
SP = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Month abbreviations, January first.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
          "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2,4})$"
_MONTH_DAY = rf"^([A-Za-z]{{3,12}}){SP}+([0-9]{{1,2}})(?:,{SP}*([0-9]{{4}}))?$"
_DAY_MONTH = rf"^([0-9]{{1,2}}){SP}+([A-Za-z]{{3,12}})(?:{SP}*([0-9]{{4}}))?$"


def _month_no(word: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTHS])
    return F.array_position(months, F.upper(F.substring(word, 1, 3))).cast("int")


def _fmt(y: Column, m: Column, d: Column) -> Column:
    ok = y.isNotNull() & m.between(1, 12) & d.between(1, 31)
    return F.when(ok, F.format_string("%04d-%02d-%02d", y, m, d)).otherwise(F.lit(""))


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _prepared(text: Column) -> Column:
    """Text with a lower-case ordinal suffix after a digit removed."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([0-9])(st|nd|rd|th)", "$1")


def _fallback(fallback_year: Column | str | None) -> Column:
    if fallback_year is None:
        fb = F.lit(None).cast("string")
    elif isinstance(fallback_year, str):
        fb = F.lit(fallback_year)
    else:
        fb = fallback_year
    return F.when(fb != "", _int(fb))


def _iso_of_prepared(s: Column, fb_year: Column) -> Column:
    sy = F.regexp_extract(s, _SLASH, 3)
    slash = _fmt(
        F.when(F.length(sy) == 2, _int(sy) + 2000).otherwise(_int(sy)),
        _int(F.regexp_extract(s, _SLASH, 1)),
        _int(F.regexp_extract(s, _SLASH, 2)))

    def worded(pattern: str, month_grp: int, day_grp: int) -> Column:
        y = F.regexp_extract(s, pattern, 3)
        year = F.when(y != "", _int(y)).otherwise(fb_year)
        return _fmt(year, _month_no(F.regexp_extract(s, pattern, month_grp)),
                    _int(F.regexp_extract(s, pattern, day_grp)))

    return (F.when(s.rlike(_ISO), s)
            .when(s.rlike(_SLASH), slash)
            .when(s.rlike(_MONTH_DAY), worded(_MONTH_DAY, 1, 2))
            .when(s.rlike(_DAY_MONTH), worded(_DAY_MONTH, 2, 1))
            .otherwise(F.lit("")))


def iso_date(text: Column, fallback_year: Column | str | None = None) -> Column:
    """ISO date text of ``text`` (already stripped), or ``""``.

    A single expression; for wide projections prefer :func:`with_iso_date`,
    which stages the prepared text as its own column so generated code stays
    small.
    """
    return _iso_of_prepared(_prepared(text), _fallback(fallback_year))


def with_iso_date(df: DataFrame, src: Column, dst: str,
                  fallback_year: Column | str | None = None) -> DataFrame:
    """Add ``dst``, the ISO date text of ``src``, in two projections.

    The prepared text is computed once into a helper column that the date
    shapes then read, instead of repeating the expression in every branch.
    """
    tmp = f"__{dst}_prepared"
    fb = f"__{dst}_fallback"
    staged = df.withColumn(tmp, _prepared(src)).withColumn(fb, _fallback(fallback_year))
    return staged.withColumn(dst, _iso_of_prepared(F.col(tmp), F.col(fb))).drop(tmp, fb)


def first_year(text: Column) -> Column:
    """First ``19xx`` or ``20xx`` in the text, or ``""``."""
    return F.regexp_extract(F.coalesce(text, F.lit("")), r"((19|20)[0-9]{2})", 1)


def decision_piece(status: Column, keyword: str) -> Column:
    """Stripped run of letters, digits, spaces, commas, slashes and hyphens
    after ``<keyword> on`` in a status text (any case), or ``""``."""
    pattern = rf"(?i){keyword}{SP}+on{SP}+([A-Za-z0-9 ,/\-]+)"
    found = F.regexp_extract(F.coalesce(status, F.lit("")), pattern, 1)
    return F.regexp_replace(found, rf"^{SP}+|{SP}+$", "")


def with_decision_date(df: DataFrame, status: Column, keyword: str, dst: str,
                       fallback_year: Column) -> DataFrame:
    """Add ``dst``: the ISO date after ``<keyword> on`` in the status, read
    with the date shapes and the fallback year, or ``""``."""
    piece = f"__{dst}_piece"
    df = df.withColumn(piece, decision_piece(status, keyword))
    df = with_iso_date(df, F.col(piece), dst, fallback_year)
    return df.withColumn(dst, F.when(F.col(piece) != "", F.col(dst)).otherwise(F.lit(""))).drop(piece)


def strict_date(text: Column) -> Column:
    """Date of a ``yyyy-MM-dd`` text; impossible or other text gives null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))
