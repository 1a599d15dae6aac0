"""Secrets in text: known shapes, and strings too random to be anything else.

Known shapes are found by pattern.  Every other long run of letters and digits is
tested for randomness under the encoding that its characters suggest: an even use
of the alphabet (chi-squared), no excess or lack of runs above and below the
alphabet's middle, no correlation between neighbours, and no preference for the
letters that are common in writing, which tells long words.  Strings that a test
rejects are names, words or numbers.  With millions of strings, some real secrets
would be rejected by chance; the Benjamini-Hochberg procedure, applied apart for
each range of lengths, holds their share among the rejected below ``FALSE_SHARE``.
What is not rejected is reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern and least length, in code points, of the known shapes; of an
#: assignment, the length of the value counts.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 6)
ACCESS = ("AKIA", "[A-Z0-9]+", 20)
HEX = ("", "[0-9a-f]+", 24)
KINDS = ("assign", "access", "hex", "random")

#: A run that may be an encoded key.  By chance, some keys have letters or digits only.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Alphabets in code order, by the pattern that a string must match.
ENCODINGS = (
    ("[0-9]+", "0123456789"),
    ("[0-9a-f]+", "0123456789abcdef"),
    ("[0-9A-F]+", "0123456789ABCDEF"),
    ("[A-Z]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[a-z]+=*", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Za-z]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("[A-Z2-7]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("[a-z2-7]+", "abcdefghijklmnopqrstuvwxyz234567"),
    ("[A-Za-z0-9]+", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("[A-Za-z0-9_-]+=*", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    (".*", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Letters from common to rare in European languages.
BY_USE = "eainrtsoludhcmgpbfvwkyzjqx"
FALSE_SHARE = 0.01
#: Upper ends of the ranges of lengths that are judged apart.
LENGTHS = (24, 32, 48, 64, 128)
_STEPS = 20     # of the logarithm of a p-value, for counting


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The array in pieces of about the square root of its size.

    Appending to an array copies it, and comparing two arrays takes each pair.  Done piece
    by piece, the time for n items grows with n to the power of 1.5 instead of 2.
    """
    def cut(items: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(items))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(items), step), lambda at: F.slice(items, at, step))

    return _once(items, lambda items: F.when(F.size(items) > 0, cut(items)).otherwise(F.array(items)))


def _spans(text: Column, pattern: str) -> Column:
    """Start, end (exclusive) and text of the leftmost non-overlapping matches, in code points."""
    span = "array<struct<start:long,end:long,found:string>>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(span).alias("spans"))
    place = lambda start, end, found: F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"), found.alias("found"))

    def add(state: Column, one: Column) -> Column:
        start = state["at"] + F.length(one["between"])
        end = start + F.length(one["found"])
        return F.struct(end.cast("long").alias("at"), F.concat(state["spans"], F.array(place(start, end, one["found"]))).alias("spans"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: place(s["start"] + state["at"], s["end"] + state["at"], s["found"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    def located(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pairs = F.arrays_zip(between.alias("between"), found.alias("found"))
        counted = F.transform(_blocks(pairs), lambda block: F.aggregate(block, begin, add))
        return F.when(F.size(found) == 0, F.array().cast(span)).otherwise(F.aggregate(counted, begin, join)["spans"])

    return _once(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), located)


def _apart(spans: Column, known: Column) -> Column:
    """Those of the ordered ``spans`` that overlap none of ``known``."""
    meets = lambda k, start, end: (k["start"] < end) & (start < k["end"])

    def of_block(block: Column, known: Column) -> Column:
        near = F.filter(known, lambda k: meets(k, block[0]["start"], F.element_at(block, -1)["end"]))
        return _once(near, lambda near: F.filter(block, lambda s: ~F.exists(near, lambda k: meets(k, s["start"], s["end"]))))

    return _once(known, lambda known: F.when(F.size(known) == 0, spans).otherwise(
        F.flatten(F.transform(_blocks(spans), lambda block: F.when(F.size(block) == 0, block).otherwise(of_block(block, known))))))


def _known(text: Column) -> dict[str, Column]:
    prefix, value, least = ASSIGN
    # A short value is matched and then dropped, so that none is found inside it.
    long_value = lambda s: F.length(F.regexp_extract(s["found"], f"^{prefix}({value})", 1)) >= least
    return {
        "assign": F.filter(_spans(text, prefix + value), long_value),
        "access": F.filter(_spans(text, "".join(ACCESS[:2])), lambda s: F.length(s["found"]) >= ACCESS[2]),
        # Runs are taken whole, so the least length may stand in the pattern.
        "hex": _spans(text, HEX[1].replace("+", f"{{{HEX[2]},}}")),
    }


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value is above ``z`` (Abramowitz and Stegun 26.2.17)."""
    def tail(z: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(z))
        series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
        above = F.exp(-z * z / 2) * 0.3989422804014327 * series
        return F.when(z >= 0, above).otherwise(1 - above)

    # As an array's item, ``z`` stands once in the plan and is computed once.
    return F.transform(F.array(z), tail)[0]


def randomness(found: Column) -> Column:
    """p-value of the string being random under the encoding its characters suggest.

    The smallest of the tests' p-values, times their number: three, and a fourth where
    the alphabet has all letters.
    """
    def tested(alphabet: str) -> Column:
        size = len(alphabet)
        text = F.rtrim(found, F.lit("="))
        n = F.length(text).cast("double")
        count = lambda part: (n - F.length(F.replace(text, part))) / F.length(part)
        letters = F.array(*[F.lit(c) for c in alphabet])
        squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(count(c), F.lit(2.0)))
        free = size - 1
        chi = (squares * size / n - n) / free
        uneven = (F.cbrt(F.greatest(chi, F.lit(0.0))) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
        half = F.translate(text, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
        turns = lambda pair: (n - F.length(F.replace(half, F.lit(pair), F.lit("-")))).cast("double")
        low = (n - F.length(F.replace(half, F.lit("0")))).cast("double")
        mean = 1 + 2 * low * (n - low) / n
        spread = F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1e-9)))
        runs = F.abs(1 + turns("01") + turns("10") - mean) / spread
        codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (size + 1) / 2)
        products = F.aggregate(F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: a * b),
                               F.lit(0.0), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
        serial = F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12)
        tests = [_upper_tail(uneven), 2 * _upper_tail(runs), 2 * _upper_tail(serial)]
        if size >= len(BY_USE):
            ranks = F.filter(F.transform(F.split(F.lower(text), ""), lambda c: F.instr(F.lit(BY_USE), c)), lambda r: r > 0)
            # Ranks of random letters are even from 1 to 26: 13.5 on average, with a deviation of 7.5.
            tests.append(_upper_tail(F.aggregate(ranks, F.lit(0.0), lambda total, r: total + 13.5 - r)
                                     / (7.5 * F.sqrt(F.greatest(F.size(ranks), F.lit(1))))))
        return F.least(F.lit(1.0), len(tests) * F.least(*tests))

    chosen = None
    for pattern, alphabet in ENCODINGS:
        fits = F.rlike(found, F.lit(f"^(?:{pattern})$"))
        chosen = F.when(fits, tested(alphabet)) if chosen is None else chosen.when(fits, tested(alphabet))
    return chosen


def _thresholds(scanned: DataFrame, false_share: float) -> dict[int, float]:
    """Per range of lengths, the logarithm of the p-value up to which strings are rejected."""
    counts = (scanned.select(F.explode("candidates").alias("c")).groupBy("c.lengths", F.ceil(F.col("c.log_p") * _STEPS).alias("step"))
              .count())
    up_to = Window.partitionBy("lengths").orderBy("step")      # at most 320 * _STEPS rows a range
    ranked = counts.withColumns({
        "rejected": F.sum("count").over(up_to),
        "all": F.sum("count").over(Window.partitionBy("lengths"))})
    cut = ranked.where(F.pow(F.lit(10.0), F.col("step") / _STEPS) <= F.col("rejected") / F.col("all") * false_share)
    return {r["lengths"]: r["step"] / _STEPS for r in cut.groupBy("lengths").agg(F.max("step").alias("step")).collect()}


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Find secrets in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id`` and ``found``, an array of ``kind``, ``start``, ``end``
    (code points, end exclusive) in order of start and kind.  Kinds are ``assign`` (a
    password, token or key given a value), ``access`` (an access key id), ``hex`` (a long
    hexadecimal run) and ``random`` (a string that passes for random and touches none of
    the others).  Null and empty texts have none.  Repeated rows count again for the
    corpus-wide threshold.  An empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", text.alias("text")).withColumns(_known(F.col("text")))
    lengths = lambda s: sum((F.length(s["found"]) > limit).cast("int") for limit in LENGTHS)
    scanned = known.select(
        "doc_id", "assign", "access", "hex",
        F.transform(_apart(_spans(F.col("text"), CANDIDATE), F.concat("assign", "access", "hex")), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), lengths(s).alias("lengths"),
            F.log10(F.greatest(randomness(s["found"]), F.lit(1e-300))).alias("log_p"))).alias("candidates")).checkpoint()

    limits = _thresholds(scanned, false_share)
    limit = lambda s: F.element_at(F.array(*[F.lit(limits.get(i, -1000.0)) for i in range(len(LENGTHS) + 1)]), s["lengths"] + 1)
    spans = lambda column, kind: F.transform(column, lambda s: F.struct(
        s["start"].alias("start"), F.lit(kind).alias("order"), s["end"].alias("end")))
    found = F.array_sort(F.concat(*[spans(F.col(k), i) for i, k in enumerate(KINDS[:3])],
                                  spans(F.filter("candidates", lambda s: s["log_p"] > limit(s)), 3)))
    names = F.array(*[F.lit(k) for k in KINDS])
    return scanned.select("doc_id", F.transform(found, lambda s: F.struct(
        F.element_at(names, s["order"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("found"))
