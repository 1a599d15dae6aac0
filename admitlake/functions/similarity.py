"""Ratcliff/Obershelp similarity of string pairs, scored in Arrow batches.

The score of ``(candidate, name)`` is ``2 * M / T``: ``M`` counts the
characters of the matching blocks found by taking the longest common block
(the earliest in the candidate, then in the name) and recursing on both sides,
``T`` is the total length.  This is the ratio of the standard library's
``difflib.SequenceMatcher`` with the candidate as first sequence, without the
junk heuristic, and it is what Python users of close-match lookups expect.
Spark has no built-in for it (``levenshtein`` ranks differently), so pairs are
scored by a pandas UDF; the pairs themselves are formed by Spark joins.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def ratio(candidate: str, name: str) -> float:
    """Similarity of two strings in [0, 1]."""
    return difflib.SequenceMatcher(None, candidate, name, autojunk=False).ratio()


def _scores(candidates: pd.Series, names: pd.Series, cutoff: float) -> pd.Series:
    """Scores of a batch of pairs; with ``cutoff`` > 0, pairs whose cheap
    upper bounds (length and character-multiset overlap) already fall below
    it get null instead of the full score.

    One matcher is kept per distinct name in the batch, so its character
    index is built once however many candidates it meets.
    """
    out = []
    matchers: dict[str, difflib.SequenceMatcher] = {}
    for c, n in zip(candidates, names):
        if c is None or n is None:
            out.append(None)
            continue
        sm = matchers.get(n)
        if sm is None:
            if len(matchers) > 10000:
                matchers.clear()
            sm = difflib.SequenceMatcher(None, "", n, autojunk=False)
            matchers[n] = sm
        sm.set_seq1(c)
        if cutoff > 0 and (sm.real_quick_ratio() < cutoff or sm.quick_ratio() < cutoff):
            out.append(None)
        else:
            out.append(sm.ratio())
    return pd.Series(out, dtype="float64")


@pandas_udf(T.DoubleType())
def _ratio_batch(candidates: pd.Series, names: pd.Series) -> pd.Series:
    return _scores(candidates, names, 0.0)


@pandas_udf(T.DoubleType())
def _ratio_cut_batch(candidates: pd.Series, names: pd.Series, cutoffs: pd.Series) -> pd.Series:
    return _scores(candidates, names, float(cutoffs.iloc[0]) if len(cutoffs) else 0.0)


def similarity(candidate: Column, name: Column, cutoff: float | None = None) -> Column:
    """Column of Ratcliff/Obershelp scores (null if either side is null).

    With ``cutoff``, a pair that provably scores below it gets null, which
    skips the full computation for most pairs of a close-match search.
    """
    if cutoff is None:
        return _ratio_batch(candidate, name)
    return _ratio_cut_batch(candidate, name, F.lit(float(cutoff)))


def length_band(length: int, cutoff: float) -> tuple[int, int]:
    """Lengths a partner may have so that ``2*min/(sum) >= cutoff`` can hold.

    The ratio never exceeds ``2 * min(la, lb) / (la + lb)``, so partners
    outside this band cannot reach the cutoff.  The band is widened by one on
    each side against rounding; the exact score decides.
    """
    if cutoff <= 0:
        return 0, 1 << 30
    lo = int(length * cutoff / (2.0 - cutoff)) - 1
    hi = int(length * (2.0 - cutoff) / cutoff) + 1
    return max(lo, 0), hi
