"""A quality classifier that two views of a document train together.

One view sees the text: shares of kinds of characters and words, and hashed words.  The
other sees where it comes from: language, source and length.  Over a few rounds each view
labels all documents it is sure of for the other.  The views' calibrated odds are then
combined to score every document.  Models are fitted where the rows lie; only sums of
gradients and counts reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.llm.text import _WHITE, words

ROUNDS = 5
#: A view labels a document for the other above this probability, or below its rest.
SURE = 0.95
#: One labelled document in so many only calibrates.
HELD_OUT = 4
KEEP_FROM = 0.5
#: Weight of the squared coefficients beside the mean loss.
PENALTY = 0.001
#: A fit ends when the loss falls by less than this share, or after so many steps.
TOLERANCE = 1e-4
MAX_STEPS = 25
VIEWS = ("content", "origin")
_WORD_SLOTS = 128
_ORIGIN_SLOTS = 128     # for sources and languages
_ODDS = 30.0            # the largest logarithm of odds


#: Characters by kind: symbols, digits, punctuation, capitals and white space.
_KINDS = ("#*$%&|<>{}[]\\^~=+_@/", "0123456789", ".,;:!?'\"()-", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", _WHITE)


def _coded(text: Column) -> Column:
    """The text with the number of its kind for each character of ``_KINDS``, and without a-z."""
    numbers = "".join(str(i) * len(kind) for i, kind in enumerate(_KINDS))
    return F.translate(text, "".join(_KINDS) + "abcdefghijklmnopqrstuvwxyz", numbers)


def _shares(text: Column, coded: Column, found: Column) -> list[Column]:
    """Shares of characters and words of certain kinds."""
    n = F.greatest(F.length(text), F.lit(1)).cast("double")
    count = F.greatest(F.size(found), F.lit(1)).cast("double")
    share = lambda kind: (F.length(coded) - F.length(F.translate(coded, str(kind), ""))) / n
    return [*[share(kind) for kind in range(len(_KINDS))], (F.octet_length(text) - F.length(text)) / n, F.log1p(count) / 10,
            F.size(F.array_distinct(found)) / count, F.least(n / count, F.lit(50.0)) / 10,
            F.size(F.split(text, "\n")) / count]


def _features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array of numbers per view."""
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", text.alias("text"), words(text).alias("words"), _coded(text).alias("coded"),
                       F.array(*[F.concat_ws("=", F.lit(c), c) for c in ("source", "lang")]).alias("names"))
    for column, slots in (("words", _WORD_SLOTS), ("names", _ORIGIN_SLOTS)):
        read = HashingTF(inputCol=column, outputCol=f"{column}_hashed", numFeatures=slots).transform(read)
    count = F.greatest(F.size("words"), F.lit(1))
    hashed = F.transform(vector_to_array("words_hashed", "float32"), lambda n: F.sqrt(n / count).cast("float"))
    size = F.log1p(F.length("text").cast("double")) / 10
    return read.select("doc_id", F.concat(F.array(*_shares(F.col("text"), F.col("coded"), F.col("words"))).cast("array<float>"), hashed).alias("content"),
                       F.concat(vector_to_array("names_hashed", "float32"), F.array(size.cast("float"))).alias("origin"))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


def _calibration(judged: DataFrame) -> tuple[float, float]:
    """Slope and shift that turn ``odds`` into those of ``mark``, by Newton's method.

    Rows are counted per tenth of the odds first, so at most some 1200 counts are read.
    """
    counts = judged.groupBy(F.round("odds", 1).alias("odds"), "mark").count().orderBy("odds", "mark").collect()
    x = np.array([[r["odds"], 1.0] for r in counts])
    mark, n = np.array([r["mark"] for r in counts]), np.array([r["count"] for r in counts], dtype=float)
    ridge = np.array([1.0, 1e-6])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -_ODDS, _ODDS)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(ridge), x.T @ (n * (p - mark)) + ridge * w)
        w = w - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def _odds(rows: DataFrame, view: str, model: LogisticRegressionModel, slope: float = 1.0, shift: float = 0.0) -> DataFrame:
    """``rows`` with the logarithm of the odds that a document is good, by one view."""
    judged = model.transform(rows.withColumn("features", array_to_vector(F.col(view).cast("array<double>"))))
    odds = slope * vector_to_array("raw")[1] + shift
    return judged.withColumn(f"{view}_odds", F.greatest(F.least(odds, F.lit(_ODDS)), F.lit(-_ODDS))).drop("features", "raw")


def _fit(rows: DataFrame, view: str, penalty: float) -> tuple[LogisticRegressionModel, float, float]:
    """A view's model of ``taught``, with the calibration by the rows that ``calibrates`` marks."""
    learner = LogisticRegression(featuresCol="features", labelCol="taught", rawPredictionCol="raw", probabilityCol="",
                                 predictionCol="", regParam=penalty, tol=TOLERANCE, maxIter=MAX_STEPS)
    vector = array_to_vector(F.col(view).cast("array<double>"))
    model = learner.fit(rows.where("taught is not null").select("taught", vector.alias("features")))
    judged = _odds(rows.where("calibrates").select(view, "mark"), view, model)
    return model, *_calibration(judged.select("mark", F.col(f"{view}_odds").alias("odds")))


def co_train(rows: DataFrame, rounds: int = ROUNDS, sure: float = SURE, penalty: float = PENALTY) -> DataFrame:
    """``rows`` with ``content_odds`` and ``origin_odds``, calibrated, by views that taught each other.

    ``rows`` has an array of numbers per view, ``mark`` (1, 0, or null where unknown), and
    whether a marked row ``teaches`` and ``calibrates``.
    """
    least = float(np.log(sure / (1 - sure)))
    judged = None
    for _ in range(rounds + 1):
        fitted = {}
        for view, other in zip(VIEWS, reversed(VIEWS)):
            taught = F.when(F.col("teaches"), F.col("mark"))
            if judged is not None:
                certain = F.col("mark").isNull() & (F.abs(f"{other}_odds") >= least)
                taught = F.when(certain, (F.col(f"{other}_odds") > 0).cast("double")).otherwise(taught)
            fitted[view] = _fit((rows if judged is None else judged).withColumn("taught", taught), view, penalty)
        judged = rows
        for view in VIEWS:
            judged = _odds(judged, view, *fitted[view])
    return judged


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, keep_from: float = KEEP_FROM) -> DataFrame:
    """Score every document by classifiers trained on ``labels``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` needs ``doc_id``
    and ``quality`` (1 good, 0 bad, null unknown).  Other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``content_score``, ``metadata_score``, ``quality`` (the
    probability by both views) and ``kept`` (whether it reaches ``keep_from``).

    All labelled documents teach or calibrate, and all others that a view is sure of teach
    the other view.  Null texts count as empty, null languages and sources as ones of their
    own.  Repeated rows weigh as often as they come and get equal scores; of two labels for
    a document the better one counts.  Documents without an id have no label.  An empty
    table gives an empty one.  Without labels of both kinds, nothing can be told apart and
    every document is kept.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("mark"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    rows = _features(docs).join(marks, "doc_id", "left").withColumn("held_out", held_out).checkpoint()
    counts = {(r["mark"], r["held_out"]): r["count"] for r in rows.where("mark is not null").groupBy("mark", "held_out").count().collect()}
    good = sum(n for (mark, _), n in counts.items() if mark > 0)
    bad = sum(counts.values()) - good
    if not good or not bad:
        sure = F.lit(1.0)
        return rows.select("doc_id", sure.alias("content_score"), sure.alias("metadata_score"),
                           sure.alias("quality"), F.lit(True).alias("kept"))

    marked, apart = F.col("mark").isNotNull(), F.lit(len(counts) == 4)      # else too few of a class to hold any back
    rows = rows.withColumns({"teaches": marked & ~(apart & F.col("held_out")), "calibrates": marked & (~apart | F.col("held_out"))})
    # Each view's odds hold the share of good documents once; it must count once in all.
    both = F.col("content_odds") + F.col("origin_odds") - float(np.log(good / bad))
    return co_train(rows, rounds).select(
        "doc_id", _chance(F.col("content_odds")).alias("content_score"), _chance(F.col("origin_odds")).alias("metadata_score"),
        _chance(both).alias("quality")).withColumn("kept", F.col("quality") >= keep_from)
