"""When decisions come, and how likely an acceptance is."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.dates import strict_date, with_decision_date
from admitlake.functions.text import normalize_text as norm
from admitlake.operators.analytics import degree_group, university_key

#: Weight of the squared coefficients beside the mean loss.
PENALTY = 0.0001
#: The fit ends when no coefficient moves by more than this.
TOLERANCE = 1e-9
MAX_STEPS = 100


def decision_calendar(applicants: DataFrame) -> DataFrame:
    """First, median and last decision date per university, program, decision and year.

    Dates are read from the status, with the year the entry was added as fallback.  Rows
    are counted per date first, so a median needs at most 366 rows however large its group.
    """
    program = F.trim("llm_generated_program")
    rows = (applicants.select(university_key().alias("university"), program.alias("program"), norm(F.col("status")).alias("status"),
                              F.coalesce(F.year("date_added").cast("string"), F.lit("")).alias("year_added"))
            .where("university is not null and program != ''"))
    for decision in ("accepted", "rejected"):
        rows = with_decision_date(rows, F.col("status"), decision, decision, F.col("year_added"))
    accepted, rejected = strict_date(F.col("accepted")), strict_date(F.col("rejected"))
    dated = rows.select("university", "program", F.when(accepted.isNotNull(), "accepted").otherwise("rejected").alias("decision"),
                        F.coalesce(accepted, rejected).alias("day")).where("day is not null")
    group = ["university", "program", "decision", "year"]
    daily = dated.withColumn("year", F.year("day")).groupBy(*group, "day").count()
    up_to = Window.partitionBy(*group).orderBy("day")
    ranked = daily.withColumn("up_to", F.sum("count").over(up_to)).withColumn(
        "n", F.sum("count").over(Window.partitionBy(*group)))
    # The date at rank ceil(n / 2) is the first one up to which half of the rows lie.
    return ranked.groupBy(*group, "n").agg(
        F.min("day").alias("first_on"), F.min(F.when(2 * F.col("up_to") >= F.col("n"), F.col("day"))).alias("median_on"),
        F.max("day").alias("last_on")).select(*group, "n", "first_on", "median_on", "last_on")


_COMMON = ("intercept", "gpa", "international", "phd")


def _chance(common: np.ndarray, own: Column) -> Column:
    odds = sum((F.col(c) * float(w) for c, w in zip(_COMMON, common)), own)
    return 1 / (1 + F.exp(-odds))


def _fit(cases: DataFrame, penalty: float) -> tuple[np.ndarray, DataFrame]:
    """Coefficients of ``_COMMON``, and one per university (``university``, ``weight``).

    Newton's method, with all sums taken in Spark.  A row has one university at most, so
    the matrix of second derivatives has few dense rows beside a diagonal: the common
    coefficients are solved for on the driver, and each university's follows from them.
    ``cases`` has distinct features with ``n`` rows, ``accepted`` of them accepted.
    """
    total = cases.agg(F.sum("n")).first()[0]
    ridge = 2 * penalty * total
    common, moved, before = np.zeros(len(_COMMON)), np.zeros(len(_COMMON)), np.inf
    weights = cases.select("university").distinct().select("university", F.lit(0.0).alias("weight"), F.lit(0.0).alias("moved"))
    pairs = [(i, j) for i in range(len(_COMMON)) for j in range(i, len(_COMMON))]
    for _ in range(MAX_STEPS):
        judged = (cases.join(weights, cases["university"].eqNullSafe(weights["university"])).drop(weights["university"])
                  .withColumn("p", _chance(common, F.col("weight"))))
        judged = judged.withColumn("miss", F.col("n") * F.col("p") - F.col("accepted")).withColumn(
            "curve", F.col("n") * F.col("p") * (1 - F.col("p")))
        loss = -(F.col("accepted") * F.log(F.greatest("p", F.lit(1e-300)))
                 + (F.col("n") - F.col("accepted")) * F.log(F.greatest(1 - F.col("p"), F.lit(1e-300))))
        sums = judged.groupBy("university", "weight", "moved").agg(
            F.sum(loss).alias("loss"), F.sum("miss").alias("miss"), F.sum("curve").alias("curve"),
            *[F.sum(F.col("miss") * F.col(c)).alias(f"g{i}") for i, c in enumerate(_COMMON)],
            *[F.sum(F.col("curve") * F.col(c)).alias(f"c{i}") for i, c in enumerate(_COMMON)],
            *[F.sum(F.col("curve") * F.col(_COMMON[i]) * F.col(_COMMON[j])).alias(f"h{i}{j}") for i, j in pairs]).checkpoint()
        # Rows without a university have no coefficient of their own.
        has_own = F.col("university").isNotNull().cast("double")
        slope, bend = F.col("miss") + ridge * F.col("weight"), F.col("curve") + ridge
        found = sums.agg(
            F.sum(F.col("loss") + ridge / 2 * F.col("weight") * F.col("weight")).alias("loss"),
            *[F.sum(F.col(f"g{i}") - has_own * F.col(f"c{i}") * slope / bend).alias(f"g{i}") for i in range(len(_COMMON))],
            *[F.sum(F.col(f"h{i}{j}") - has_own * F.col(f"c{i}") * F.col(f"c{j}") / bend).alias(f"h{i}{j}") for i, j in pairs],
            F.max(F.abs("moved")).alias("moved")).first()
        loss = found["loss"] + ridge / 2 * float(common[1:] @ common[1:])
        if loss > before + 1e-9 * abs(before):          # too far: go half of the way back
            moved = moved / 2
            common = common + moved
            weights = sums.select("university", (F.col("weight") + F.col("moved") / 2).alias("weight"), (F.col("moved") / 2).alias("moved"))
            continue
        if before < np.inf and max(np.abs(moved).max(), found["moved"]) < TOLERANCE:
            break
        before = loss
        second = np.zeros((len(_COMMON),) * 2)
        for i, j in pairs:
            second[i, j] = second[j, i] = found[f"h{i}{j}"]
        free = np.array([0.0, *[ridge] * (len(_COMMON) - 1)])       # the intercept is not penalised
        moved = np.linalg.solve(second + np.diag(free), np.array([found[f"g{i}"] for i in range(len(_COMMON))]) + free * common)
        common = common - moved
        own = has_own * (slope - sum((F.col(f"c{i}") * float(m) for i, m in enumerate(moved)), F.lit(0.0))) / bend
        weights = sums.select("university", (F.col("weight") - own).alias("weight"), own.alias("moved"))
    return common, weights.select("university", "weight")


def acceptance_chance(applicants: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Modelled chance of acceptance of every applicant with a GPA from 0 to 4.

    A logistic model of GPA, origin, degree and university, learned from all accepted and
    rejected applicants by the mean loss plus ``penalty`` times the squared coefficients.
    The chance is null if there are no accepted or no rejected ones.
    """
    flag = lambda cond: F.coalesce(cond, F.lit(False)).cast("double")
    rows = applicants.where("gpa between 0 and 4").select(
        "p_id", F.lower("status").alias("status"), F.lit(1.0).alias("intercept"), "gpa",
        flag(F.lower(F.trim("us_or_international")) == "international").alias("international"),
        flag(degree_group() == "PhD").alias("phd"), university_key().alias("university"))
    accepted = F.col("status").startswith("accept")
    cases = (rows.where(accepted | F.col("status").startswith("reject")).groupBy(*_COMMON, "university")
             .agg(F.count("*").alias("n"), F.count_if(accepted).alias("accepted")).checkpoint())
    n, yes = cases.agg(F.sum("n"), F.sum("accepted")).first()
    if not yes or yes == n:
        return rows.select("p_id", F.lit(None).cast("double").alias("chance"))
    common, weights = _fit(cases, penalty)
    return (rows.join(weights, "university", "left")
            .select("p_id", _chance(common, F.coalesce("weight", F.lit(0.0))).alias("chance")))
