"""The twelve-answer admissions report.

Questions 1-8 are answered by one conditional aggregation, which also counts
the seasons of the latest year.  Questions 9-12 share one grouped aggregation
of the latest term's rows by university, decision and degree.  Each list
answer folds already-aggregated rows into one string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.operators import analytics as A
from admitlake.session import shared_dir

# Question wording, in report order.
QUESTIONS = [
    "How many entries are there for {t1}?",
    "What percentage of entries are from international students?",
    "What are the average GPA, GRE, GRE V and GRE AW of applicants who report them?",
    "What is the average GPA of American students in {t1}?",
    "What percentage of entries for {t1} are acceptances?",
    "What is the average GPA of accepted applicants for {t1}?",
    "How many entries are master's applications to {uni7} for {prog7}?",
    "How many {year8} entries are accepted PhD applicants to {uni8} for {prog8}?",
    "Which five universities have the most entries for {t9}?",
    "How are the decisions for {t9} split by outcome?",
    "How are the entries for {t9} split by degree?",
    "What is the average GPA at the five universities with the most entries for {t9}?",
]


def fmt2(c: Column) -> Column:
    """Two decimals, half-up; ``NA`` for null."""
    text = F.round(c.cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(text, F.lit("NA"))


def _answer(text: Column) -> Column:
    return F.concat(F.lit("Answer: "), text)


def _join_list(rows: DataFrame, order: str, item: Column, empty: str) -> DataFrame:
    """Fold a small ranked result into one ``"; "``-joined answer."""
    items = rows.select(F.struct(F.col(order).alias("o"), item.alias("t")).alias("s"))
    folded = items.agg(F.array_sort(F.collect_list("s")).alias("a"))
    text = F.when(F.size("a") > 0, F.array_join(F.transform("a", lambda s: s["t"]), "; ")) \
        .otherwise(F.lit(empty))
    return folded.select(_answer(text).alias("answer"))


def analysis_report(spark: SparkSession, applicants: DataFrame,
                    season: str = "fall", year: int = 2024,
                    uni7: str = "hopkins", prog7: str = "computer science",
                    uni8: str = "georgetown", prog8: str = "computer science",
                    year8: int = 2024, k: int = 5) -> DataFrame:
    """Twelve rows (position, question, answer), also on an empty table.

    Three passes over the table: the latest year (one-row aggregation);
    questions 1-8 together with the latest year's season counts (one-row
    aggregation); and the term's university, decision and degree groups
    (one grouped aggregation, checkpointed, which questions 9-12 share).
    """
    in_t = A.in_term(season, year)
    acc = A.is_accepted()
    origin = F.lower(F.col("us_or_international"))
    latest = A.latest_year(applicants)
    stats_df = applicants.agg(
        F.count_if(in_t).alias("q1"),
        F.count_if(origin == "international").alias("intl"),
        F.count(F.lit(1)).alias("total"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("gpa", "gre", "gre_v", "gre_aw")],
        F.avg(F.when(in_t & (origin == "american"), F.col("gpa"))).alias("q4"),
        F.count_if(in_t & acc).alias("acc_in"),
        F.avg(F.when(in_t & acc, F.col("gpa"))).alias("q6"),
        F.count_if(A.name_match(uni7, prog7, "master")).alias("q7"),
        F.count_if(A.name_match(uni8, prog8, "phd") & acc & A.in_term(None, year8)).alias("q8"),
        *A.season_counts(latest),
    )
    row = stats_df.first()
    term = A.term_from_counts(latest, {s: row[f"season_{s}"] for s in A.SEASONS})
    stats = spark.createDataFrame([row], stats_df.schema)
    single = stats.select(
        F.array(
            _answer(F.col("q1").cast("string")),
            _answer(F.concat(fmt2(A.pct("intl", "total")), F.lit("%"))),
            _answer(F.concat(
                F.lit("GPA "), fmt2(F.col("avg_gpa")), F.lit(", GRE "), fmt2(F.col("avg_gre")),
                F.lit(", GRE V "), fmt2(F.col("avg_gre_v")), F.lit(", GRE AW "),
                fmt2(F.col("avg_gre_aw")))),
            _answer(fmt2(F.col("q4"))),
            _answer(F.concat(fmt2(A.pct("acc_in", "q1")), F.lit("%"))),
            _answer(fmt2(F.col("q6"))),
            _answer(F.col("q7").cast("string")),
            _answer(F.col("q8").cast("string")),
        ).alias("answers"))
    first8 = single.select(F.posexplode("answers").alias("p", "answer")).select(
        (F.col("p") + 1).cast("int").alias("position"), "answer")

    shared_dir(spark)
    groups = A.term_groups(applicants, term).checkpoint()
    top = A.ranked_groups(groups, "university", "university", k=k)
    q9 = _join_list(top, "rank", F.format_string("%d) %s — %d", "rank", "university", "n"),
                    f"No universities found for {term.label}.")
    q12 = _join_list(top, "rank", F.concat(
        F.col("rank").cast("string"), F.lit(") "), F.col("university"), F.lit(" — Avg GPA "),
        fmt2(F.col("avg_gpa")), F.lit(" (n="), F.col("n_gpa").cast("string"), F.lit(")")),
        f"No GPA data found for {term.label}.")

    def mix_item(name: str) -> Column:
        return F.concat(F.col(name), F.lit(" — "), fmt2(F.col("pct")), F.lit("% ("),
                        F.col("n").cast("string"), F.lit("/"), F.col("total").cast("string"),
                        F.lit(")"))

    outcomes = A.ranked_groups(groups, "category", "category", with_total=True)
    degrees = A.ranked_groups(groups, "degree", "degree", with_total=True)
    q10 = _join_list(outcomes, "rank", mix_item("category"), f"No decisions found for {term.label}.")
    q11 = _join_list(degrees, "rank", mix_item("degree"), f"No degrees found for {term.label}.")

    lists = (q9.select(F.lit(9).alias("position"), "answer")
             .unionByName(q10.select(F.lit(10).alias("position"), "answer"))
             .unionByName(q11.select(F.lit(11).alias("position"), "answer"))
             .unionByName(q12.select(F.lit(12).alias("position"), "answer")))

    words = dict(t1=f"{season.title()} {year}", uni7=uni7.title(), prog7=prog7.title(),
                 uni8=uni8.title(), prog8=prog8.title(), year8=year8, t9=term.label)
    questions = spark.createDataFrame(
        [(i + 1, q.format(**words)) for i, q in enumerate(QUESTIONS)],
        "position int, question string")
    answers = first8.unionByName(lists.select(F.col("position").cast("int"), "answer"))
    return F.broadcast(questions).join(answers, "position").select(
        "position", "question", "answer").orderBy("position")
