"""Admissions questions over the typed ``applicants`` table.

Every function takes the applicants DataFrame (plus parameters) and returns
a small result DataFrame.  All work is built-in Spark: filters on the scan,
partial (map-side) aggregation before each shuffle, and top-k through
``orderBy().limit()`` (``TakeOrderedAndProject``).  Ranks are numbered only on
the at-most-k rows that survive the limit.

Shared definitions:

* in-term - ``term`` contains the season and the year, ignoring case;
* accepted - ``status`` starts with ``accept``, ignoring case, untrimmed;
* university key - trimmed ``llm_generated_university``; when null or empty,
  the trimmed part of ``program`` before ``" - "``; rows with no key drop out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTIRE_DATASET = "the entire dataset"
SEASONS = ["Fall", "Spring", "Summer", "Winter"]


@dataclass(frozen=True)
class Term:
    """A term filter: season and year, year only (season None), or all rows."""

    season: str | None
    year: int | None

    @property
    def label(self) -> str:
        if self.year is None:
            return ENTIRE_DATASET
        return str(self.year) if self.season is None else f"{self.season} {self.year}"


def contains_ci(c: Column, text: str) -> Column:
    """``c`` contains ``text`` ignoring case; null never matches."""
    return F.coalesce(F.lower(c).contains(F.lower(F.lit(text))), F.lit(False))


def in_term(season: str | None, year: int | str | None) -> Column:
    """Row filter for a term; ``year=None`` selects every row."""
    if year is None:
        return F.lit(True)
    cond = contains_ci(F.col("term"), str(year))
    if season is not None:
        cond = cond & contains_ci(F.col("term"), season)
    return cond


def term_filter(term: Term) -> Column:
    return in_term(term.season, term.year)


def is_accepted() -> Column:
    return F.coalesce(F.lower(F.col("status")).startswith("accept"), F.lit(False))


def university_key() -> Column:
    """University key (null when the row has none)."""
    uni = F.trim(F.col("llm_generated_university"))
    before_dash = F.trim(F.split_part(F.col("program"), F.lit(" - "), F.lit(1)))
    key = F.when(uni.isNull() | (uni == ""), before_dash).otherwise(uni)
    return F.when(key != "", key)


def status_category() -> Column:
    """First space-separated word of the trimmed status (null stays null)."""
    return F.split_part(F.trim(F.col("status")), F.lit(" "), F.lit(1))


def degree_group() -> Column:
    d = F.col("degree")
    t = F.trim(d)
    return (F.when(contains_ci(d, "phd"), "PhD")
            .when(contains_ci(d, "master"), "Masters")
            .when(t.isNotNull() & (t != ""), t)
            .otherwise("Other"))


def pct(part: str, whole: str) -> Column:
    """100 * part / whole, half-up to two decimals, exact in integers.

    ``floor((20000 * part + whole) / (2 * whole)) / 100``; 0 when whole is 0.
    Both arguments are column names of integral counts.
    """
    return F.expr(
        f"CASE WHEN `{whole}` > 0 THEN "
        f"CAST((CAST(`{part}` AS DECIMAL(38,0)) * 20000 + `{whole}`) div (CAST(`{whole}` AS DECIMAL(38,0)) * 2) AS DOUBLE) / 100 "
        f"ELSE 0.0 END")


def exact_mean(c: Column) -> Column:
    """Mean of a double column computed in decimals (for half-up rounding)."""
    return F.avg(c.cast("decimal(24,8)"))


def round2(mean: Column) -> Column:
    """Half-up rounding of a decimal mean to two places, as a double."""
    return F.round(mean, 2).cast("double")


def _rank_top(grouped: DataFrame, key: str, k: int, count: str = "n") -> DataFrame:
    top = grouped.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------
# Latest term
# --------------------------------------------------------------------------

def latest_year(applicants: DataFrame) -> int | None:
    """Calendar year of the greatest ``date_added``; with no dates, the
    greatest four-digit 19xx/20xx number in any term; else None (one-row
    aggregations)."""
    year = applicants.agg(F.year(F.max("date_added"))).first()[0]
    if year is None:
        # Only without any date are the terms searched (a second, rare pass).
        years = F.transform(four_digit_years(F.col("term")), lambda y: y.cast("int"))
        year = applicants.agg(F.max(F.array_max(years))).first()[0]
    return None if year is None else int(year)


def season_counts(year: int | None) -> list[Column]:
    """Aggregate columns ``season_<Season>``: rows whose term names the season
    and the year (zero when the year is unknown)."""
    return [(F.count_if(in_term(s, year)) if year is not None else F.lit(0)).alias(f"season_{s}")
            for s in SEASONS]


def term_from_counts(year: int | None, counts: dict[str, int]) -> Term:
    """The busiest season of the year (ties alphabetically); no season when
    every count is zero."""
    if year is None:
        return Term(None, None)
    best = max(SEASONS, key=lambda s: (counts[s], -SEASONS.index(s)))
    return Term(best if counts[best] > 0 else None, year)


def latest_term_value(applicants: DataFrame) -> Term:
    """The latest term as a :class:`Term` (two one-row aggregations)."""
    year = latest_year(applicants)
    if year is None:
        return Term(None, None)
    row = applicants.agg(*season_counts(year)).first()
    return term_from_counts(year, {s: row[f"season_{s}"] for s in SEASONS})


def latest_term_report(applicants: DataFrame) -> DataFrame:
    """One row: season, year, label and rows (the count the label selects)."""
    term = latest_term_value(applicants)
    return (applicants.agg(F.count_if(term_filter(term)).alias("rows"))
            .select(F.lit(term.season).cast("string").alias("season"),
                    F.lit(term.year).cast("int").alias("year"),
                    F.lit(term.label).alias("label"),
                    F.col("rows").cast("long")))


def resolve_term(applicants: DataFrame, season: str | None = None,
                 year: int | None = None) -> Term:
    """An explicit term, or the latest term when neither part is given."""
    if season is None and year is None:
        return latest_term_value(applicants)
    return Term(season, year)


# --------------------------------------------------------------------------
# Single-value questions
# --------------------------------------------------------------------------

def term_count(applicants: DataFrame, season: str = "fall", year: int = 2024) -> DataFrame:
    return applicants.agg(F.count_if(in_term(season, year)).cast("long").alias("n"))


def international_share(applicants: DataFrame) -> DataFrame:
    counts = applicants.agg(
        F.count_if(F.lower(F.col("us_or_international")) == "international").alias("k"),
        F.count(F.lit(1)).alias("total"))
    return counts.select(pct("k", "total").alias("pct"))


def score_averages(applicants: DataFrame) -> DataFrame:
    return applicants.agg(*[F.avg(c).cast("double").alias(f"avg_{c}")
                            for c in ("gpa", "gre", "gre_v", "gre_aw")])


def bounded_score_averages(applicants: DataFrame, gpa_limit: float = 5.0,
                           gre_limit: float = 400.0) -> DataFrame:
    """As :func:`score_averages`, values above the limits counting as missing."""
    return applicants.agg(
        F.avg(F.when(F.col("gpa") <= gpa_limit, F.col("gpa"))).alias("avg_gpa"),
        F.avg(F.when(F.col("gre") <= gre_limit, F.col("gre"))).alias("avg_gre"),
        F.avg("gre_v").alias("avg_gre_v"),
        F.avg("gre_aw").alias("avg_gre_aw"))


def origin_term_gpa(applicants: DataFrame, season: str = "fall", year: int = 2024,
                    origin: str = "american") -> DataFrame:
    rows = applicants.filter(in_term(season, year)
                             & (F.lower(F.col("us_or_international")) == origin))
    return rows.agg(F.avg("gpa").cast("double").alias("avg_gpa"))


def acceptance_rate(applicants: DataFrame, season: str = "fall", year: int = 2024) -> DataFrame:
    counts = applicants.filter(in_term(season, year)).agg(
        F.count_if(is_accepted()).alias("k"), F.count(F.lit(1)).alias("total"))
    return counts.select(pct("k", "total").alias("pct"))


def accepted_gpa(applicants: DataFrame, season: str = "fall", year: int = 2024) -> DataFrame:
    rows = applicants.filter(in_term(season, year) & is_accepted())
    return rows.agg(F.avg("gpa").cast("double").alias("avg_gpa"))


def name_match(university: str, program: str, degree: str) -> Column:
    """University and program patterns (standardized column or program text)
    and a degree pattern, all ignoring case."""
    uni = contains_ci(F.col("llm_generated_university"), university) | contains_ci(F.col("program"), university)
    prog = contains_ci(F.col("llm_generated_program"), program) | contains_ci(F.col("program"), program)
    return uni & prog & contains_ci(F.col("degree"), degree)


def program_applications(applicants: DataFrame, university: str = "hopkins",
                         program: str = "computer science", degree: str = "master") -> DataFrame:
    return applicants.agg(F.count_if(name_match(university, program, degree)).cast("long").alias("n"))


def program_acceptances(applicants: DataFrame, university: str = "georgetown",
                        program: str = "computer science", degree: str = "phd",
                        year: int = 2024) -> DataFrame:
    cond = name_match(university, program, degree) & is_accepted() & in_term(None, year)
    return applicants.agg(F.count_if(cond).cast("long").alias("n"))


# --------------------------------------------------------------------------
# Rankings and mixes
# --------------------------------------------------------------------------

def _keyed(applicants: DataFrame, cond: Column) -> DataFrame:
    return (applicants.filter(cond).select(university_key().alias("university"), "gpa", "status")
            .filter(F.col("university").isNotNull()))


def top_universities(applicants: DataFrame, term: Term, k: int = 5) -> DataFrame:
    grouped = _keyed(applicants, term_filter(term)).groupBy("university").agg(
        F.count(F.lit(1)).alias("n"))
    return _rank_top(grouped, "university", k).select("rank", "university", "n")


def top_university_gpa_with_counts(applicants: DataFrame, term: Term, k: int = 5) -> DataFrame:
    """Top-k keys with row count, GPA count and mean GPA, from one aggregation."""
    grouped = _keyed(applicants, term_filter(term)).groupBy("university").agg(
        F.count(F.lit(1)).alias("n"), F.count("gpa").alias("n_gpa"),
        exact_mean(F.col("gpa")).alias("mean"))
    return _rank_top(grouped, "university", k).select(
        "rank", "university", F.col("n").cast("long"), F.col("n_gpa").cast("long"),
        round2(F.col("mean")).alias("avg_gpa"))


def top_university_gpa(applicants: DataFrame, term: Term, k: int = 5) -> DataFrame:
    """For the top-k keys (same keys and order as the ranking), GPA count and
    mean; a key without GPAs stays with (0, null)."""
    return top_university_gpa_with_counts(applicants, term, k).select(
        "rank", "university", "n_gpa", "avg_gpa")


def top_accepting_universities(applicants: DataFrame, year: int = 2025, k: int = 5) -> DataFrame:
    grouped = _keyed(applicants, in_term(None, year) & is_accepted()).groupBy("university").agg(
        F.count(F.lit(1)).alias("n"))
    return _rank_top(grouped, "university", k).select("rank", "university", "n")


def _mix(rows: DataFrame, group: Column, name: str, with_total: bool = False) -> DataFrame:
    grouped = rows.groupBy(group.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    # The total is taken over the grouped rows only (one per category).
    w_all = Window.partitionBy()
    totals = grouped.withColumn("total", F.sum("n").over(w_all))
    w = Window.orderBy(F.col("n").desc(), F.col(name).asc())
    extra = [F.col("total").cast("long")] if with_total else []
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), name,
                             F.col("n").cast("long"), pct("n", "total").alias("pct"), *extra)


def term_groups(applicants: DataFrame, term: Term) -> DataFrame:
    """University keys, decision categories and degree groups of a term's
    rows, counted in one scan and one shuffle.

    Each in-term row is expanded to its three keys (kind ``university``,
    ``category``, ``degree``) before the partial aggregation, so the map side
    emits one row per distinct key per task.  Returns kind, key, n, n_gpa and
    mean (the exact GPA mean, for the university kind).
    """
    keys = F.array(
        F.struct(F.lit("university").alias("kind"), university_key().alias("key")),
        F.struct(F.lit("category").alias("kind"),
                 F.when(F.col("status").isNotNull(), status_category()).alias("key")),
        F.struct(F.lit("degree").alias("kind"), degree_group().alias("key")))
    rows = applicants.filter(term_filter(term)).select(F.inline(keys), "gpa")
    return rows.filter(F.col("key").isNotNull()).groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count("gpa").alias("n_gpa"),
        exact_mean(F.col("gpa")).alias("mean"))


def ranked_groups(groups: DataFrame, kind: str, name: str, k: int | None = None,
                  with_total: bool = False) -> DataFrame:
    """One kind of :func:`term_groups` ranked by n descending then key:
    the first k with GPA figures (``k`` given), or every group with its
    percent of the kind's total."""
    g = groups.filter(F.col("kind") == kind).select(F.col("key").alias(name), "n", "n_gpa", "mean")
    if k is not None:
        return _rank_top(g, name, k).select(
            "rank", name, F.col("n").cast("long"), F.col("n_gpa").cast("long"),
            round2(F.col("mean")).alias("avg_gpa"))
    totals = g.withColumn("total", F.sum("n").over(Window.partitionBy()))
    w = Window.orderBy(F.col("n").desc(), F.col(name).asc())
    extra = [F.col("total").cast("long")] if with_total else []
    return totals.select(F.row_number().over(w).cast("int").alias("rank"), name,
                         F.col("n").cast("long"), pct("n", "total").alias("pct"), *extra)


def outcome_mix(applicants: DataFrame, term: Term, with_total: bool = False) -> DataFrame:
    rows = applicants.filter(term_filter(term) & F.col("status").isNotNull())
    return _mix(rows, status_category(), "category", with_total)


def degree_mix(applicants: DataFrame, term: Term, with_total: bool = False) -> DataFrame:
    return _mix(applicants.filter(term_filter(term)), degree_group(), "degree", with_total)


def gre_by_status(applicants: DataFrame, year: int = 2025) -> DataFrame:
    rows = applicants.filter((F.year("date_added") == year) & F.col("status").isNotNull())
    return rows.groupBy(status_category().alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("gre").alias("avg_gre"))


def four_digit_years(c: Column) -> Column:
    """Four-digit numbers (whole digit runs) starting 19 or 20, as text."""
    runs = F.regexp_extract_all(c, F.lit(r"([0-9]+)"), 1)
    return F.filter(runs, lambda d: (F.length(d) == 4) & (d.startswith("19") | d.startswith("20")))


def contained_years(c: Column) -> Column:
    """Every 19xx or 20xx the text contains, overlapping matches included."""
    return F.array_distinct(F.regexp_extract_all(c, F.lit(r"(?=((?:19|20)[0-9]{2}))"), 1))


def acceptance_rate_by_term(applicants: DataFrame) -> DataFrame:
    """Applications and acceptances for every (season, year) named in terms.

    The years are the four-digit 19xx/20xx numbers found in any term; a row
    counts for every such year its term contains and every season it names.
    One scan and one shuffle: each row is expanded to the years it contains
    (flagged when the year stands as a whole number in it) crossed with its
    seasons plus an empty marker season, so rows naming no season still
    report their years.  After the partial and final aggregation - at most
    5 x 200 groups, since years are 1900-2099 - a window over the aggregated
    rows keeps the years some term names as a whole number.
    """
    term = F.col("term")
    seasons = F.concat(F.array(F.lit("")),
                       F.filter(F.array(*[F.lit(s) for s in SEASONS]),
                                lambda s: F.lower(term).contains(F.lower(s))))
    whole = four_digit_years(term)
    pairs = (applicants.filter(term.isNotNull())
             .select(F.explode(contained_years(term)).alias("year"), whole.alias("whole"),
                     seasons.alias("seasons"), is_accepted().alias("acc"))
             .select("year", F.array_contains("whole", F.col("year")).alias("named"),
                     F.explode("seasons").alias("season"), "acc"))
    grouped = pairs.groupBy("season", "year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("acc").alias("accepted"),
        F.max("named").alias("named"))
    named = F.max("named").over(Window.partitionBy("year"))
    kept = grouped.withColumn("year_named", named).filter(
        (F.col("season") != "") & F.col("year_named"))
    return kept.select("season", F.col("year").cast("int").alias("year"), F.col("n").cast("long"),
                       F.col("accepted").cast("long"), pct("accepted", "n").alias("pct"))


def acceptance_rate_by_university(applicants: DataFrame, season: str = "fall",
                                  year: int = 2024) -> DataFrame:
    rows = (applicants.filter(in_term(season, year))
            .select(university_key().alias("university"), "gpa", is_accepted().alias("acc"))
            .filter(F.col("university").isNotNull()))
    grouped = rows.groupBy("university").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("acc").alias("accepted"),
        exact_mean(F.col("gpa")).alias("mean"))
    return grouped.select("university", F.col("n").cast("long"), F.col("accepted").cast("long"),
                          pct("accepted", "n").alias("pct"), round2(F.col("mean")).alias("avg_gpa"))


def origin_mix_by_university(applicants: DataFrame, season: str = "fall",
                             year: int = 2024) -> DataFrame:
    origin = F.lower(F.trim(F.col("us_or_international")))
    rows = (applicants.filter(in_term(season, year))
            .select(university_key().alias("university"), origin.alias("o"))
            .filter(F.col("university").isNotNull()))
    grouped = rows.groupBy("university").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("o") == "american").alias("am"),
        F.count_if(F.col("o") == "international").alias("intl"))
    grouped = grouped.withColumn("other", F.col("n") - F.col("am") - F.col("intl"))
    return grouped.select("university", F.col("n").cast("long"),
                          pct("am", "n").alias("pct_american"),
                          pct("intl", "n").alias("pct_international"),
                          pct("other", "n").alias("pct_other"))


def program_popularity(applicants: DataFrame, k: int = 10) -> DataFrame:
    """Top-k standardized programs per admission year.

    Counts are aggregated per (year, program) first; the per-year ranking
    window then runs over those aggregated rows only.
    """
    prog = F.trim(F.col("llm_generated_program"))
    rows = (applicants.filter(F.col("date_added").isNotNull())
            .select(F.year("date_added").alias("year"), prog.alias("program"))
            .filter(F.col("program").isNotNull() & (F.col("program") != "")))
    grouped = rows.groupBy("year", "program").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("program").asc())
    ranked = grouped.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("year").cast("int"), "rank", "program", F.col("n").cast("long"))


DECISIONS = ["Accepted", "Rejected", "Wait", "Interview"]


def decision_funnel(applicants: DataFrame) -> DataFrame:
    """Per standardized program and admission year: rows, and how many were
    accepted, rejected, wait-listed or interviewed.

    The decision is the first word of the trimmed status, compared ignoring
    case (``Wait listed`` counts as wait-listed); other or missing statuses
    count only in ``n``.  Program and year as in :func:`program_popularity`.
    One grouped aggregation with a partial (map-side) step.
    """
    prog = F.trim(F.col("llm_generated_program"))
    word = F.lower(status_category())
    rows = (applicants.filter(F.col("date_added").isNotNull())
            .select(F.year("date_added").alias("year"), prog.alias("program"), word.alias("w"))
            .filter(F.col("program").isNotNull() & (F.col("program") != "")))
    counts = [F.count_if(F.col("w") == d.lower()).cast("long").alias(d.lower()) for d in DECISIONS]
    grouped = rows.groupBy("program", "year").agg(F.count(F.lit(1)).cast("long").alias("n"), *counts)
    return grouped.select("program", F.col("year").cast("int"), "n",
                          *[d.lower() for d in DECISIONS],
                          pct("accepted", "n").alias("pct_accepted"))


def weekly_submissions(applicants: DataFrame) -> DataFrame:
    """Rows and acceptances per week (Monday start) with a running total."""
    rows = applicants.filter(F.col("date_added").isNotNull()).select(
        F.date_trunc("week", F.col("date_added")).cast("date").alias("week"),
        is_accepted().alias("acc"))
    grouped = rows.groupBy("week").agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if("acc").alias("accepted"))
    # One row per week: the running sum is over aggregated rows only.
    w = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grouped.select("week", F.col("n").cast("long"), F.col("accepted").cast("long"),
                          F.sum("n").over(w).cast("long").alias("cumulative"))


def approx_gpa_quantiles(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """GPA quartiles per university key with ``percentile_approx``.

    The sketch is merged per key after a partial aggregation, so a hot key
    never sends its raw rows through one task.  With ``accuracy`` 10000 the
    rank error is at most n/10000, inside the 1% bound.
    """
    rows = (applicants.filter(F.col("gpa").isNotNull())
            .select(university_key().alias("university"), "gpa")
            .filter(F.col("university").isNotNull()))
    q = F.percentile_approx("gpa", [0.25, 0.5, 0.75], accuracy)
    grouped = rows.groupBy("university").agg(F.count(F.lit(1)).alias("n_gpa"), q.alias("q"))
    return grouped.select("university", F.col("n_gpa").cast("long"),
                          F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                          F.col("q")[2].alias("q75"))


def score_quartiles_by_outcome(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate GPA and GRE quartiles per decision category and degree group.

    Category as in :func:`outcome_mix` (rows with null status are left out),
    degree group as in :func:`degree_mix`.  Each score's quartiles are taken
    over that score's non-null values with ``percentile_approx``, whose
    sketches merge after a partial aggregation, so a large group is never
    gathered in one place; rank error is at most n / ``accuracy``.
    """
    rows = applicants.filter(F.col("status").isNotNull()).select(
        status_category().alias("category"), degree_group().alias("degree"), "gpa", "gre")
    qs = [0.25, 0.5, 0.75]
    grouped = rows.groupBy("category", "degree").agg(
        F.count(F.lit(1)).alias("n"), F.count("gpa").alias("n_gpa"), F.count("gre").alias("n_gre"),
        F.percentile_approx("gpa", qs, accuracy).alias("g"),
        F.percentile_approx("gre", qs, accuracy).alias("r"))
    return grouped.select(
        "category", "degree", F.col("n").cast("long"),
        F.col("n_gpa").cast("long"), *[F.col("g")[i].alias(f"gpa_q{int(q * 100)}") for i, q in enumerate(qs)],
        F.col("n_gre").cast("long"), *[F.col("r")[i].alias(f"gre_q{int(q * 100)}") for i, q in enumerate(qs)])


def approx_distinct_programs(applicants: DataFrame) -> DataFrame:
    """Row count and number of distinct programs per university key.

    Counted exactly in two partial aggregations - (key, program) pairs first,
    then keys - so no key's values are ever gathered in one place.  The exact
    count meets any error bound an estimate would, including exactness for
    small counts, at the cost of one shuffle of distinct pairs.
    """
    prog = F.col("llm_generated_program")
    rows = applicants.select(university_key().alias("university"),
                             F.when(prog != "", prog).alias("program")).filter(
        F.col("university").isNotNull())
    pairs = rows.groupBy("university", "program").agg(F.count(F.lit(1)).alias("c"))
    grouped = pairs.groupBy("university").agg(
        F.sum("c").alias("n"), F.count("program").alias("programs"))
    return grouped.select("university", F.col("n").cast("long"), F.col("programs").cast("long"))
