"""Grouped reports over ``applicants``: per-school, per-degree, per-term and per-month breakdowns,
score validation, and approximate sizing of the names to standardise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import percent, round_mean
from ..operators.sketches import approx_distinct, heavy_hitters
from .duck import mean3, pct2
from .questions import SCORES, applicants

def _accepted() -> F.Column:
    return F.coalesce(F.col("status") == "Accepted", F.lit(False))


def acceptance_by_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per standardised university: rows, acceptances, acceptance rate and mean GPA."""
    return (applicants(spark, data_dir).groupBy(F.col("llm_generated_university").alias("university"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(_accepted()).alias("accepted"),
                 F.avg("gpa").alias("_g"))
            .select("university", "n", "accepted", percent(F.col("accepted"), F.col("n")).alias("pct_accepted"),
                    round_mean(F.col("_g")).alias("avg_gpa")))


def scores_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean scores per degree value (null is a group)."""
    return (applicants(spark, data_dir).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("n"), *[round_mean(F.avg(c)).alias(f"avg_{c}") for c in SCORES]))


def term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision mix per term: count of each (term, status) and its share within the term."""
    pairs = applicants(spark, data_dir).groupBy("term", "status").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the aggregated pairs, one small partition per term.
    total = F.sum("n").over(Window.partitionBy("term"))
    return pairs.select("term", "status", "n", percent(F.col("n"), total).alias("pct"))


def monthly_program_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count of results per standardised program, with the accepted share."""
    return (applicants(spark, data_dir).filter(F.col("date_added").isNotNull())
            .groupBy(F.trunc("date_added", "month").alias("month"), F.col("llm_generated_program").alias("program"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(_accepted()).alias("accepted"))
            .select("month", "program", "n", "accepted", percent(F.col("accepted"), F.col("n")).alias("pct_accepted")))


def outlier_problems() -> F.Column:
    """List of score problems of a row, in a fixed order; NaN is only reported for GPA."""
    def out_of(c, lo, hi):
        x = F.col(c)
        return ~F.isnan(x) & ((x < lo) | (x > hi))
    checks = [
        (F.isnan("gpa"), "gpa_nan"),
        (out_of("gpa", 0, 4), "gpa_range"),
        (out_of("gre", 260, 340), "gre_range"),
        (out_of("gre_v", 130, 170), "gre_v_range"),
        (out_of("gre_aw", 0, 6), "gre_aw_range"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants whose GPA or GRE values are not numbers or lie outside their scales."""
    return (applicants(spark, data_dir).select("p_id", "url", outlier_problems().alias("problems"))
            .filter(F.size("problems") > 0))


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raw programs and standardised universities (about 1 % error)."""
    return (approx_distinct(applicants(spark, data_dir), ["program", "llm_generated_university"])
            .select(F.col("program").alias("programs"), F.col("llm_generated_university").alias("universities")))


def approx_top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw program texts holding about 1 % of the rows or more, with estimated counts.

    Reports estimates of at least 0.75 % of the non-null rows. Each is within 0.05 % of that total of
    the exact count.
    """
    return heavy_hitters(applicants(spark, data_dir), "program", 0.0075, 0.0005).select(F.col("value").alias("program"), "est")


PEERS = 25
_TOP_GRADE = 400  # a GPA of 4 in hundredths


def peer_outcomes(spark: SparkSession, data_dir: str, peers: int = PEERS) -> DataFrame:
    """How the decided applicants with the nearest GPA fared, for every applicant still waiting.

    Peers have the same standardised university and degree. Those as far away as the last of the nearest
    ``peers`` count too. GPAs are hundredths, so a university and degree is a table of at most 401 counts,
    however many applicants it has, and the distance that takes in enough peers is read off its running sums."""
    status = F.lower(F.regexp_replace("status", r"(?U)\s+", ""))
    group = ["university", "degree"]
    rows = (applicants(spark, data_dir).filter(F.col("gpa").between(0, 4))
            .select("p_id", F.col("llm_generated_university").alias("university"), "degree", status.alias("status"),
                    (F.round(F.col("gpa").cast("string").cast("decimal(38,18)"), 2) * 100).cast("int").alias("grade"))
            .dropna(subset=group))
    decided = (rows.filter(F.col("status").isin("accepted", "rejected")).groupBy(*group, "grade")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "accepted").alias("accepted")))
    every_grade = decided.select(*group).distinct().select(
        *group, F.explode(F.sequence(F.lit(0), F.lit(_TOP_GRADE))).alias("grade"), F.lit(0).alias("n"), F.lit(0).alias("accepted"))
    up_to = Window.partitionBy(*group).orderBy("grade")
    sums = (decided.unionByName(every_grade).groupBy(*group, "grade").agg(F.sum("n").alias("n"), F.sum("accepted").alias("accepted"))
            .select(*group, F.struct("grade", F.sum("n").over(up_to).alias("n"), F.sum("accepted").over(up_to).alias("accepted")).alias("s"))
            .groupBy(*group).agg(F.sort_array(F.collect_list("s")).alias("sums")))

    def within(gap: F.Column, what: str) -> F.Column:
        upper = F.get("sums", F.least(F.col("grade") + gap, F.lit(_TOP_GRADE)))[what]
        return upper - F.coalesce(F.get("sums", F.col("grade") - gap - 1)[what], F.lit(0))

    waiting = rows.filter(F.col("status").isin("waitlisted", "interview"))
    enough = F.least(F.lit(peers), F.get("sums", F.lit(_TOP_GRADE))["n"])
    gaps = F.filter(F.sequence(F.lit(0), F.lit(_TOP_GRADE)), lambda gap: within(gap, "n") >= enough)
    found = (waiting.select(*group, "grade").distinct().join(sums, group).withColumn("gap", gaps[0])
             .select(*group, "grade", "gap", within(F.col("gap"), "n").alias("n"), within(F.col("gap"), "accepted").alias("accepted")))
    return (waiting.drop("status").join(found, [*group, "grade"], "left")
            .select("p_id", F.coalesce("n", F.lit(0)).alias("n_peers"), F.coalesce("accepted", F.lit(0)).alias("accepted"),
                    percent(F.col("accepted"), F.col("n")).alias("pct_accepted"), (F.col("gap") / 100).alias("max_gap")))


_ACC_SQL = "count(*) FILTER (WHERE status = 'Accepted')"
UNIVERSITY_ACCEPTANCE_SQL = (f"SELECT llm_generated_university AS university, count(*)::BIGINT AS n, "
                             f"{_ACC_SQL}::BIGINT AS accepted, {pct2(_ACC_SQL, 'count(*)')} AS pct_accepted, "
                             f"{mean3('gpa')} AS avg_gpa FROM applicants GROUP BY 1")
DEGREE_SCORES_SQL = ("SELECT degree, count(*)::BIGINT AS n, " + ", ".join(f"{mean3(c)} AS avg_{c}" for c in SCORES)
                     + " FROM applicants GROUP BY 1")
TERM_STATUS_MIX_SQL = (f"SELECT term, status, n, {pct2('n', 'sum(n) OVER (PARTITION BY term)')} AS pct FROM "
                       "(SELECT term, status, count(*)::BIGINT AS n FROM applicants GROUP BY 1, 2)")
MONTHLY_PROGRAM_SQL = (f"SELECT date_trunc('month', date_added)::DATE AS month, llm_generated_program AS program, "
                       f"count(*)::BIGINT AS n, {_ACC_SQL}::BIGINT AS accepted, {pct2(_ACC_SQL, 'count(*)')} AS pct_accepted "
                       "FROM applicants WHERE date_added IS NOT NULL GROUP BY 1, 2")
SCORE_OUTLIERS_SQL = """
SELECT p_id, url, problems FROM (
  SELECT p_id, url, list_filter([
    CASE WHEN isnan(gpa) THEN 'gpa_nan' END,
    CASE WHEN NOT isnan(gpa) AND (gpa < 0 OR gpa > 4) THEN 'gpa_range' END,
    CASE WHEN NOT isnan(gre) AND (gre < 260 OR gre > 340) THEN 'gre_range' END,
    CASE WHEN NOT isnan(gre_v) AND (gre_v < 130 OR gre_v > 170) THEN 'gre_v_range' END,
    CASE WHEN NOT isnan(gre_aw) AND (gre_aw < 0 OR gre_aw > 6) THEN 'gre_aw_range' END], lambda x: x IS NOT NULL) AS problems
  FROM applicants) WHERE len(problems) > 0
"""


PERCENTILE_ACCURACY = 10_000


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles (25th, 50th, 75th percentile) of GPA and GRE total per degree value,
    NaN left out, for comparing score distributions beyond the means. Rank error is at most
    1 / 10,000 of each group's size."""
    a = applicants(spark, data_dir)
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    cols = []
    for c in ("gpa", "gre"):
        clean = F.when(~F.isnan(c), F.col(c))
        cols += [F.count(clean).alias(f"n_{c}"),
                 F.percentile_approx(clean, qs, PERCENTILE_ACCURACY).alias(f"{c}_quartiles")]
    return a.groupBy("degree").agg(*cols)
