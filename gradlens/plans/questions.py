"""The question catalogue over ``applicants``: single questions, the fused one-pass dashboard and
the labelled text report.

Every single question filters first (the predicate reaches the Parquet scan) and aggregates
partially per partition. The dashboard answers every scalar question from one aggregate pass
(conditional counts and sums side by side), ranks the top programs in one narrow pass, and
merges both in one final aggregate instead of eleven separate scans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import format_pct as pct_display, percent, py_number_sql
from ..operators.aggregates import (count_where, ilike_any, list_rows as _list_rows, rounded_means,
                                    share_pct as _share_pct, top_k_groups as _top_k_groups)
from ..sources.tables import read_table
from .duck import mean3, pct2, pct_text

# University patterns of the Johns Hopkins question: page variant (two) and report variant (three).
JHU_PATTERNS_WEB = ["%johns hopkins%", "%jhu%"]
JHU_PATTERNS = ["%johns hopkins%", "%jhu%", "%john%hopkins%"]
# The six school patterns of the top-schools questions ('mit' also matches inside words).
TOP_SCHOOL_PATTERNS = ["%georgetown%", "%mit%", "%massachusetts institute of technology%",
                       "%stanford%", "%carnegie mellon%", "%cmu%"]
CS_PATTERN = "%computer science%"
# Columns of the bounded listing, in display order.
LIST_COLUMNS = ["url", "term", "status", "us_or_international", "gpa", "gre", "gre_v", "gre_aw", "degree",
                "program", "llm_generated_program", "llm_generated_university"]
SCORES = ["gpa", "gre", "gre_v", "gre_aw"]
AVG_NAMES = ["avg_gpa", "avg_gre", "avg_gre_v", "avg_gre_aw"]
URL_PREFIX = "https://survey.example.org/result/12"


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


# ---------------------------------------------------------------- predicates of the catalogue

def is_fall_2026() -> Column:
    return F.col("term") == "Fall 2026"


def q4_cond() -> Column:
    return is_fall_2026() & (F.col("us_or_international") == "American") & F.col("gpa").isNotNull()


def q6_cond() -> Column:
    return is_fall_2026() & (F.col("status") == "Accepted") & F.col("gpa").isNotNull()


def q7_cond(patterns=JHU_PATTERNS) -> Column:
    return (F.col("degree").ilike("master%") & F.col("llm_generated_program").ilike(CS_PATTERN)
            & ilike_any(F.col("llm_generated_university"), patterns))


def q8_cond() -> Column:
    return (F.col("term").contains("2026") & (F.col("status") == "Accepted") & F.col("degree").ilike("phd%")
            & F.col("llm_generated_program").ilike(CS_PATTERN)
            & ilike_any(F.col("llm_generated_university"), TOP_SCHOOL_PATTERNS))


def q9_cond() -> Column:
    return (F.col("term").contains("2026") & (F.col("status") == "Accepted") & F.col("degree").ilike("phd%")
            & F.col("program").ilike(CS_PATTERN) & ilike_any(F.col("program"), TOP_SCHOOL_PATTERNS))


def q10b_cond() -> Column:
    return (F.col("us_or_international") == "International") & F.col("gpa").isNotNull()


# ---------------------------------------------------------------- generic operators on applicants

def count_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants whose status is exactly 'Interview'."""
    return count_where(applicants(spark, data_dir), F.col("status") == "Interview")


def share_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent PhD among applicants whose degree is known."""
    return _share_pct(applicants(spark, data_dir), F.col("degree").isNotNull(), F.col("degree") == "PhD")


def multi_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean scores of PhD applicants, nulls ignored per column."""
    return rounded_means(applicants(spark, data_dir), F.col("degree") == "PhD", SCORES, AVG_NAMES)


def filtered_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean GRE writing of Fall 2025 applicants."""
    cond = (F.col("term") == "Fall 2025") & F.col("gre_aw").isNotNull()
    return rounded_means(applicants(spark, data_dir), cond, ["gre_aw"], ["avg"])


def top_k_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent standardised universities."""
    return _top_k_groups(applicants(spark, data_dir), "llm_generated_university", 5)


def list_rows(spark: SparkSession, data_dir: str, limit=100) -> DataFrame:
    """Applicants in url order with the twelve display columns, bounded by ``limit`` (1..100)."""
    return _list_rows(applicants(spark, data_dir), "url", LIST_COLUMNS, limit)


def count_ilike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw programs mentioning computer science, ignoring case."""
    return count_where(applicants(spark, data_dir), F.col("program").ilike(CS_PATTERN))


def count_ilike_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised universities matching any of the six school patterns."""
    return count_where(applicants(spark, data_dir),
                       ilike_any(F.col("llm_generated_university"), TOP_SCHOOL_PATTERNS))


def count_url_prefix(spark: SparkSession, data_dir: str, prefix: str = URL_PREFIX) -> DataFrame:
    """Result urls starting with a literal, case-sensitive prefix (pushed to the scan)."""
    return count_where(applicants(spark, data_dir), F.col("url").startswith(prefix))


def format_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance percentage per term, as a number and as display text."""
    a = applicants(spark, data_dir)
    per_term = a.groupBy("term").agg(
        percent(F.count_if(F.coalesce(F.col("status") == "Accepted", F.lit(False))), F.count(F.lit(1))).alias("pct"))
    return per_term.select("term", "pct", pct_display(F.col("pct")).alias("pct_text"))


# ---------------------------------------------------------------- the single questions

def q1_term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_where(applicants(spark, data_dir), is_fall_2026(), "applicant_count")


def q2_pct_international(spark: SparkSession, data_dir: str) -> DataFrame:
    return _share_pct(applicants(spark, data_dir), F.col("us_or_international").isNotNull(),
                      F.col("us_or_international") == "International", "pct_international")


def q3_avg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_means(applicants(spark, data_dir), None, SCORES, AVG_NAMES)


def q4_avg_gpa_american(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_means(applicants(spark, data_dir), q4_cond(), ["gpa"], ["avg_gpa"])


def q5_pct_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _share_pct(applicants(spark, data_dir), F.col("term") == "Fall 2025", F.col("status") == "Accepted",
                      "pct_accepted")


def q6_avg_gpa_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_means(applicants(spark, data_dir), q6_cond(), ["gpa"], ["avg_gpa"])


def q7_school_program_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_where(applicants(spark, data_dir), q7_cond(JHU_PATTERNS))


def q7_web_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_where(applicants(spark, data_dir), q7_cond(JHU_PATTERNS_WEB))


def q8_top_schools_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_where(applicants(spark, data_dir), q8_cond())


def q9_top_schools_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_where(applicants(spark, data_dir), q9_cond())


def q10a_top_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    fall = applicants(spark, data_dir).filter(is_fall_2026())
    return _top_k_groups(fall, "program", 5, value_name="program")


def q10b_avg_gpa_international(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_means(applicants(spark, data_dir), q10b_cond(), ["gpa"], ["avg_gpa"])


# ---------------------------------------------------------------- fused dashboard

def _like_any(col: str, patterns) -> str:
    return "(" + " OR ".join(f"{col} LIKE '{p}'" for p in patterns) + ")"


# Row flags of the catalogue, as SQL over lower-cased copies of the matched text columns.
_FLAGS = {
    "f26": "term = 'Fall 2026'",
    "q2b": "us_or_international IS NOT NULL",
    "q2h": "us_or_international = 'International'",
    "f25": "term = 'Fall 2025'",
    "q5h": "term = 'Fall 2025' AND status = 'Accepted'",
    "q4": "term = 'Fall 2026' AND us_or_international = 'American' AND gpa IS NOT NULL",
    "q6": "term = 'Fall 2026' AND status = 'Accepted' AND gpa IS NOT NULL",
    "q10b": "us_or_international = 'International' AND gpa IS NOT NULL",
    "q7": f"ld LIKE 'master%' AND lp LIKE '{CS_PATTERN}' AND {_like_any('lu', JHU_PATTERNS_WEB)}",
    "q7_cli": f"ld LIKE 'master%' AND lp LIKE '{CS_PATTERN}' AND {_like_any('lu', JHU_PATTERNS)}",
    "q8": (f"term LIKE '%2026%' AND status = 'Accepted' AND ld LIKE 'phd%' AND lp LIKE '{CS_PATTERN}' "
           f"AND {_like_any('lu', TOP_SCHOOL_PATTERNS)}"),
    "q9": (f"term LIKE '%2026%' AND status = 'Accepted' AND ld LIKE 'phd%' AND lr LIKE '{CS_PATTERN}' "
           f"AND {_like_any('lr', TOP_SCHOOL_PATTERNS)}"),
}
_COUNTS = ["f26", "q2b", "q2h", "f25", "q5h", "q7", "q7_cli", "q8", "q9"]
_GPA_MEANS = ["q4", "q6", "q10b"]


def _mean_sql(s: str, n: str) -> str:
    """SQL of :func:`round_mean` over a sum and a count."""
    m = f"({s} / nullif({n}, 0))"
    t = f"format_string('%.15g', {m})"
    return (f"CASE WHEN {m} IS NULL THEN NULL WHEN isnan({m}) OR abs({m}) = double('inf') THEN {m} "
            f"WHEN abs({m}) >= 1e15 THEN try_cast({t} AS double) "
            f"ELSE CAST(round(try_cast({t} AS decimal(38,18)), 3) AS double) END")


def _pct_sql(num: str, den: str) -> str:
    """SQL of :func:`percent`."""
    return (f"CAST(round(CAST(100 AS decimal(3,0)) * CAST({num} AS decimal(20,0)) / "
            f"CAST(nullif({den}, 0) AS decimal(20,0)), 2) AS double)")


def _pct_text_sql(x: str) -> str:
    """SQL of :func:`format_pct`."""
    return (f"CASE WHEN {x} IS NULL THEN '0.00%' WHEN isnan({x}) THEN 'nan%' "
            f"WHEN {x} = double('inf') THEN 'inf%' WHEN {x} = double('-inf') THEN '-inf%' "
            f"ELSE format_string('%.2f%%', {x}) END")


_SUMS = [f"s_{c}" for c in [*SCORES, *_GPA_MEANS]]
PARTIALS = [*_COUNTS, *[f"n_{c}" for c in [*SCORES, *_GPA_MEANS]], *_SUMS]
TOP_PROGRAMS = 5
# The dashboard's columns.
ANSWERS = ["q1_fall_2026_count", "q2_pct_international", "q3_avg_gpa", "q3_avg_gre", "q3_avg_gre_v",
           "q3_avg_gre_aw", "q4_avg_gpa_american_fall_2026", "q5_pct_accepted_fall_2025",
           "q6_avg_gpa_accepted_fall_2026", "q7_jhu_ms_cs", "q8_top_univ_phd_cs_accepted_2026",
           "q9_top_univ_phd_cs_accepted_2026_raw", "q10a_top_programs", "q10b_avg_gpa_international"]


def partial_answers(a: DataFrame, *by: str) -> DataFrame:
    """Rows, and the counts and sums behind every scalar answer, over all rows or per group of ``by``.

    The :data:`PARTIALS` of separate parts of a table add up to those of the whole table."""
    # Lower-cased text once per row, then one boolean per question; the aggregate only counts and
    # sums, which keeps its generated code small.
    lowered = a.selectExpr(*by, "term", "status", "us_or_international", "gpa", "gre", "gre_v", "gre_aw",
                           "lower(degree) AS ld", "lower(llm_generated_program) AS lp",
                           "lower(llm_generated_university) AS lu", "lower(program) AS lr")
    flags = lowered.selectExpr(*by, *[f"coalesce({cond}, false) AS {name}" for name, cond in _FLAGS.items()],
                               "gpa", "gre", "gre_v", "gre_aw")
    partials = ([f"count_if({c}) AS {c}" for c in _COUNTS]
                + [f"count({c}) AS n_{c}" for c in SCORES] + [f"count_if({c}) AS n_{c}" for c in _GPA_MEANS]
                + [f"sum({c}) AS s_{c}" for c in SCORES] + [f"sum(CASE WHEN {c} THEN gpa END) AS s_{c}" for c in _GPA_MEANS])
    return flags.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), *[F.expr(p) for p in partials])


def program_counts(a: DataFrame, *by: str) -> DataFrame:
    """program, n: Fall 2026 rows per program (null is one), over all rows or per group of ``by``."""
    return a.filter(is_fall_2026()).groupBy(*by, "program").agg(F.count(F.lit(1)).alias("n"))


def answer_columns(total: Callable[[str], str], top: str) -> list[str]:
    """SQL of the dashboard's columns: ``total`` gives the SQL of a partial's total, ``top`` is that of the top programs."""
    def count(c):
        return f"coalesce({total(c)}, 0)"

    def mean(c):
        return _mean_sql(total(f"s_{c}"), total(f"n_{c}"))

    return [
        f"CAST({count('f26')} AS bigint) AS q1_fall_2026_count",
        f"{_pct_text_sql(_pct_sql(count('q2h'), count('q2b')))} AS q2_pct_international",
        *[f"{mean(c)} AS q3_avg_{c}" for c in SCORES],
        f"{mean('q4')} AS q4_avg_gpa_american_fall_2026",
        f"{_pct_text_sql(_pct_sql(count('q5h'), count('f25')))} AS q5_pct_accepted_fall_2025",
        f"{mean('q6')} AS q6_avg_gpa_accepted_fall_2026",
        f"CAST({count('q7')} AS bigint) AS q7_jhu_ms_cs",
        f"CAST({count('q8')} AS bigint) AS q8_top_univ_phd_cs_accepted_2026",
        f"CAST({count('q9')} AS bigint) AS q9_top_univ_phd_cs_accepted_2026_raw",
        f"{top} AS q10a_top_programs",
        f"{mean('q10b')} AS q10b_avg_gpa_international",
    ]


def combined_answers(partials: DataFrame, programs: DataFrame, report_extras: bool = False) -> DataFrame:
    """All catalogue answers in one row, from partials of any number of parts and one count per program."""
    top = (programs.orderBy(F.col("n").desc(), F.col("program").asc_nulls_last()).limit(TOP_PROGRAMS)
           .selectExpr("named_struct('program', program, 'n', n) AS top"))
    stacked = (partials.selectExpr(*PARTIALS, "CAST(NULL AS struct<program:string,n:bigint>) AS top")
               .unionByName(top, allowMissingColumns=True))
    order = ("(x, y) -> CASE WHEN x.n > y.n THEN -1 WHEN x.n < y.n THEN 1 "
             "WHEN x.program IS NULL AND y.program IS NULL THEN 0 WHEN x.program IS NULL THEN 1 "
             "WHEN y.program IS NULL THEN -1 WHEN x.program < y.program THEN -1 "
             "WHEN x.program > y.program THEN 1 ELSE 0 END")
    out = answer_columns(lambda c: f"sum({c})", f"array_sort(collect_list(top), {order})")
    if report_extras:
        out += ["CAST(coalesce(sum(q7_cli), 0) AS bigint) AS q7_cli",
                f"{_pct_sql('coalesce(sum(q2h), 0)', 'coalesce(sum(q2b), 0)')} AS q2_num",
                f"{_pct_sql('coalesce(sum(q5h), 0)', 'coalesce(sum(f25), 0)')} AS q5_num"]
    return stacked.agg(*[F.expr(e) for e in out])


def dashboard_frame(a: DataFrame, report_extras: bool = False) -> DataFrame:
    """All catalogue answers in one row: one aggregate pass for every scalar answer and one
    narrow pass (two columns, the term filter pushed to the Parquet reader) for the top programs.

    With ``report_extras`` the row also carries the unformatted percentages and the
    three-pattern Johns Hopkins count that the text report prints.
    """
    return combined_answers(partial_answers(a), program_counts(a), report_extras)


def analysis_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All catalogue answers under fourteen stable keys, in one pass over applicants."""
    return dashboard_frame(applicants(spark, data_dir))


# ---------------------------------------------------------------- labelled report

def report_frame(a: DataFrame) -> DataFrame:
    """Catalogue answers as labelled text lines (line_no, question, line), from the same single
    pass as the dashboard."""
    one = dashboard_frame(a, report_extras=True)

    def num(c):
        return py_number_sql(c)

    def line(q, *parts):
        return f"named_struct('question', '{q}', 'line', concat({', '.join(parts)}))"

    scalar_lines = [
        line("q1", "'Applicant count: '", "CAST(q1_fall_2026_count AS STRING)"),
        line("q2", "'Percent International: '", num("q2_num")),
        line("q3", "'Average GPA: '", num("q3_avg_gpa"), "', Average GRE: '", num("q3_avg_gre"),
             "', Average GRE V: '", num("q3_avg_gre_v"), "', Average GRE AW: '", num("q3_avg_gre_aw")),
        line("q4", "'Average GPA American: '", num("q4_avg_gpa_american_fall_2026")),
        line("q5", "'Acceptance percent: '", num("q5_num")),
        line("q6", "'Average GPA Acceptance: '", num("q6_avg_gpa_accepted_fall_2026")),
        line("q7", "'JHU Masters Computer Science count: '", "CAST(q7_cli AS STRING)"),
        line("q8", "'Accepted PhD CS count: '", "CAST(q8_top_univ_phd_cs_accepted_2026 AS STRING)"),
        line("q9", "'Raw field accepted count: '", "CAST(q9_top_univ_phd_cs_accepted_2026_raw AS STRING)"),
    ]
    top_lines = ("transform(q10a_top_programs, t -> named_struct('question', 'q10a', 'line', "
                 "concat(coalesce(t.program, 'None'), ' ', CAST(t.n AS STRING))))")
    last = line("q10b", "'Average GPA International: '", num("q10b_avg_gpa_international"))
    all_lines = f"concat(array({', '.join(scalar_lines)}), {top_lines}, array({last}))"
    return (one.select(F.posexplode(F.expr(all_lines)).alias("pos", "l"))
            .select((F.col("pos") + 1).cast("int").alias("line_no"), F.col("l.question").alias("question"),
                    F.col("l.line").alias("line")))


def print_report(report: DataFrame) -> None:
    """Print the text report's lines in order (the report is a handful of rows)."""
    for row in report.orderBy("line_no").select("line").toLocalIterator():
        print(row["line"])


def cli_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue question as labelled text lines, in catalogue order."""
    return report_frame(applicants(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the answers

def _count_sql(where: str, name: str = "n") -> str:
    return f"SELECT count(*)::BIGINT AS {name} FROM applicants WHERE {where}"


_Q7_WHERE = ("degree ILIKE 'master%' AND llm_generated_program ILIKE '%computer science%' AND "
             "(llm_generated_university ILIKE '%johns hopkins%' OR llm_generated_university ILIKE '%jhu%' {extra})")
_TOP6 = " OR ".join(f"{{c}} ILIKE '{p}'" for p in TOP_SCHOOL_PATTERNS)
_Q8_WHERE = ("term LIKE '%2026%' AND status = 'Accepted' AND degree ILIKE 'phd%' AND "
             "llm_generated_program ILIKE '%computer science%' AND (" + _TOP6.format(c="llm_generated_university") + ")")
_Q9_WHERE = ("term LIKE '%2026%' AND status = 'Accepted' AND degree ILIKE 'phd%' AND "
             "program ILIKE '%computer science%' AND (" + _TOP6.format(c="program") + ")")

COUNT_INTERVIEW_SQL = _count_sql("status = 'Interview'")
SHARE_PHD_SQL = (f"SELECT {pct2('count(*) FILTER (WHERE degree = ' + chr(39) + 'PhD' + chr(39) + ')', 'count(*)')} "
                 "AS pct FROM applicants WHERE degree IS NOT NULL")
PHD_MEAN_SCORES_SQL = ("SELECT " + ", ".join(f"{mean3(c)} AS {n}" for c, n in zip(SCORES, AVG_NAMES))
                       + " FROM applicants WHERE degree = 'PhD'")
FALL_2025_MEAN_AW_SQL = f"SELECT {mean3('gre_aw')} AS avg FROM applicants WHERE term = 'Fall 2025' AND gre_aw IS NOT NULL"
TOP_UNIVERSITIES_SQL = ("SELECT row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST)::INTEGER AS rank, value, n "
                        "FROM (SELECT llm_generated_university AS value, count(*)::BIGINT AS n FROM applicants "
                        "GROUP BY 1) ORDER BY n DESC, value ASC NULLS LAST LIMIT 5")
URL_LISTING_SQL = ("SELECT row_number() OVER (ORDER BY url ASC NULLS LAST)::INTEGER AS ordinal, "
                   + ", ".join(LIST_COLUMNS) + " FROM applicants ORDER BY url ASC NULLS LAST LIMIT 100")
CS_PROGRAM_COUNT_SQL = _count_sql("program ILIKE '%computer science%'")
TOP_SCHOOL_COUNT_SQL = _count_sql(_TOP6.format(c="llm_generated_university"))
URL_PREFIX_COUNT_SQL = _count_sql(f"starts_with(url, '{URL_PREFIX}')")
TERM_ACCEPTANCE_TEXT_SQL = (
    f"SELECT term, pct, {pct_text('pct')} AS pct_text FROM (SELECT term, "
    f"{pct2('count(*) FILTER (WHERE status = ' + chr(39) + 'Accepted' + chr(39) + ')', 'count(*)')} AS pct "
    "FROM applicants GROUP BY term)")

FALL_2026_COUNT_SQL = _count_sql("term = 'Fall 2026'", "applicant_count")
PCT_INTERNATIONAL_SQL = ("SELECT " + pct2("count(*) FILTER (WHERE us_or_international = 'International')", "count(*)")
                         + " AS pct_international FROM applicants WHERE us_or_international IS NOT NULL")
MEAN_SCORES_SQL = "SELECT " + ", ".join(f"{mean3(c)} AS {n}" for c, n in zip(SCORES, AVG_NAMES)) + " FROM applicants"
MEAN_GPA_AMERICAN_FALL_2026_SQL = (f"SELECT {mean3('gpa')} AS avg_gpa FROM applicants WHERE term = 'Fall 2026' "
                                   "AND us_or_international = 'American' AND gpa IS NOT NULL")
PCT_ACCEPTED_FALL_2025_SQL = ("SELECT " + pct2("count(*) FILTER (WHERE status = 'Accepted')", "count(*)")
                              + " AS pct_accepted FROM applicants WHERE term = 'Fall 2025'")
MEAN_GPA_ACCEPTED_FALL_2026_SQL = (f"SELECT {mean3('gpa')} AS avg_gpa FROM applicants WHERE term = 'Fall 2026' "
                                   "AND status = 'Accepted' AND gpa IS NOT NULL")
JHU_CS_MASTERS_SQL = _count_sql(_Q7_WHERE.format(extra="OR llm_generated_university ILIKE '%john%hopkins%'"))
JHU_CS_MASTERS_WEB_SQL = _count_sql(_Q7_WHERE.format(extra=""))
TOP_SCHOOLS_PHD_CS_STD_SQL = _count_sql(_Q8_WHERE)
TOP_SCHOOLS_PHD_CS_RAW_SQL = _count_sql(_Q9_WHERE)
TOP_FALL_2026_PROGRAMS_SQL = ("SELECT row_number() OVER (ORDER BY n DESC, program ASC NULLS LAST)::INTEGER AS rank, "
                              "program, n FROM (SELECT program, count(*)::BIGINT AS n FROM applicants "
                              "WHERE term = 'Fall 2026' GROUP BY 1) ORDER BY n DESC, program ASC NULLS LAST LIMIT 5")
MEAN_GPA_INTERNATIONAL_SQL = (f"SELECT {mean3('gpa')} AS avg_gpa FROM applicants "
                              "WHERE us_or_international = 'International' AND gpa IS NOT NULL")

DASHBOARD_SQL = f"""
WITH s AS (
  SELECT
    count(*) FILTER (WHERE term = 'Fall 2026')::BIGINT AS q1,
    {pct2("count(*) FILTER (WHERE us_or_international = 'International')",
          "count(*) FILTER (WHERE us_or_international IS NOT NULL)")} AS q2,
    {mean3('gpa')} AS q3a, {mean3('gre')} AS q3b, {mean3('gre_v')} AS q3c, {mean3('gre_aw')} AS q3d,
    {mean3("CASE WHEN term = 'Fall 2026' AND us_or_international = 'American' THEN gpa END")} AS q4,
    {pct2("count(*) FILTER (WHERE term = 'Fall 2025' AND status = 'Accepted')",
          "count(*) FILTER (WHERE term = 'Fall 2025')")} AS q5,
    {mean3("CASE WHEN term = 'Fall 2026' AND status = 'Accepted' THEN gpa END")} AS q6,
    count(*) FILTER (WHERE {_Q7_WHERE.format(extra="")})::BIGINT AS q7,
    count(*) FILTER (WHERE {_Q8_WHERE})::BIGINT AS q8,
    count(*) FILTER (WHERE {_Q9_WHERE})::BIGINT AS q9,
    {mean3("CASE WHEN us_or_international = 'International' THEN gpa END")} AS q10b
  FROM applicants),
t AS (
  SELECT list({{'program': program, 'n': n}} ORDER BY n DESC, program ASC NULLS LAST) AS top
  FROM (SELECT program, count(*)::BIGINT AS n FROM applicants WHERE term = 'Fall 2026' GROUP BY 1
        ORDER BY n DESC, program ASC NULLS LAST LIMIT 5))
SELECT q1 AS q1_fall_2026_count, {pct_text('q2')} AS q2_pct_international,
       q3a AS q3_avg_gpa, q3b AS q3_avg_gre, q3c AS q3_avg_gre_v, q3d AS q3_avg_gre_aw,
       q4 AS q4_avg_gpa_american_fall_2026, {pct_text('q5')} AS q5_pct_accepted_fall_2025,
       q6 AS q6_avg_gpa_accepted_fall_2026, q7 AS q7_jhu_ms_cs, q8 AS q8_top_univ_phd_cs_accepted_2026,
       q9 AS q9_top_univ_phd_cs_accepted_2026_raw, coalesce(top, []) AS q10a_top_programs,
       q10b AS q10b_avg_gpa_international
FROM s, t
"""
