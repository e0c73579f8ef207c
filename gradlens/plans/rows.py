"""Row-level jobs: text extraction from applicant comments and programs, and cleaning of the
loose worker rows handed to the ingest worker. All of them are narrow (no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import extract as X
from ..functions import text as T
from ..schema import DEFAULT_SOURCE, SCORE_COLUMNS
from ..session import scratch_dir
from ..sources.tables import read_table, table_path
from .questions import applicants


def extract_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start term named in each applicant's comments, season only and with the year."""
    return applicants(spark, data_dir).select(
        "p_id", X.extract_term("comments").alias("start_term"), X.extract_term_full("comments").alias("start_term_full"))


def extract_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """International / American / Other by keyword in the comments."""
    return applicants(spark, data_dir).select("p_id", X.extract_citizenship("comments").alias("citizenship"))


def extract_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled GPA value in the comments, as text."""
    return applicants(spark, data_dir).select("p_id", X.extract_gpa("comments").alias("gpa"))


def extract_gre(spark: SparkSession, data_dir: str) -> DataFrame:
    """GRE total, verbal and writing scores in the comments, as text."""
    return applicants(spark, data_dir).select("p_id", X.extract_gre("comments").alias("g")).select("p_id", "g.*")


def extract_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree level derived from the raw program text."""
    return applicants(spark, data_dir).select("p_id", X.extract_degree("program").alias("degree_level"))


def collapse_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with white-space runs collapsed and trimmed; null becomes ''."""
    return applicants(spark, data_dir).select("p_id", T.collapse_ws("comments").alias("comments_ws"))


def complete_from_comments(a: DataFrame) -> DataFrame:
    """Applicants with missing terms, citizenships and scores taken from their comments, and ``filled``: the
    names of the columns that were. Missing is null, NaN or blank.

    A term that is only a season gets its year if the comments name the same season with one. Stored values
    are never contradicted, and completed rows come out as they are."""
    gre, term = X.extract_gre("comments"), X.extract_term_full("comments")
    season = F.lower(T.strip_ws("term"))
    no_year = season.isin([s.lower() for s in X.SEASONS]) & (season == F.lower(X.extract_term("comments")))
    scores = {"gpa": X.extract_gpa("comments"), "gre": gre["gre_general"], "gre_v": gre["gre_verbal"], "gre_aw": gre["gre_aw"]}
    found = {"term": F.when(T.clean_text("term").isNull() | no_year, F.nullif(term, F.lit(""))),
             "us_or_international": F.when(T.clean_text("us_or_international").isNull(),
                                           F.nullif(X.extract_citizenship("comments"), F.lit(""))),
             **{c: F.when(F.col(c).isNull() | F.isnan(c), T.clean_float(text)) for c, text in scores.items()}}
    # The values found are columns of their own first, so each pattern is searched once a row.
    both = a.drop("filled").withColumns({f"_{c}": value for c, value in found.items()})
    filled = F.array_compact(F.array(*[F.when(F.col(f"_{c}").isNotNull(), F.lit(c)) for c in found]))
    return (both.withColumns({"filled": filled, **{c: F.coalesce(f"_{c}", c) for c in found}})
            .drop(*[f"_{c}" for c in found]))


def fill_from_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete applicants from their comments, so that the analysis questions count them.

    The whole completed table is written as ``applicants`` of the table folder ``out_dir``."""
    out = out_dir or scratch_dir(spark, "completed")
    complete_from_comments(applicants(spark, data_dir)).write.parquet(table_path(out, "applicants"))
    return applicants(spark, out).select("p_id", "term", "us_or_international", *SCORE_COLUMNS, "filled")


def scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scraped_rows")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker text values trimmed of Unicode white space; blank becomes null."""
    return scraped_rows(spark, data_dir).select(
        "pull_id", "pos", *[clean_text_col(c).alias(c) for c in ("program", "comments", "status")])


def clean_text_col(c: str) -> Column:
    return T.clean_text(F.col(c))


def clean_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker score texts as doubles; null for anything that is not a number."""
    return scraped_rows(spark, data_dir).select("pull_id", "pos", *[clean_float_col(c).alias(c) for c in SCORE_COLUMNS])


def clean_float_col(c: str) -> Column:
    return T.clean_float(F.col(c))


def clean_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker date-added texts parsed in the four accepted layouts."""
    return scraped_rows(spark, data_dir).select("pull_id", "pos", clean_date_col("date_added").alias("date_added"))


def clean_date_col(c: str) -> Column:
    return T.clean_date(F.col(c))


def sort_key(date_col: str = "date_added", url_col: str = "url") -> Column:
    """Watermark key of a worker row: date text if non-empty, else url if non-empty, else ''."""
    d, u = F.col(date_col), F.col(url_col)
    return (F.when(d.isNotNull() & (d != ""), d).when(u.isNotNull() & (u != ""), u).otherwise(F.lit("")))


def normalize_frame(rows: DataFrame) -> DataFrame:
    """Worker normalisation: text copied unchanged, scores and dates cleaned, date check and
    watermark key added."""
    text = ["program", "comments", "url", "status", "term", "us_or_international", "degree",
            "llm_generated_program", "llm_generated_university"]
    parsed = T.clean_date(F.col("date_added"))
    return rows.select(
        "pull_id", "pos", "program", "comments", parsed.alias("date_added"),
        (T.date_is_blank(F.col("date_added")) | parsed.isNotNull()).alias("date_ok"),
        *[F.col(c) for c in text if c not in ("program", "comments")],
        *[T.clean_float(F.col(c)).alias(c) for c in SCORE_COLUMNS],
        sort_key().alias("sort_key"),
    ).select("pull_id", "pos", "program", "comments", "date_added", "date_ok", "url", "status", "term",
             "us_or_international", "gpa", "gre", "gre_v", "gre_aw", "degree", "llm_generated_program",
             "llm_generated_university", "sort_key")


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker rows in the applicant shape, with ``date_ok`` and the watermark ``sort_key``."""
    return normalize_frame(scraped_rows(spark, data_dir))


def stored_watermark(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> str | None:
    """last_seen of ``source`` in the watermark table (a small control table), or None."""
    row = (read_table(spark, data_dir, "ingestion_watermarks").filter(F.col("source") == source)
           .select("last_seen").first())
    return None if row is None else row[0]


def rows_after(rows: DataFrame, since: str | None) -> DataFrame:
    """Rows whose watermark key is greater than ``since`` in binary text order (all if None)."""
    keyed = rows.withColumn("sort_key", sort_key())
    return keyed if since is None else keyed.filter(F.col("sort_key") > F.lit(since))


def incremental_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worker rows newer than the stored text watermark of the default source."""
    since = stored_watermark(spark, data_dir)
    return rows_after(scraped_rows(spark, data_dir), since).select("pull_id", "pos", "sort_key")


INCREMENTAL_ROWS_SQL = """
WITH w AS (SELECT max(last_seen) AS since FROM ingestion_watermarks WHERE source = 'applicant_data_json'),
k AS (SELECT pull_id, pos, CASE WHEN date_added IS NOT NULL AND date_added <> '' THEN date_added
                                WHEN url IS NOT NULL AND url <> '' THEN url ELSE '' END AS sort_key
      FROM scraped_rows)
SELECT pull_id, pos, sort_key FROM k, w WHERE w.since IS NULL OR k.sort_key > w.since
"""
