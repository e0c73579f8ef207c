"""Listing pages to applicant records, natively in the JVM.

A page is split into ``<tr>`` rows and ``<td>`` cells with regular expressions, cell text is
derived with built-in string functions, and the rows are exploded into records. Each page row
also gets a summary (record count, first and last result link) computed from its own array, so
page-level logic never needs to re-read or shuffle the HTML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import extract as X
from ..functions.html import first_href, fragment_text, markup, split_elements
from ..schema import PAGE_RECORD_FIELDS, RESULT_SITE


def _fetched(pages: DataFrame) -> DataFrame:
    """Fetched pages, reduced to markup once for all expressions over it."""
    return pages.filter(F.col("html").isNotNull()).select("crawl_id", "page_no", markup(F.col("html")).alias("html"))


def _rows_with_cells(html: Column, min_cells: int) -> Column:
    """array<struct<html, cells>> of the page's rows that have at least ``min_cells`` cells."""
    rows = F.transform(split_elements(html, "tr", tables=1), lambda r: F.struct(r.alias("html"),
                                                                      split_elements(r, "td").alias("cells")))
    return F.filter(rows, lambda r: F.size(r["cells"]) >= min_cells)


def _first_match(cells: Column, pattern: str) -> Column:
    return F.coalesce(F.try_element_at(F.filter(cells, lambda c: c.rlike(pattern)), F.lit(1)), F.lit(""))


def _longest_leftover(texts: Column, date_cell: Column, status_cell: Column) -> Column:
    """Longest non-empty cell text differing from cells 1-2 and the picked cells; earliest wins."""
    u, p = F.try_element_at(texts, F.lit(1)), F.try_element_at(texts, F.lit(2))
    left = F.filter(texts, lambda t: (t != "") & (t != F.coalesce(u, F.lit(""))) & (t != F.coalesce(p, F.lit("")))
                    & (t != date_cell) & (t != status_cell))
    return F.aggregate(left, F.lit(""), lambda acc, t: F.when(F.length(t) > F.length(acc), t).otherwise(acc))


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per qualifying ``<tr>`` (at least 4 cells) of every fetched page, with row_no and
    the cell texts; keeps crawl_id, page_no."""
    rows = _rows_with_cells(F.col("html"), 4)
    return (_fetched(pages)
            .select("crawl_id", "page_no", F.posexplode(rows).alias("pos", "row"))
            .select("crawl_id", "page_no", (F.col("pos") + 1).cast("int").alias("row_no"),
                    F.col("row.html").alias("row_html"),
                    F.transform(F.col("row.cells"), lambda c: fragment_text(c, " ")).alias("texts")))


def pick_cells(rows: DataFrame) -> DataFrame:
    """Adds date_cell, status_cell, comments_cell, university, program, overview_url."""
    t = F.col("texts")
    staged = rows.select("*", _first_match(t, X.whole_words(X.MONTHS, any_case=False)).alias("date_cell"),
                         _first_match(t, X.whole_words(X.DECISION_CELL)).alias("status_cell"))
    href = first_href(F.col("row_html"), "/result/")
    return staged.select(
        "*", _longest_leftover(t, F.col("date_cell"), F.col("status_cell")).alias("comments_cell"),
        F.coalesce(F.try_element_at(t, F.lit(1)), F.lit("")).alias("university"),
        F.coalesce(F.try_element_at(t, F.lit(2)), F.lit("")).alias("program"),
        F.when(href != "", F.concat(F.lit(RESULT_SITE), href)).otherwise(F.lit("")).alias("overview_url"))


def page_records(pages: DataFrame, choose: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """crawl_id, page_no, row_no, the fourteen text fields and start_term_full (season and year) of every listing row.

    ``choose`` may leave out rows, by their crawl_id, page_no and row_no, before the fields are read from their cells."""
    picked = choose(pick_cells(page_rows(pages)).select("crawl_id", "page_no", "row_no", "program", "university", "overview_url",
                                                        "date_cell", "status_cell", "comments_cell"))
    blob = F.concat(F.col("program"), F.lit(" "), F.col("comments_cell"), F.lit(" "), F.col("status_cell"))
    staged = picked.select("*", blob.alias("blob"))
    gre = X.extract_gre(F.col("blob"))
    out = staged.select(
        "crawl_id", "page_no", "row_no", "program", "university",
        F.col("comments_cell").alias("comments"), F.col("date_cell").alias("date_added"), "overview_url",
        X.extract_status(F.col("status_cell")).alias("applicant_status"),
        X.extract_status_date(F.col("status_cell")).alias("status_date"),
        X.extract_term(F.col("blob")).alias("start_term"),
        X.extract_term_full(F.col("blob")).alias("start_term_full"),
        X.extract_citizenship(F.col("blob")).alias("citizenship"),
        gre["gre_general"].alias("gre_general"), gre["gre_verbal"].alias("gre_verbal"), gre["gre_aw"].alias("gre_aw"),
        X.extract_degree(F.col("program")).alias("degree_level"),
        X.extract_gpa(F.col("blob")).alias("gpa"))
    return out.select("crawl_id", "page_no", "row_no", *PAGE_RECORD_FIELDS, "start_term_full")


def page_summaries(pages: DataFrame) -> DataFrame:
    """Per fetched page row: fetched (html not null), has_table, n_records, first_url and last_url of its
    listing rows. Narrow: computed from the page's own HTML without exploding it."""
    def link(row: Column) -> Column:
        href = first_href(row["html"], "/result/")
        return F.when(href != "", F.concat(F.lit(RESULT_SITE), href)).when(row.isNotNull(), F.lit(""))

    # The rows are a column of their own: each use of an expression inside a select may split the page anew.
    split = pages.select("crawl_id", "page_no", markup(F.col("html")).alias("html")).select(
        "*", _rows_with_cells(F.col("html"), 4).alias("rows"))
    return split.select(
        "crawl_id", "page_no", F.col("html").isNotNull().alias("fetched"),
        F.coalesce(F.col("html").rlike(r"(?i)<table\b"), F.lit(False)).alias("has_table"),
        F.coalesce(F.size("rows"), F.lit(0)).alias("n_records"),
        link(F.try_element_at("rows", F.lit(1))).alias("first_url"),
        link(F.try_element_at("rows", F.lit(-1))).alias("last_url"))


def page_records_v1(pages: DataFrame) -> DataFrame:
    """Older fixed-position parser: rows with at least 5 cells, nine-key records."""
    rows = _rows_with_cells(F.col("html"), 5)
    exploded = (_fetched(pages)
                .select("crawl_id", "page_no", F.posexplode(rows).alias("pos", "row"))
                .select("crawl_id", "page_no", (F.col("pos") + 1).cast("int").alias("row_no"),
                        F.col("row.cells").alias("cells")))
    def cell(i):
        return fragment_text(F.col("cells")[i], "")
    split = X.split_program_degree(cell(1))
    href = first_href(F.col("cells")[4])
    has_link = F.col("cells")[4].rlike(r"(?i)<a\b")
    staged = exploded.select("crawl_id", "page_no", "row_no", cell(0).alias("c1"), split.alias("split"),
                             cell(2).alias("c3"), cell(3).alias("c4"), has_link.alias("has_link"), href.alias("href"))
    return staged.select(
        "crawl_id", "page_no", "row_no",
        F.concat(F.col("split.program_name"), F.lit(", "), F.col("c1"), F.lit(" ")).alias("program"),
        F.lit("").alias("comments"),
        F.concat(F.lit("Added on "), F.col("c3")).alias("date_added"),
        F.when(F.col("has_link"), F.concat(F.lit(RESULT_SITE), F.col("href"))).otherwise(F.lit("")).alias("url"),
        F.col("c4").alias("status"),
        F.lit("Fall 2024").alias("term"),
        F.lit("").alias("us_international"),
        F.lit("").alias("gpa"),
        F.col("split.degree").alias("degree"))


def program_split_v1(pages: DataFrame) -> DataFrame:
    rows = _rows_with_cells(F.col("html"), 5)
    exploded = (_fetched(pages)
                .select("crawl_id", "page_no", F.posexplode(rows).alias("pos", "row"))
                .select("crawl_id", "page_no", (F.col("pos") + 1).cast("int").alias("row_no"),
                        fragment_text(F.col("row.cells")[1], "").alias("t")))
    s = X.split_program_degree(F.col("t"))
    return exploded.select("crawl_id", "page_no", "row_no", s["program_name"].alias("program_name"),
                           s["degree"].alias("degree"))
