"""States of results over the exports, reconciliation of the sources, loads that take over updates, continued
crawls, page health, the decision calendar and program names: each against a plain statement of its rule."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pytest
from gradlens.plans import crawling as C
from gradlens.plans import questions
from gradlens.plans import standardize as S
from .conftest import assert_same, data_dir


def _q(folder, sql):
    return duckdb.connect().execute(sql.replace("T(", f"read_parquet('{data_dir(folder)}/").replace(")T", ".parquet')")).fetchall()


def _decided(text, added):
    """The latest date with this day and month up to ``added``, tried year by year."""
    day, month = text.split()
    month = S.MONTHS.index(month.lower()) + 1 if month.lower() in S.MONTHS else 0
    for year in range(added.year, added.year - 9, -1):
        try:
            if date(year, month, int(day)) <= added:
                return date(year, month, int(day))
        except ValueError:
            pass


def test_decision_dates_without_a_year(spark):
    cases = [("5 Mar", date(2026, 3, 5)), ("6 MAR", date(2026, 3, 5)), ("29 Feb", date(2026, 3, 5)), ("29 feb", date(2024, 2, 28)),
             ("31 Feb", date(2026, 3, 5)), ("1 Xyz", date(2026, 3, 5)), ("31 Dec", date(2026, 1, 1)), ("0 Jan", date(2026, 1, 1))]
    df = spark.createDataFrame(cases, "t string, added date")
    assert_same(df.select("t", "added", S.latest_date(df.t, df.added)), [(t, a, _decided(t, a)) for t, a in cases])
    assert _decided("29 feb", date(2024, 2, 28)) == date(2020, 2, 29)


def test_pull_and_refresh(spark, tmp_path):
    d, root = data_dir("sf0.01"), str(tmp_path / "p")
    def row(df):
        return {k: str(v) for k, v in df.first().asDict().items()}  # as text, NaN equals NaN

    first = row(S.pull_and_refresh(spark, d, root))
    table = S.applicants_table(spark, d, f"{root}/applicants").read()
    assert int(first["loaded"]) == table.count() - spark.read.parquet(f"{d}/applicants.parquet").count() > 0
    answers = row(questions.dashboard_frame(table))
    assert {k: v for k, v in first.items() if k != "loaded"} == answers
    assert int(answers["q1_fall_2026_count"]) > questions.analysis_dashboard(spark, d).first()["q1_fall_2026_count"]
    assert row(S.pull_and_refresh(spark, d, root)) == {**first, "loaded": "0"}


def test_markup_that_hides_rows(spark, tmp_path):
    """A made-up page: rows in comments and scripts are none, quoted '>' ends no tag, links need no quotes."""
    row = "<td>{}</td><td>Law</td><td>May 2, 2026</td><td>Accepted</td>"
    html = (f"<table><!-- <tr>{row.format('Hidden')}</tr> --><script>var x = '<tr>{row.format('Script')}</tr>';</script>"
            f"<tr class='a>b'>{row.format('Oak')}<td title=\"a>b\"><a title='x>y' href=/result/1>see</a></td></tr>"
            f"<tr>{row.format('Elm')}<td><a href=/result/2 class=c>see</a></td></tr></table>")
    spark.createDataFrame([(1, 1, html)], "crawl_id long, page_no int, html string").write.parquet(str(tmp_path / "result_pages.parquet"))
    got = [(r["row_no"], r["university"], r["overview_url"], r["comments"]) for r in C.page_records(spark, str(tmp_path)).orderBy("row_no").collect()]
    site = "https://survey.example.org/result/"
    assert got == [(1, "Oak", site + "1", "see"), (2, "Elm", site + "2", "see")]
