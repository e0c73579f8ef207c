"""Row-level extraction and cleaning against plain-Python statements of the same rules."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from gradlens.functions import text as T
from gradlens.plans import rows as R
from .conftest import assert_same, data_dir, duck_rows


def _table(folder, name, cols):
    return duckdb.connect().execute(
        f"SELECT {cols} FROM read_parquet('{data_dir(folder)}/{name}.parquet')").fetchall()


# Made-up comments: start term with year, citizenship, grade, GRE total, verbal and writing.
COMMENTS = [
    (None, "", "", "", "", "", ""),
    ("", "", "", "", "", "", ""),
    ("starting FALL  2026, GPA: 3.85", "Fall 2026", "", "3.85", "", "", ""),
    ("Fall 1999 or spring 2027", "Spring 2027", "", "", "", "", ""),
    ("Fallen 2026, Fall 20261", "", "", "", "", "", ""),
    ("U.S. degree, gpa 3.855", "", "American", "", "", "", ""),
    ("Domestic but international record", "", "International", "", "", "", ""),
    ("US citizen; GPA::  4.0", "", "American", "4.0", "", "", ""),
    ("another round, GPA 5.1", "", "Other", "", "", "", ""),
    ("GRE: 328, V 165, AW 4.5", "", "", "", "328", "165", "4.5"),
    ("GRE 250 Verbal: 170 Writing 5", "", "", "", "250", "170", "5"),
    ("GRE 170 then 341 and 340", "", "", "", "340", "", ""),
    ("V 250, V 155 and AW 4.25", "", "", "", "", "155", "4"),
    ("scored 162V with 3.5AW", "", "", "", "", "162", "3.5"),
    ("259 260 V", "", "", "", "260", "", ""),
    ("GRE 3280, AW 7", "", "", "", "", "", ""),
]
PROGRAMS = [
    (None, ""), ("History", ""), ("Physics PhD", "PhD"), ("Doctoral studies, Masters", "PhD"), ("Biology (Ph.D.)", "PhD"),
    ("Law (PhDs)", "PhD"), ("Law (PhDs in law and economics)", ""), ("Computer Science (MS)", "Masters"),
    ("M.A. English", "Masters"), ("MEng", "Masters"), ("Mastering Arts", ""), ("Data Systems", ""),
]


def test_extraction_from_comments(spark, tmp_path):
    spark.createDataFrame([(i, c[0], None) for i, c in enumerate(COMMENTS)], "p_id long, comments string, program string"
                          ).write.parquet(str(tmp_path / "applicants.parquet"))
    d = str(tmp_path)
    assert_same(R.extract_term(spark, d), [(i, c[1].split(" ")[0], c[1]) for i, c in enumerate(COMMENTS)])
    assert_same(R.extract_citizenship(spark, d), [(i, c[2]) for i, c in enumerate(COMMENTS)])
    assert_same(R.extract_gpa(spark, d), [(i, c[3]) for i, c in enumerate(COMMENTS)])
    assert_same(R.extract_gre(spark, d), [(i, *c[4:]) for i, c in enumerate(COMMENTS)])


def test_degree_of_program(spark, tmp_path):
    spark.createDataFrame([(i, None, p[0]) for i, p in enumerate(PROGRAMS)], "p_id long, comments string, program string"
                          ).write.parquet(str(tmp_path / "applicants.parquet"))
    assert_same(R.extract_degree(spark, str(tmp_path)), [(i, p[1]) for i, p in enumerate(PROGRAMS)])


def test_incremental_rows_sql(spark):
    d = data_dir("sf0.01")
    assert_same(R.incremental_rows(spark, d), duck_rows(d, R.INCREMENTAL_ROWS_SQL))


# Made-up loose values for the edge cases of each cleaning rule.
EDGE_FLOATS = ["3.5", " 3.5 ", "1_000", "1__0", "_1", "nan", "-Infinity", "inf", "3.5d", "0x1p3", "", "null",
               "bad", "1e5", ".5", "5.", "+2", "1e", None, "　 4 "]
EDGE_DATES = ["February 01, 2026", "feb 1, 2026", "Feb  1,   2026", "2026-02-01", "2026-2-1", "02/01/2026",
              "Added on February 1, 2026", "February 30, 2026", "Sept 1, 2026", "Feb 1, 20260", "", "  ", None,
              "\tMarch 4, 2026\n", "2026/02/01", "13/01/2026"]
EDGE_TEXT = ["  a b  ", " x ", "​zero​", "", "   ", None, "\tt\n"]


def test_number_and_pct_text(spark):
    vals = [3.9, 50.0, 12.0, 1e7, 12345678.9, 1e16, 1.5e-5, 0.0001, 0.00012, -2.5, float("nan"), None, 317.5]
    df = spark.createDataFrame([(x,) for x in vals], "x double")
    got = [r[0] for r in df.select(T.py_number_text("x")).collect()]
    assert got == [("None" if x is None else repr(x)) for x in vals]
    got = [r[0] for r in df.select(T.format_pct(F.col("x"))).collect()]
    assert got[:4] == ["3.90%", "50.00%", "12.00%", "10000000.00%"]
    assert got[10:12] == ["nan%", "0.00%"]


def test_pct_text_rule_and_report_printer(spark, capsys):
    from gradlens.plans import questions as Q
    # Made-up percentage texts covering each display rule.
    vals = ["12.5%", "12.5", "7", "abc", None, "nan"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(T.format_pct_text(F.col("t"))).collect()]
    assert got == ["12.5%", "12.50%", "7.00%", "abc%", "0.00%", "nan%"]
    report = spark.createDataFrame([(2, "q2", "second"), (1, "q1", "first")], "line_no int, question string, line string")
    Q.print_report(report)
    assert capsys.readouterr().out == "first\nsecond\n"


def test_fill_from_comments_by_hand(spark):
    """Comments made up for the test."""
    nan = float("nan")
    schema = "p_id long, comments string, term string, us_or_international string, gpa double, gre double, gre_v double, gre_aw double"
    rows = [(1, "Fall 2026, international, GPA 3.85, GRE 325, V 160, AW 4.5", None, " ", nan, None, None, None),
            (2, "Fall 2026, GPA 3.85", " fall ", "American", 3.1, 320.0, 155.0, 4.0),   # the season gets its year only
            (3, "Fall 2026", "Spring", "American", 3.1, nan, 155.0, 4.0),              # another season; no score to be had
            (4, None, None, None, None, None, None, None)]
    done = R.complete_from_comments(spark.createDataFrame(rows, schema))
    got = {r["p_id"]: tuple(r)[2:] for r in done.collect()}
    assert got[1] == ("Fall 2026", "International", 3.85, 325.0, 160.0, 4.5, ["term", "us_or_international", "gpa", "gre", "gre_v", "gre_aw"])
    assert got[2] == ("Fall 2026", "American", 3.1, 320.0, 155.0, 4.0, ["term"])
    assert got[3][0] == "Spring" and got[3][3] != got[3][3] and got[3][-1] == []
    assert got[4] == (None,) * 6 + ([],)


@pytest.mark.parametrize("case", ["sf0.01", "odd"])
def test_fill_from_comments_twice(spark, case, tmp_path):
    out = R.fill_from_comments(spark, data_dir(case), str(tmp_path / "a"))
    stored = spark.read.parquet(f"{data_dir(case)}/applicants.parquet")
    assert out.count() == stored.count() and out.filter("size(filled) > 0").count() > 0
    assert set(stored.columns) <= set(spark.read.parquet(str(tmp_path / "a" / "applicants.parquet")).columns)
    assert R.fill_from_comments(spark, str(tmp_path / "a"), str(tmp_path / "b")).filter("size(filled) > 0").count() == 0
