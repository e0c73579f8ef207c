"""Answers kept current load by load, against a recomputation over the table after each load."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from gradlens.operators.sketches import heavy_hitters
from gradlens.plans import answer_summary as A
from gradlens.plans.questions import DASHBOARD_SQL, dashboard_frame
from gradlens.schema import APPLICANTS

from .conftest import assert_same, data_dir


def export_folder(path, files: int):
    """A table folder with the exports of the given one dealt over five files, of which the first ``files`` are there."""
    path.mkdir()
    source = data_dir("sf0.001")
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{source}/applicants.parquet')) TO '{path}/applicants.parquet'")
    exports = f"read_parquet('{source}/applicant_json.parquet')"
    dealt = ("SELECT * REPLACE ('part-' || (pos % 5) || '.json' AS source_file, "
             f"pos * 10 + CAST(substr(source_file, -6, 1) AS BIGINT) AS pos) FROM {exports}")
    empty = "SELECT 'part-9.json' AS source_file, 0 AS pos, '[]' AS body"  # a file that adds nothing
    names = ", ".join(f"'part-{i}.json'" for i in [*range(5), 9][:files])
    duckdb.sql(f"COPY (SELECT * FROM ({dealt} UNION ALL BY NAME {empty}) WHERE source_file IN ({names})) TO '{path}/applicant_json.parquet'")
    return str(path)


def test_summary_over_loads_equals_recomputation(spark, tmp_path):
    """Also with null programs and NaN scores, and for a table without any rows."""
    table = spark.read.schema(APPLICANTS).parquet(f"{data_dir('odd')}/applicants.parquet")
    summary = A.AnswerSummary(spark, str(tmp_path / "s"))
    assert_same(summary.now(), [tuple(r) for r in dashboard_frame(table.limit(0)).collect()])
    for i in range(3):
        summary.add(table.filter(F.col("p_id") % 3 == i), f"load-{i}")
        summary.add(table, f"load-{i}")  # a repeated load counts once
    assert_same(summary.now(), [tuple(r) for r in dashboard_frame(table).collect()])


def test_heavy_hitters_error_bound(spark):
    """A few frequent values among very many rare ones, over several tasks."""
    rows = spark.range(0, 400_000, 1, 16).select(
        F.when(F.col("id") % 50 == 0, "two percent").when(F.col("id") % 100 == 1, "one percent")
        .when(F.col("id") % 7 != 2, F.col("id").cast("string")).alias("v"))
    exact = dict(rows.filter("v LIKE '%percent'").groupBy("v").count().collect())
    total = rows.filter("v IS NOT NULL").count()
    found = dict(heavy_hitters(rows, "v", 0.0075, 0.0005).collect())
    assert found.keys() == exact.keys()
    assert all(abs(found[v] - exact[v]) <= 0.0005 * total for v in exact)
    assert heavy_hitters(rows.limit(0), "v", 0.0075, 0.0005).count() == 0


def test_a_load_parses_its_exports_once(spark, tmp_path, monkeypatch):
    """Both uses of the records, their urls and the new ones, read what was parsed and stored."""
    monkeypatch.setattr(A, "scratch_dir", lambda _, job: str(tmp_path / job))
    assert A.answers_by_load(spark, data_dir("odd")).count() > 0
    stored = spark.read.parquet(str(tmp_path / "answers-by-load-elements" / "typed"))
    assert stored.count() == spark.read.parquet(f"{data_dir('odd')}/applicant_json.parquet").count()
