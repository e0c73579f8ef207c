"""Catalogue questions against DuckDB statements over the same tables, on regular and odd data."""

import pytest

from gradlens.plans import questions as q

from .conftest import assert_same, duck_rows

CASES = [
    (q.count_eq, q.COUNT_INTERVIEW_SQL),
    (q.share_pct, q.SHARE_PHD_SQL),
    (q.multi_avg, q.PHD_MEAN_SCORES_SQL),
    (q.filtered_avg, q.FALL_2025_MEAN_AW_SQL),
    (q.top_k_groups, q.TOP_UNIVERSITIES_SQL),
    (q.list_rows, q.URL_LISTING_SQL),
    (q.count_ilike, q.CS_PROGRAM_COUNT_SQL),
    (q.count_ilike_any, q.TOP_SCHOOL_COUNT_SQL),
    (q.count_url_prefix, q.URL_PREFIX_COUNT_SQL),
    (q.format_pct, q.TERM_ACCEPTANCE_TEXT_SQL),
    (q.q1_term_count, q.FALL_2026_COUNT_SQL),
    (q.q2_pct_international, q.PCT_INTERNATIONAL_SQL),
    (q.q3_avg_scores, q.MEAN_SCORES_SQL),
    (q.q4_avg_gpa_american, q.MEAN_GPA_AMERICAN_FALL_2026_SQL),
    (q.q5_pct_accepted, q.PCT_ACCEPTED_FALL_2025_SQL),
    (q.q6_avg_gpa_accepted, q.MEAN_GPA_ACCEPTED_FALL_2026_SQL),
    (q.q7_school_program_count, q.JHU_CS_MASTERS_SQL),
    (q.q7_web_variant, q.JHU_CS_MASTERS_WEB_SQL),
    (q.q8_top_schools_std, q.TOP_SCHOOLS_PHD_CS_STD_SQL),
    (q.q9_top_schools_raw, q.TOP_SCHOOLS_PHD_CS_RAW_SQL),
    (q.q10a_top_programs, q.TOP_FALL_2026_PROGRAMS_SQL),
    (q.q10b_avg_gpa_international, q.MEAN_GPA_INTERNATIONAL_SQL),
    (q.analysis_dashboard, q.DASHBOARD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_question_matches_sql(spark, fn, sql, folder):
    from .conftest import data_dir
    d = data_dir(folder)
    assert_same(fn(spark, d), duck_rows(d, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cli_report_lines(spark, folder):
    from .conftest import data_dir
    d = data_dir(folder)

    def one(sql):
        return duck_rows(d, sql)[0]

    q3 = one(q.MEAN_SCORES_SQL)
    lines = [
        f"Applicant count: {one(q.FALL_2026_COUNT_SQL)[0]}",
        f"Percent International: {one(q.PCT_INTERNATIONAL_SQL)[0]}",
        f"Average GPA: {q3[0]}, Average GRE: {q3[1]}, Average GRE V: {q3[2]}, Average GRE AW: {q3[3]}",
        f"Average GPA American: {one(q.MEAN_GPA_AMERICAN_FALL_2026_SQL)[0]}",
        f"Acceptance percent: {one(q.PCT_ACCEPTED_FALL_2025_SQL)[0]}",
        f"Average GPA Acceptance: {one(q.MEAN_GPA_ACCEPTED_FALL_2026_SQL)[0]}",
        f"JHU Masters Computer Science count: {one(q.JHU_CS_MASTERS_SQL)[0]}",
        f"Accepted PhD CS count: {one(q.TOP_SCHOOLS_PHD_CS_STD_SQL)[0]}",
        f"Raw field accepted count: {one(q.TOP_SCHOOLS_PHD_CS_RAW_SQL)[0]}",
        *[f"{p} {n}" for _, p, n in sorted(duck_rows(d, q.TOP_FALL_2026_PROGRAMS_SQL))],
        f"Average GPA International: {one(q.MEAN_GPA_INTERNATIONAL_SQL)[0]}",
    ]
    got = q.cli_report(spark, d).orderBy("line_no").collect()
    assert [r["line"] for r in got] == lines
    assert [r["line_no"] for r in got] == list(range(1, len(lines) + 1))
