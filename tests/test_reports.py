"""Grouped reports against DuckDB statements, and the sketches against exact counts."""

from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from gradlens.plans import reports as R

from .conftest import assert_same, data_dir, duck_rows

CASES = [
    (R.acceptance_by_university, R.UNIVERSITY_ACCEPTANCE_SQL),
    (R.scores_by_degree, R.DEGREE_SCORES_SQL),
    (R.term_outcomes, R.TERM_STATUS_MIX_SQL),
    (R.monthly_program_volume, R.MONTHLY_PROGRAM_SQL),
    (R.score_outliers, R.SCORE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, fn, sql, folder):
    d = data_dir(folder)
    assert_same(fn(spark, d), duck_rows(d, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_promised_error(spark, folder):
    d = data_dir(folder)
    con = duckdb.connect()
    t = f"read_parquet('{d}/applicants.parquet')"
    progs, unis = con.execute(f"SELECT count(DISTINCT program), count(DISTINCT llm_generated_university) FROM {t}").fetchone()
    got = R.approx_distinct_names(spark, d).first()
    assert abs(got["programs"] - progs) <= 0.05 * progs
    assert abs(got["universities"] - unis) <= 0.05 * unis
    n = con.execute(f"SELECT count(program) FROM {t}").fetchone()[0]
    exact = dict(con.execute(f"SELECT program, count(*) FROM {t} WHERE program IS NOT NULL GROUP BY 1").fetchall())
    est = {r["program"]: r["est"] for r in R.approx_top_programs(spark, d).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in est
        if c < 0.005 * n:
            assert p not in est
    for p, e in est.items():
        assert abs(e - exact[p]) <= 0.001 * n


def test_score_percentiles_within_rank_error(spark):
    import numpy as np
    d = data_dir("sf0.01")
    rows = duckdb.connect().execute(
        f"SELECT degree, gpa, gre FROM read_parquet('{d}/applicants.parquet')").fetchall()
    got = {r["degree"]: r for r in R.score_percentiles(spark, d).collect()}
    for deg in {r[0] for r in rows}:
        for i, c in ((1, "gpa"), (2, "gre")):
            vals = np.sort([r[i] for r in rows if r[0] == deg and r[i] is not None and not np.isnan(r[i])])
            assert got[deg][f"n_{c}"] == len(vals)
            if len(vals) == 0:
                assert got[deg][f"{c}_quartiles"] is None
                continue
            err = max(2, len(vals) / 10_000 + 1)
            for q, v in zip((0.25, 0.5, 0.75), got[deg][f"{c}_quartiles"]):
                below, upto = np.searchsorted(vals, v, side="left"), np.searchsorted(vals, v, side="right")
                assert below - err <= q * len(vals) <= upto + err


@pytest.mark.parametrize("case", ["sf0.001", "odd"])
def test_peer_outcomes_against_all_candidates(spark, case):
    d = data_dir(case)
    groups, waiting = {}, []
    for p_id, university, degree, status, gpa in duckdb.connect().execute(
            f"SELECT p_id, llm_generated_university, degree, lower(replace(status, ' ', '')), gpa FROM read_parquet('{d}/applicants.parquet')").fetchall():
        if university is None or degree is None or gpa is None or not 0 <= gpa <= 4:
            continue
        grade = int(Decimal(repr(gpa)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        if status in ("accepted", "rejected"):
            groups.setdefault((university, degree), []).append((grade, status == "accepted"))
        elif status in ("waitlisted", "interview"):
            waiting.append((p_id, (university, degree), grade))
    expected = []
    for p_id, group, grade in waiting:
        near = sorted((abs(g - grade), ok) for g, ok in groups.get(group, []))
        peers = [p for p in near if p[0] <= near[min(25, len(near)) - 1][0]]
        ok = sum(p[1] for p in peers)
        pct = float((Decimal(100 * ok) / len(peers)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if peers else None
        expected.append((p_id, len(peers), ok, pct, peers[-1][0] / 100 if peers else None))
    assert any(e[1] > 25 for e in expected) or case == "sf0.001"
    assert_same(R.peer_outcomes(spark, d), expected)
