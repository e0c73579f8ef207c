"""Name standardisation against brute force: every input scored against every canonical name,
and clusters from all pairs with a union-find."""

import re
from difflib import SequenceMatcher

import duckdb
import pytest

from gradlens.operators.similarity import similar_pairs
from gradlens.plans import standardize as S
from .conftest import assert_same, data_dir


def sim(a, c):
    if not a and not c:
        return 1.0
    return SequenceMatcher(None, c, a, autojunk=False).ratio()


def _q(folder, sql):
    return duckdb.connect().execute(sql.replace("T(", f"read_parquet('{data_dir(folder)}/").replace(")T", ".parquet')")).fetchall()


def brute_snap(name, canon):
    best, best_c = -1.0, None
    for c in canon:
        s = sim(name, c)
        if s > best or (s == best and c > best_c):
            best, best_c = s, c
    return (best_c if best >= 0.9 else name), best


def test_similar_pairs_small(spark):
    # Made-up names: typos, a one-letter name, an empty name and repeated letters.
    names = ["Stanford University", "Stanfrod University", "Stanford Universty", "MIT", "MTI", "a", "", "aaaa",
             "aaab", "Johns Hopkins University", "John Hopkins University", "Carnegie Mellon", "Carnegie Melon"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r["a"], r["b"]) for r in similar_pairs(df, 0.9).collect()}
    exp = {(min(x, y), max(x, y)) for i, x in enumerate(names) for y in names[i + 1:]
           if sim(min(x, y), max(x, y)) >= 0.9}
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_university_name_clusters(spark, folder):
    rows = dict(_q(folder, "SELECT llm_generated_university, count(*) FROM T(applicants)T "
                           "WHERE llm_generated_university IS NOT NULL GROUP BY 1"))
    names = sorted(rows)
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if sim(a, b) >= 0.9:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in names}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    exp = [(n, min(members[c]), len(members[c]), rows[n]) for n, c in comp.items()]
    assert_same(S.university_name_clusters(spark, data_dir(folder)), exp)


def test_components_collapse_long_chain(spark, tmp_path):
    from gradlens.operators.similarity import connected_components
    # Made-up graph: a 200-node chain and a separate pair.
    n = 200
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("x",), ("y",), ("z",)], "name string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)] + [("y", "x")],
                                  "a string, b string")
    res = {r[0]: r[1] for r in connected_components(nodes, edges, str(tmp_path)).collect()}
    assert all(res[f"n{i:04d}"] == "n0000" for i in range(n))
    assert res["y"] == "x" and res["x"] == "x" and res["z"] == "z"


def test_model_standardize_held_out_accuracy(spark):
    """The rule-based standardiser agrees with the stored standardised names on most rows
    (the stored names themselves keep variants such as 'CMU' or lower case)."""
    d = data_dir("sf0.01")
    out = {r["p_id"]: r for r in S.model_standardize(spark, d).collect()}
    rows = _q("sf0.01", "SELECT p_id, llm_generated_program, llm_generated_university FROM T(applicants)T")
    assert len(out) == len(rows)
    prog = [(out[p]["std_program"] or "").lower() == g.lower() for p, g, _ in rows if g is not None]
    uni = [(out[p]["std_university"] or "").lower() == g.lower() for p, _, g in rows if g is not None]
    assert sum(prog) / len(prog) >= 0.85
    assert sum(uni) / len(uni) >= 0.85


def test_pull_and_load_invariants(spark, tmp_path):
    """Stored rows are unchanged, urls stay unique, and every crawled result url ends up loaded."""
    from gradlens.plans import crawling as C
    d = data_dir("sf0.01")
    out = S.pull_and_load(spark, d, str(tmp_path / "pull"))
    rows = out.collect()
    base = {r[0]: r for r in _q("sf0.01", "SELECT url, p_id, program, status FROM T(applicants)T")}
    urls = [r["url"] for r in rows]
    assert len(urls) == len(set(urls)) and len({r["p_id"] for r in rows}) == len(rows)
    by_url = {r["url"]: r for r in rows}
    for u, (_, p_id, program, status) in base.items():
        assert (by_url[u]["p_id"], by_url[u]["program"], by_url[u]["status"]) == (p_id, program, status)
    crawled = {r["overview_url"].strip() for r in C.crawl_pages_to_records(spark, d, str(tmp_path / "c")).collect()
               if r["overview_url"].strip()}
    assert crawled <= set(urls)
    assert set(urls) == set(base) | crawled
    canon = {u for (u,) in _q("sf0.01", "SELECT university FROM T(canon_universities)T")}
    added = [r for r in rows if r["url"] not in base]
    assert added
    names = {r["llm_generated_university"] for r in added} - canon - {None}
    assert all(sim(n, c) < 0.9 for n in names for c in canon)  # only names without a close canonical one stay as written
