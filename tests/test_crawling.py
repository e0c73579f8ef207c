"""Page parsing against hand-written rows and a DOM, and crawl cuts against a page loop."""

import duckdb
import pytest

from gradlens.plans import crawling as C
from .conftest import assert_same, data_dir


def _pages(folder):
    rows = duckdb.connect().execute(
        f"SELECT crawl_id, page_no, html FROM read_parquet('{data_dir(folder)}/result_pages.parquet')").fetchall()
    return {(c, p): h for c, p, h in rows}


# Made-up listing rows. Each comes with its program, university, comments, date, link, decision, decision date,
# season, citizenship, GRE total, verbal, writing, degree and grade.
SITE = "https://survey.example.org"
ROWS = [
    ("<td>Oak University</td><td><b>Computer Science</b><i>PhD</i></td><td>March 5, 2026</td>"
     "<td>Accepted on 4 Mar</td><td>Fall 2026, International, GPA 3.90, GRE 330</td><td><a href='/result/7?a=1&amp;b=2'>see</a></td>",
     ("Computer Science PhD", "Oak University", "Fall 2026, International, GPA 3.90, GRE 330", "March 5, 2026",
      SITE + "/result/7?a=1&b=2", "Accepted", "4 Mar", "Fall", "International", "330", "", "", "PhD", "3.90")),
    ("<td>&Eacute;cole  Nord</td><td>Law</td><td>march 1</td><td>Wait listed</td>",
     ("Law", "\u00c9cole Nord", "Wait listed", "", "", "", "", "", "", "", "", "", "", "")),
    ("<td>Elm</td><td>Art (MA)</td><td></td><td>waitlist  via e-mail</td><td><a href=\"/other/1\">x</a></td>",
     ("Art (MA)", "Elm", "x", "", "", "Wait listed", "", "", "", "", "", "", "Masters", "")),
    ("<td>Ash</td><td>Music</td><td><table><tr><td>May 2, 2026</td></tr></table></td>",
     ("Music", "Ash", "", "May 2, 2026", "", "", "", "", "", "", "", "", "", "")),
]
OLD_ROWS = [
    ("<td>Oak <b>U</b>ni</td><td>Computer Science (MS)</td><td>May 2</td><td>Accepted</td><td><a href='/r?x=1&amp;y=2'>x</a></td>",
     ("Computer Science, Oak Uni ", "May 2", SITE + "/r?x=1&y=2", "Accepted"), ("Computer Science", "MS")),
    ("<td>Elm</td><td> Art (a) (b)</td><td></td><td>?</td><td>none</td>", ("Art, Elm ", "", "", "?"), ("Art", "a")),
]


def _listing(spark, folder, rows):
    html = "<table>" + "".join(f"<tr>{r}</tr>" for r in ["<td>too</td><td>short</td>", *rows]) + "</table>"
    spark.createDataFrame([(1, 1, html), (1, 2, None), (1, 3, "no table")], "crawl_id long, page_no int, html string"
                          ).write.parquet(str(folder / "result_pages.parquet"))
    return str(folder)


def test_rules_of_listing_rows(spark, tmp_path):
    d = _listing(spark, tmp_path, [r for r, _ in ROWS])
    got = C.page_records(spark, d).select("crawl_id", "page_no", "row_no", "program", "university", "comments", "date_added",
                                          "overview_url", "applicant_status", "status_date", "start_term", "citizenship",
                                          "gre_general", "gre_verbal", "gre_aw", "degree_level", "gpa")
    assert_same(got, [(1, 1, i, *want) for i, (_, want) in enumerate(ROWS, 1)])
    assert_same(C.pick_cells(spark, d), [(1, 1, 1, "March 5, 2026", "Accepted on 4 Mar", ROWS[0][1][2]), (1, 1, 2, "", "", "Wait listed"),
                                         (1, 1, 3, "", "waitlist via e-mail", "x"), (1, 1, 4, "May 2, 2026", "", "")])
    assert_same(C.extract_status(spark, d), [(1, 1, i, *want[5:7]) for i, (_, want) in enumerate(ROWS, 1)])


def test_rules_of_older_listing_rows(spark, tmp_path):
    d = _listing(spark, tmp_path, [r for r, *_ in OLD_ROWS])
    assert_same(C.page_records_v1(spark, d), [
        (1, 1, i, program, "", f"Added on {date}", url, status, "Fall 2024", "", "", degree)
        for i, (_, (program, date, url, status), (_, degree)) in enumerate(OLD_ROWS, 1)])
    assert_same(C.split_program_degree(spark, d), [(1, 1, i, *split) for i, (*_, split) in enumerate(OLD_ROWS, 1)])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    """Folder, pages, and each page's records (None for pages that were not fetched)."""
    pages = _pages(request.param)
    parsed = {k: (None if h is None else []) for k, h in pages.items()}
    for r in C.page_records(spark, data_dir(request.param)).orderBy("crawl_id", "page_no", "row_no").collect():
        parsed[(r["crawl_id"], r["page_no"])].append(r.asDict())
    return request.param, pages, parsed


def test_crawl_v1_json_text(spark, case, tmp_path):
    import json
    folder = case[0]
    rows = C.crawl_v1_to_json(spark, data_dir(folder), str(tmp_path / "v1")).collect()
    exp = {tuple(r[:3]): dict(zip(["program", "comments", "date_added", "url", "status", "term", "US/International", "GPA",
                                   "Degree"], r[3:])) for r in C.page_records_v1(spark, data_dir(folder)).collect()}
    assert len(rows) == len(exp)
    for r in rows:
        text = r["record_json"]
        assert all(ord(ch) < 128 for ch in text)
        obj = json.loads(text)
        assert list(obj) == ["program", "comments", "date_added", "url", "status", "term", "US/International",
                             "GPA", "Degree"]
        want = exp[(r["crawl_id"], r["page_no"], r["row_no"])]
        assert all(obj[k] == want[k] for k in obj)


def test_ordinal_spreads_a_dominant_group(spark, tmp_path):
    from gradlens.operators.crawl import ordinal
    # Made-up pages: one crawl with most of the rows and gaps in its page numbers, two small ones.
    rows = [(1, p) for p in range(0, 6000, 3)] + [(2, p) for p in range(5)] + [(3, 7)]
    df = spark.createDataFrame(rows, "crawl_id bigint, page_no int")
    got = ordinal(df, "crawl_id", "page_no", "o", str(tmp_path / "o"))
    assert spark.read.parquet(str(tmp_path / "o")).select("_part").distinct().count() > 1
    out = {(r["crawl_id"], r["page_no"]): r["o"] for r in got.collect()}
    for c in (1, 2, 3):
        pages = sorted(p for cc, p in rows if cc == c)
        assert [out[(c, p)] for p in pages] == list(range(len(pages)))


def test_copies_and_cut_pages_go_before_the_fields_are_read(spark):
    from gradlens.sources import pages as P
    # Made-up pages: one comes twice, one was not fetched, one has no number, one lies behind its crawl's cut.
    row = "<tr><td>U<td>Physics (PhD)<td>1 May 2026<td>Accepted on 5 Mar<td>Fall 2026 GPA 3.9 {} <a href='/result/{}'>x</a></tr>"
    pages = spark.createDataFrame([(1, 1, row.format("a", 1) * 2), (1, 1, row.format("a", 1) * 2), (1, 2, None), (1, None, row.format("b", 2)),
                                   (2, 7, row.format("c", 3)), (2, 8, row.format("d", 4))], "crawl_id long, page_no int, html string")
    cuts, seen = spark.createDataFrame([(1, None), (2, 8)], "crawl_id long, cut_page int"), []

    def choose(rows):
        seen.extend(rows.columns)
        return C._once(C.kept_records(rows, cuts))

    found = P.page_records(pages, choose)
    want = C.kept_records(C._once(P.page_records(pages)), cuts).select(*found.columns)
    assert_same(found, [tuple(r) for r in want.collect()])
    assert found.count() == 4 and "start_term" not in seen
