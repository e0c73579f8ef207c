"""Pages and export records are taken apart once per row, however many columns come from them."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradlens.functions import json_values as J
from gradlens.sources import json_records as JR
from gradlens.sources import pages as P

# Made-up bodies of export elements: repeated, missing, null and oddly named keys, and values that are no objects.
BODIES = ['{"url": "a", "gpa": 3.5, "llm-generated-program": "CS", "more": {"url": "b"}}', '{"url": null, "gpa": ""}',
          '{"gpa": 1, "gpa": 2}', "{}", "[]", '["url"]', '"url"', "1.5", "true", "null", '{"url": ', "", None]


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_page_summary_splits_a_page_once(spark):
    row = "<tr><td>U<td>P<td>1 May<td><a href='/result/{}'>x</a></tr>"
    pages = [(1, 1, "<table>" + "".join(row.format(i) for i in range(3)) + "</table>"), (1, 2, "<table></table>"), (1, 3, ""),
             (1, 4, None), (1, 5, "<table><tr><td>U<td>P<td>1 May<td>no link</tr></table>")]
    found = P.page_summaries(spark.createDataFrame(pages, "crawl_id long, page_no int, html string"))
    site = "https://survey.example.org/result/"
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (1, True, True, 3, f"{site}0", f"{site}2"), (2, True, True, 0, None, None), (3, True, False, 0, None, None),
        (4, False, False, 0, None, None), (5, True, True, 1, "", "")]
    assert optimized_plan(found).count("</(?i:td)") == 1


def test_keys_of_a_record_are_read_together(spark):
    elements = JR.parse_elements(spark.createDataFrame(list(enumerate(BODIES)), "pos long, body string"))
    keys = ["url", "gpa", "llm-generated-program", "absent"]
    together = elements.select("pos", "elem", J.get_keys(F.col("elem"), keys).alias("v")).select(
        "pos", F.array(*[F.to_json(F.col("v").getField(k)) for k in keys]).alias("together"),
        F.array(*[F.to_json(J.get_key(F.col("elem"), k)) for k in keys]).alias("alone"))
    for r in together.collect():
        assert r["together"] == r["alone"], BODIES[r["pos"]]
    picked = JR.pick_values(elements.withColumn("rec", F.col("elem")), JR.KEY_CHAINS, ["pos"])
    assert '$["' not in optimized_plan(picked)


def test_type_of_every_element(spark):
    elements = JR.parse_elements(spark.createDataFrame(list(enumerate(BODIES)), "pos long, body string"))
    types = [r["element_type"] for r in elements.orderBy("pos").select("element_type").collect()]
    assert types == ["object"] * 4 + ["array"] * 2 + ["string", "number", "boolean", "null"] + ["invalid"] * 3
