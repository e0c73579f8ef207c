"""Task validation, routing, lag, the ingest engine and the worker stream against a plain-Python
message loop over the same tables."""

import json
from datetime import datetime

import duckdb
import pytest
from gradlens.plans import ingest as I
from gradlens.plans import rows as R
from gradlens.plans.crawl_ingest import crawl_ingest, fetch
from gradlens.streaming import tasks as T
from gradlens.streaming import worker as W
from gradlens.streaming.recovery import missed_results
from .conftest import assert_same, data_dir

FOLDERS = ["sf0.01", "odd"]
KINDS = ("scrape_new_data", "recompute_analytics")


def _q(folder, sql):
    return duckdb.connect().execute(sql.replace("T(", f"read_parquet('{data_dir(folder)}/").replace(")T", ".parquet')")).fetchall()


def test_only_full_iso_times_count(spark):
    texts = ["2026-01-01T00:00:00Z", "20260101T000000Z", "2026-01-01T01:00:00+01:00", "12:00", "2026", "soon", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    seconds = df.select("i", T.iso_timestamp(df.t).cast("long"))
    assert_same(seconds, [(i, 1767225600 if i < 3 else None) for i in range(len(texts))])


def test_incremental_rows_matches_normalised_keys(spark):
    d = data_dir("sf0.01")
    keys = {(r["pull_id"], r["pos"]): r["sort_key"] for r in R.normalize_rows(spark, d).collect()}
    for r in R.incremental_rows(spark, d).collect():
        assert keys[(r["pull_id"], r["pos"])] == r["sort_key"]


def test_task_envelope(spark, tmp_path):
    d = data_dir("sf0.01")
    pulls = {p for (p,) in _q("sf0.01", "SELECT DISTINCT pull_id FROM T(scraped_rows)T")}
    rows = T.task_envelope(spark, d, str(tmp_path / "tasks")).collect()
    assert {r["pull_id"] for r in rows} == pulls and len(rows) == len(pulls)
    for r in rows:
        body = json.loads(r["body"])
        assert set(body) == {"kind", "ts", "payload"}
        assert body["kind"] == "scrape_new_data" and body["payload"] == {"pull_id": r["pull_id"]}
        assert datetime.fromisoformat(body["ts"]).utcoffset() is not None
    again = T.task_envelope(spark, d, str(tmp_path / "tasks"))
    assert_same(again, [tuple(r) for r in rows])


def test_later_ingest_goes_on_from_stored_state(spark, tmp_path):
    d, root = data_dir("sf0.01"), str(tmp_path / "ingest")
    first = sorted(I.incremental_ingest(spark, d, root).collect())
    table = I.WorkerState(spark, d, root).applicants
    before = sorted(map(tuple, table.read().select("p_id", "url").collect()))
    second = sorted(I.incremental_ingest(spark, d, root).collect())
    assert second[0]["since"] == first[-1]["watermark_after"]
    after = sorted(map(tuple, table.read().select("p_id", "url").collect()))
    assert set(before) <= set(after) and len({u for _, u in after}) == len(after) == len({p for p, _ in after})


def test_messages_count_in_their_own_order(spark, tmp_path):
    """The same messages in three files, written in ascending and in descending order."""
    d = data_dir("sf0.01")
    messages = spark.read.parquet(f"{d}/task_messages.parquet")
    third = messages.count() // 3 + 1
    ids = sorted(r[0] for r in messages.select("msg_id").collect())
    marks = []
    for name, starts in (("up", [0, third, 2 * third]), ("down", [2 * third, third, 0])):
        for at in starts:
            part = ids[at:at + third]
            messages.filter(messages.msg_id.between(part[0], part[-1])).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        state = W.run_worker(spark, d, str(tmp_path / f"{name}-root"), str(tmp_path / name))
        marks.append({r["source"]: r["last_seen"] for r in state.watermarks().collect()})
    assert marks[0] == marks[1]


def _request_tasks(folder):
    return [(s or "applicant_data_json", since or None, p)
            for _, p, s, since in sorted(_q(folder, "SELECT request_id, pull_id, source, since FROM T(pull_requests)T"))]


def folder_with_unread_rows(path):
    """sf0.001 with rows made up for the test: urls without a readable date, and in a pull that no task names."""
    path.mkdir()
    for name in ("task_messages", "ingestion_watermarks", "applicants"):
        duckdb.sql(f"COPY (SELECT * FROM read_parquet('{data_dir('sf0.001')}/{name}.parquet')) TO '{path}/{name}.parquet'")
    made = ("SELECT * FROM (VALUES (1, 900001, 'u/bad', 'soon'), (990001, 1, 'u/bad', '2026-02-31'), (990001, 2, 'u/unasked', '2026-02-01'),"
            "(990001, 3, 'u/unasked', NULL), (1, 900002, 'u/unasked', 'soon')) v(pull_id, pos, url, date_added)")
    duckdb.sql(f"COPY (SELECT * FROM read_parquet('{data_dir('sf0.001')}/scraped_rows.parquet') UNION ALL BY NAME {made}) "
               f"TO '{path}/scraped_rows.parquet'")
    return str(path)


def test_row_source_with_and_without_since():
    assert fetch(lambda: "all", "2026") == "all"
    assert fetch(lambda since: since, "2026") == "2026"
