"""JSON export loading against plain-Python statements of the loader's rules."""

import json
import math

import duckdb
import pytest
from .conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def test_record_stream_never_rewrites_what_earlier_batches_wrote(spark, tmp_path):
    """The records are made up for this test."""
    from gradlens.schema import APPLICANTS
    from gradlens.streaming.records import load_batch, stream_applicants

    spark.createDataFrame([], APPLICANTS).write.parquet(str(tmp_path / "applicants.parquet"))
    root, seen = tmp_path / "stream", {}
    for batch, name in enumerate("cba"):
        rows = [(name, i, '{"url": "u%d", "comments": "%s"}' % (i, name)) for i in range(20)] + [(name, 20, "[1]"), (name, 20, "[1]")]
        load_batch(spark, str(tmp_path), str(root), spark.createDataFrame(rows, "source_file string, pos long, body string"), batch)
        files = {f: f.stat().st_mtime_ns for f in root.rglob("part-*")}
        assert seen.items() <= files.items()
        seen = files
        table = stream_applicants(spark, str(tmp_path), str(root)).collect()
        assert {(r["url"], r["comments"]) for r in table} == {(f"u{i}", name) for i in range(20)}
        keys = {r["url"]: r["p_id"] for r in table}
        assert len(set(keys.values())) == len(table) == 20 and (not batch or keys == first)
        first = keys
    assert spark.read.parquet(str(root / "quarantine")).count() == 3


def test_read_export_files(spark, tmp_path):
    from gradlens.sources.json_records import read_export_files
    # Made-up export files: an array file with a non-object element, a JSON Lines file, a file
    # whose root is an object, and an invalid file.
    arr = tmp_path / "a.json"
    arr.write_text(json.dumps([{"url": "u1", "gpa": 3.5}, 7, {"url": "ü2"}]), encoding="utf-8")
    lines = tmp_path / "b.jsonl"
    lines.write_text('{"url": "u3"}\n\n[1]\n{bad\n', encoding="utf-8")
    obj = tmp_path / "c.json"
    obj.write_text('{"url": "x"}', encoding="utf-8")
    bad = tmp_path / "d.json"
    bad.write_text("{not json", encoding="utf-8")
    got = sorted(tuple(r) for r in read_export_files(spark, [str(arr)], layout="array").collect())
    assert [(f, p, json.loads(b)) for f, p, b in got] == [(f"file:{arr}", 0, {"url": "u1", "gpa": 3.5}),
                                                          (f"file:{arr}", 1, 7), (f"file:{arr}", 2, {"url": "ü2"})]
    got = sorted(tuple(r) for r in read_export_files(spark, [str(lines)]).collect())
    assert got == [(f"file:{lines}", 0, '{"url": "u3"}'), (f"file:{lines}", 1, "[1]"), (f"file:{lines}", 2, "{bad")]
    with pytest.raises(ValueError):
        read_export_files(spark, [str(obj)], layout="array")
    assert read_export_files(spark, [str(obj), str(bad)], layout="array", tolerant=True).count() == 0
    with pytest.raises(FileNotFoundError):
        read_export_files(spark, [str(tmp_path / "missing.json")])
    assert read_export_files(spark, [str(tmp_path / "missing.json")], tolerant=True).count() == 0


def test_json_lines_positions_across_splits(spark, tmp_path):
    from gradlens.sources.json_records import read_export_files
    # Made-up JSON Lines files with blank lines, split into many small tasks.
    paths = []
    for f in range(2):
        p = tmp_path / f"x{f}.jsonl"
        p.write_text("".join(f'{{"i": {i}}}\n' if i % 7 else "\n" for i in range(3000)), encoding="utf-8")
        paths.append(str(p))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_export_files(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = [i for i in range(3000) if i % 7]
    for f in [f"file:{p}" for p in paths]:
        mine = sorted((r["pos"], json.loads(r["body"])["i"]) for r in rows if r["source_file"] == f)
        assert [p for p, _ in mine] == list(range(len(expected)))
        assert [i for _, i in mine] == expected
