"""Licence phrases against a plain word search, and notices with words changed. All texts are made up."""

from __future__ import annotations

import re

import pytest

from gradlens.llm import license_scan
from gradlens.llm.license_notices import BASE_PHRASES, NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", " .-! ", "MIT License", "mit LICENSE mit license", "The MIT. License; cc--by\nCC by-nc", "Licenceé mit licensé", "mit",
         "GNU General Public License, version 3 and the Apache License", "gnu general public", "general public license " * 3,
         "word " * 30_000 + "Apache License, Version 2.0", "MIT License", "ÀCC BY cc by"]


def found_in(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    places = [(i, label) for label, phrase in BASE_PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def test_base_phrases_equal_a_word_search(spark):
    docs = spark.createDataFrame([(i % 12, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, _row string, label long")
    spans = license_scan.license_spans(docs).collect()
    rows = {}
    for r in spans:
        size, places = rows.setdefault((r["_row"], r["_id"]), (r["n_words"], []))
        if r["label"] in {label for label, _ in BASE_PHRASES}:
            places.append((r["first_word"], r["label"]))
    got = sorted((key, size, sorted(places)) for (_, key), (size, places) in rows.items())
    assert got == sorted((i % 12, *found_in(t)) for i, t in enumerate(TEXTS))


@pytest.mark.parametrize("label, text", NOTICES)
def test_notices_are_found_with_words_changed(spark, label, text):
    words = text.split()
    changed = " ".join([*words[:7], "really", *words[7:15], *words[16:]])  # one word put in, one left out
    half = " ".join(words[:len(words) // 2])
    docs = spark.createDataFrame([(0, f"Foreword. {text} Afterword."), (1, f"Well: {changed}"), (2, half)], "doc_id long, text string")
    rows = license_scan.license_spans(docs).filter("label is not null and not exact").collect()
    assert {(r["_id"], r["label"], r["first_word"]) for r in rows} == {(0, label, 1), (1, label, 1)}
    assert all(r["share"] == 1.0 for r in rows if r["_id"] == 0)


def test_empty_table_and_own_templates(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.license_spans(none).count() == 0
    docs = spark.createDataFrame([(None, "all rights reserved"), (1, "rights all")], "doc_id long, text string")
    rows = license_scan.license_spans(docs, templates=[("reserved", "All rights reserved", True)]).collect()
    assert {(r["_id"], r["label"]) for r in rows} == {(None, "reserved"), (1, None)}
    with pytest.raises(ValueError):
        license_scan.license_spans(docs, templates=[("one", "word", True)])
