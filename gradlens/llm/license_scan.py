"""Licence phrases and notices in documents, found by voting along diagonals.

Every run of two and of four words of every document is hashed and joined with the runs of the known
templates. A match at word p of a document and word q of a template votes for the diagonal p - q:
an unchanged copy puts all its votes on one diagonal, and words put in or left out move the rest of a
copy to a neighbouring one. Neighbouring diagonals of a template are merged into one span, and a span
counts if its words, compared one by one, cover enough of both the template and the span itself.

Words are runs of digits, letters and characters beyond ASCII, with A to Z in lower case. A null text
is empty; texts without words give a row without findings, and so does every text in which nothing is
found. Repeated rows are scanned one by one, an empty table gives an empty result, and columns of the
input other than identifier and text are never looked at.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gradlens.llm.exact_dedup import ascii_lower
from gradlens.llm.license_notices import BASE_PHRASES, NOTICES, VERSION_PHRASES
from gradlens.llm.tables import documents, small_table, text_or_empty

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONG, SHORT = 4, 2  # words of a run; the short ones are for templates of two and three words
DRIFT = 3           # words put in or left out at one place of a notice
SHARE = 0.8         # of a notice that has to be there

Template = tuple[str, str, bool]  # label, words, whether only the unchanged words count
TEMPLATES: list[Template] = [(label, text, True) for label, text in BASE_PHRASES + VERSION_PHRASES] + [
    (label, text, False) for label, text in NOTICES]


def words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def _template_tables(spark: SparkSession, templates: list[Template]) -> tuple[DataFrame, dict[int, DataFrame]]:
    """One row per template, and per run length the runs with the places where they stand in templates."""
    about, places = [], {SHORT: {}, LONG: {}}
    for number, (label, text, exact) in enumerate(templates):
        parts = [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]
        if len(parts) < SHORT:
            raise ValueError(f"the template {label!r} has fewer than {SHORT} words")
        run = LONG if len(parts) >= LONG else SHORT
        about.append((number, label, exact, len(parts), run, 0 if exact else DRIFT, 1.0 if exact else SHARE))
        for at in range(len(parts) - run + 1):
            places[run].setdefault(tuple(parts[at:at + run]), []).append((number, at))
    runs = {n: small_table(spark, [(*run, found) for run, found in table.items()],
                           ", ".join(f"t{i} string" for i in range(n)) + f", places{n} array<struct<template:int,at:int>>",
                           f"license-runs-{n}") for n, table in places.items() if table}
    return small_table(spark, about, "template int, label string, exact boolean, length int, run int, drift int, share double",
                       "license-templates"), runs


def _votes(texts: DataFrame, runs: dict[int, DataFrame]) -> DataFrame:
    """_row, _id, n_words, template, at, diagonal: one row per match, and one without a template per text."""
    starts = F.arrays_zip(*[F.slice("_words", i + 1, F.size("_words")).alias(f"w{i}") for i in range(LONG)])
    table = (texts.select("_row", "_id", F.size("_words").alias("n_words"), F.posexplode_outer(starts).alias("_at", "_run"))
             .select("_row", "_id", "n_words", "_at", "_run.*"))
    for n, known in runs.items():
        hashed = known.withColumn("_hash", F.xxhash64(*[f"t{i}" for i in range(n)]))
        same = F.lit(True)
        for i in range(n):
            same &= F.col(f"w{i}") == F.col(f"t{i}")
        table = (table.join(hashed, F.xxhash64(*[f"w{i}" for i in range(n)]) == F.col("_hash"), "left")
                 .withColumn(f"places{n}", F.when(same, F.col(f"places{n}"))).drop("_hash", *[f"t{i}" for i in range(n)]))
    found = [f"places{n}" for n in runs]
    some = F.coalesce(*found).isNotNull()
    nothing = F.array().cast("array<struct<template:int,at:int>>")
    return (table.filter(some | F.coalesce(F.col("_at") == 0, F.lit(True)))
            .select("_row", "_id", "n_words", "_at", F.explode_outer(F.concat(*[F.coalesce(c, nothing) for c in found])).alias("_place"))
            .select("_row", "_id", "n_words", "_place.*", (F.col("_at") - F.col("_place.at")).alias("diagonal")))


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: list[Template] | None = None) -> DataFrame:
    """The places of licence phrases and notices: ``_row`` (a number for the input row), ``_id``, n_words,
    label, exact, first_word (from 0), span_words and share (of the template's words or of the span's, the
    smaller). Spans whose share is too small have no label. A text without matches has one row of nulls."""
    about, runs = _template_tables(docs.sparkSession, TEMPLATES if templates is None else templates)
    texts = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                        words(text_or_empty(text_col)).alias("_words"))
    row = ["_row", "_id", "n_words"]
    # All later steps work within one text, so its few matches are exchanged once.
    diagonals = (_votes(texts, runs).repartition("_row").groupBy(*row, "template", "diagonal")
                 .agg(F.collect_set("at").alias("ats")).join(about, "template", "left"))
    along = Window.partitionBy("_row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift"), F.lit(True))
    merged = (diagonals.withColumn("_apart", apart.cast("int")).withColumn("_span", F.sum("_apart").over(along))
              .groupBy(*row, "template", "label", "exact", "length", "run", "share", "_span")
              .agg(F.flatten(F.collect_list("ats")).alias("ats"),
                   F.min(F.col("diagonal") + F.array_min("ats")).alias("first_word"),
                   F.max(F.col("diagonal") + F.array_max("ats") + F.col("run")).alias("_end")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("ats", lambda at: F.sequence(at, at + F.col("run") - 1)))))
    spans = merged.withColumn("span_words", F.col("_end") - F.col("first_word"))
    got = F.when(F.col("template").isNotNull(), covered / F.greatest("length", "span_words"))
    return (spans.withColumn("_got", got)
            .select(*row, F.when(F.col("_got") >= F.col("share"), F.col("label")).alias("label"), "exact", "first_word",
                    "span_words", F.col("_got").alias("share")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licence findings: how often the base phrases stand there, the first and last
    of these places, the labels, and the largest share of a template that was found in one place."""
    base = F.col("label").isin([label for label, _ in BASE_PHRASES])

    def joined(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    found = license_spans(documents(spark, data_dir)).groupBy("_row", "_id", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
    return found.select(F.col("_id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), "n_base",
                        "first_word", "last_word", "base_labels", "labels", "score")
