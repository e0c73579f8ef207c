"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame; :func:`run` writes it and
hands what was written to the next stage, so a lost executor or driver costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.llm import exact_dedup, near_dedup, packing, quality, toxicity
from gradlens.llm.tables import documents, stored
from gradlens.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    bad = quality.judge_quality(docs, read_table(spark, sf_dir, "labels")).filter("not accepted")
    return _without(docs, bad, "lang")


def keep_civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    scores = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _without(docs, scores.filter(F.col("score") >= toxicity.TOXIC_FROM))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest identifier of each group of near-duplicates."""
    return _without(docs, near_dedup.near_duplicates(docs).filter("id != class_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that fill the training sequences."""
    return packing.pieces(docs)


def _without(docs: DataFrame, rejected: DataFrame, *also: str) -> DataFrame:
    """``docs`` without the rejected identifiers. Rows without an identifier can't be named and stay."""
    rejected = stored(rejected.select(F.col("id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in also)).distinct(), "pipeline-rejected")
    same = F.col("doc_id") == F.col("_id")
    for c in also:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return docs.join(rejected, same, "left_anti")


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", keep_civil_text),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; gives the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
