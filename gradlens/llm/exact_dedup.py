"""Exact duplicate removal with stateful streaming.

A stream of text digests feeds a keyed aggregation whose state lives in RocksDB and never expires.
For every digest the state keeps the number of documents, and of the document that stays its
identifier and where its content lies (file and row). Texts that share a digest are then compared
byte by byte; if a digest ever stands for several texts, the texts themselves become the keys.

Two texts are equal when they are the same after lower-casing the letters A to Z. Of equal texts
the row with the largest identifier stays; of rows that are equal in that too, exactly one. A null
text counts as empty, a null identifier as the smallest, and an empty table gives an empty result.
Columns of the input other than identifier and text are never looked at.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from gradlens.llm.tables import documents, stored, text_or_empty, written
from gradlens.session import scratch_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small state partitions: don't reserve disk for each of them ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII texts take the faster built-in, which does the same there."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_at``: the file and row that hold each document. A frame that isn't
    a plain read of files is written first, so that its rows have such a place."""
    at = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn("_at", at)
    except AnalysisException:
        return stored(docs, "exact-dedup-documents").withColumn("_at", at)


def _grouped(rows: DataFrame, key: str) -> DataFrame:
    """Per key: how many rows, and the identifier and place of the one that stays."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("group_size"),
                                 F.max(F.struct("_id", "_at")).alias("keep"))


def _streamed_groups(spark: SparkSession, prints: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """Run the digests written at ``prints`` through the keyed state and return what the state holds
    in the end: text_digest, group_size, keep."""
    checkpoint = scratch_dir(spark, "exact-dedup-state")
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(prints)
        query = (_grouped(stream, "text_digest").writeStream.format("noop").outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        (key,), (size, keep) = state.schema["key"].dataType.names, state.schema["value"].dataType.names
        return stored(state.select(F.col("key")[key].alias("text_digest"), F.col("value")[size].alias("group_size"),
                                   F.col("value")[keep].alias("keep")), "exact-dedup-groups")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """One row per row of ``docs``: ``_id``, ``_at`` (its file and row), ``text_digest``, ``keep``
    (identifier and place of the row that stays), ``group_size`` and ``kept``."""
    spark = docs.sparkSession
    texts = located(docs).select(F.col(id_col).alias("_id"), "_at", ascii_lower(text_or_empty(text_col)).alias("_text"))
    digested = texts.withColumn("text_digest", digest(F.col("_text")))
    path = written(digested.drop("_text"), "exact-dedup-prints")
    prints = spark.read.schema(digested.drop("_text").schema).parquet(path)
    groups = _streamed_groups(spark, path, prints.schema, files_per_batch)
    shared = groups.filter("group_size > 1")

    # Full comparison on hits: all texts of a group are equal exactly if the smallest is the largest.
    clashes = stored(digested.join(shared.select("text_digest"), "text_digest", "left_semi")
                     .groupBy("text_digest").agg(F.min("_text").alias("low"), F.max("_text").alias("high"))
                     .filter("low != high").select("text_digest"), "exact-dedup-clashes")
    rows = prints.join(shared, "text_digest", "left")
    if not clashes.isEmpty():
        apart = digested.join(clashes, "text_digest", "left_semi")
        rows = (rows.join(clashes, "text_digest", "left_anti")
                .unionByName(apart.join(_grouped(apart, "_text"), "_text").drop("_text")))
    return rows.select("_id", "_at", "text_digest",
                       F.coalesce("keep", F.struct("_id", "_at")).alias("keep"),
                       F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")
                       ).withColumn("kept", F.col("keep._at") == F.col("_at"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row carries on; all columns are kept."""
    docs = located(docs)
    dropped = duplicate_groups(docs.drop("_at"), id_col, text_col).filter("not kept").select("_at")
    return docs.join(dropped, "_at", "left_anti").drop("_at")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays in its place, the number of equal texts, and the
    SHA-256 of its normalised text."""
    return duplicate_groups(documents(spark, data_dir)).select(
        F.col("_id").alias("doc_id"), F.col("keep._id").alias("keep_id"), "group_size", "kept",
        F.col("text_digest").alias("text_sha256"))
