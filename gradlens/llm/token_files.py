"""Token ids in Parquet files, made for selective reads.

A document is one row: its identifier, its number of tokens, where its tokens start in the whole
collection, and the ids as a list column. Rows lie in ascending order of the identifier. The ids are
dictionary-encoded, row groups are small and pages hold few rows, so that the page index lets a
reader take some documents, or the counts alone, without touching the other ids.

A null text counts as empty and has just the end token. Null identifiers come first; rows with equal
identifiers keep the order of the file. An empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.llm.tables import documents
from gradlens.llm.word_tokens import slices, tokenizer_definition, with_end, word_tokens
from gradlens.session import scratch_dir

LAYOUT = {
    "parquet.block.size": 32 << 20, "parquet.page.size": 256 << 10, "parquet.page.row.count.limit": 500,
    "parquet.enable.dictionary": "true", "compression": "zstd",
}


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode ``docs`` and write ``path``/tokens, and ``path``/parts with the tokens before each part."""
    definition, kind = tokenizer_definition(tokenizer), docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, at = word_tokens(definition), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole):
                ids, ends = with_end(*tokens.encode(batch.column("text")), end_id)
                starts = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(np.full(len(ends), part, np.int32)), pa.array(at + starts[:-1]),
                     pa.array(np.diff(starts)), pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int32))],
                    ["id", "part", "start_in_part", "n_tokens", "ids"])
                at += len(ids)

    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInArrow(encode, f"id {kind}, part int, start_in_part long, n_tokens long, ids array<int>")
     .write.options(**LAYOUT).parquet(f"{path}/tokens"))
    # One number per part: the driver turns them into running totals.
    sizes = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens")).sort("part").collect()
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, before long").coalesce(1).write.parquet(
        f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """id, start, n_tokens, ids. Filters on id and n_tokens skip pages; unread columns cost nothing."""
    return (spark.read.parquet(f"{path}/tokens").join(spark.read.parquet(f"{path}/parts"), "part")
            .select("id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends = lists.offsets.to_numpy() * 4
        data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
        sums = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "start", "n_tokens")), sums],
                                         ["id", "start", "n_tokens", "ids_crc32"])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents, read the files back, and tell for each document where its
    tokens start, how many there are, and the checksum of the ids that were read."""
    path = scratch_dir(spark, "token-files")
    docs = documents(spark, data_dir)
    write_tokens(docs, path)
    tokens = read_tokens(spark, path)
    kind = tokens.schema["id"].dataType.simpleString()
    return tokens.mapInArrow(_checksums, f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", "doc_id")
