"""Mixture-controlled packing of documents into training sequences.

Every source is a queue of documents. In each round, one window of sequences long, deficit round
robin credits a queue with its share of the window and lets documents go while their tokens are
covered; what is left of the credit is carried to the next window. A document whose tokens end at
position e of its queue therefore goes in round ceil(e / credit per round). That needs only running
totals, so all partitions work at once and the deficits still carry across them. The documents,
in the order of rounds, form one stream of tokens that is cut into sequences; only the last one can
be shorter than the others.

A null text is empty and has just the end token; a null source is a queue of its own. Rows with the
same identifier are packed one by one. An empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gradlens.llm.tables import documents, frugal, small_table, stored
from gradlens.llm.word_tokens import slices, tokenizer_definition, with_end, word_tokens

SEQUENCE = 4096       # tokens
WINDOW = 32           # sequences that together hold the target mixture
WINDOWS_PER_BLOCK = 64  # windows that one group of rows spans when the stream is laid out


def _queued(docs: DataFrame, id_col: str, text_col: str, queue_col: str, definition: str, end_id: int) -> DataFrame:
    """Encoded documents with the position of their last token in their partition's queue."""
    kind = docs.schema[id_col].dataType.simpleString()

    @frugal
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, queues = word_tokens(definition), TaskContext.get().partitionId(), {}
        for whole in batches:
            for batch in slices(whole):
                ids, ends = with_end(*tokens.encode(batch.column("text")), end_id)
                starts = np.concatenate([[0], ends])
                sizes, reach = np.diff(starts), []
                for queue, n in zip(batch.column("queue").to_pylist(), sizes.tolist()):
                    queues[queue] = queues.get(queue, 0) + n
                    reach.append(queues[queue])
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes),
                    [None, pa.py_buffer(starts * ids.itemsize), pa.py_buffer(np.ascontiguousarray(ids))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("queue"), pa.array(np.full(len(sizes), part, np.int32)),
                     pa.array(reach, pa.int64()), pa.array(sizes), data.cast(pa.binary())],
                    ["id", "queue", "part", "reach", "n_tokens", "ids"])

    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(queue_col).cast("string"), F.lit("")).alias("queue"),
                       F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, queue string, part int, reach long, n_tokens long, ids binary")


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", queue_col: str = "source",
         mixture: dict[str, float] | None = None, sequence: int = SEQUENCE, window: int = WINDOW,
         tokenizer: str | None = None, end_id: int = 2, id_bytes: int | None = None) -> DataFrame:
    """Pieces of documents with their place: id, start (in the document), length, ids (little-endian
    integers of ``id_bytes`` bytes, by default 2 or 4 as the vocabulary needs), doc_tokens,
    sequence_id, offset (in the sequence).

    ``mixture`` gives the weight of a source in every window while it lasts; by default, and for
    sources it doesn't name, that is the source's share of all tokens.
    """
    definition = tokenizer_definition(tokenizer)
    held = word_tokens(definition).dtype
    given = np.dtype(f"<u{id_bytes or held.itemsize}")
    rows = stored(_queued(docs, id_col, text_col, queue_col, definition, end_id), "packing-tokens")
    # Running totals: a row per partition and queue.
    ends = rows.groupBy("queue", "part").agg(F.max("reach").alias("tokens"))
    total = ends.agg(F.sum("tokens")).first()[0] or 1
    whole = Window.partitionBy("queue")
    share = F.sum("tokens").over(whole) / F.lit(total)
    if mixture:
        share = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for kv in mixture.items() for x in kv)), F.col("queue")), share)
    queues = stored(ends.select(
        "queue", "part", (F.sum("tokens").over(whole.orderBy("part")) - F.col("tokens")).alias("before"),
        (share * (sequence * window)).alias("credit")), "packing-queues")
    reach = F.col("before") + F.col("reach")
    sent = (rows.join(queues, ["queue", "part"]).withColumn("reach", reach)
            .withColumn("round", F.ceil(F.col("reach") / F.col("credit")))
            .withColumn("block", F.floor(F.col("round") / WINDOWS_PER_BLOCK)))
    # One number per block: tokens of the stream before it.
    sizes = sent.groupBy("block").agg(F.sum("n_tokens")).sort("block").collect()
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    blocks = small_table(docs.sparkSession, [(b, n) for (b, _), n in zip(sizes, before)], "block long, first long",
                         "packing-blocks")

    @frugal
    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokens.cache_clear()  # all texts are encoded: the words this process remembers only take memory
        block, at = None, 0
        for batch in (part for whole in batches for part in slices(whole, "ids")):
            out = {k: [] for k in ("row", "start", "length", "ids", "sequence_id", "offset")}
            names = zip(batch.column("block").to_pylist(), batch.column("first").to_pylist(),
                        batch.column("n_tokens").to_pylist(), batch.column("ids"))
            for row, (b, first, n, ids) in enumerate(names):
                if b != block:
                    block, at = b, first
                data, start = np.frombuffer(ids.as_buffer(), held), 0
                while start < n:
                    length = min(n - start, sequence - at % sequence)
                    for k, v in (("row", row), ("start", start), ("length", length), ("sequence_id", at // sequence),
                                 ("offset", at % sequence), ("ids", data[start:start + length].astype(given).tobytes())):
                        out[k].append(v)
                    start, at = start + length, at + length
            taken = pa.array(out.pop("row"), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(taken), batch.column("n_tokens").take(taken),
                 *(pa.array(v, pa.binary() if k == "ids" else pa.int64()) for k, v in out.items())],
                ["id", "doc_tokens", *out])

    kind = rows.schema["id"].dataType.simpleString()
    return (sent.join(blocks, "block").select("block", "first", "round", "queue", "reach", "id", "n_tokens", "ids")
            .repartition("block").sortWithinPartitions("round", "queue", "reach")
            .mapInArrow(lay_out, f"id {kind}, doc_tokens long, start long, length long, ids binary, "
                                 "sequence_id long, offset long"))


def pieces(docs: DataFrame) -> DataFrame:
    """The packing of ``docs``, each piece with the checksum of its ids instead of the ids."""
    return pack(docs, id_bytes=4).select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                                         "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens with the sources' overall mixture in every window."""
    return pieces(documents(spark, data_dir))
