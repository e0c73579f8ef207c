"""Exact token counts of every prefix of a text.

The count of a prefix follows from the count of the prefix one word shorter, plus the tokens of that
word. One pass over a text stores this table, and every later question is a lookup in it: how many
tokens the text has, whether it fits a limit, where to cut it so that it does. Nothing is encoded
again. Prefixes end where a word ends; a word is what stands between spaces or line feeds.

Null texts count as empty and have no tokens. Rows stand for themselves, whatever their identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.llm.tables import documents
from gradlens.llm.word_tokens import slices, tokenizer_definition, word_tokens

LIMIT = 2048  # tokens


def prefix_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                  limit: int = LIMIT, tables: bool = True) -> DataFrame:
    """``id``, ``n_bytes``, ``n_tokens``, ``fitting_bytes`` (length of the longest prefix with ``limit``
    tokens at most) and, with ``tables``, the arrays ``ends`` (bytes) and ``tokens`` of all prefixes."""
    definition = tokenizer_definition(tokenizer)
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(definition)
        for whole in batches:
            for batch in slices(whole):
                sizes, lengths, stops = tokens.word_sizes(batch.column("text"))
                starts = np.concatenate([[0], stops[:-1]])
                total, reach = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (sizes, lengths + 1))
                owner = np.repeat(np.arange(len(stops)), stops - starts)
                # Prefix tables of all texts, one after another.
                tokens_to, bytes_to = total[1:] - total[starts][owner], reach[1:] - reach[starts][owner] - 1
                fits = np.bincount(owner[tokens_to <= limit], minlength=len(stops))  # counts never fall along a text
                last = starts + fits - 1
                columns = {
                    "id": batch.column("id"),
                    "n_bytes": pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                    "n_tokens": pa.array(total[stops] - total[starts]),
                    "fitting_bytes": pa.array(np.where(fits > 0, bytes_to[np.maximum(last, 0)], 0))}
                if tables:
                    offsets = np.concatenate([[0], stops]).astype(np.int32)
                    columns |= {"ends": pa.ListArray.from_arrays(offsets, bytes_to), "tokens": pa.ListArray.from_arrays(offsets, tokens_to)}
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        count, f"id {kind}, n_bytes long, n_tokens long, fitting_bytes long" + (", ends array<long>, tokens array<long>" if tables else ""))


def tokens_before(end: str | int, ends: str = "ends", tokens: str = "tokens"):
    """Tokens of the longest stored prefix that ends at byte ``end`` or before: a lookup in the table."""
    within = F.size(F.filter(ends, lambda e: e <= (F.col(end) if isinstance(end, str) else F.lit(end))))
    return F.when(within > 0, F.element_at(tokens, within)).otherwise(F.lit(0))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, whether it exceeds 2048 tokens, and where to cut it if so."""
    return prefix_counts(documents(spark, data_dir), tables=False).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fitting_bytes")
