"""Uniform shuffle of a table into shards of exact size.

The shuffle never sorts the whole table. Each partition puts its own rows into random order; a
communication matrix says how many of them go to each shard; the rows are exchanged and put into
random order again inside each shard. The matrix is drawn from the multivariate hypergeometric
distribution, which is how the rows of a partition spread over the shards when all rows are dealt
out at random, so the result is a uniform random arrangement.

Shard sizes differ by one row at most. Rows are told apart by their place in the partition, so equal
rows, null values and long texts need no special care. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gradlens.llm.tables import documents, small_table, stored, text_or_empty

ROWS_PER_BLOCK = 1_000_000  # rows that one task orders inside a shard


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good, for populations of any size.

    Inverts the distribution function over the values within 40 standard deviations of the mode;
    what lies beyond has a probability far below double precision.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    spread = 40 * math.sqrt(draws / total * good * (bad / total) * ((total - draws) / max(total - 1, 1))) + 40
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    k = np.arange(max(low, int(mode - spread)), min(high, int(mode + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[1:]) * (bad - draws + k[1:]))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(weights - weights.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1], side="right")])


def communication_matrix(partition_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Random counts[partition][shard] with exactly these row and column sums."""
    rng, left = np.random.default_rng(seed), list(shard_rows)
    matrix = []
    for rows in partition_rows:
        counts, rest = [], sum(left)
        for shard, room in enumerate(left):
            rest -= room
            counts.append(hypergeometric(rng, room, rest, rows) if rest else rows)
            rows -= counts[-1]
            left[shard] -= counts[-1]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17,
                        rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``rows`` with ``_shard`` (from 0) and ``_slot``, its place in the shard (from 0, without gaps).

    The driver holds one number per partition and shard, never rows. Inside a shard the order is
    made in blocks of about ``rows_per_block`` rows, so no task has to order a whole shard.
    """
    spark = rows.sparkSession
    # Random order inside each partition; the row's place there is the low part of the generated id.
    # Written once, since every later step must see the same partitions and the same dice.
    dealt = stored(rows.withColumn("_dice", F.rand(seed)).sortWithinPartitions("_dice")
                   .withColumn("_place", F.monotonically_increasing_id()).withColumn("_dice", F.rand(seed + 1)),
                   "shard-rows")
    part, place = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    counts = sorted((r[0], r[1]) for r in dealt.groupBy(part.alias("part")).count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    ends = small_table(spark, [(p, np.cumsum(row).tolist()) for (p, _), row in zip(counts, matrix)],
                       "_part long, _ends array<long>", "shard-matrix")
    blocks = max(1, -(-max(sizes) // rows_per_block))
    sent = (dealt.withColumn("_part", part).join(ends, "_part")
            .withColumn("_shard", F.size(F.filter("_ends", lambda end: end <= place)))
            .withColumn("_block", F.floor(F.col("_dice") * blocks).cast("int")).drop("_part", "_ends"))
    start, bases = {}, []
    for shard, block, n in sorted(sent.groupBy("_shard", "_block").count().collect()):
        bases.append((shard, block, start.get(shard, 0)))
        start[shard] = start.get(shard, 0) + n
    base = small_table(spark, bases, "_shard int, _block int, _base long", "shard-blocks")
    order = Window.partitionBy("_shard", "_block").orderBy("_dice", "_place")
    return (sent.join(base, ["_shard", "_block"])
            .withColumn("_slot", F.row_number().over(order) - 1 + F.col("_base"))
            .drop("_block", "_dice", "_place", "_base"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, each with its size (bytes of text plus 8) and
    the checksum of its text, so that a reader of the shards can verify them."""
    text = text_or_empty()
    return shuffle_into_shards(documents(spark, data_dir), 24).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
