"""Near-duplicate groups of documents: DartMinHash signatures, banding, exact check, components.

A document is the set of its runs of five words (lower case, parted by white space). Documents are
linked if the Jaccard similarity of their sets is 0.8 or more, and a group is what links connect.

1. Documents with the same words in the same order are one text from here on, however many there are.
2. Texts that agree in a whole band of their signatures share a bucket. A pair at similarity 0.8
   shares one with probability 0.9998.
3. Every text of a bucket is compared with the bucket's centre, the text that shares the most
   buckets. That connects most of a large group with one link per text.
   Each of these links is checked on the whole texts.
4. What is still apart in a bucket is compared signature by signature, in blocks of bounded size.
   The runs of the whole texts are there too, so pairs that look similar are checked at once, and
   only what connects two groups leaves the task: fewer links than the block has texts, however
   many of its pairs look similar. Texts that are already connected need no comparison.

A text of one to four words is one run. Texts without words, null included, are equal to each
other. Rows with the same identifier are grouped by their texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.llm.darts import mixed, signatures
from gradlens.llm.tables import documents, frugal, stored, text_or_empty
from gradlens.llm.word_tokens import slices
from gradlens.operators.similarity import connected_components
from gradlens.session import scratch_dir

SIMILARITY = 0.8
RUN = 5             # words
BANDS, ROWS = 48, 8  # a band is 8 coordinates of one byte
LIKELY = 0.70       # share of equal coordinates from which a pair is checked: 5 deviations below 0.8
SIGNING = 8 << 10   # bytes of text that take as much memory as a signature does while it is made
BLOCK = 2048        # texts of a bucket that are compared at once
BLOCK_BYTES = 64 << 20  # and what their runs take at most, on average


@frugal
def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, text -> id, words (128-bit hash of the word sequence), signature."""
    length = BANDS * ROWS
    for whole in batches:
        for batch in slices(whole, max_bytes=1 << 20, row_bytes=SIGNING):
            lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(batch.column("text"), "")))
            coded = lists.flatten().dictionary_encode()
            names = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
            filled = np.array([w != "" for w in coded.dictionary.to_pylist()], bool)
            at = coded.indices.to_numpy()
            text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            keep = filled[at] if len(at) else np.zeros(0, bool)
            words, text = names[at][keep] if len(at) else np.zeros(0, np.uint64), text[keep]
            sizes = np.bincount(text, minlength=len(lists))
            ends = np.cumsum(sizes)
            keys = [xxhash.xxh3_128_digest(words[e - n:e].tobytes()) for e, n in zip(ends, sizes)]
            # The run that starts at each word; a short text's only run is cut at its end.
            runs, left = np.zeros(len(words), np.uint64), ends[text] - np.arange(len(words))
            with np.errstate(over="ignore"):
                for i in range(RUN):
                    inside = np.flatnonzero(left > i)
                    runs[inside] = mixed(runs[inside] + words[inside + i])
            starts = (left >= RUN) | (left == sizes[text])
            text, runs = text[starts], runs[starts]
            signed = signatures(text, runs, np.ones(len(runs)), len(lists), length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(keys, pa.binary()), pa.array(sizes > 0),
                 pa.array([row.tobytes() for row in signed], pa.binary())], ["id", "words", "filled", "signature"])


@frugal
def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree in the share LIKELY of their coordinates."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("sa", "sb"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= LIKELY))


def runs_of(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + RUN]) for i in range(max(1, len(words) - RUN + 1))}


@frugal
def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose texts are similar enough. Rows come sorted by ``a``."""
    last, of_a = None, set()
    for batch in batches:
        good = []
        for a, ta, tb in zip(*(batch.column(c).to_pylist() for c in ("a", "ta", "tb"))):
            if a != last:
                last, of_a = a, runs_of(ta)
            of_b = runs_of(tb)
            common = len(of_a & of_b)
            good.append(common >= SIMILARITY * (len(of_a) + len(of_b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def hashed_runs(text: str) -> np.ndarray:
    """Sorted hashes of the text's different runs."""
    words = text.lower().split()
    names = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    count = max(1, len(words) - RUN + 1)
    runs = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(min(RUN, len(words))):
            runs = mixed(runs + names[i:i + count])
    return np.unique(runs)


@frugal
def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = [hashed_runs(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("words"), pa.array(runs, pa.binary())], ["words", "runs"])


@frugal
def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of a bucket's block that aren't connected yet; gives links between their
    components. Rows come sorted by block; a block pair holds two blocks (``side`` 0 and 1), or one
    against itself."""
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        groups, runs = rows["component"].to_pylist(), [np.frombuffer(r, np.uint64) for r in rows["runs"].to_pylist()]
        number = {g: i for i, g in enumerate(dict.fromkeys(groups))}
        group, side = np.array([number[g] for g in groups]), rows["side"].to_numpy()
        signed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(groups), -1)
        bands, band = signed.view(np.uint64), rows["band"][0].as_py()
        order = np.arange(len(groups))
        out_a, out_b = [], []
        for i in range(len(groups)):
            other = np.flatnonzero((group != group[i]) & (order > i) & ((side != side[i]) | (side.max() == 0)))
            other = other[(signed[other] == signed[i]).mean(axis=1) >= LIKELY]
            # A pair that shares several buckets is checked in the first.
            for j in other[(bands[other] == bands[i]).argmax(axis=1) == band].tolist():
                if group[j] != group[i]:
                    common = len(np.intersect1d(runs[i], runs[j], assume_unique=True))
                    if common >= SIMILARITY * (len(runs[i]) + len(runs[j]) - common):
                        out_a.append(groups[i])
                        out_b.append(groups[j])
                        group[group == group[j]] = group[i]
        return pa.RecordBatch.from_arrays([pa.array(out_a, pa.binary()), pa.array(out_b, pa.binary())], ["a", "b"])

    held, key = [], None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("band", "value", "pair"))))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                if held and keys[a] != key:
                    yield pairs(pa.Table.from_batches(held))
                    held = []
                key = keys[a]
                held.append(batch.slice(a, b - a))
    if held:
        yield pairs(pa.Table.from_batches(held))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its identifier, ``class_id`` (the smallest identifier of its
    group), ``class_size``, and ``words``, the hash of its word sequence."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_sign, f"id {kind}, words binary, filled boolean, signature binary"), "near-signatures")
    distinct = stored(signed.filter("filled").groupBy("words").agg(F.first("signature").alias("signature"),
                                                                   F.min("id").alias("id")), "near-distinct")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                                    lambda i: F.substring(F.col("signature"), i * ROWS + 1, F.lit(ROWS))))
    keys = distinct.select("words", band.alias("band", "value"))
    shared = keys.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(keys.join(shared, ["band", "value"]), "near-members")
    degree = members.groupBy("words").agg(F.sum("size").alias("degree"))
    centres = members.join(degree, "words").groupBy("band", "value").agg(
        F.max(F.struct("degree", "words"))["words"].alias("centre"))
    stars = (members.join(centres, ["band", "value"]).filter("words != centre")
             .select(F.least("words", "centre").alias("a"), F.greatest("words", "centre").alias("b")).distinct())

    def signature_of(side: str) -> DataFrame:
        return distinct.select(F.col("words").alias(side), F.col("signature").alias(f"s{side}"))

    def texts_of(needed: DataFrame) -> DataFrame:
        ids = distinct.join(needed, "words").select("words", "id")
        own = signed.select("id", "words").join(ids, ["id", "words"], "left_semi").dropDuplicates(["words"])
        return texts.join(own, "id").select("words", "text")

    def checked(pairs: DataFrame) -> DataFrame:
        """Links among candidate pairs, by their whole texts."""
        held = stored(texts_of(pairs.select("a").distinct().union(pairs.select("b").distinct()).distinct().toDF("words")), "near-texts")
        return stored(pairs.join(held.toDF("b", "tb"), "b").join(held.toDF("a", "ta"), "a").sortWithinPartitions("a")
                      .mapInArrow(_linked, "a binary, b binary"), "near-links")

    likely = stars.join(signature_of("a"), "a").join(signature_of("b"), "b").mapInArrow(_alike, "a binary, b binary")
    links = checked(stored(likely, "near-stars"))

    def components(found: DataFrame) -> DataFrame:
        nodes = found.select("a").distinct().union(found.select("b").distinct()).distinct().toDF("name")
        return connected_components(nodes, found, scratch_dir(spark, "near-components")).select(
            F.col("name").alias("words"), "component")

    first = components(links)
    labelled = members.join(first, "words", "left").withColumn("component", F.coalesce("component", "words"))
    split = labelled.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        "low != high").select("band", "value")
    open_rows = stored(labelled.join(split, ["band", "value"]), "near-open")
    runs = stored(texts_of(open_rows.select("words").distinct()).mapInArrow(_hashed, "words binary, runs binary"), "near-runs")
    room = open_rows.join(runs.select("words", F.octet_length("runs").alias("bytes")), "words").groupBy("band", "value").agg(
        F.sum("bytes").alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int")
    mine = F.pmod(F.xxhash64("words"), blocks).cast("int")
    apart = (open_rows.join(room, ["band", "value"]).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("pair", F.least("mine", "other") * blocks + F.greatest("mine", "other"))
             .withColumn("side", (F.col("mine") > F.col("other")).cast("int"))
             .join(distinct.select("words", "signature").join(runs, "words"), "words")
             .select("band", "value", "pair", "side", "component", "signature", "runs")
             .repartition("band", "value", "pair").sortWithinPartitions("band", "value", "pair"))
    # What these links connect are components, so the links inside them needn't be followed again.
    second = components(stored(apart.mapInArrow(_apart, "a binary, b binary").distinct(), "near-apart")).toDF("component", "whole")
    rows = (signed.select("id", "words").join(first, "words", "left").withColumn("component", F.coalesce("component", "words"))
            .join(second, "component", "left").withColumn("component", F.coalesce("whole", "component")))
    classes = rows.groupBy("component").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes, "component").select("id", "class_id", "class_size", "words")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_duplicates(documents(spark, data_dir)).select(F.col("id").alias("doc_id"), "class_id", "class_size")
