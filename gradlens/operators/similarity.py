"""Similarity joins on names without comparing all pairs, and connected components.

``snap_to_list`` compares each distinct input with a small name list broadcast to the tasks
(its size is checked first). ``similar_pairs`` finds every pair of names with similarity
at least ``t`` among a set that grows with the data: the lengths of two names say how many
characters can differ, the shorter name is cut into one segment more than that, and only names
that hold one of its segments at a fitting place are compared. ``connected_components`` labels each name with the smallest name reachable
through links, by min-label propagation with pointer jumping; every round is written as a table,
which keeps lineage short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import similarity as S

MAX_BROADCAST_NAMES = 200_000


def snap_to_list(inputs: DataFrame, column: str, names: DataFrame, name_column: str,
                 threshold: float) -> DataFrame:
    """Per distinct input: canonical (best listed name at or above ``threshold``, else the
    input), score (best similarity over the whole list) and snapped."""
    n = names.count()
    if n > MAX_BROADCAST_NAMES:
        raise ValueError(f"name list has {n} names; more than {MAX_BROADCAST_NAMES} cannot be broadcast "
                         "for exact best scores; use similar_pairs for threshold matches")
    # The list is small and its size was checked above; it travels to the tasks as a broadcast.
    canon = sorted({r[0] for r in names.select(name_column).distinct().collect() if r[0] is not None})
    spark = inputs.sparkSession
    bc = spark.sparkContext.broadcast(canon)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = bc.value
        for pdf in batches:
            res = S.best_match_frame(pdf[column], names, threshold)
            yield pd.DataFrame({column: pdf[column], "canonical": res["canonical"], "score": res["score"]})

    # Scoring is CPU-bound Python: spread the distinct names over every task slot (a shuffle of
    # names only), since AQE would otherwise pack a small distinct set into one partition.
    slots = spark.sparkContext.defaultParallelism
    distinct = inputs.select(column).filter(F.col(column).isNotNull()).distinct().repartition(slots)
    scored = distinct.mapInPandas(score, f"{column} string, canonical string, score double")
    return scored.withColumn("snapped", F.col("score") >= threshold)


def _edits(total: Column, t: float) -> Column:
    """Most characters without a partner in two names of ``total`` characters whose similarity is ``t`` or more."""
    return (total - 2 * F.ceil(total * F.lit(t / 2) - F.lit(1e-9))).cast("int")


def _segments(names: DataFrame, t: float) -> DataFrame:
    """Each name as the shorter one of a pair: for every length the other may have, its text cut into one
    segment more than there can be edits."""
    longest = F.floor(F.length("name") * F.lit((2 - t) / t) + F.lit(1e-9)).cast("int")
    sized = names.select("name", F.length("name").alias("la"), F.explode(F.sequence(F.length("name"), longest)).alias("lb"))
    cut = sized.withColumn("k", _edits(F.col("la") + F.col("lb"), t))
    start, end = (F.floor((F.col("i") + j) * F.col("la") / (F.col("k") + 1)).cast("int") for j in (0, 1))
    return (cut.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("k"))))
            .select("name", "la", "lb", "i", F.substring("name", start + 1, end - start).alias("segment")))


def _windows(names: DataFrame, t: float) -> DataFrame:
    """Each name as the longer one: the places where a segment of the other could stand. Before segment i lie
    at most i edits and behind it at most k - i, else an earlier or later segment is the unchanged one."""
    shortest = F.ceil(F.length("name") * F.lit(t / (2 - t)) - F.lit(1e-9)).cast("int")
    sized = names.select("name", F.length("name").alias("lb"), F.explode(F.sequence(shortest, F.length("name"))).alias("la"))
    cut = sized.withColumn("k", _edits(F.col("la") + F.col("lb"), t)).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("k"))))
    start, end = (F.floor((F.col("i") + j) * F.col("la") / (F.col("k") + 1)).cast("int") for j in (0, 1))
    shift, size = F.col("lb") - F.col("la"), end - start
    low = F.greatest(F.lit(0), start - F.col("i"), start + shift - (F.col("k") - F.col("i")))
    high = F.least(F.col("lb") - size, start + F.col("i"), start + shift + (F.col("k") - F.col("i")))
    return (cut.withColumn("size", size).withColumn("p", F.explode(F.when(low <= high, F.sequence(low, high))))
            .select("name", "la", "lb", "i", F.substring("name", F.col("p") + 1, F.col("size")).alias("segment")))


def candidate_pairs(names: DataFrame, threshold: float, others: DataFrame | None = None) -> DataFrame:
    """(a, b): pairs of different names that can reach ``threshold``, each once; a from ``names`` and b from
    ``others`` if given, else a < b. Names without a segment in common never meet."""
    key = ["la", "lb", "i", "segment"]

    def meet(short: DataFrame, long: DataFrame, a: str, b: str) -> DataFrame:
        return (_segments(short, threshold).withColumnRenamed("name", a)
                .join(_windows(long, threshold).withColumnRenamed("name", b), key).select("a", "b", (F.col("la") + F.col("lb")).alias("total")))

    if others is None:
        found = meet(names, names, "a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "total")
    else:
        found = meet(names, others, "a", "b").unionByName(meet(others, names, "b", "a"))
    # The edit distance is never above the number of characters without a partner.
    near = F.levenshtein("a", "b") <= _edits(F.col("total"), threshold)
    return found.filter(F.col("a") != F.col("b")).distinct().filter(near).select("a", "b")


def similar_pairs(names: DataFrame, threshold: float, either_order: bool = False, others: DataFrame | None = None) -> DataFrame:
    """(a, b, score) for the pairs of :func:`candidate_pairs` whose similarity is at least ``threshold``. The
    measure depends a little on the order of the names; ``either_order`` takes the larger value."""
    def distinct(df: DataFrame) -> DataFrame:
        return df.select("name").filter(F.length("name") > 0).distinct()

    cands = candidate_pairs(distinct(names), threshold, None if others is None else distinct(others))

    @F.pandas_udf("double")
    def score(x: pd.Series, y: pd.Series) -> pd.Series:
        scores = S.pair_ratios(x, y)
        return scores.combine(S.pair_ratios(y, x), max) if either_order else scores

    slots = names.sparkSession.sparkContext.defaultParallelism
    scored = cands.repartition(slots).select("a", "b", score("a", "b").alias("score"))
    return scored.filter(F.col("score") >= threshold)


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """name, component (smallest name reachable through ``edges`` (a, b)).

    Each round takes the smallest label among a node's neighbours, then jumps to the label of
    that label, so long chains collapse in about log2(length) rounds. Every round's labels are
    written as a table under ``work_dir``, which cuts the lineage; the loop ends when a round
    changes no label.
    """
    spark = nodes.sparkSession
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both.write.mode("overwrite").parquet(f"{work_dir}/edges")
    both = spark.read.parquet(f"{work_dir}/edges")
    nodes.select("name", F.col("name").alias("label")).distinct().write.mode("overwrite").parquet(f"{work_dir}/r0")
    labels = spark.read.parquet(f"{work_dir}/r0")
    for r in count(1):  # labels only decrease, so this ends
        proposals = (both.join(labels.withColumnRenamed("name", "a"), "a")
                     .groupBy(F.col("b").alias("name")).agg(F.min("label").alias("cand")))
        stepped = (labels.join(proposals, "name", "left")
                   .select("name", F.col("label").alias("old"),
                           F.least("label", F.coalesce("cand", "label")).alias("label")))
        hop = stepped.select(F.col("name").alias("via"), F.col("label").alias("label2"))
        jumped = (stepped.join(hop, stepped["label"] == hop["via"], "left")
                  .select("name", F.least("label", F.coalesce("label2", "label")).alias("label"), "old"))
        jumped.select("name", "label", (F.col("label") != F.col("old")).alias("moved")) \
            .write.mode("overwrite").parquet(f"{work_dir}/r{r}")
        written = spark.read.parquet(f"{work_dir}/r{r}")
        labels = written.select("name", "label")
        if not written.filter("moved").limit(1).count():
            return labels.withColumnRenamed("label", "component")
