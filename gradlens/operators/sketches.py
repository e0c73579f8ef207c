"""Approximate distinct counts and heavy hitters for sizing standardisation work."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ distinct counts of the non-null values of each column."""
    return df.agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(c) for c in columns])


def heavy_hitters(df: DataFrame, column: str, report_share: float, error: float) -> DataFrame:
    """value, est: the values whose estimated count is at least ``report_share`` of the non-null rows.

    An estimate is at most ``error`` (a share of those rows, below ``report_share``) away from the exact
    count. The sketch behind it merges across tasks and has a fixed size, however many values there are."""
    tracked = math.ceil(4 / error)  # a sketch with room for m values errs by at most 3.5 / m
    most = math.ceil(1 / (report_share - error))  # no more values than this can reach the share
    value = F.col(column)
    found = df.filter(value.isNotNull()).select(value.alias("_value")).agg(
        F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k(_value, {most}, {tracked})").alias("_top"))
    return (found.select("_rows", F.explode("_top").alias("_top"))
            .filter(F.col("_top.count") >= F.lit(report_share) * F.col("_rows"))
            .select(F.col("_top.item").alias("value"), F.col("_top.count").alias("est")))
