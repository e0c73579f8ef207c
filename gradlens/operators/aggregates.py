"""Filtered counts, shares, rounded means, top-k groups and bounded listings.

Filters are applied before aggregation so they reach the Parquet scan; aggregations are
partial-then-final, so skewed values are combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import percent, round_mean

DEFAULT_LIMIT = 10
MAX_LIMIT = 100


def count_where(df: DataFrame, cond: Column | None, name: str = "n") -> DataFrame:
    """One row: number of rows where ``cond`` is true (null never counts); 0 on empty input."""
    src = df if cond is None else df.filter(cond)
    return src.agg(F.count(F.lit(1)).alias(name))


def share_pct(df: DataFrame, base: Column | None, hit: Column, name: str = "pct") -> DataFrame:
    """One row: 100 * (base rows where ``hit``) / (base rows), 2 decimals half away from zero;
    null when the base is empty."""
    src = df if base is None else df.filter(base)
    return src.agg(percent(F.count_if(F.coalesce(hit, F.lit(False))), F.count(F.lit(1))).alias(name))


def rounded_means(df: DataFrame, cond: Column | None, columns: Sequence[str], names: Sequence[str],
                  scale: int = 3) -> DataFrame:
    """One row of means, nulls ignored per column, rounded (see :func:`round_mean`)."""
    src = df if cond is None else df.filter(cond)
    return src.agg(*[round_mean(F.avg(c), scale).alias(n) for c, n in zip(columns, names)])


def top_k_groups(df: DataFrame, column: str, k: int, value_name: str = "value",
                 count_name: str = "n") -> DataFrame:
    """The ``k`` largest groups of ``column`` (null is a group): rank, value, count.

    Ties are broken by value in binary order with null last. The ordered limit runs as a
    per-partition top-k followed by a merge of at most ``k`` rows per partition.
    """
    top = (df.groupBy(F.col(column).alias(value_name))
           .agg(F.count(F.lit(1)).alias(count_name))
           .orderBy(F.col(count_name).desc(), F.col(value_name).asc_nulls_last())
           .limit(k))
    return _ranked(top, [F.col(count_name).desc(), F.col(value_name).asc_nulls_last()], "rank")


def _ranked(small: DataFrame, order: list[Column], name: str) -> DataFrame:
    # Only used on inputs already limited to a handful of rows.
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    cols = small.columns
    return small.select(F.row_number().over(w).cast("int").alias(name), *cols)


def parse_limit(value, default: int = DEFAULT_LIMIT, lo: int = 1, hi: int = MAX_LIMIT) -> int:
    """Integer value of a listing limit argument, ``default`` if it is not an integer, clamped."""
    try:
        n = int(value)
    except (TypeError, ValueError):
        n = default
    return max(lo, min(hi, n))


def list_rows(df: DataFrame, order_column: str, columns: Sequence[str], limit) -> DataFrame:
    """First ``limit`` rows in ascending binary order of ``order_column`` (nulls last), with an
    ordinal from 1."""
    n = parse_limit(limit)
    order = [F.col(order_column).asc_nulls_last()]
    top = df.select(*columns).orderBy(*order).limit(n)
    return _ranked(top, order, "ordinal")


def ilike_any(c: Column, patterns: Sequence[str]) -> Column:
    """Case-insensitive LIKE against any of ``patterns``; null never matches."""
    out = None
    for p in patterns:
        t = c.ilike(p)
        out = t if out is None else (out | t)
    return out
