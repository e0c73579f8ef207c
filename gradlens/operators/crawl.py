"""Crawl quality control on per-page summaries: pagination stalls and long empty runs.

Both cuts are gaps-and-islands problems over one small summary row per page. They are solved
without an ordered window per crawl, so a crawl holding a large share of all pages is still
spread over many tasks: pages get consecutive ordinals per crawl from a range-partitioned sort
(:func:`ordinal`), and a run of consecutive pages is a group of equal ``ordinal among all pages
minus ordinal among the run's kind of page``, found with aggregations and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STALL_STREAK = 5
EMPTY_RUN = 25


def ordinal(df: DataFrame, group: str, order: str, name: str, work_dir: str) -> DataFrame:
    """``df`` with ``name`` = 0-based position of each row within its ``group`` by ``order``
    (``order`` unique within a group).

    Rows are range-partitioned and sorted by (group, order) and written once under ``work_dir``
    with their task number and a per-task increasing id; each (group, task) pair then gets the
    count of earlier rows from a small per-task table, so no group is numbered by one task.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    (df.repartitionByRange(slots, group, order).sortWithinPartitions(group, order)
     .withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
     .write.mode("overwrite").parquet(work_dir))
    tagged = spark.read.parquet(work_dir)
    per_task = tagged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = F.sum("_n").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_task.select(group, "_part", "_first", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    return (tagged.join(offsets, [group, "_part"])
            .select(*df.columns, (F.col("_offset") + F.col("_id") - F.col("_first")).alias(name)))


def _first_run_end(rows: DataFrame, all_ord: str, kind_ord: str, length: int) -> DataFrame:
    """crawl_id, page_no of the row completing the first run of ``length`` consecutive rows."""
    runs = (rows.groupBy("crawl_id", (F.col(all_ord) - F.col(kind_ord)).alias("_run"))
            .agg(F.min(kind_ord).alias("_start"), F.count(F.lit(1)).alias("_len"))
            .filter(F.col("_len") >= length)
            .select("crawl_id", (F.col("_start") + length - 1).alias(kind_ord)))
    return (rows.join(runs, ["crawl_id", kind_ord]).groupBy("crawl_id")
            .agg(F.min("page_no").alias("page_no")))


def repeated_pages(summaries: DataFrame, work_dir: str) -> DataFrame:
    """crawl_id, page_no, o (position among the crawl's non-empty pages) of the non-empty pages that
    repeat the first and last result link of the non-empty page before them."""
    pages = summaries.filter(F.col("fetched") & (F.col("n_records") > 0)).select(
        "crawl_id", "page_no", "first_url", "last_url")
    pages = ordinal(pages, "crawl_id", "page_no", "o", f"{work_dir}/nonempty")
    prev = pages.select("crawl_id", (F.col("o") + 1).alias("o"), F.col("first_url").alias("pf"),
                        F.col("last_url").alias("pl"))
    extends = ((F.col("first_url") != "") & (F.col("last_url") != "")
               & (F.col("first_url") == F.col("pf")) & (F.col("last_url") == F.col("pl")))
    return (pages.join(prev, ["crawl_id", "o"], "left").filter(F.coalesce(extends, F.lit(False)))
            .select("crawl_id", "page_no", "o"))


def stall_pages(summaries: DataFrame, work_dir: str, streak: int = STALL_STREAK) -> DataFrame:
    """crawl_id, stall_page: first page where ``streak`` consecutive non-empty pages repeat the
    previous non-empty page's first and last result links; null when it never happens."""
    ext = repeated_pages(summaries, work_dir)
    ext = ordinal(ext, "crawl_id", "page_no", "ox", f"{work_dir}/extends")
    hits = _first_run_end(ext, "o", "ox", streak)
    crawls = summaries.select("crawl_id").distinct()
    return crawls.join(hits, "crawl_id", "left").select("crawl_id", F.col("page_no").cast("int").alias("stall_page"))


def empty_runs(summaries: DataFrame, work_dir: str, run_length: int = EMPTY_RUN) -> DataFrame:
    """crawl_id, empty_page, empty_pages: the page completing the first run of ``run_length``
    consecutive empty fetched pages (failed fetches neither count nor break a run), and the
    crawl's total of empty pages."""
    fetched = summaries.filter(F.col("fetched")).select("crawl_id", "page_no", "n_records")
    fetched = ordinal(fetched, "crawl_id", "page_no", "of", f"{work_dir}/fetched")
    empty = fetched.filter(F.col("n_records") == 0).select("crawl_id", "page_no", "of")
    empty = ordinal(empty, "crawl_id", "page_no", "oe", f"{work_dir}/empty")
    hits = _first_run_end(empty, "of", "oe", run_length)
    counts = empty.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("empty_pages"))
    crawls = summaries.select("crawl_id").distinct()
    return (crawls.join(hits, "crawl_id", "left").join(counts, "crawl_id", "left")
            .select("crawl_id", F.col("page_no").cast("int").alias("empty_page"),
                    F.coalesce("empty_pages", F.lit(0)).cast("bigint").alias("empty_pages")))


def cut_pages(summaries: DataFrame, work_dir: str) -> DataFrame:
    """crawl_id, stall_page, empty_page, cut_page = the smaller of the two non-null cuts."""
    s = stall_pages(summaries, f"{work_dir}/stall")
    e = empty_runs(summaries, f"{work_dir}/empty")
    return s.join(e, "crawl_id").select(
        "crawl_id", "stall_page", "empty_page", "empty_pages",
        F.least("stall_page", "empty_page").alias("cut_page"))
