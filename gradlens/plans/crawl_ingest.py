"""Ingest from a row source whose rows are taken as they come, and the crawler as such a source."""

from __future__ import annotations

import inspect
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import clean_date, date_is_blank
from ..operators.dedupe import first_wins
from ..schema import DEFAULT_SOURCE, RECORD_NAMES
from ..session import apply_required_conf, scratch_dir
from .crawling import ROW_KEY, records_before_cuts
from .ingest import WorkerState
from .rows import sort_key
from .standardize import crawl_to_applicant_rows

RowSource = Callable[..., DataFrame]


def fetch(source: RowSource, since: str | None) -> DataFrame:
    """The source's rows. One that takes ``since`` is told the stored watermark; what it does with it is its own affair."""
    return source(since=since) if "since" in inspect.signature(source).parameters else source()


def ingest_source(state: WorkerState, tasks: DataFrame, row_source: RowSource, order: list[str],
                  name: str = DEFAULT_SOURCE) -> DataFrame:
    """Ingest the rows of ``tasks`` (task_id) in the order of their numbers; no watermark filters them.

    The source gives task_id, sort_key, date_ok, the applicant columns and ``order``, which settles ties of
    the sort key within a task. Rows without a url are dropped, those with an unreadable date are
    written as dead letters, and of the others the first of each url is inserted if that url is new. A
    task's largest sort key becomes the watermark of the source ``name``, also if it was larger before.

    Gives per task: task_id, fetched, dead_lettered, inserted, watermark_after."""
    spark, version = state.spark, state.next_version()
    marks = state.watermarks()
    stored = marks.filter(F.col("source") == name).select("last_seen").first()
    since = stored["last_seen"] if stored else None
    run = f"{state.root}/source-runs/{version}-{uuid.uuid4().hex[:8]}"
    fetch(row_source, since).write.parquet(f"{run}/rows")
    rows = spark.read.parquet(f"{run}/rows")
    has_url = F.coalesce(F.col("url") != "", F.lit(False))
    dead = has_url & ~F.col("date_ok")
    (rows.filter(dead).select("task_id", *order, "url", F.lit("bad_date").alias("reason"))
     .write.parquet(state.dead_letter_dir(f"source-rows/{version}-{uuid.uuid4().hex[:8]}")))
    winners = first_wins(rows.filter(has_url & F.col("date_ok")), "url", ["task_id", "sort_key", *order], keep=RECORD_NAMES)
    state.applicants.absent(winners).write.parquet(f"{run}/new")
    new = spark.read.parquet(f"{run}/new")
    state.applicants.append(new, f"source-{version}", key="p_id")

    counts = rows.groupBy("task_id").agg(F.count(F.lit(1)).alias("fetched"), F.count_if(dead).alias("dead_lettered"),
                                         F.nullif(F.max("sort_key"), F.lit("")).alias("last_key"))
    inserted = new.groupBy("task_id").agg(F.count(F.lit(1)).alias("inserted"))
    so_far = Window.orderBy("task_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a task
    after = F.coalesce(F.last("last_key", ignorenulls=True).over(so_far), F.lit(since).cast("string"))
    (tasks.join(counts, "task_id", "left").join(inserted, "task_id", "left")
     .select("task_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fetched", "dead_lettered", "inserted")],
             "last_key", after.alias("watermark_after"))
     .write.parquet(f"{run}/report"))
    report = spark.read.parquet(f"{run}/report")
    last = report.filter("last_key IS NOT NULL").agg(F.max_by("last_key", "task_id").alias("last_seen")).filter("last_seen IS NOT NULL")
    moved = last.select(F.lit(name).alias("source"), "last_seen", F.current_timestamp().alias("updated_at"))
    state.write_watermarks(marks.join(moved.select("source"), "source", "left_anti").unionByName(moved), version)
    return report.drop("last_key")


def crawl_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Feed the ingest from the crawler itself: every crawl is one task, whose records are ingested as they come.

    A later run with the same ``root`` inserts only what is new by then."""
    apply_required_conf(spark)
    state = WorkerState(spark, data_dir, root or scratch_dir(spark, "crawl-ingest"))
    pages = f"{state.root}/crawls-{uuid.uuid4().hex[:8]}"
    records = records_before_cuts(spark, data_dir, pages)
    crawls = spark.read.parquet(f"{pages}/summaries").select(F.col("crawl_id").alias("task_id")).distinct()

    def crawled() -> DataFrame:
        no_name = F.lit(None).cast("string")
        mapped = crawl_to_applicant_rows(records.withColumns({"std_program": no_name, "std_university": no_name}))
        # The watermark and the date check go by the text as crawled.
        text = records.select(*ROW_KEY, F.col("overview_url").alias("url"), sort_key("date_added", "overview_url").alias("sort_key"),
                              (date_is_blank("date_added") | clean_date("date_added").isNotNull()).alias("date_ok"))
        return mapped.drop("url", "start_term_full").join(text, ROW_KEY).withColumnRenamed("crawl_id", "task_id")

    return ingest_source(state, crawls, crawled, ["page_no", "row_no"]).withColumnRenamed("task_id", "crawl_id")
