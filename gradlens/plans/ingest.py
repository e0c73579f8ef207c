"""Incremental ingest of worker pulls behind per-source text watermarks.

A batch of scrape tasks is applied in one pass: the watermark sequence comes from
:func:`watermark_scan`, each task's rows are the pull's rows above its lower bound, url-less rows
are dropped, rows with unreadable dates are dead-lettered, and the remaining rows are inserted
first-wins by url (task order, then key, then position) when their url is not yet stored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import AppendTable, first_wins
from ..operators.watermark import watermark_scan
from ..schema import APPLICANTS, DEFAULT_SOURCE, RECORD_NAMES, WATERMARKS
from ..session import apply_required_conf, scratch_dir
from ..sources.fs import path_exists
from ..sources.tables import read_table, table_path
from .rows import normalize_frame


@dataclass
class WorkerState:
    """Where the worker keeps its tables: the applicants target, watermark versions, dead
    letters and the stored summary. ``data_dir`` provides the initial tables."""

    spark: SparkSession
    data_dir: str
    root: str

    @property
    def applicants(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/applicants", APPLICANTS,
                           base=[table_path(self.data_dir, "applicants")])

    @property
    def watermark_dir(self) -> str:
        return f"{self.root}/watermarks"

    def watermarks(self, before_version: int | None = None) -> DataFrame:
        """The latest stored watermark table (older than ``before_version`` when given)."""
        if path_exists(self.spark, self.watermark_dir):
            versions = self.spark.read.schema("source string, last_seen string, updated_at timestamp, v bigint") \
                .parquet(self.watermark_dir)
            if before_version is not None:
                versions = versions.filter(F.col("v") < before_version)
            top = versions.agg(F.max("v")).first()[0]
            if top is not None:
                return versions.filter(F.col("v") == top).drop("v")
        return read_table(self.spark, self.data_dir, "ingestion_watermarks").select(*WATERMARKS.fieldNames())

    def next_version(self) -> int:
        """The version that follows the stored watermark tables, 0 if there is none."""
        if not path_exists(self.spark, self.watermark_dir):
            return 0
        top = self.spark.read.schema("source string, v bigint").parquet(self.watermark_dir).agg(F.max("v")).first()[0]
        return 0 if top is None else top + 1

    def write_watermarks(self, table: DataFrame, version: int) -> None:
        table.select(*WATERMARKS.fieldNames()).write.mode("overwrite").parquet(f"{self.watermark_dir}/v={version}")

    @property
    def report_dir(self) -> str:
        """What each scrape task of the worker did: one row per task."""
        return f"{self.root}/reports"

    def dead_letter_dir(self, name: str) -> str:
        return f"{self.root}/dead_letter/{name}"


def pull_keys(rows: DataFrame) -> DataFrame:
    """pull_id, max_key, n_rows of normalised worker rows."""
    return rows.groupBy("pull_id").agg(F.max("sort_key").alias("max_key"), F.count(F.lit(1)).alias("n_rows"))


def fetched_rows(scan: DataFrame, rows: DataFrame) -> DataFrame:
    """Per task of ``scan`` the normalised rows of its pull that lie above the task's lower bound."""
    return (scan.select("msg_id", "pull_id", "since").join(rows, "pull_id")
            .filter(F.col("since").isNull() | (F.col("sort_key") > F.col("since"))))


def requested_rows(rows: DataFrame, tasks: DataFrame) -> DataFrame:
    """The normalised rows of the pulls that ``tasks`` ask for; other pulls are not parsed."""
    return normalize_frame(rows.join(tasks.select("pull_id").distinct(), "pull_id", "left_semi"))


def advance_watermarks(state: WorkerState, marks: DataFrame, scan: DataFrame, version: int) -> None:
    """Store the watermark table after the tasks of ``scan``: for each source the last value that a task set."""
    last = (scan.filter("changed").groupBy("source")
            .agg(F.max_by("watermark_after", "msg_id").alias("new_seen")))
    merged = (marks.join(last, "source", "full_outer")
              .select("source", F.coalesce("new_seen", "last_seen").alias("last_seen"),
                      F.when(F.col("new_seen").isNotNull(), F.current_timestamp()).otherwise(F.col("updated_at"))
                      .alias("updated_at")))
    state.write_watermarks(merged, version)


def apply_scrape_tasks(state: WorkerState, tasks: DataFrame, batch: int, load_id: str,
                       rows: DataFrame | None = None) -> DataFrame:
    """Apply scrape tasks (msg_id, source, since_p, pull_id) in msg_id order.

    ``rows`` is the pluggable row source (loose worker rows with pull_id and pos); by default the
    ``scraped_rows`` table of the state's data folder.

    Appends inserted rows to the applicants target (as load ``load_id``), writes dead-lettered
    rows, writes watermark version ``batch`` and returns the per-task report:
    msg_id, pull_id, source, since, fetched, inserted, dead_lettered, watermark_after, changed.
    Re-running the same ``batch``/``load_id`` reproduces the same result.
    """
    spark = state.spark
    rows = requested_rows(rows if rows is not None else read_table(spark, state.data_dir, "scraped_rows"), tasks)
    marks = state.watermarks(before_version=batch)
    scan = watermark_scan(tasks, pull_keys(rows), marks.select("source", "last_seen"))
    scan_path = f"{state.root}/scan/batch={batch}"
    scan.write.mode("overwrite").parquet(scan_path)
    scan = spark.read.parquet(scan_path)

    fetched = fetched_rows(scan, rows)
    has_url = F.col("url").isNotNull() & (F.col("url") != "")
    dead = fetched.filter(has_url & ~F.col("date_ok"))
    dead.select("msg_id", "pull_id", "pos", "url", F.lit("bad_date").alias("reason")) \
        .write.mode("overwrite").parquet(state.dead_letter_dir(f"rows/batch={batch}"))

    candidates = fetched.filter(has_url & F.col("date_ok"))
    winners = first_wins(candidates, "url", ["msg_id", "sort_key", "pos"], keep=[c for c in RECORD_NAMES if c != "url"])
    target = state.applicants
    new = target.absent(winners, exclude_load=load_id)
    staged_path = f"{state.root}/staged/batch={batch}"
    new.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    target.append(staged.drop("msg_id", "sort_key", "pos"), load_id, key="p_id")

    counts = (fetched.groupBy("msg_id").agg(F.count(F.lit(1)).alias("fetched"),
                                           F.count_if(has_url & ~F.col("date_ok")).alias("dead_lettered")))
    ins = staged.groupBy("msg_id").agg(F.count(F.lit(1)).alias("inserted"))
    report = (scan.join(counts, "msg_id", "left").join(ins, "msg_id", "left")
              .select("msg_id", "pull_id", "source", "since",
                      F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                      F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                      F.coalesce("dead_lettered", F.lit(0)).cast("bigint").alias("dead_lettered"),
                      "watermark_after", "changed"))

    advance_watermarks(state, marks, scan, batch)
    return report


def pull_tasks(rows: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One task with an empty payload per pull, in pull_id order."""
    return rows.select("pull_id").distinct().select(
        F.col("pull_id").alias("msg_id"), F.lit(source).alias("source"),
        F.lit(None).cast("string").alias("since_p"), "pull_id")


def incremental_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest each worker pull in order behind the stored watermark; one report row per pull.

    A later run with the same ``root`` goes on from the watermarks and rows that the last one stored."""
    apply_required_conf(spark)
    state = WorkerState(spark, data_dir, root or scratch_dir(spark, "ingest"))
    tasks = pull_tasks(read_table(spark, data_dir, "scraped_rows"))
    report = apply_scrape_tasks(state, tasks, batch=state.next_version(), load_id=f"ingest-{uuid.uuid4().hex[:12]}")
    return report.select("pull_id", "since", "fetched", "inserted", "dead_lettered", "watermark_after")


def watermark_table(state: WorkerState, initial: DataFrame, scan: DataFrame) -> DataFrame:
    """source, last_seen, changed, updated_at after applying ``scan`` to ``initial``."""
    last = (scan.filter("changed").groupBy("source")
            .agg(F.max_by("watermark_after", "msg_id").alias("new_seen")))
    return (initial.join(last, "source", "full_outer")
            .select("source", F.coalesce("new_seen", "last_seen").alias("last_seen"),
                    F.col("new_seen").isNotNull().alias("changed"),
                    F.when(F.col("new_seen").isNotNull(), F.current_timestamp()).otherwise(F.col("updated_at"))
                    .alias("updated_at")))
