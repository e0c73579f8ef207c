"""Crawl jobs over fetched listing pages: parsing, cell picking, crawl cuts, first-seen dedupe,
the crawl health report, and the older fixed-position parser with its JSON output."""

from __future__ import annotations

import warnings

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import extract as X
from ..functions.text import strip_ws
from ..operators.crawl import cut_pages, empty_runs, repeated_pages, stall_pages
from ..operators.dedupe import AppendTable, first_wins
from ..schema import PAGE_RECORD_FIELDS, PAGE_RECORD_V1_KEYS
from ..session import scratch_dir
from ..sources import pages as P
from ..sources.fs import path_exists
from ..sources.tables import read_table, spread, table_path

ROW_KEY = ["crawl_id", "page_no", "row_no"]


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched pages spread over the task slots; copies are dropped after parsing."""
    raw = read_table(spark, data_dir, "result_pages")
    return spread(raw, scan=raw)


def _once(df: DataFrame, keys=ROW_KEY) -> DataFrame:
    # Repeated physical page rows are identical, so their parsed rows are identical too; dropping
    # copies after parsing shuffles the small parsed rows instead of the page HTML.
    return df.dropDuplicates(keys)


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per distinct (crawl_id, page_no)."""
    return _once(P.page_summaries(result_pages(spark, data_dir)), ["crawl_id", "page_no"])


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row of every fetched page as fourteen text fields ('' when absent)."""
    return _once(P.page_records(result_pages(spark, data_dir)).drop("start_term_full"))


def page_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that could not be parsed into a results table are reported, not fatal: per page the
    fetch state and whether a table with listing rows was found."""
    pages = result_pages(spark, data_dir)
    return _once(pages.select(
        "crawl_id", "page_no",
        F.when(F.col("html").isNull(), F.lit("failed_fetch"))
        .when(~F.col("html").rlike(r"(?i)<t[dr]\b"), F.lit("no_table"))
        .otherwise(F.lit("ok")).alias("parse_state")), ["crawl_id", "page_no"])


def pick_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date cell, decision cell and longest leftover comment cell of each listing row."""
    picked = P.pick_cells(P.page_rows(result_pages(spark, data_dir)))
    return _once(picked.select(*ROW_KEY, "date_cell", "status_cell", "comments_cell"))


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision and short decision date of each listing row's decision cell."""
    picked = P.pick_cells(P.page_rows(result_pages(spark, data_dir)))
    return _once(picked.select(*ROW_KEY, X.extract_status(F.col("status_cell")).alias("applicant_status"),
                               X.extract_status_date(F.col("status_cell")).alias("status_date")))


def page_records_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows parsed with the older fixed-position rule into nine-key records."""
    return _once(P.page_records_v1(result_pages(spark, data_dir)))


def split_program_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Program name and parenthesised degree of the older listing rows' program cell."""
    return _once(P.program_split_v1(result_pages(spark, data_dir)))


def crawl_stall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, the page at which pagination stopped advancing (null if never)."""
    return stall_pages(summaries(spark, data_dir), scratch_dir(spark, "crawl-stall"))


def crawl_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, the page completing 25 consecutive empty pages, and the number of empty pages."""
    return empty_runs(summaries(spark, data_dir), scratch_dir(spark, "crawl-empty"))


def record_key() -> Column:
    """Trimmed result link, else university||program||date_added||applicant_status."""
    url = strip_ws(F.col("overview_url"))
    parts = [strip_ws(F.coalesce(F.col(c), F.lit(""))) for c in ("university", "program", "date_added",
                                                                  "applicant_status")]
    return F.when(url != "", url).otherwise(F.concat_ws("||", *parts))


def dedupe_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen occurrence of each record key over all crawls (no cuts), with occurrences."""
    recs = page_records(spark, data_dir).select(record_key().alias("record_key"), *ROW_KEY)
    return first_wins(recs, "record_key", ROW_KEY, keep=[], count_name="n_seen")


def kept_records(records: DataFrame, cuts: DataFrame) -> DataFrame:
    """Records of pages before their crawl's cut page."""
    return (records.join(cuts.select("crawl_id", "cut_page"), "crawl_id")
            .filter(F.col("cut_page").isNull() | (F.col("page_no") < F.col("cut_page"))).drop("cut_page"))


def crawl_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The crawl job. Stage 1 parses every page once and writes the page summaries and the
    records kept before each crawl's cut; stage 2 writes the first-seen record set. A rerun with
    the same ``out_dir`` resumes after the last finished stage and yields the same set."""
    out = out_dir or scratch_dir(spark, "crawl-records")
    final_path = f"{out}/records"
    if not path_exists(spark, f"{final_path}/_SUCCESS"):
        winners = first_wins(records_before_cuts(spark, data_dir, out), "record_key", ROW_KEY,
                             keep=[*PAGE_RECORD_FIELDS, "start_term_full"])
        winners.write.mode("overwrite").parquet(final_path)
    return spark.read.parquet(final_path).select("record_key", *ROW_KEY, *PAGE_RECORD_FIELDS, "start_term_full")


def records_before_cuts(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """All records of the pages before each crawl's cut, repeats included, with their keys. They and the page
    summaries are stored under ``out``, and what is stored there already is not parsed again."""
    summary_path, kept_path = f"{out}/summaries", f"{out}/kept"
    if not path_exists(spark, f"{kept_path}/_SUCCESS"):
        if not path_exists(spark, f"{summary_path}/_SUCCESS"):
            summaries(spark, data_dir).write.mode("overwrite").parquet(summary_path)
        # One row a crawl. Stored, its size is known before the join, which then need not move the records.
        cut_pages(spark.read.parquet(summary_path), f"{out}/cuts").write.mode("overwrite").parquet(f"{out}/cut_pages")
        cuts = spark.read.parquet(f"{out}/cut_pages")
        kept = P.page_records(result_pages(spark, data_dir), lambda rows: _once(kept_records(rows, cuts)))
        kept.withColumn("record_key", record_key()).write.mode("overwrite").parquet(kept_path)
    return spark.read.parquet(kept_path)


def crawl_pages_to_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Crawl job: fetched pages to one first-seen record set, each crawl cut at a pagination stall
    or a long empty run."""
    return crawl_records(spark, data_dir, out_dir).drop("start_term_full")


SAVED_RECORDS = T.StructType([T.StructField(c, T.StringType()) for c in ("record_key", *PAGE_RECORD_FIELDS)])


def saved_set(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """The record set at ``path``: saved_id and the fourteen text fields. Without one the set is empty; an
    unreadable one counts as empty with a warning, or stops the job if ``strict``."""
    columns = ["saved_id", *PAGE_RECORD_FIELDS]
    if path_exists(spark, path):
        try:
            return spark.read.parquet(path).select(*columns)
        except (PySparkException, Py4JJavaError) as e:  # a file that is no Parquet file raises the latter
            if strict:
                raise
            warnings.warn(f"the saved record set {path} can't be read, starting without it: {str(e)[:200]}", stacklevel=2)
    return spark.createDataFrame([], "saved_id long, " + ", ".join(f"{c} string" for c in PAGE_RECORD_FIELDS))


def crawl_continue(spark: SparkSession, data_dir: str, root: str | None = None, saved_path: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Continue a crawl: the records that earlier runs saved, and those of the fetched pages that none of them has.

    New records are appended under ``root``, one load per run, and the next run with the same ``root``
    starts from them. A run works in a folder of its own and writes what it has parsed, kept and chosen
    there; if it was stopped, the next run finishes it, and no record is added twice."""
    out = root or scratch_dir(spark, "crawl-continue")
    saved = saved_set(spark, saved_path or table_path(data_dir, "saved_records"), strict).withColumn("record_key", record_key())
    table = AppendTable(spark, f"{out}/records", SAVED_RECORDS, key="record_key")
    run = f"run-{table.finished_loads()}"
    found = crawl_records(spark, data_dir, f"{out}/{run}")
    known = saved.select("record_key").unionByName(table.read().select("record_key"))
    table.append(found.join(known.join(found.select("record_key"), "record_key", "left_semi"), "record_key", "left_anti"), run)
    order = ["saved_id", "record_key", *PAGE_RECORD_FIELDS]
    return saved.select(*order).unionByName(table.read().withColumn("saved_id", F.lit(None).cast("long")).select(*order))


def crawl_page_health(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State of every crawled page: failed, no_table, empty, repeated (same first and last result as the page
    with records before it) or ok, and whether it lies behind its crawl's cut."""
    out = out_dir or scratch_dir(spark, "page-health")
    summaries(spark, data_dir).write.mode("overwrite").parquet(f"{out}/summaries")
    pages = spark.read.parquet(f"{out}/summaries")
    repeated = repeated_pages(pages, f"{out}/repeated").select("crawl_id", "page_no", F.lit(True).alias("again"))
    state = (F.when(~F.col("fetched"), "failed").when((F.col("n_records") == 0) & ~F.col("has_table"), "no_table")
             .when(F.col("n_records") == 0, "empty").when(F.col("again"), "repeated").otherwise("ok"))
    cut = (F.col("page_no") >= F.col("stall_page")) | (F.col("page_no") > F.col("empty_page"))
    return (pages.join(repeated, ["crawl_id", "page_no"], "left").join(cut_pages(pages, f"{out}/cuts"), "crawl_id")
            .select("crawl_id", "page_no", state.alias("state"), F.when(F.col("fetched"), F.col("n_records")).otherwise(0).cast("long").alias("records"),
                    "first_url", "last_url", F.coalesce(cut, F.lit(False)).alias("cut")))


def crawl_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One health line per crawl: pages, failed, empty, records, cuts, and records kept first-seen."""
    out = out_dir or scratch_dir(spark, "crawl-records")
    kept = crawl_records(spark, data_dir, out).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept"))
    summ = spark.read.parquet(f"{out}/summaries")
    page_counts = summ.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("fetched")).alias("failed"),
        F.count_if(F.col("fetched") & (F.col("n_records") == 0)).alias("empty"),
        F.sum(F.when(F.col("fetched"), F.col("n_records"))).cast("bigint").alias("records"))
    return (page_counts.join(cut_pages(summ, scratch_dir(spark, "crawl-cuts")), "crawl_id", "left")
            .join(kept, "crawl_id", "left")
            .select("crawl_id", "pages", "failed", F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "stall_page", "empty_page",
                    "cut_page", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept")))


def json_ascii_string(s: Column) -> Column:
    """A JSON string literal with every character outside printable ASCII escaped as \\uXXXX
    (UTF-16 units, so characters beyond the BMP become surrogate pairs)."""
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)
    short = {"0022": '\\"', "005C": "\\\\", "000A": "\\n", "000D": "\\r", "0009": "\\t", "0008": "\\b",
             "000C": "\\f"}

    def esc(u):
        code = F.conv(u, 16, 10).cast("int")
        out = F.when((code >= 0x20) & (code <= 0x7E), F.decode(F.unhex(F.substring(u, 3, 2)), "US-ASCII"))
        out = F.when(u.isin(*short), F.element_at(F.create_map(*[F.lit(x) for kv in short.items() for x in kv]), u)) \
            .otherwise(F.coalesce(out, F.concat(F.lit("\\u"), F.lower(u))))
        return out

    return F.concat(F.lit('"'), F.array_join(F.transform(units, esc), ""), F.lit('"'))


def v1_record_json(cols: dict[str, Column]) -> Column:
    """A JSON object of the nine older-parser keys, in order, with ASCII-only escaping."""
    parts = []
    for i, k in enumerate(PAGE_RECORD_V1_KEYS):
        parts += [F.lit(("{" if i == 0 else ", ") + f'"{k}": '), json_ascii_string(cols[k])]
    return F.concat(*parts, F.lit("}"))


def crawl_v1_to_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Older crawl job: fixed-position records written as JSON objects (nine keys, every key
    present, non-ASCII escaped); returns the written text of each record."""
    recs = page_records_v1(spark, data_dir)
    cols = {"program": F.col("program"), "comments": F.col("comments"), "date_added": F.col("date_added"),
            "url": F.col("url"), "status": F.col("status"), "term": F.col("term"),
            "US/International": F.col("us_international"), "GPA": F.col("gpa"), "Degree": F.col("degree")}
    path = out_dir or scratch_dir(spark, "crawl-v1-json")
    keyed = recs.select(F.to_json(F.struct(*ROW_KEY)).alias("k"), v1_record_json(cols).alias("j"))
    keyed.select(F.concat_ws("\t", "k", "j").alias("value")).write.mode("overwrite").text(path)
    back = spark.read.text(path)
    k = F.substring_index("value", "\t", 1)
    return back.select(F.get_json_object(k, "$.crawl_id").cast("bigint").alias("crawl_id"),
                       F.get_json_object(k, "$.page_no").cast("int").alias("page_no"),
                       F.get_json_object(k, "$.row_no").cast("int").alias("row_no"),
                       F.expr("substring(value, instr(value, '\t') + 1)").alias("record_json"))
