"""What happened to each result url: its states over the exports, where it occurs, and loads that take over
later values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..operators.crawl import ordinal
from ..schema import APPLICANT_NAMES, RECORD_NAMES, SCORE_COLUMNS
from ..session import scratch_dir
from ..sources.tables import read_table
from .crawling import page_records
from .loading import ORDER, map_records


def result_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every state (status and term) a result went through over the exports, in order, the last one marked.

    Runs of equal states are found by numbering each url's records, and then those that start a new state,
    over range-partitioned tables: the records of one busy url are spread over many tasks."""
    out = work_dir or scratch_dir(spark, "result-history")
    records = map_records(spark, data_dir).filter(F.col("url").isNotNull()).select("url", F.struct(*ORDER).alias("at"), "status", "term")
    records = ordinal(records, "url", "at", "o", f"{out}/records")
    before = records.select("url", (F.col("o") + 1).alias("o"), F.struct("status", "term").alias("earlier"))
    starts = (records.join(before, ["url", "o"], "left")
              .filter(F.col("earlier").isNull() | ~F.col("earlier").eqNullSafe(F.struct("status", "term"))).drop("earlier"))
    starts = ordinal(starts, "url", "o", "v", f"{out}/starts")
    sizes = records.groupBy("url").agg(F.count(F.lit(1)).alias("total"))
    following = starts.select("url", (F.col("v") - 1).alias("v"), F.col("o").alias("next"))
    versions = (starts.join(following, ["url", "v"], "left").join(sizes, "url")
                .withColumn("end", F.coalesce("next", "total")))
    last = records.select("url", (F.col("o") + 1).alias("end"), F.col("at").alias("last"))
    return (versions.join(last, ["url", "end"])
            .select("url", (F.col("v") + 1).alias("version"), "status", "term", (F.col("end") - F.col("o")).alias("n_records"),
                    F.col("at.source_file").alias("first_file"), F.col("at.pos").alias("first_pos"),
                    F.col("last.source_file").alias("last_file"), F.col("last.pos").alias("last_pos"),
                    F.col("next").isNull().alias("is_current")))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per url of the loaded table, the exports, the worker pulls or the crawls: where it occurs, how often,
    and how many different decisions the records name. Each source is read once."""
    sources = {"applicants": read_table(spark, data_dir, "applicants").select("url", "status"),
               "exports": map_records(spark, data_dir).select("url", "status"),
               "pulls": read_table(spark, data_dir, "scraped_rows").select("url", "status"),
               "crawls": page_records(spark, data_dir).select(F.col("overview_url").alias("url"), F.col("applicant_status").alias("status"))}
    records = None
    for name, rows in sources.items():
        named = rows.select(strip_ws("url").alias("url"), F.nullif(F.lower(F.regexp_replace("status", r"(?U)\s+", "")), F.lit("")).alias("status"),
                            *[F.lit(int(name == n)).alias(n) for n in sources])
        records = named if records is None else records.unionByName(named)
    # First per url and decision, then per url: a busy url is combined before anything is exchanged.
    found = (records.filter(F.col("url") != "").groupBy("url", "status").agg(*[F.sum(n).alias(n) for n in sources])
             .groupBy("url").agg(*[F.sum(n).alias(n) for n in sources], F.count("status").alias("n_status")))
    return found.select("url", (F.col("applicants") > 0).alias("in_applicants"), F.col("exports").alias("n_exports"),
                        F.col("pulls").alias("n_pulls"), F.col("crawls").alias("n_crawls"), "n_status")


def update_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The applicants table after a load in which later records replace stored values, column by column.

    Each column takes the value of the url's last record that has one. Replaced values are kept, with their
    url, beside the updated table. A grouped maximum per column finds the values, so no url is sorted."""
    out = root or scratch_dir(spark, "update-load")
    map_records(spark, data_dir).write.mode("overwrite").parquet(f"{out}/mapped")
    mapped = spark.read.parquet(f"{out}/mapped")
    print(f"update load: skipped_missing_url={mapped.filter('url IS NULL').count()}")
    columns = [c for c in RECORD_NAMES if c != "url"]
    given = {c: F.nanvl(F.col(c), F.lit(None).cast("double")) if c in SCORE_COLUMNS else F.col(c) for c in columns}
    latest = mapped.filter("url IS NOT NULL").groupBy("url").agg(
        *[F.max(F.when(given[c].isNotNull(), F.struct(*ORDER, F.col(c)))).getField(c).alias(f"new_{c}") for c in columns])
    stored = read_table(spark, data_dir, "applicants").select(*APPLICANT_NAMES)
    top = stored.agg(F.max("p_id")).first()[0] or 0
    both = stored.join(latest, "url", "full_outer").withColumn("is_new", F.col("p_id").isNull())
    replaced = [F.when(~F.col("is_new") & F.col(f"new_{c}").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in columns]
    both = both.withColumn("changed", F.array_compact(F.array(*replaced)))
    # Written once, so that every reader sees the same new keys.
    (both.select(F.coalesce("p_id", F.monotonically_increasing_id() + F.lit(top + 1)).alias("p_id"), "url", "is_new", "changed",
                 *[F.coalesce(f"new_{c}", c).alias(c) for c in columns],
                 F.when(F.size("changed") > 0, F.struct(*columns)).alias("before")).write.mode("overwrite").parquet(f"{out}/updated"))
    updated = spark.read.parquet(f"{out}/updated")
    updated.select(*APPLICANT_NAMES).write.mode("overwrite").parquet(f"{out}/applicants")
    updated.filter("before IS NOT NULL").select("url", "changed", "before").write.mode("overwrite").parquet(f"{out}/replaced")
    return updated.select(*APPLICANT_NAMES, "is_new", "changed")
