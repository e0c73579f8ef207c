"""Recovery of scraped results that the worker's text watermarks skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import first_wins
from ..plans.rows import normalize_frame, scraped_rows
from ..schema import RECORD_NAMES
from ..session import scratch_dir
from ..sources.fs import path_exists
from .worker import run_worker


def missed_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the task stream, then find the scraped urls that never reached applicants, say why, and load them.

    Reasons: ``bad_date`` (no row of the url has a readable date; it can't be loaded), ``not_requested`` (no
    task asked for a pull that has it) and ``behind_watermark``. The first readable row of each other url is
    loaded. Watermarks stay as they are, and a second run with the same ``root`` finds only bad dates."""
    state = run_worker(spark, data_dir, root or scratch_dir(spark, "missed-results"))
    table = state.applicants
    load = f"missed-{table.finished_loads()}"
    missed = normalize_frame(table.absent(scraped_rows(spark, data_dir).filter("url <> ''")))
    asked = spark.createDataFrame([], "pull_id long")
    if path_exists(spark, state.report_dir):
        asked = spark.read.parquet(state.report_dir).select("pull_id").distinct()
    rows = missed.join(asked.withColumn("asked", F.lit(True)), "pull_id", "left")
    readable = F.col("date_ok")
    place = F.when(readable, F.struct("pull_id", "pos"))
    found = rows.groupBy("url").agg(F.count(F.lit(1)).alias("n_rows"), F.min(place).alias("first"),
                                    F.coalesce(F.bool_or(readable & F.col("asked")), F.lit(False)).alias("asked"))
    reason = F.when(F.col("first").isNull(), "bad_date").when(~F.col("asked"), "not_requested").otherwise("behind_watermark")
    path = f"{state.root}/{load}"
    found.select("url", reason.alias("reason"), "n_rows", "first.*").write.mode("overwrite").parquet(path)
    table.append(first_wins(missed.filter(readable), "url", ["pull_id", "pos"], keep=RECORD_NAMES), load, key="p_id")
    return spark.read.parquet(path)
