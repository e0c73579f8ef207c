"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns that identify one physical row; rows equal in them are copies of each other.
COPY_KEYS = {
    "applicant_json": ["source_file", "pos"],
    "result_pages": ["crawl_id", "page_no"],
    "scraped_rows": ["pull_id", "pos"],
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy parsing when the scan yields fewer
    partitions than the session's parallelism (a single small file has one row group). Large
    inputs already scan as many partitions and are returned unchanged, without a shuffle."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = (scan if scan is not None else df).rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan's own partitioning.
        return df
    return df.repartition(slots) if parts < slots else df


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table whose rows feed CPU-heavy parsing: copies dropped where the table has them, and
    spread over the task slots (see :func:`spread`)."""
    raw = read_table(spark, data_dir, name)
    keys = COPY_KEYS.get(name)
    return spread(raw.dropDuplicates(keys) if keys else raw, scan=raw)
