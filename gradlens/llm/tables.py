"""Helpers that the jobs of this package share: the documents table and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gradlens.session import scratch_dir
from gradlens.sources.tables import read_table


WRITING = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",  # texts can be long: hand few of them to Python at once
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),  # packed tables are longer still
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",  # later jobs read the table, not its shuffles
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet to a new folder below the shared checkpoint folder; gives its path."""
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, name)
    before = {k: spark.conf.get(k) for k in WRITING}
    for k, v in WRITING.items():
        spark.conf.set(k, v)
    try:
        df.write.parquet(path)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back. Later jobs start from the
    files, so a lost executor costs only the tasks it was running."""
    return df.sparkSession.read.schema(df.schema).parquet(written(df, name))


def release_memory() -> None:
    """Give back to the system what earlier tasks of this Python process have freed. Spark keeps its Python
    processes from job to job, and the next job's share of an executor's memory is the same."""
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):  # the first also trims what numpy has used
        pool.release_unused()


def frugal(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` on batches that gives back what it has freed when it ends, and starts without what others have left."""
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from work(batches)
        release_memory()
    return run


def text_or_empty(name: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def small_table(spark: SparkSession, rows: list[tuple], schema: str, name: str) -> DataFrame:
    """A table of a few numbers that the driver has made. It is written, so that the planner knows its
    size and broadcasts it as long as it is small."""
    return stored(spark.createDataFrame(rows, schema).coalesce(1), name)
