"""Streaming load of JSON export elements into applicants.

Elements arrive as a file stream in any batching. Each micro-batch parses and maps its elements once,
appends them with a surrogate key each, and puts invalid and non-object elements into quarantine. What
earlier batches wrote is neither read nor written again, so the work follows the number of elements.
The table is worked out when it is read: for each url the record with the smallest (source_file, pos)
wins, even when a later file arrives first, under the first key that the url was given. Replaying a
batch after a failure replaces what it wrote. Rows that were already in applicants are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.loading import typed_elements
from ..schema import APPLICANT_NAMES, RECORD_NAMES
from ..session import apply_required_conf, scratch_dir
from ..sources import json_records as JR
from ..sources.fs import is_directory, path_exists
from ..sources.tables import read_table, spread, table_path

ORDER = ["source_file", "pos"]
FILES = 1000  # that one micro-batch takes at most, so that many small files are read side by side


def element_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _max_key(spark: SparkSession, data_dir: str, root: str, batch: int) -> int:
    """The largest key in use, without those that an earlier attempt of ``batch`` gave."""
    if path_exists(spark, f"{root}/keys"):
        # One short line for each batch.
        top = spark.read.schema("batch int, max_key long").json(f"{root}/keys").filter(F.col("batch") != batch).agg(F.max("max_key")).first()[0]
        if top is not None:
            return int(top)
    top = read_table(spark, data_dir, "applicants").agg(F.max("p_id")).first()[0]
    return int(top) if top is not None else 0


def load_batch(spark: SparkSession, data_dir: str, root: str, raw: DataFrame, batch: int) -> None:
    apply_required_conf(spark)
    last = _max_key(spark, data_dir, root, batch)
    elements = JR.parse_elements(spread(raw))
    elements = elements.withColumn("rejected", F.when(F.col("element_type") != "object", F.col("body")))
    path = f"{root}/elements/batch={batch}"
    (typed_elements(elements, "rejected").withColumn("p_id", F.monotonically_increasing_id() + F.lit(last + 1))
     .write.mode("overwrite").parquet(path))
    loaded = spark.read.parquet(path)
    bad = loaded.filter(F.col("element_type") != "object").dropDuplicates(ORDER).select(
        *ORDER, F.when(F.col("element_type") == "invalid", F.lit("invalid")).otherwise(F.lit("non_object"))
        .alias("reason"), F.col("rejected").alias("body"))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch}")
    top = loaded.agg(F.max("p_id")).first()[0]
    (spark.createDataFrame([(last if top is None else top,)], "max_key long").coalesce(1)
     .write.mode("overwrite").json(f"{root}/keys/batch={batch}"))


def stream_applicants(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """applicants as loaded: the stored rows plus the stream's winners whose url was new."""
    base = read_table(spark, data_dir, "applicants").select(*APPLICANT_NAMES)
    if not path_exists(spark, f"{root}/elements"):
        return base
    keep = [c for c in RECORD_NAMES if c != "url"]
    winners = (spark.read.parquet(f"{root}/elements").filter(F.col("url").isNotNull()).groupBy("url")
               .agg(F.min(F.struct(*ORDER, *keep)).alias("record"), F.min("p_id").alias("p_id")))
    added = winners.join(base.select("url"), "url", "left_anti").select("url", "p_id", *[F.col(f"record.{c}").alias(c) for c in keep])
    return base.unionByName(added.select(*APPLICANT_NAMES))


def record_stream_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the export elements into applicants; returns the table after all elements."""
    apply_required_conf(spark)
    out = root or scratch_dir(spark, "record-stream")
    query = (element_stream(spark, table_path(data_dir, "applicant_json")).writeStream
             .foreachBatch(lambda df, batch_id: load_batch(spark, data_dir, out, df, int(batch_id)))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream_applicants(spark, data_dir, out)
