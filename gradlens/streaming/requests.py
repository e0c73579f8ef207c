"""Requests for pulls: published as tasks, consumed by the worker run after run, and the history of the
watermarks that tasks move.

A request becomes one task whose message number is the request's own. Publishing appends only what has no
task yet, and the worker's checkpoint and stored tables carry over, so the outcome is the same however
the requests are spread over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.watermark import watermark_scan
from ..plans.ingest import WorkerState, advance_watermarks, fetched_rows, pull_keys, requested_rows
from ..session import apply_required_conf, scratch_dir
from ..sources.fs import path_exists
from ..sources.tables import read_table, table_path
from .tasks import SCRAPE, envelope, published_tasks, validate
from .worker import message_stream, run_worker, scrape_tasks


def request_tasks(requests: DataFrame) -> DataFrame:
    """msg_id, enqueued_at, body: one scrape task per request, its payload holding what the request names."""
    payload = F.parse_json(F.to_json(F.struct("pull_id", "source", "since")))
    return requests.select(F.col("request_id").alias("msg_id"), F.current_timestamp().cast("timestamp_ntz").alias("enqueued_at"),
                           envelope(F.lit(SCRAPE), payload).alias("body"))


def publish_requests(requests: DataFrame, task_dir: str) -> None:
    """Append a task for every request that has none yet to ``task_dir``, where the worker reads them."""
    spark = requests.sparkSession
    if path_exists(spark, task_dir):
        known = published_tasks(spark, task_dir).select(F.col("msg_id").alias("request_id"))
        requests = requests.join(known, "request_id", "left_anti")
    tasks = request_tasks(requests)
    if not tasks.isEmpty():
        tasks.write.mode("append").parquet(task_dir)


def ingest_requests(spark: SparkSession, data_dir: str, root: str, requests: DataFrame) -> None:
    """One run: publish the new requests and let the worker consume all waiting tasks."""
    task_dir = f"{root}/tasks"
    publish_requests(requests, task_dir)
    if path_exists(spark, task_dir):
        run_worker(spark, data_dir, root, task_dir)


def publish_and_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pull requests end to end, the earlier half in a first run and the rest in a second one. Per request:
    rows fetched, urls newly inserted, and the stored watermark of its source afterwards."""
    apply_required_conf(spark)
    out = root or scratch_dir(spark, "requests")
    requests = read_table(spark, data_dir, "pull_requests")
    middle = requests.agg(((F.min("request_id") + F.max("request_id")) / 2).alias("m")).first()["m"]
    for part in (requests.filter(F.col("request_id") <= F.lit(middle)), requests):
        ingest_requests(spark, data_dir, out, part)
    reports = WorkerState(spark, data_dir, out).report_dir
    if not path_exists(spark, reports):
        return spark.createDataFrame([], "request_id long, fetched long, inserted long, watermark_after string")
    return spark.read.parquet(reports).select(F.col("msg_id").alias("request_id"), "fetched", "inserted", "watermark_after")


def _record_moves(state: WorkerState, messages: DataFrame, batch: int) -> None:
    """Write what the scrape tasks of one micro-batch do to the watermarks, and the watermarks after them."""
    apply_required_conf(state.spark)
    path = f"{state.root}/messages/batch={batch}"
    messages.write.mode("overwrite").parquet(path)
    # A task's place in the order is its origin, then its number: messages come before requests.
    place = F.struct("origin", F.col("msg_id").alias("task_id"))
    tasks = scrape_tasks(validate(state.spark.read.parquet(path).withColumn("msg_id", place)))
    rows = requested_rows(read_table(state.spark, state.data_dir, "scraped_rows"), tasks)
    marks = state.watermarks(before_version=batch)
    scan_path = f"{state.root}/scan/batch={batch}"
    watermark_scan(tasks, pull_keys(rows), marks.select("source", "last_seen")).write.mode("overwrite").parquet(scan_path)
    scan = state.spark.read.parquet(scan_path)
    counts = fetched_rows(scan, rows).groupBy("msg_id").agg(F.count(F.lit(1)).alias("fetched"))
    moved = F.coalesce(F.col("watermark_after") < F.col("watermark_before"), F.lit(False))
    (scan.join(counts, "msg_id", "left")
     .select("msg_id.*", "source", "since", "since_given", "watermark_before", F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
             "watermark_after", moved.alias("moved_back"))
     .write.mode("overwrite").parquet(f"{state.root}/history/batch={batch}"))
    advance_watermarks(state, marks, scan, batch)


def watermark_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per scrape task, of the messages and then of the pull requests, the watermark before and after it.

    Both tables are read as streams: a later run with the same ``root`` goes on with what is new, and an
    interrupted one repeats its last batch with the same result."""
    apply_required_conf(spark)
    state = WorkerState(spark, data_dir, root or scratch_dir(spark, "watermark-history"))
    messages = message_stream(spark, table_path(data_dir, "task_messages")).select("msg_id", "enqueued_at", "body")
    requests = request_tasks(message_stream(spark, table_path(data_dir, "pull_requests")))
    both = messages.withColumn("origin", F.lit("message")).unionByName(requests.withColumn("origin", F.lit("request")))
    query = (both.writeStream.foreachBatch(lambda df, batch_id: _record_moves(state, df, int(batch_id)))
             .option("checkpointLocation", f"{state.root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{state.root}/history").drop("batch")
