"""The task-queue worker as a Structured Streaming query.

Messages are read as a file stream; every micro-batch is validated, dead-lettered, routed, and
its scrape tasks are applied in msg_id order through the set-wise ingest (one join, one
first-wins aggregation and one anti-join per batch, not one job per task). After each batch the
stored analysis summary is rewritten as a new version. All writes of batch ``n`` go to folders
stamped ``n`` and are overwritten on replay, and the batch reads state written before ``n`` only,
so a query restarted from its checkpoint redoes an interrupted batch with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..plans.answer_summary import AnswerSummary
from ..plans.ingest import WorkerState, apply_scrape_tasks, watermark_table
from ..plans.questions import ANSWERS
from ..schema import DEFAULT_SOURCE
from ..session import apply_required_conf, scratch_dir
from ..sources.fs import is_directory, path_exists
from ..sources.tables import read_table, table_path
from .tasks import RECOMPUTE, SCRAPE, dead_letters, validate


def message_stream(spark: SparkSession, messages_path: str) -> DataFrame:
    """Task messages (msg_id, enqueued_at, body) as a file stream. All waiting files form one
    micro-batch, so that their messages are applied in msg_id order however the files arrived.

    ``messages_path`` is a folder that message files arrive in, or a single Parquet file.
    """
    schema = spark.read.parquet(messages_path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, messages_path):
        return reader.parquet(messages_path)
    folder, name = messages_path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def scrape_tasks(validated: DataFrame) -> DataFrame:
    """msg_id, source, since_p, pull_id of the valid scrape messages."""
    p = F.col("payload")
    src, since = J.get_key(p, "source"), J.get_key(p, "since")
    return (validated.filter(F.col("valid") & (F.col("kind") == SCRAPE))
            .select("msg_id",
                    F.when(J.is_truthy(src), J.variant_text(src)).otherwise(F.lit(DEFAULT_SOURCE)).alias("source"),
                    F.when(J.is_truthy(since), J.variant_text(since)).alias("since_p"),
                    F.try_variant_get(p, "$.pull_id", "bigint").alias("pull_id")))


def _summary_dir(state: WorkerState) -> str:
    return f"{state.root}/summary"


def stored_summary(state: WorkerState, before_version: int | None = None) -> DataFrame | None:
    path = _summary_dir(state)
    if not path_exists(state.spark, path):
        return None
    versions = state.spark.read.parquet(path)
    if before_version is not None:
        versions = versions.filter(F.col("v") < before_version)
    top = versions.agg(F.max("v")).first()[0]
    return None if top is None else versions.filter(F.col("v") == top).drop("v")


def refresh_summary(state: WorkerState, batch: int, recompute_msg: int | None) -> None:
    """Store the answers over the current applicants as version ``batch``. Only rows that were loaded
    since the last refresh are read."""
    prev = stored_summary(state, before_version=batch)
    last = prev.first()["refreshed_by_msg_id"] if prev is not None else None
    refreshed_by = recompute_msg if recompute_msg is not None else last
    counts = AnswerSummary(state.spark, f"{state.root}/answer-counts")
    counts.cover(state.applicants)
    summary = counts.now().select(F.lit(refreshed_by).cast("bigint").alias("refreshed_by_msg_id"), *ANSWERS)
    summary.write.mode("overwrite").parquet(f"{_summary_dir(state)}/v={batch}")


def process_batch(state: WorkerState, messages: DataFrame, batch: int) -> None:
    """Everything the worker does for one micro-batch of messages."""
    apply_required_conf(state.spark)
    v_path = f"{state.root}/validated/batch={batch}"
    validate(messages).drop("payload").write.mode("overwrite").parquet(v_path)
    validated = validate(state.spark.read.parquet(v_path).select("msg_id", "enqueued_at", "body"))
    dead_letters(validated).write.mode("overwrite").parquet(state.dead_letter_dir(f"messages/batch={batch}"))
    tasks = scrape_tasks(validated)
    if tasks.limit(1).count() > 0:
        report = apply_scrape_tasks(state, tasks, batch=batch, load_id=f"batch-{batch}")
        report.write.mode("overwrite").parquet(f"{state.report_dir}/batch={batch}")
    recompute = (validated.filter(F.col("valid") & (F.col("kind") == RECOMPUTE))
                 .agg(F.max("msg_id")).first()[0])
    refresh_summary(state, batch, recompute)


def run_worker(spark: SparkSession, data_dir: str, root: str | None = None,
               messages_path: str | None = None) -> WorkerState:
    """Run the worker stream over all available messages and stop (``availableNow``)."""
    apply_required_conf(spark)
    state = WorkerState(spark, data_dir, root or scratch_dir(spark, "worker"))
    source = messages_path or table_path(data_dir, "task_messages")
    query = (message_stream(spark, source).writeStream
             .foreachBatch(lambda df, batch_id: process_batch(state, df, int(batch_id)))
             .option("checkpointLocation", f"{state.root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state


def queued_ingest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Worker job: the applicants table after the whole task stream was processed."""
    return run_worker(spark, data_dir, root).applicants.read()


def summary_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored analysis summary after the whole task stream, with the last refreshing task."""
    state = run_worker(spark, data_dir, root)
    return stored_summary(state)


def live_question_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Catalogue answers kept current by the worker; the stored answers after the last message."""
    state = run_worker(spark, data_dir, root)
    return stored_summary(state).select(*ANSWERS)


def watermark_state(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The watermark table after the whole task stream, with which sources changed."""
    state = run_worker(spark, data_dir, root)
    initial = read_table(spark, data_dir, "ingestion_watermarks")
    scan_dir = f"{state.root}/scan"
    if not path_exists(spark, scan_dir):
        return initial.select("source", "last_seen", F.lit(False).alias("changed"), "updated_at")
    scans = spark.read.parquet(scan_dir).withColumn("msg_id", F.col("msg_id"))
    return watermark_table(state, initial, scans)


def dead_letter_tasks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming dead-letter table: every dropped message with its reason, exactly once."""
    apply_required_conf(spark)
    out = root or scratch_dir(spark, "dead-letter")

    def write(df: DataFrame, batch_id: int) -> None:
        dead_letters(validate(df)).write.mode("overwrite").parquet(f"{out}/table/batch={batch_id}")

    query = (message_stream(spark, table_path(data_dir, "task_messages")).writeStream
             .foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table").select("msg_id", "reason", "body")
