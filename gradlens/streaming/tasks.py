"""Task messages: envelope publishing, parsing and validation, routing, and arrival lag.

These are plain DataFrame transformations, used both on a static table and inside the
micro-batches of the worker stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json_values as J
from ..session import apply_required_conf, scratch_dir
from ..sources.fs import path_exists
from ..sources.tables import read_table

SCRAPE = "scrape_new_data"
RECOMPUTE = "recompute_analytics"
KINDS = [SCRAPE, RECOMPUTE]
LATE_AFTER_S = 3600


def envelope(kind: Column, payload: Column, ts: Column | None = None) -> Column:
    """Compact JSON ``{"kind", "ts", "payload"}``; ts defaults to the publish time in UTC ISO
    form with an explicit offset; a null payload is written as {}."""
    ts = ts if ts is not None else F.concat(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    body = F.struct(kind.alias("kind"), ts.alias("ts"), F.coalesce(payload, F.parse_json(F.lit("{}"))).alias("payload"))
    return F.to_json(body)


def publish_scrape_tasks(rows: DataFrame, task_dir: str) -> None:
    """Append a scrape task for every pull_id that has none yet to ``task_dir``, where the worker reads
    them: msg_id (ascending with pull_id, after all earlier ones), enqueued_at, body."""
    spark, last = rows.sparkSession, 0
    pulls = rows.select("pull_id").distinct()
    if path_exists(spark, task_dir):
        earlier = published_tasks(spark, task_dir)
        last = earlier.agg(F.max("msg_id")).first()[0] or 0
        known = earlier.select(F.col("pull_id").alias("known"))
        pulls = pulls.join(known, F.col("pull_id").eqNullSafe(F.col("known")), "left_anti")
    payload = F.parse_json(F.to_json(F.struct("pull_id")))
    (pulls.orderBy("pull_id")
     .select((F.monotonically_increasing_id() + last + 1).alias("msg_id"),
             F.current_timestamp().cast("timestamp_ntz").alias("enqueued_at"),
             envelope(F.lit(SCRAPE), payload).alias("body"))
     .write.mode("append").parquet(task_dir))


def published_tasks(spark: SparkSession, task_dir: str) -> DataFrame:
    """The tasks in ``task_dir`` with the pull that each asks for."""
    tasks = spark.read.schema("msg_id bigint, enqueued_at timestamp_ntz, body string").parquet(task_dir)
    return tasks.withColumn("pull_id", F.get_json_object("body", "$.payload.pull_id").cast("bigint"))


def task_envelope(spark: SparkSession, data_dir: str, task_dir: str | None = None) -> DataFrame:
    """Publish one scrape task per worker pull; returns the pulls with their task bodies."""
    apply_required_conf(spark)
    path = task_dir or scratch_dir(spark, "task-source")
    publish_scrape_tasks(read_table(spark, data_dir, "scraped_rows"), path)
    return published_tasks(spark, path).select("pull_id", "body")


def validate(messages: DataFrame) -> DataFrame:
    """Adds valid, reason, kind, payload_json and the parsed payload (``payload`` VARIANT).

    reason is the first that applies: bad_json, not_object, missing_kind, bad_payload (a truthy
    payload that is not an object). A missing or falsy payload counts as {}.
    """
    parsed = messages.select("*", J.parse_element(F.col("body")).alias("_m"))
    staged = parsed.select("*", J.variant_type(F.col("_m")).alias("_t"), J.get_key(F.col("_m"), "kind").alias("_kind"),
                           J.get_key(F.col("_m"), "payload").alias("_p"))
    p_truthy = J.is_truthy(F.col("_p"))
    p_type = J.variant_type(F.col("_p"))
    reason = (F.when(F.col("_m").isNull(), F.lit("bad_json"))
              .when(F.col("_t") != "object", F.lit("not_object"))
              .when(F.col("_kind").isNull(), F.lit("missing_kind"))
              .when(p_truthy & (p_type != "object"), F.lit("bad_payload")))
    flagged = staged.select("*", reason.alias("reason"), p_truthy.alias("_pt"))
    valid = F.col("reason").isNull()
    kind_is_text = J.is_json_string(F.col("_kind"))
    payload = F.when(valid, F.when(F.col("_pt"), F.col("_p")).otherwise(F.parse_json(F.lit("{}"))))
    return flagged.select(
        *messages.columns, valid.alias("valid"), "reason",
        F.when(valid & kind_is_text, F.try_variant_get(F.col("_kind"), "$", "string")).alias("kind"),
        F.when(valid, F.to_json(payload)).alias("payload_json"),
        payload.alias("payload"),
        F.try_variant_get(F.col("_m"), "$.ts", "string").alias("ts_text"))


def route(kind: Column) -> Column:
    """scrape_new_data / recompute_analytics on an exact match, else dead_letter."""
    return F.when(kind.isin(*KINDS), kind).otherwise(F.lit("dead_letter"))


def task_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_required_conf(spark)
    return read_table(spark, data_dir, "task_messages")


def task_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or drop each queued message, with the reason."""
    return validate(task_messages(spark, data_dir)).select("msg_id", "valid", "reason", "kind", "payload_json")


def task_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route of every valid message: its kind, or dead_letter for unknown kinds."""
    v = validate(task_messages(spark, data_dir)).filter("valid")
    return v.select("msg_id", route(F.col("kind")).alias("route"))


def dead_letters(validated: DataFrame) -> DataFrame:
    """msg_id, reason, body of every dropped message (invalid, or valid with an unknown kind)."""
    dropped = F.when(~F.col("valid"), F.col("reason")).when(route(F.col("kind")) == "dead_letter", F.lit("unknown_kind"))
    return validated.select("msg_id", dropped.alias("reason"), "body").filter(F.col("reason").isNotNull())


def iso_timestamp(text: Column) -> Column:
    """The time that an ISO-8601 text names, with or without separators; null for anything else, such as
    a bare year or a time without a date."""
    spaced = F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6")
    return F.when(spaced.rlike(r"^\d{4}-\d\d-\d\d([T ].*)?$"), F.try_to_timestamp(spaced))


def task_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and kind: valid tasks, largest enqueue lag in whole seconds, and late tasks."""
    v = validate(task_messages(spark, data_dir)).filter("valid")
    ts = iso_timestamp(F.col("ts_text"))
    lag_us = F.unix_micros(F.col("enqueued_at").cast("timestamp")) - F.unix_micros(F.col("_ts"))
    timed = v.select("kind", "enqueued_at", ts.alias("_ts")).filter(F.col("_ts").isNotNull())
    return (timed.select(F.to_date("_ts").alias("day"), "kind", lag_us.alias("lag_us"))
            .groupBy("day", "kind").agg(
                F.count(F.lit(1)).alias("n"),
                (F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"),
                F.count_if(F.col("lag_us") > LATE_AFTER_S * 1_000_000).alias("late")))
