"""Text watermarks of a task sequence, computed set-wise.

Each scrape task reads the rows of one pull whose key is greater than ``since`` (its payload's
since, or else the source's current watermark) and then, if it read anything with a non-empty
largest key, moves the watermark to that key. Without a payload since this is a running maximum;
a task with a payload since resets the watermark to its pull's largest key. So the watermark
after each task is the maximum of the last reset value and the later running maximum, which
windows over one row per task compute without a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def watermark_scan(tasks: DataFrame, pull_keys: DataFrame, initial: DataFrame) -> DataFrame:
    """Per task: since (the effective lower bound), since_given, watermark_before, watermark_after and changed.

    tasks:     msg_id, source, since_p (payload since or null), pull_id
    pull_keys: pull_id, max_key (largest row key of the pull), n_rows
    initial:   source, last_seen (watermark before the first task)
    """
    t = (tasks.join(pull_keys, "pull_id", "left")
         .join(initial.select("source", F.col("last_seen").alias("w0")), "source", "left"))
    m = F.nullif(F.col("max_key"), F.lit(""))
    has_rows = F.coalesce(F.col("n_rows"), F.lit(0)) > 0
    is_since = F.col("since_p").isNotNull()
    reset = is_since & has_rows & m.isNotNull() & (m > F.col("since_p"))
    w = Window.partitionBy("source").orderBy("msg_id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = t.select("*", m.alias("m"), reset.alias("reset"), has_rows.alias("has_rows"))
    grouped = staged.select("*", F.sum(F.col("reset").cast("int")).over(running).alias("grp"))
    g = Window.partitionBy("source", "grp").orderBy("msg_id")
    base = F.when(F.col("grp") == 0, F.col("w0")).otherwise(F.first("m").over(g))
    run_max = F.max(F.when(~F.col("since_p").isNotNull() & F.col("has_rows"), F.col("m"))).over(
        g.rowsBetween(Window.unboundedPreceding, 0))
    scanned = grouped.select("*", F.greatest(base, run_max).alias("watermark_after"))
    prev = F.when(F.row_number().over(w) == 1, F.col("w0")).otherwise(F.lag("watermark_after").over(w))
    with_since = scanned.select("*", prev.alias("watermark_before"), F.coalesce("since_p", prev).alias("since"))
    changed = (F.col("has_rows") & F.col("m").isNotNull()
               & (F.col("since").isNull() | (F.col("m") > F.col("since"))))
    return with_since.select("msg_id", "source", "pull_id", "since", is_since.alias("since_given"), "watermark_before", "watermark_after",
                             F.coalesce(changed, F.lit(False)).alias("changed"))
