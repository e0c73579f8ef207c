"""Session construction and the shared scratch area used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job in the package relies on.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # JSON exports may repeat a key inside one object; the last value wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "gradlens", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the package needs.

    On a cluster leave ``master`` unset and let ``spark-submit`` decide. AQE stays on so shuffle
    partition counts, skewed joins and broadcast conversion are decided from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **REQUIRED_CONF,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Set the session options the jobs depend on (idempotent)."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local-mode session without the
    setting gets a fresh private folder, so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running gradlens jobs")
        root = tempfile.mkdtemp(prefix="gradlens-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "gradlens", f"{job}-{uuid.uuid4().hex[:12]}")
