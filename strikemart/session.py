"""Spark session settings and the shared work folder for written intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting) and no web UI.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "strikemart", **extra: str) -> SparkSession:
    """Create or reuse a session with the settings above plus any extra ones."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def split_long_methods(spark: SparkSession) -> None:
    """Let Spark split the code that it generates for wide rows, unless the session has its own limit.

    The JVM never compiles a method of more than 8000 bytes. Spark's default
    limit is far above that, so rows of many columns would be interpreted.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit) == "65535":
        spark.conf.set(limit, "8000")


def read_small_parts(spark: SparkSession) -> None:
    """Let a task read at most 16 MB of files, unless the session has its own limit.

    A stored report takes some 26 bytes but has 69 columns, so Spark's default
    of 128 MB gives one task millions of rows to clean, profile or write.
    """
    limit = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(limit) in ("134217728b", "134217728", "128MB"):
        spark.conf.set(limit, "16MB")


def shuffle_small_parts(spark: SparkSession) -> None:
    """Let Spark join shuffled parts up to 8 MB only, unless the session has its own limit.

    Spark measures parts by their compressed size. Record ids and flags compress so
    well that a part of the default 64 MB holds millions of reports, which a task
    cannot sort or group in its memory.
    """
    limit = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(limit) in ("67108864b", "67108864", "64MB"):
        spark.conf.set(limit, "8MB")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from the session (`spark.checkpoint.dir` or an earlier
    `setCheckpointDir`). Only a local-mode session without one gets a fresh
    local folder; a cluster session without a shared folder is an error,
    because a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="strikemart-checkpoints-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/strikemart-{purpose}-{uuid.uuid4().hex[:12]}"
