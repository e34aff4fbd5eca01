"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "lotledger", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, no UI, and checkpoints that go with their DataFrame."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder is
    made and set, so tests and laptops work; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="lotledger-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "lotledger", job, uuid.uuid4().hex)


SCAN_BLOCKS_CONF = "spark.lotledger.scanBlocks"


def scan_blocks(spark: SparkSession) -> int:
    """Number of range blocks for ordered scans.

    ``spark.lotledger.scanBlocks`` when set, else the shuffle partition count.
    Size it so one block (input rows / blocks) fits a task comfortably, about
    1 GB; the carry tables stay at most 2 x blocks rows either way.
    """
    configured = spark.conf.get(SCAN_BLOCKS_CONF, None)
    if configured:
        return max(1, int(configured))
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
