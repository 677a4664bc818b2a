"""Session helpers: a shared work folder for written tables, and a session builder for the CLI.

Jobs that write (bronze landing, silver merges, snapshots, layouts) need a folder every executor
can see. The cluster names it in ``spark.checkpoint.dir``; we read it from the session and put
each run's tables under a fresh sub-folder, so nothing a run writes collides with another run.
Only a local-mode session without that setting (tests, a laptop) gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``, or the context's checkpoint dir."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
        return root.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session: a local folder is visible to every task.
        root = tempfile.mkdtemp(prefix="tidelake-")
        sc.setCheckpointDir(root)  # later calls find it there
        return root
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "tidelake writes its tables and lineage checkpoints there"
    )


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job, under the shared work folder."""
    return f"{shared_root(spark)}/tidelake/{label}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "tidelake", master: str | None = None,
                  shuffle_partitions: int | None = None, work: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: ANSI on, UTC, adaptive execution.

    ``work`` becomes spark.checkpoint.dir, the folder for written tables, which a running session can
    no longer change. On a cluster it must be one that every executor can reach.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.ui.enabled", "false")
    )
    if work:
        builder = builder.config("spark.checkpoint.dir", work)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
