"""Spark session helpers and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can see.
The cluster names it in ``spark.checkpoint.dir``; this module reads that
setting from the session and only creates a folder of its own when the
setting is absent and Spark runs in local mode (tests, laptops).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "gradeline.output.root"


def build_session(app_name: str = "gradeline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with settings the jobs rely on.

    AQE stays on so Spark can coalesce small shuffles, split skewed join
    partitions and switch to broadcast joins when a side proves small at
    run time. The web UI is off: batch jobs need no server.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a fresh temporary folder becomes
    the checkpoint folder; on a cluster a missing setting is an error, since
    a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="gradeline-")
    sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: ``gradeline.output.root`` when
    set, else a ``gradeline`` folder inside the shared folder."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_root(spark)}/gradeline"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def input_tag(data_dir: str) -> str:
    """A short stable name for an input folder."""
    import hashlib

    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """Where ``job`` keeps its outputs for the input folder ``data_dir``: one
    folder per job and input, so results of different jobs or inputs never
    replace each other's files while still being read."""
    return output_path(spark, job, input_tag(data_dir), *parts)
