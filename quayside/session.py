"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "quayside", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE on, UTC time and the web UI off.

    On a cluster, build the session with the cluster's own settings instead;
    every job here reads what it needs from the session it is given.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
        builder = builder.config("spark.sql.warehouse.dir", checkpoint_dir.rstrip("/") + "-warehouse")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so the
    folder must be on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage before running this job")


def run_name(label: str) -> str:
    """A catalog name that no other run uses, so that runs can share a lasting catalog."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
