"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Partition overwrites replace only the partitions a job writes, so a
    # rerun of a partitioned job rewrites the same rows and nothing else.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Spark already runs one task per core; per-task NumPy work on small matrices is
    # fastest with single-threaded BLAS in each Python worker.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", app: str = "lodestar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on the cluster's shared storage for checkpoints and written tables.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir``).
    Only a local session without one takes a folder under its warehouse; on a
    cluster, executors could not read each other's files there.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lodestar_checkpoints"
        sc.setCheckpointDir(base)
    path = base.rstrip("/")
    for p in parts:
        path += "/" + p.strip("/")
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return shared_dir(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
