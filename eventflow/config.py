"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the cluster's ``spark.checkpoint.dir``; every executor must see it,
    so a machine-local temporary folder is never chosen here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`work_dir` owned by one run of job ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def default_ranges(spark: SparkSession) -> int:
    """How many ordered ranges a prefix scan splits its input into.

    Twice the shuffle parallelism keeps every range well below one task's
    memory while the per-range summary tables stay tiny.
    """
    try:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        parts = 200
    return max(2, 2 * parts)
