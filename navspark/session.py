"""Where jobs keep intermediate and scratch data.

Everything a job writes outside its target tables goes under the folder
named by ``spark.checkpoint.dir``, which on a cluster must be shared storage
that every executor and the driver can reach. Only a local-mode session may
fall back to a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="navspark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run, under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/navspark-runs/{purpose}-{uuid.uuid4().hex[:12]}"
