"""Run folders under the session's shared checkpoint directory.

Jobs that write tables, checkpoints or archives need a folder every executor can reach.
The cluster names one in ``spark.checkpoint.dir``; a job takes a fresh sub-folder of it
per run, so repeated runs never mix.  Only a local session without that setting gets a
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session, set only where it is unset locally."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logferry-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder for one run of a job, below the shared root."""
    return f"{shared_root(spark)}/logferry/{label}-{uuid.uuid4().hex[:12]}"


def run_token() -> str:
    """A short unique suffix for names that must not collide across runs of one session."""
    return uuid.uuid4().hex[:10]
