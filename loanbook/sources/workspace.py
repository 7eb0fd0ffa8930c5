"""Shared work folders for outputs that a query writes before returning.

Work folders live under the session's checkpoint directory, the folder that
a cluster shares between its driver and all executors.  Only a local-mode
session without one gets a fresh temporary folder, so that tests and
single-machine runs need no setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="loanbook-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one run of ``purpose``."""
    return f"{shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
