"""Session helpers: where jobs keep written tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    Jobs that cut lineage or stage intermediate tables write below this folder,
    which on a cluster must be shared storage visible to every executor. When
    the setting is missing and Spark runs in local mode (tests, laptops), a
    fresh scratch folder is taken and recorded in the session; on a cluster a
    missing setting is an error rather than a silent machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="paddock-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one raw Parquet table inside a tables directory."""
    return os.path.join(tables_dir, f"{name}.parquet")
