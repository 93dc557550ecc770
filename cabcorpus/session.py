"""Session-level helpers: where jobs write their tables and checkpoints.

Jobs that materialise output (ingest, partitioned tables, upserts, streaming
state) write beneath the checkpoint folder the session names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...); it is read from the session and never replaced.  Only when the
setting is absent *and* Spark runs in local mode does a fresh local folder
stand in for it, because a single machine is then the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "cabcorpus"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, as configured.

    Raises ``RuntimeError`` on a cluster without ``spark.checkpoint.dir``:
    a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that write tables"
        )
    local = tempfile.mkdtemp(prefix="cabcorpus-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}/{purpose}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
