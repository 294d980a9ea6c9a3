"""Where jobs keep their intermediate and stage outputs.

Jobs never use a machine-local temporary folder: every folder they create lies
under the shared checkpoint directory the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh, uniquely named sub-folder so
that nothing written by an earlier run is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class CheckpointDirUnset(RuntimeError):
    """Raised when a job needs shared storage but the session names none."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise CheckpointDirUnset(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) that every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"

