"""Working folders for jobs that write raw zones, checkpoints and published tables.

Jobs that land files put them under the session's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder,
so that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when the session has none."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the whole cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/tidelake/{name}-{uuid.uuid4().hex[:12]}"


class LakePaths:
    """Folder layout of one lake: raw zones with checkpoints, published zones and manifests."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def checkpoint(self, table: str, job: str = "ingest") -> str:
        return f"{self.root}/checkpoints/{table}/{job}"

    def published(self, table: str) -> str:
        return f"{self.root}/published/{table}"

    def manifest(self, table: str) -> str:
        return f"{self.root}/manifests/{table}"

    def purged(self, table: str) -> str:
        return f"{self.root}/purged/{table}"

    def added_columns(self, table: str) -> str:
        return f"{self.root}/added_columns/{table}"

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def work(self, name: str) -> str:
        return f"{self.root}/work/{name}"
