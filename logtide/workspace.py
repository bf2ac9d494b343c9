"""Where jobs put what they write: a fresh folder and catalog database per run.

Outputs go under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``.  Each run takes a new sub-folder
and a catalog database located in it, so reruns never collide with files or
managed tables left by another process, and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without the setting gets a private temporary folder; on a
    cluster the setting is required, since executors and restarts must all see
    the same folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logtide-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A run's output folder and the catalog database whose tables live in it."""

    root: str
    database: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def fresh_workspace(spark: SparkSession, job: str) -> Workspace:
    """A new, empty workspace for one run of ``job``."""
    run = uuid.uuid4().hex[:12]
    root = f"{checkpoint_root(spark)}/logtide/{job}-{run}"
    database = f"logtide_{job}_{run}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/warehouse'")
    return Workspace(root, database)
