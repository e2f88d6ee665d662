"""Shared folders and table access for jobs.

Jobs that write stages, targets or checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. A local session without
that setting gets a fresh temporary folder; a cluster session without it is an
error, since executors cannot see a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="sluice-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable and return the shared folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/sluice/{label}-{uuid.uuid4().hex[:12]}"


def new_tag() -> str:
    """A short unique tag for names that must not collide between runs."""
    return uuid.uuid4().hex[:10]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
