"""Where jobs keep their working state.

Streams need a checkpoint, loads need a place for the curated table and
reject outputs. They live under the shared folder the cluster names in
spark.checkpoint.dir, so they survive the loss of any executor."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. When the session names none, one is
    set under the session's warehouse folder (the storage its tables live
    in), so job state and checkpoint() use the same shared place."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_jobtide_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/jobtide/{job}-{uuid.uuid4().hex}"
