"""Where jobs put the tables and checkpoints they create for themselves."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that are not given an output location write under it, never to a
    machine-local temporary folder, so every executor sees the same files.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A local session has no other machines, so a fresh local folder is shared enough.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass output locations explicitly")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`shared_root` for one run of ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder, with its lineage
    cut; for results that feed more than one output."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def delivered(df: DataFrame, output: str | None) -> DataFrame:
    """``df``, written to the new folder ``output`` and read back if one is given."""
    if output is None:
        return df
    df.write.mode("errorifexists").parquet(output)
    return df.sparkSession.read.parquet(output)
