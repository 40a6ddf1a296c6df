"""Where jobs keep their own outputs: a folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names a shared folder that every
executor can reach; jobs write staged tables, published events, ledgers and
stream progress there.  Only a local-mode session without that setting gets
a fresh temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Only a local-mode session with neither gets a new temporary folder, which
    is then recorded in the session so later jobs use the same one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="logtide-")
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses, ``<checkpoint root>/<name>-<random id>``."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a new work folder and read it back.

    This cuts the lineage: later steps, and tasks retried after a lost
    executor, read the written table instead of recomputing its inputs.
    Unlike ``DataFrame.checkpoint`` it computes the input only once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
