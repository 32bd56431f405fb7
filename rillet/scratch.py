"""Where jobs put intermediate tables, checkpoints and report folders.

On a cluster every task must see the same folder, so the root is the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local-mode session, where
the driver's disk is the whole cluster, may fall back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="rillet-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name under the shared root that no earlier run has used."""
    root = checkpoint_root(spark)
    return _join(root, "rillet-runs", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def saved(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` under the shared root; return it as read back, and its folder.

    This cuts the lineage like ``checkpoint()`` does: a lost executor costs a re-read,
    not a new computation. Unlike a checkpoint, the table read back has the size of its
    files as its estimate, so repeated rounds do not multiply estimates.
    """
    folder = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a folder that ``saved`` made in this run, once nothing reads it any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
