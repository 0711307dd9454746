"""Session helpers: where jobs keep their durable working state."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep checkpoints, ledgers and table versions there, because it is the
    one folder every executor of the cluster can reach. On a local master with
    no such setting, a fresh local folder is chosen and recorded in the session
    (a local master has only this machine); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="rowtide-")
    spark.sparkContext.setCheckpointDir(root)
    try:
        spark.conf.set("spark.checkpoint.dir", root)
    except Exception:
        # Some sessions refuse to change core settings at run time; the
        # context's checkpoint folder set above is then what later calls find.
        pass
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are stored.

    It does so once the driver has collected the garbage that refers to them, and
    a driver with little to do may not collect any before the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def lasting_dir(spark: SparkSession, purpose: str, tables_dir: str) -> str:
    """The folder under the checkpoint root in which every run over the same tables finds its side table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python code."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
