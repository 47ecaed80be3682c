"""Shared working folders for jobs that write tables, stream outputs and checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` - a shared
file system every executor and the driver can reach - never under a machine-local
temporary folder.  Each run takes a fresh sub-folder, so an output folder and its
checkpoint always start as a pair.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Where the session names none and runs in local mode (a single machine, as in
    tests), a new folder is made and set as the checkpoint folder.  On a cluster an
    unset folder is an error: a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: jobs that write need a shared folder")
        root = tempfile.mkdtemp(prefix="wattline-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/wattline/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    Later steps reread the rows instead of computing them again, also after a lost executor.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
