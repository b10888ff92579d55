"""Where jobs put what they write: a fresh folder under the cluster's shared
checkpoint location.

The location is read from the session (``spark.checkpoint.dir``), because on a
cluster it must be storage every executor sees. Only when the session names
none and Spark runs in local mode does a job fall back to a private temporary
folder, and it registers that folder as the checkpoint location too.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no shared checkpoint folder on a cluster."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering one in local mode if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise NoSharedFolderError("set spark.checkpoint.dir to a folder all executors share")
        root = tempfile.mkdtemp(prefix="calllists-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/calllists/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root, in a folder for each value of ``by``,
    and return it read back.

    Cuts the lineage (a lost executor re-reads the stored copy instead of
    recomputing the plan) and computes the plan exactly once, unlike an RDD
    checkpoint of an unpersisted frame.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=list(by) or None)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
