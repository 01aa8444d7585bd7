"""Shared storage for intermediate results: the session's checkpoint folder.

Intermediate tables that cut lineage or keep streaming state live under
``spark.checkpoint.dir``, a folder every executor can reach. The folder is
read from the session and never chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raise if none is configured.

    ``spark.checkpoint.dir`` is read first, then a folder set on the
    SparkContext with ``setCheckpointDir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/marquee/{name}/{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint, so a lost executor does not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path``, which must not exist yet, and return it as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
