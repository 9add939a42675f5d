"""Where jobs keep what they write: feature tables, model bundles, stream progress.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir``, so every executor can read it and it survives the loss
of any one machine.  Only a local session without that setting gets a fresh
temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one only for local sessions."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(_CONF_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; a cluster session needs a shared checkpoint folder"
            )
        root = tempfile.mkdtemp(prefix="transferwatch-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint root>/transferwatch``."""
    return "/".join([checkpoint_root(spark), "transferwatch", *parts])


def new_run_id() -> str:
    """A unique id for one write, so reruns never overwrite or delete earlier output."""
    return uuid.uuid4().hex


def stored(df: DataFrame, *name: str) -> DataFrame:
    """``df`` written to a new folder of the workspace and read back.

    This cuts the lineage: a lost executor costs only the tasks that it ran.
    """
    path = workspace_path(df.sparkSession, *name, new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
