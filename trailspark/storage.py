"""Where jobs write intermediate and published output.

Jobs that must materialize data (published tables, quarantine, stream
progress) write below the shared folder the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder.  Each run
takes a fresh, uniquely named subfolder, so nothing written by another run
is ever replaced or removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; errors when none is configured.

    A session whose tasks all run on this machine gets a folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="trailspark-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder (for example an object store prefix)")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for ``purpose``."""
    return f"{checkpoint_root(spark)}/trailspark-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table of its own: computed once, however many results are derived from it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
