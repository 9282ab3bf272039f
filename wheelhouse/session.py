"""Session-level helpers: where jobs may write, and how they name their output.

Jobs that write tables need a folder every executor can reach.  On a cluster
that is the shared folder named by ``spark.checkpoint.dir``; it is read from
the session and never replaced.  Only when it is unset in a local-mode
session (a laptop or a test) is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    When it is unset, a private folder is created only for a local-mode
    session (all tasks share one machine); any other session must name a
    shared folder, since a machine-local one is invisible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="wheelhouse-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/wheelhouse/{purpose}/{uuid.uuid4().hex}"
