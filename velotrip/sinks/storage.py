"""Where jobs put the tables they write.

A cluster names one shared folder in ``spark.checkpoint.dir``; jobs that
write intermediate or result tables without an explicit path put them under
a fresh sub-folder there, so that every executor sees them and a lost
executor never takes written data with it.  Only a local session without
that setting gets a folder of its own, under the system temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder; set to a new local folder only when unset in local mode."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="velotrip-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder, named after ``name``."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
