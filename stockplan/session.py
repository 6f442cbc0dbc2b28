"""Where jobs keep their durable intermediate and output files.

Jobs that write (reports, streaming checkpoints, published messages) place their files
under the folder the cluster names in ``spark.checkpoint.dir``, which must be a shared
file system on a cluster. Only a local session without that setting
gets a fresh folder, which is registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder: ``spark.checkpoint.dir``, else the context's
    checkpoint folder. Only when neither is set (a local session) a fresh folder is made
    and registered as the context's checkpoint folder."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CONF} to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockplan-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, 'reports', 'shortage')``."""
    return "/".join([shared_root(spark), "stockplan", *parts])


def job_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """Output folder of one job over one input folder, for this library version. Runs over
    other inputs, and checkpoints of other versions, never share it."""
    from stockplan import __version__

    tag = hashlib.sha1(f"{source.rstrip('/')}|{__version__}".encode()).hexdigest()[:12]
    return work_path(spark, kind, name, tag)
